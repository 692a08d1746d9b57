"""Labelled training samples and folds for the document classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pa.Table, dict[int, int]]:
    """Texts and labels to fit a classifier on, and how many labels of each class there are.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``. Of each class the
    ``per_class`` ids that come first in hash order are taken, so the sample is
    the same each time and never larger than twice that. An id with several
    labels counts as 1 if one of them is 1, and one with several texts has the first
    in order. Null ids and labels are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = {r["label"]: r["count"] for r in known.where("label in (0, 1)").groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # bounded by per_class
    texts = docs.select("doc_id", "text").join(sample, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
    return texts.toArrow().sort_by("doc_id").select(["text", "label"]), counts
