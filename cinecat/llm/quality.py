"""Document quality by Bradley-Terry ranking.

A pair of a good and a bad labelled document says that the first should rank
higher. Scores are linear in measurements of the text, and a logistic loss on the
pairs' differences learns the weights. Every labelled document is in some pairs.
Only the order is learned this way; the cut between good and bad is the score below
which as many labelled documents fall as were labelled bad.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.labels import in_fold
from cinecat.llm.rows import placed_rows
from cinecat.llm.words import WHITE_SPACE, Words, text_runs
from cinecat.sources.storage import materialize, read_table

#: Documents of the other class that a labelled document is compared with, at least.
OPPONENTS = 8
#: The score at which a document counts as good.
THRESHOLD = 0.3

_UPPER = np.array([chr(b).isupper() for b in range(128)] + [False] * 128)
_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [True] * 128)
_DIGIT = np.array([chr(b).isdigit() for b in range(128)] + [False] * 128)
_STOP = np.array([chr(b) in ".,;:?" for b in range(256)])
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | np.array([b in WHITE_SPACE for b in range(256)]))


def measure(texts: pa.Array) -> np.ndarray:
    """Measurements of each text, one row per text: shares of kinds of characters and of repeated words."""
    rows = []
    for _, data, offsets in text_runs(texts):
        words = Words(data, offsets, WHITE_SPACE)
        size = np.maximum(np.diff(offsets), 1)

        def share(mask: np.ndarray, offsets: np.ndarray = offsets, size: np.ndarray = size) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(mask)])
            return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

        count = np.diff(words.first)
        repeats = np.zeros(len(words.hashes), bool)
        repeats[1:] = words.hashes[1:] == words.hashes[:-1]
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        odd = symbols[words.ends] > symbols[words.starts]
        distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
        rows.append(
            np.stack(
                [
                    share(_UPPER[data]),
                    share(_DIGIT[data]),
                    share(_STOP[data]),
                    share(_SYMBOL[data]),
                    share(odd, words.first, np.maximum(count, 1)),
                    share(repeats, words.first, np.maximum(count, 1)),
                    np.log1p(distinct) / np.log1p(np.maximum(count, 1)),
                    np.minimum(size / np.maximum(count, 1), 30) / 30,
                    np.log1p(count) / 10,
                ],
                axis=1,
            )
        )
    return np.concatenate([*rows, np.zeros((0, 9))])


@dataclass
class QualityModel:
    """Linear score over standardised measurements; ``cut`` is the raw score at which a text counts as good."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, measured: np.ndarray) -> np.ndarray:
        return np.clip((measured - self.center) / self.scale, -10, 10) @ self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` and above is good."""
        odds = self.raw(measure(texts)) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def labelled_measurements(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, measures, label`` of every document that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    Texts are measured where they are read, so only their measurements are moved.
    An id with several labels counts as 1 if one of them is 1, and one with several
    texts has the first measurements in order. Null ids and labels are left out.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
    known = known.groupBy("doc_id").agg(F.max("label").alias("label")).where("label in (0, 1)")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "measures"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measures = docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, measures array<double>")
    return measures.join(known, "doc_id").groupBy("doc_id").agg(F.min("measures").alias("measures"), F.first("label").alias("label"))


def _pairs(standard: DataFrame, good: int, bad: int) -> DataFrame:
    """``difference, first_good``: each document against ``OPPONENTS`` of the other class at least.

    Both classes are put in random order. Those of the larger class meet the other's
    documents in turn, and half of the pairs are taken the other way round.
    """
    placed = placed_rows(standard.withColumn("draw", F.xxhash64("doc_id")), "label", ["draw", "doc_id"], "quality-places")
    placed = placed.select("record.label", "record.measures", "place")
    many = placed.where(F.col("label") == int(good >= bad)).withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(OPPONENTS - 1))))
    many = many.select("round", F.col("measures").alias("one"), ((F.col("place") * OPPONENTS + F.col("round")) % min(good, bad)).alias("place"))
    few = placed.where(F.col("label") != int(good >= bad)).select(F.col("measures").alias("other"), "place")
    ahead = F.col("round") % 2
    sign = F.when((ahead == 1) == F.lit(good >= bad), 1.0).otherwise(-1.0)
    difference = F.zip_with("one", "other", lambda a, b: a - b)
    return many.join(few, "place").select(F.transform(difference, lambda d: d * sign).alias("difference"), ahead.alias("first_good"))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on all documents that ``labels`` (``doc_id``, ``quality``) marks.

    Without labels of both classes there is nothing to rank, and every text is good.
    Results are rounded, as the order in which tasks end changes the last digits of sums.
    """
    known = materialize(labelled_measurements(docs, labels), "quality-measures")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(9), np.ones(9), np.zeros(9), -1.0)
    each = known.where("label = 1").select(F.posexplode("measures").alias("at", "value")).groupBy("at")
    spread = each.agg(F.round(F.avg("value"), 9).alias("center"), F.round(F.stddev_pop("value") + 1e-3, 9).alias("scale")).orderBy("at").collect()
    model = QualityModel(np.array([r["center"] for r in spread]), np.array([r["scale"] for r in spread]), np.zeros(9), 0.0)

    def standardised(value: Column, at: Column) -> Column:
        center, scale = (F.get(F.lit(v.tolist()), at) for v in (model.center, model.scale))
        return F.greatest(F.least((value - center) / scale, F.lit(10.0)), F.lit(-10.0))

    standard = known.select("doc_id", "label", F.transform("measures", standardised).alias("measures"))
    pairs = _pairs(standard, counts[1], counts[0]).select(array_to_vector("difference").alias("features"), F.col("first_good").alias("label"))
    model.weights = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-4).fit(pairs).coefficients.toArray().round(6)

    score = F.aggregate(F.zip_with("measures", F.lit(model.weights.tolist()), lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)
    scored = standard.select(F.lit(0).alias("all"), score.alias("score"), F.xxhash64("doc_id").alias("draw"))
    ranked = placed_rows(scored, "all", ["score", "draw"], "quality-scores")  # equal scores are spread by the draw
    model.cut = ranked.where(F.col("place").isin(counts[0] - 1, counts[0])).agg(F.avg("record.score")).first()[0]
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` with their ``quality_score``, which takes the place of a column of that name.

    A null text counts as empty.
    """
    kept = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("quality_score", pa.array(model.scores(batch["text"])))

    schema = kept.select("*", F.lit(0.0).alias("quality_score")).schema
    return kept.mapInArrow(score, schema)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score as good, with the columns they came with."""
    model = train_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch["text"]) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of one fold in five are kept from training, to judge the scores by."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train_quality(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
