"""A genre classifier learned from the catalog's titles and descriptions.

The label is a row's first genre member. Rows whose ID has a CRC-32 divisible
by 5 are held out; the rest train a Spark ML pipeline (tokens -> hashed term
frequencies -> IDF -> multinomial naive Bayes), and every row with a
description is labelled. Training and scoring are distributed Spark ML stages.
"""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.functions.text import split_members
from cinecat.sources.storage import new_folder, read_table


def labelled(catalog: DataFrame) -> DataFrame:
    """Rows with a description, their text, first-genre label and holdout flag."""
    label = F.get(split_members("Genre"), 0)
    has_label = label.isNotNull() & F.col("Description").isNotNull()
    return catalog.where(F.col("Description").isNotNull()).select(
        "ID",
        F.concat_ws(" ", F.coalesce(F.col("Title"), F.lit("")), F.col("Description")).alias("text"),
        F.when(has_label, label).alias("label"),
        F.coalesce(has_label & (F.crc32(F.col("ID")) % 5 == 0), F.lit(False)).alias("in_holdout"),
    )


def train(rows: DataFrame, features: int = 1 << 18):
    """Fit the pipeline on labelled rows outside the holdout."""
    training = rows.where(F.col("label").isNotNull() & ~F.col("in_holdout"))
    indexer = StringIndexer(inputCol="label", outputCol="label_ix", handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        indexer,
        NaiveBayes(featuresCol="features", labelCol="label_ix", modelType="multinomial", smoothing=0.5),
    ]
    return Pipeline(stages=stages).fit(training)


def predict(model, rows: DataFrame) -> DataFrame:
    """ID, predicted_genre (a training label), in_holdout and label for every row.

    The label indexer is only needed for training (and to name the predicted
    classes); every other fitted stage scores the rows, labelled or not.
    """
    indexer = next(stage for stage in model.stages if isinstance(stage, StringIndexerModel))
    scored = rows
    for stage in model.stages:
        if stage is not indexer:
            scored = stage.transform(scored)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels)
    return to_text.transform(scored).select("ID", "predicted_genre", "in_holdout", "label")


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of holdout rows whose predicted genre equals their label."""
    hold = predictions.where("in_holdout")
    return hold.agg(F.avg((F.col("predicted_genre") == F.col("label")).cast("double")).alias("accuracy"))


def majority_share(rows: DataFrame) -> DataFrame:
    """Share of the most frequent label among the training rows (the baseline to beat)."""
    training = rows.where(F.col("label").isNotNull() & ~F.col("in_holdout"))
    counts = training.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg((F.max("n") / F.sum("n")).alias("majority_share"))


LOG = logging.getLogger("cinecat.models")


def genre_from_description_model_job(
    spark: SparkSession, tables_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Train on non-holdout rows, label every catalog row that has a description,
    and report the holdout accuracy next to the majority-label share.

    The report is written as JSON to ``metrics_dir``, or to a new folder under the
    session's checkpoint folder, and logged with its place.
    """
    metrics_dir = metrics_dir or new_folder(spark, "genre-model-report")
    rows = labelled(read_table(spark, tables_dir, "catalog"))
    predictions = predict(train(rows), rows)
    accuracy = holdout_accuracy(predictions).first()["accuracy"]
    share = majority_share(rows).first()["majority_share"]
    report = spark.createDataFrame([(accuracy, share)], "holdout_accuracy double, majority_share double")
    report.coalesce(1).write.mode("errorifexists").json(metrics_dir)
    LOG.info("genre model: holdout accuracy %s, majority share %s, written to %s", accuracy, share, metrics_dir)
    return predictions.select("ID", "predicted_genre", "in_holdout")
