"""From raw documents to training shards.

Five stages, each a function of (session, documents, folder of the tables). Every
stage's result is written as Parquet and read again by the next, so a stage can be
run anew on its own and no plan spans two of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.decontamination import drop_contaminated
from cinecat.llm.mixing import mix_sources
from cinecat.llm.near_dedup import drop_near_duplicates
from cinecat.llm.quality import keep_good
from cinecat.llm.sharding import shuffle_into_shards
from cinecat.sources.storage import materialize, read_table

#: Shards that the last stage deals the documents to.
SHARDS = 40


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier, fitted on ``labels``, rejects."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that contain a passage of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source as many words as its weight asks for; ``n_chars`` follows the text."""
    return mix_sources(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the documents into shards; adds ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
