"""Directors and actors: names spelled nearly alike, and standing in the network of shared casts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.functions.text import normalize_title, split_members
from cinecat.operators.influence import influence
from cinecat.operators.spelling import similar_texts
from cinecat.schema import TITLE_COLUMNS
from cinecat.sources.storage import materialize, read_table


def credited_names(catalog: DataFrame) -> DataFrame:
    """(name, titles): the names in Director and Cast, compared without case and spacing, and the number of their IDs."""
    credits = [catalog.select("ID", F.explode(split_members(c, drop=("\\N",))).alias("name")) for c in ("Director", "Cast")]
    credits = credits[0].unionByName(credits[1]).distinct().select("ID", normalize_title("name").alias("name"))
    return credits.where("name <> ''").distinct().groupBy("name").agg(F.count("ID").alias("titles"))


def name_variants(catalog: DataFrame) -> DataFrame:
    """Pairs of names that differ in one or two characters, with the number of titles of each."""
    names = materialize(credited_names(catalog), "names")
    pairs = similar_texts(names.select(F.col("name").alias("text"))).withColumnsRenamed({"a": "name_a", "b": "name_b"})
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("titles").alias(f"titles_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "titles_a", "titles_b")


def actor_bonds(catalog: DataFrame) -> DataFrame:
    """``a, b, bond`` for every two actors, in both directions: the number of distinct catalog rows with both."""
    casts = catalog.select(*TITLE_COLUMNS).distinct().select(split_members("Cast", drop=("\\N",)).alias("cast"))
    one = casts.select("cast", F.explode("cast").alias("a"))
    return one.select("a", F.explode("cast").alias("b")).where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("bond"))


def actor_influence(catalog: DataFrame) -> DataFrame:
    """Every actor's number of partners and influence; one without partners has the least influence, 0.15."""
    bonds = materialize(actor_bonds(catalog), "actor-bonds")
    partners = bonds.groupBy(F.col("a").alias("actor")).agg(F.count(F.lit(1)).alias("partners"))
    actors = catalog.select(F.explode(split_members("Cast", drop=("\\N",))).alias("actor")).distinct()
    ranked = influence(bonds).withColumnRenamed("node", "actor")
    return actors.join(partners, "actor", "left").join(ranked, "actor", "left").select(
        "actor", F.coalesce("partners", F.lit(0)).alias("partners"), F.coalesce("influence", F.lit(0.15)).alias("influence")
    )


def person_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of directors and actors that are spelled nearly alike."""
    return name_variants(read_table(spark, tables_dir, "catalog"))


def actor_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actors by their standing in the network of shared casts."""
    return actor_influence(read_table(spark, tables_dir, "catalog"))
