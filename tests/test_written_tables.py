"""What jobs leave behind besides the rows they return."""

from cinecat.plans import catalog_quality, models
from cinecat.sources.files import write_partitioned


def test_accepted_and_quarantined_rows_are_separate_tables(spark, sf001, scratch):
    out = catalog_quality.catalog_validation_quarantine_job(spark, sf001, f"{scratch}/checked")
    accepted, quarantined = (spark.read.parquet(f"{scratch}/checked/{t}") for t in ("accepted", "quarantined"))
    assert accepted.where("reason is not null").count() == 0 and quarantined.where("reason is null").count() == 0
    assert accepted.count() + quarantined.count() == out.count() == spark.read.parquet(f"{sf001}/catalog.parquet").count()


def test_genre_model_reports_its_accuracy(spark, sf01, scratch):
    models.genre_from_description_model_job(spark, sf01, f"{scratch}/report")
    (report,) = spark.read.json(f"{scratch}/report").collect()
    assert report["holdout_accuracy"] >= 1.5 * report["majority_share"] > 0


def test_files_of_a_partitioned_table_do_not_grow_with_tasks(spark, scratch):
    years = spark.range(4000).selectExpr("id", "int(id % 10) as year")
    for tasks in (2, 40):
        write_partitioned(years.repartition(tasks), f"{scratch}/{tasks}", "year")
        assert len(spark.read.parquet(f"{scratch}/{tasks}").inputFiles()) == 10
