"""Actor components, near-duplicate descriptions, approximate aggregates and the
genre model, checked against brute-force or exact versions."""

import collections
import math
import os
import re
import unicodedata
import zlib

import pytest
from pyspark.sql import functions as F

from cinecat.operators.components import connected_components
from cinecat.plans import approx, models
from cinecat.sources.storage import read_table
from tests.reference import assert_same, normalized, spark_rows


def _members(text, seps, drop=()):
    if text is None:
        return []
    out = []
    for p in re.split(seps, text):
        p = p.strip()
        if p and p not in drop and p not in out:
            out.append(p)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalog(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "catalog")


def test_components_on_a_long_chain(spark):
    # A path graph needs many label-propagation steps; the star rounds finish it.
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)], "u string, v string")
    labels = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert len(labels) == 201 and set(labels.values()) == {"n000"}


def test_approx_directors_within_bounds(catalog):
    exact = {}
    for y, d in catalog.select("release_year", "Director").collect():
        if y is None:
            continue
        exact.setdefault(y.strip(), set()).update(_members(d, r","))
    got = {r[0]: r[1] for r in approx.distinct_directors_per_year(catalog).collect()}
    assert set(got) == set(exact)
    for y, names in exact.items():
        assert abs(got[y] - len(names)) <= 0.05 * len(names)


def test_rating_quantiles_within_rank_bounds(catalog):
    values = {}
    for g, r in catalog.select("Genre", "Rating").collect():
        m = re.fullmatch(r"\s*([+-]?\d+(\.\d+)?)\s*", r or "")
        if not m:
            continue
        for member in _members(g, r"[,|]"):
            values.setdefault(member, []).append(float(m.group(1)))
    for genre, n, median, p90 in approx.rating_quantiles_by_genre(catalog).collect():
        vals = sorted(values[genre])
        assert n == len(vals)
        for q, est in ((0.5, median), (0.9, p90)):
            ranks = [k + 1 for k, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1)


def test_approx_daily_users_within_two_percent(spark, data_root):
    attempts = read_table(spark, os.path.join(data_root, "sf0.01"), "login_attempts")
    exact = {
        r[0]: r[1]
        for r in attempts.groupBy(F.to_date("attempted_at").alias("d")).agg(F.countDistinct("username")).collect()
    }
    for day, users in approx.daily_distinct_users(attempts).collect():
        assert abs(users - exact[day]) <= 0.02 * exact[day]


def test_frequent_usernames_exact(spark, data_root):
    attempts = read_table(spark, os.path.join(data_root, "sf0.01"), "login_attempts")
    n = attempts.count()
    counts = attempts.where("username IS NOT NULL").groupBy("username").count().collect()
    expected = [(u, c) for u, c in counts if c >= 0.01 * n]
    assert_same(spark_rows(approx.frequent_usernames(attempts)), normalized(expected))


def test_genre_model_beats_majority(spark, data_root):
    catalog = read_table(spark, os.path.join(data_root, "sf0.01"), "catalog")
    rows = models.labelled(catalog)
    predictions = models.predict(models.train(rows), rows)
    accuracy = models.holdout_accuracy(predictions).first()["accuracy"]
    share = models.majority_share(rows).first()["majority_share"]
    assert accuracy >= 1.5 * share, (accuracy, share)
    # The holdout is exactly the labelled rows whose ID has CRC-32 divisible by 5.
    flagged = {r["ID"] for r in rows.where("in_holdout").collect()}
    labelled = rows.where("label IS NOT NULL").select("ID").collect()
    assert flagged == {r["ID"] for r in labelled if zlib.crc32(r["ID"].encode()) % 5 == 0}


def test_risk_scores_cover_every_distinct_attempt(spark, data_root):
    from cinecat.plans import logins

    path = os.path.join(data_root, "odd")
    scores = logins.login_risk_scores_job(spark, path)
    attempts = read_table(spark, path, "login_attempts")
    assert scores.count() == attempts.select("attempt_id").distinct().count()
    bounds = scores.agg(F.min("risk_score"), F.max("risk_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    # A rejected attempt in a burst scores above an accepted attempt at a usual hour.
    worst = scores.orderBy(F.col("risk_score").desc()).first()
    assert worst["outcome"] == "Rejected"


def test_report_run_exports_each_listing(spark, data_root, scratch):
    from cinecat.plans import titles

    path = os.path.join(data_root, "sf0.001")
    rows = {r["report"]: r["rows"] for r in titles.catalog_report_run_job(spark, path, out_root=os.path.join(scratch, "r")).collect()}
    catalog = titles.catalog(spark, path)
    assert rows["by_year_and_type"] == titles.by_year_and_type(catalog, 2020, "Movie").count()
    assert rows["releases_per_year"] == titles.releases_per_year(catalog).count()
    assert rows["genre_percentage"] == 1 and len(rows) == 6
