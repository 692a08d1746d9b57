"""Operators on small hand-built rows, including NULLs and ties."""

import datetime

from pyspark.sql import functions as F
from cinecat.operators.topk import top_k_per_group


def _t(day):
    return datetime.datetime(2025, 1, day)


def test_top_k_per_group_is_exact_with_ties(spark):
    df = spark.createDataFrame([("g", i % 3, f"id{i}") for i in range(10)] + [("h", 1, "only")], "g string, s long, id string")
    got = top_k_per_group(df, "g", [F.col("s").desc(), F.col("id")], 2).orderBy("g", "rank").collect()
    assert [(r["g"], r["rank"], r["id"]) for r in got] == [("g", 1, "id2"), ("g", 2, "id5"), ("h", 1, "only")]


def test_streak_segments_do_not_change_the_result(spark, data_root):
    import os

    from cinecat.plans import logins
    from cinecat.sources.storage import read_table

    path = os.path.join(data_root, "odd")
    classified = logins.classified_attempts(read_table(spark, path, "login_attempts"), read_table(spark, path, "accounts"))
    minutes = sorted(map(tuple, logins.failed_streaks(classified).collect()))
    hourly = sorted(map(tuple, logins.failed_streaks(classified, segment_seconds=3600).collect()))
    whole = sorted(map(tuple, logins.failed_streaks(classified, segment_seconds=10**9).collect()))
    assert hourly == minutes == whole and minutes
