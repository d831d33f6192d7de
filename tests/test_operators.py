"""Generic operators: distributed ranking, top-n, checked broadcast, and the
column functions they rely on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.functions.text import array_first, decode_label, int_key, line_count, split_lines
from lakeloom.functions.time import time_of_day, utc_date, utc_hour
from lakeloom.operators.joins import fits_broadcast, maybe_broadcast
from lakeloom.operators.ranking import global_rank, top_k, top_n_per_group
from lakeloom.session import recommended_shuffle_partitions


def test_global_rank_matches_a_single_window(spark):
    df = spark.range(0, 50000, numPartitions=7).select(
        (F.col("id") % 997).alias("score"), F.col("id").alias("key")
    )
    order = [F.desc("score"), F.asc("key")]
    got = global_rank(df, order).select("key", "rank")
    want = df.select("key", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    assert got.exceptAll(want).count() == 0 and got.count() == 50000
    assert global_rank(df.limit(0), order).count() == 0


def test_top_n_and_top_k(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 9), ("a", 7), ("a", 1), ("b", 2), (None, 3), (None, 4)], "g STRING, v INT"
    )
    rows = sorted((r["g"] or "", r["v"], r["rank"]) for r in top_n_per_group(df, ["g"], [F.desc("v")], 2).collect())
    assert rows == [("", 3, 2), ("", 4, 1), ("a", 7, 2), ("a", 9, 1), ("b", 2, 1)]
    assert [(r["v"], r["rank"]) for r in top_k(df, [F.desc("v")], 3).orderBy("rank").collect()] == [(9, 1), (7, 2), (5, 3)]


def test_checked_broadcast(spark):
    small = spark.range(10)
    assert fits_broadcast(small, 10) and not fits_broadcast(small, 9)
    fact = spark.range(100).select((F.col("id") % 12).alias("k"))
    wide = spark.createDataFrame([("x" * 1000,)] * 5, "text STRING")
    assert fits_broadcast(wide, 10, 6000) and not fits_broadcast(wide, 10, 4000)
    lookup = maybe_broadcast(small, 10)
    joined = fact.join(lookup, fact.k == lookup.id)
    # Keys 10 and 11 (8 rows each) have no match.
    assert joined.count() == 84


def test_column_functions(spark):
    ts = dt.datetime(2026, 3, 1, 0, 0, 5, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(ts, "a\r\nb\n", ["x", "y"], "12", 1.0), (None, "", [], " 7", 3.0), (None, None, None, "x1", None)],
        "t TIMESTAMP, c STRING, arr ARRAY<STRING>, k STRING, p DOUBLE",
    )
    rows = df.select(
        time_of_day("t"), utc_date("t"), utc_hour("t"), split_lines(F.col("c")), line_count(F.col("c")),
        array_first(F.col("arr")), int_key(F.col("k")), decode_label(F.col("p")),
    ).collect()
    assert tuple(rows[0]) == ("00:00:05", dt.date(2026, 3, 1), 0, ["a", "b"], 1 + 1, "x", 12, "versicolor")
    assert tuple(rows[1])[3:] == ([], 0, None, 7, None)
    assert rows[2][6] is None and rows[2][7] is None
    lone = spark.createDataFrame([("a\rb\nc",)], "c STRING").select(split_lines(F.col("c"))).first()[0]
    assert lone == ["a\rb", "c"]


def test_shuffle_sizing():
    assert recommended_shuffle_partitions(0) == 8
    assert recommended_shuffle_partitions(10 * 128 * 1024 * 1024 + 1) == 11
    # A count that the driver can track, however much is shuffled.
    assert recommended_shuffle_partitions(100 * 1024**4) == 20_000
