"""Reports over distinct trips, staged events, consumer lag, delay percentiles and the
incremental import, against SQL over the table folders and on small built tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from lakeloom.plans import flights, staged_events, staged_events_sql, topics, topics_sql, trip_trends, trip_trends_sql
from tests.conftest import assert_matches_sql, duck_rows, write_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (trip_trends.borough_pair_fares, trip_trends_sql.BOROUGH_PAIR_FARES_SQL),
        (trip_trends.monthly_revenue_report, trip_trends_sql.MONTHLY_REVENUE_SQL),
        (trip_trends.borough_daily_trend, trip_trends_sql.BOROUGH_DAILY_TREND_SQL),
        (staged_events.staged_repeated_events, staged_events_sql.STAGED_REPEATED_EVENTS_SQL),
        (topics.topic_consumer_lag, topics_sql.TOPIC_CONSUMER_LAG_SQL),
    ],
    ids=["pair_fares", "monthly_revenue", "daily_trend", "repeated_events", "consumer_lag"],
)
def test_matches_sql(spark, data_root, folder, query, sql):
    assert_matches_sql(query(spark, str(data_root / folder)), data_root / folder, sql)


def test_lag_counts_single_messages_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(topics, "LAG_BLOCK", 4)
    offsets = [0, 1, 2, 3, 5, 8, 9, 17, 18]
    log = spark.createDataFrame([("t", 0, o) for o in offsets], "topic STRING, partition INT, offset BIGINT")
    wanted = [None, -3, 0, 1, 4, 6, 7, 9, 12, 18, 19, 99]
    commits = spark.createDataFrame(
        [(f"g{c}", "t", 0, c) for c in wanted] + [("x", "T", 0, 1), ("x", "t", 1, 1)],
        "group STRING, topic STRING, partition INT, committed_offset BIGINT",
    )
    got = {(r["group"], r["topic"], r["partition"]): r["lag"] for r in topics.consumer_lag_frame(commits, log).collect()}
    expected = {(f"g{c}", "t", 0): None if c is None else sum(o >= c for o in offsets) for c in wanted}
    assert got == expected | {("x", "T", 0): 0, ("x", "t", 1): 0}


def test_delay_percentiles_stay_within_their_rank(spark, data_root):
    folder = data_root / "sf0.01"
    exact = duck_rows(folder, """SELECT a.name, list(DepDelay ORDER BY DepDelay) FILTER (DepDelay IS NOT NULL)
                                 FROM flights f JOIN airports a ON OriginAirportID = airport_id GROUP BY 1""")
    got = {r["airport_name"]: r for r in flights.airport_delay_percentiles(spark, str(folder)).collect()}
    assert len(got) == len(exact)
    for name, delays in exact:
        row, n = got[name], len(delays or ())
        assert row["delays"] == n
        for column, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if n:
                low, high = sum(d < row[column] for d in delays) + 1, sum(d <= row[column] for d in delays)
                assert low <= high and low - 0.001 * n - 1 <= share * n <= high + 0.001 * n + 1
            else:
                assert row[column] is None


def test_events_are_typed_or_set_aside(spark, tmp_path):
    """Made-up event lines, most of them broken in one way."""
    good = ['1,2026-01-02 03:04:05,open,1.5,"a, ""b"""', "2,2026-01-02 03:04:05.25,,-3,", "2,2026-01-02 03:04:05.25,,-3,"]
    bad = ["x,2026-01-02 03:04:05,k,1,n", "1,2026-02-30 03:04:05,k,1,n", "1,2026-01-02,k,1,n", "1,2026-01-02 03:04:05,k,1e3,n",
           "1,2026-01-02 03:04:05,k,1", "1,2026-01-02 03:04:05,k,1,n,m", '1,2026-01-02 03:04:05,k,1,"open', " 1,2026-01-02 03:04:05,k,1,n",
           "99999999999999999999,2026-01-02 03:04:05,k,1,n", "1,2026-01-02 03:04:05,k,," + "n" * 50_000]
    text = "\r\n".join([staged_events.HEADER, *good, "", *bad])
    files = spark.createDataFrame([("d", "f.csv", text), ("d", "g.inprogress.csv", text), ("", "f.csv", text)],
                                  "dir STRING, file_name STRING, content STRING")
    events = staged_events.load_events(files, str(tmp_path)).select("event_id", F.unix_micros("ts"), "kind", "amount", "note")
    second = int(dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert sorted(map(tuple, events.collect())) == [
        (1, second, "open", 1.5, 'a, "b"'), (2, second + 250_000, "", -3.0, ""), (2, second + 250_000, "", -3.0, "")
    ]
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert sorted(r["line"] for r in rejects.collect()) == sorted(bad)


def test_trips_under_way_match_sql(spark, data_root, tmp_path):
    day = dt.datetime(2026, 1, 1, 23, 50, tzinfo=dt.timezone.utc)
    minute = dt.timedelta(minutes=1)
    trips = [
        (1, day, day + 20 * minute, 1), (1, day, day + 20 * minute, 1), (2, day + 5 * minute, day + 3000 * minute, 2),
        (3, day + 20 * minute, day + 21 * minute, 1), (4, day, day, 1), (5, day, day - minute, 1), (6, day, day + minute, 3), (7, day, day + minute, None),
    ]
    folder = write_tables(spark, tmp_path, {
        "trips": (trips, "trip_id BIGINT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, DOLocationID INT"),
        "zones": ([("1", "A", "x"), ("2", "A", "y"), ("3", None, "z")], "LocationID STRING, Borough STRING, Zone STRING"),
    })
    spans = trip_trends.borough_trips_under_way(spark, str(folder)).orderBy("from_ts").collect()
    assert [r["trips"] for r in spans] == [1, 2, 1]
    under_way = trip_trends.borough_trips_under_way(spark, str(folder))
    under_way.collect()
    plan = under_way._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Generate explode") == 1, "starts and ends are merged once"
    for path in (folder, data_root / "sf0.01", data_root / "odd"):
        assert_matches_sql(trip_trends.borough_trips_under_way(spark, str(path)), path, trip_trends_sql.BOROUGH_TRIPS_UNDER_WAY_SQL)


def test_resent_events_keep_their_newest_version_in_any_order(spark, tmp_path):
    """Made-up event files that correct earlier ones."""
    def line(event: int, amount: str, note: str = "") -> str:
        return f"{event},2026-01-02 03:04:05,k,{amount},{note}\n"

    ts = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    files = [
        ("d1", "a.csv", line(1, "1") + line(2, "2") + line(2, "2.0"), ts), ("d2", "b.csv", line(1, "3") + line(1, "1"), ts + dt.timedelta(1)),
        ("d1", "c.csv", line(1, "9") + "broken\n", ts - dt.timedelta(1)), ("d2", "z.csv", line(2, "5") + line(2, "6"), ts),
        ("d2", "x.inprogress.csv", line(1, "7"), ts + dt.timedelta(9)), ("d1", "b.csv", line(1, "1"), ts),
    ]
    table = spark.createDataFrame(files, "dir STRING, file_name STRING, content STRING, modified_ts TIMESTAMP")
    whole = staged_events.merge_events(table, str(tmp_path / "whole"))
    assert sorted((r["event_id"], r["amount"], r["versions"]) for r in whole.collect()) == [(1, 1.0, 3), (2, 6.0, 3)]
    history = spark.read.parquet(str(tmp_path / "whole" / "history"))
    assert sorted((r["event_id"], r["amount"]) for r in history.collect()) == [(1, 3.0), (1, 9.0), (2, 2.0), (2, 5.0)]
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "whole" / "rejects")).collect()] == ["broken"]
    before = None
    for i, name in enumerate(["z.csv", "b.csv", "a.csv", "c.csv", "b.csv"]):
        part = staged_events.merge_events(table.where(F.col("file_name") == name), str(tmp_path / str(i)), before)
        before = str(tmp_path / str(i))
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, whole.collect()))
