"""Taxi reports against DuckDB SQL over small built tables with odd rows, and
against brute-force answers for the approximate reports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from lakeloom.plans import taxi, taxi_sql
from tests.conftest import assert_matches_sql, duck_rows, spark_rows, write_tables

UTC = dt.timezone.utc


def ts(*parts, micro=0):
    return dt.datetime(*parts, microsecond=micro, tzinfo=UTC)


TRIPS = [
    (1, ts(2026, 1, 5, 9, 51, 56, micro=123456), ts(2026, 1, 5, 10, 0, 0), 1, 1, 1.5, 1, 2, 1, 9.0, 10.0, "N"),
    (2, ts(2026, 1, 6, 9, 51, 56), ts(2026, 1, 6, 10, 0, 0), 2, 1, 2.5, 2, 2, 1, 9.0, 10.0, "N"),
    (2, ts(2026, 1, 6, 9, 51, 56), ts(2026, 1, 6, 10, 0, 0), 2, 1, 2.5, 2, 2, 1, 9.0, 10.0, "N"),
    (4, ts(2026, 1, 6, 9, 51, 0), ts(2026, 1, 6, 9, 55, 0), 1, None, 0.0, 1, 3, 2, 5.0, 6.0, None),
    (5, ts(2026, 1, 7, 9, 51, 0), ts(2026, 1, 7, 9, 40, 0), 6, 2, -1.0, 3, None, 2, 5.0, 6.0, "Y"),
    (6, ts(2025, 2, 1, 23, 59, 59, micro=999000), ts(2025, 2, 2, 0, 10, 0), 1, 1, None, 99, 99, 3, 5.0, 6.0, "N"),
    (7, ts(2026, 2, 1, 0, 0, 0), ts(2026, 2, 1, 0, 5, 0), 2, 1, 3.0, 0, 4, 4, 5.0, 6.0, "N"),
    (8, ts(2026, 2, 2, 13, 0, 0), ts(2026, 2, 2, 13, 30, 0), 2, 1, 10.0, 5, 5, 1, 30.0, 35.0, "N"),
    (9, ts(2026, 2, 3, 13, 0, 0), ts(2026, 2, 3, 13, 30, 0), 2, 1, 1e9, 1, 1, 1, 30.0, 35.0, "N"),
    (10, ts(2026, 2, 3, 14, 0, 0), ts(2026, 2, 3, 14, 30, 0), 2, 1, 2.0, 2, 1, 1, 30.0, 35.0, "N"),
]

ZONES = [
    ("1", "Manhattan", "Alpha", "Yellow Zone"),
    ("2", "Manhattan", "Bëta Park", "Yellow Zone"),
    ("3", None, "Gamma", None),
    ("x4", "Brooklyn", "Delta", "Boro Zone"),
    ("5", "Queens", None, "Boro Zone"),
]
ZONE_SCHEMA = "LocationID STRING, Borough STRING, Zone STRING, service_zone STRING"


CASES = [
    (taxi.popular_borough, taxi_sql.DROPOFF_BOROUGH_COUNTS_SQL),
    (taxi.popular_pickup_borough, taxi_sql.PICKUP_BOROUGH_COUNTS_SQL),
    (taxi.borough_pair_counts, taxi_sql.BOROUGH_PAIR_COUNTS_SQL),
    (taxi.intra_borough_trips, taxi_sql.INTRA_BOROUGH_TRIPS_SQL),
    (taxi.busiest_dropoff_zones, taxi_sql.BUSIEST_DROPOFF_ZONES_SQL),
    (taxi.top_times, taxi_sql.TOP_TIMES_SQL),
    (taxi.approx_top_times, taxi_sql.APPROX_TOP_TIMES_SQL),
    (taxi.borough_top_times, taxi_sql.BOROUGH_TOP_TIMES_SQL),
    (taxi.hourly_trip_counts, taxi_sql.HOURLY_TRIP_COUNTS_SQL),
    (taxi.trips_enriched, taxi_sql.TRIPS_ENRICHED_SQL),
    (taxi.payment_type_summary, taxi_sql.PAYMENT_TYPE_SUMMARY_SQL),
    (taxi.vendor_hourly_load, taxi_sql.VENDOR_HOURLY_LOAD_SQL),
    (taxi.trip_time_anomalies, taxi_sql.TRIP_TIME_ANOMALIES_SQL),
    (taxi.popular_time, taxi_sql.TIME_COUNTS_SQL),
    (taxi.distance_distribution, taxi_sql.DISTANCE_STATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_table_folder(spark, data_root, query, sql):
    folder = data_root / "odd"
    assert_matches_sql(query(spark, str(folder)), folder, sql)


def test_quarantine_follows_repairs_and_clean_input(spark, tmp_path):
    """Made-up trips: one has a bad distance, which is repaired before the rerun."""
    zones = ([("1", "North", "Z", "s")], "LocationID STRING, Borough STRING, Zone STRING, service_zone STRING")
    out = str(tmp_path / "out")
    seen = []
    for run, distance in enumerate((-1.0, 2.0)):
        trips = ([(1, 1, 3.0), (2, 1, distance)], "trip_id BIGINT, DOLocationID INT, trip_distance DOUBLE")
        folder = write_tables(spark, tmp_path / f"run{run}", {"trips": trips, "zones": zones})
        seen.append([tuple(r) for r in taxi.trips_quarantine(spark, str(folder), out).collect()])
    assert seen == [[(2, "bad_distance")], []]
    kept = spark.read.parquet(out).select("trip_id", "outcome").collect()
    assert sorted(map(tuple, kept)) == [(1, "clean"), (2, "clean")]


def test_approximate_reports_stay_within_their_error(spark, data_root):
    folder = data_root / "sf0.01"
    trips, zones = spark.read.parquet(str(folder / "trips.parquet")), spark.read.parquet(str(folder / "zones.parquet"))
    exact = duck_rows(
        folder,
        """WITH z AS (SELECT TRY_CAST(LocationID AS INTEGER) AS id, Borough FROM zones)
           SELECT z.Borough, list(t.trip_distance ORDER BY t.trip_distance)
           FROM trips t JOIN z ON t.DOLocationID = z.id
           WHERE z.Borough IS NOT NULL AND t.trip_distance > 0 GROUP BY 1""",
    )
    got = {r["borough"]: r for r in taxi.approx_distance_quantiles_frame(trips, zones).collect()}
    for borough, values in exact:
        n = len(values)
        assert got[borough]["trips"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got[borough][name]]
            assert any(lo - 1 <= r <= hi + 1 for r in ranks), (borough, name)

    distinct = dict(
        duck_rows(
            folder,
            """WITH z AS (SELECT TRY_CAST(LocationID AS INTEGER) AS id, Borough FROM zones)
               SELECT z.Borough, count(DISTINCT epoch(date_trunc('second', t.tpep_pickup_datetime)))
               FROM trips t JOIN z ON t.DOLocationID = z.id WHERE z.Borough IS NOT NULL GROUP BY 1""",
        )
    )
    for r in taxi.approx_distinct_seconds_frame(trips, zones).collect():
        assert abs(r["distinct_seconds"] - distinct[r["borough"]]) <= 0.05 * distinct[r["borough"]]

    counts = dict(spark_rows(taxi.time_counts_frame(trips)))
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    top = taxi.approx_top_times_frame(trips).collect()
    assert len(top) == 20
    returned = {r["time"] for r in top}
    for r in top:
        assert abs(r["est_count"] - counts[r["time"]]) <= 0.001 * total
        assert counts[r["time"]] >= c20 - 0.002 * total
    assert all(t in returned for t, c in counts.items() if c > c20 + 0.002 * total)
