"""Predicted trip durations: their error, and what they may depend on."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from lakeloom.ml import durations
from tests.conftest import write_tables


def test_durations_of_later_trips(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.1")
    rows = durations.trip_duration_model(spark, folder, str(tmp_path / "model")).collect()
    timed = durations.timed_trips(spark.read.parquet(f"{folder}/trips.parquet"))
    past = statistics.median(r["minutes"] for r in timed.where("NOT is_test").select("minutes").collect())
    assert len({r["trip_id"] for r in rows}) == len(rows) == timed.where("is_test").count() > 1000
    assert all(r["predicted_minutes"] >= 0 for r in rows)
    error = statistics.fmean(abs(r["actual_minutes"] - r["predicted_minutes"]) for r in rows)
    assert error <= 0.6 * statistics.fmean(abs(r["actual_minutes"] - past) for r in rows)


def test_predictions_ignore_what_comes_later(spark, data_root, tmp_path):
    trips = spark.read.parquet(str(data_root / "sf0.01" / "trips.parquet"))
    test = F.col(durations.PICKUP) >= F.lit(durations.FIRST_TEST_PICKUP).cast("timestamp")
    changed = trips.withColumns({
        durations.DROPOFF: F.when(test, F.col(durations.PICKUP) + F.expr("INTERVAL 7 MINUTES")).otherwise(F.col(durations.DROPOFF)),
        "fare_amount": F.when(test, F.lit(1.0)).otherwise(F.col("fare_amount")),
    })
    found = []
    for name, table in (("own", trips.where(~test | (F.col(durations.DROPOFF) > F.col(durations.PICKUP)))), ("changed", changed)):
        table.write.parquet(str(tmp_path / name / "trips.parquet"))
        predicted = durations.trip_duration_model(spark, str(tmp_path / name), str(tmp_path / "model"))
        found.append({r["trip_id"]: round(r["predicted_minutes"], 9) for r in predicted.collect()})
    assert found[0].items() <= found[1].items() and found[0]


def test_nulls_and_few_trips(spark, tmp_path):
    schema = ("trip_id BIGINT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, VendorID INT, passenger_count INT, "
              "trip_distance DOUBLE, PULocationID INT, DOLocationID INT")
    folder = write_tables(spark, tmp_path, {"trips": ([], schema)})
    timed = durations.timed_trips(
        spark.sql("SELECT 1L trip_id, TIMESTAMP'2026-03-01 00:00:00Z' tpep_pickup_datetime, TIMESTAMP'2026-03-01 00:01:30Z' tpep_dropoff_datetime, "
                  "1 VendorID, CAST(NULL AS INT) passenger_count, 1e9 trip_distance, 5 PULocationID, CAST(NULL AS INT) DOLocationID")
    ).first()
    assert (timed["is_test"], timed["minutes"], list(timed["features"])[:5]) == (True, 1.5, [1e9, 5, -1, 1, -1])
    assert durations.timed_trips(spark.read.parquet(str(folder / "trips.parquet"))).count() == 0
