"""How long a taxi trip takes, predicted from what is known at its start.

A regression tree learns the logarithm of past durations. Its leaves then hold a typical
duration instead of a mean that a few endless trips pull up, and a tree isn't misled by
distances that are far too large.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.time import epoch_hours, utc_hour
from lakeloom.ml.flowers import default_model_path, save_model
from lakeloom.sources.files import read_table

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

#: Trips picked up before this instant are learned from.
FIRST_TEST_PICKUP = "2026-03-01 00:00:00Z"

#: Columns known when a trip starts, besides the time; the distance is the planned route's.
KNOWN_COLUMNS = ("trip_distance", "PULocationID", "DOLocationID", "VendorID", "passenger_count")


def _features() -> Column:
    """The known columns, hour of day and day of week as a vector; -1 stands for null."""
    pickup = F.col(PICKUP)
    numbers = [*KNOWN_COLUMNS, utc_hour(pickup), F.pmod(F.floor(epoch_hours(pickup) / 24), F.lit(7))]
    return array_to_vector(F.array(*[F.coalesce(F.col(n) if isinstance(n, str) else n, F.lit(-1)).cast("double") for n in numbers]))


def timed_trips(trips: DataFrame) -> DataFrame:
    """``trip_id, is_test, minutes, features``: distinct trips of positive length and duration."""
    kept = trips.where((F.col(DROPOFF) > F.col(PICKUP)) & (F.col("trip_distance") > 0))
    minutes = (F.unix_micros(DROPOFF) - F.unix_micros(PICKUP)) / 60_000_000
    return kept.select("trip_id", PICKUP, DROPOFF, *KNOWN_COLUMNS).distinct().select(
        "trip_id",
        (F.col(PICKUP) >= F.lit(FIRST_TEST_PICKUP).cast("timestamp")).alias("is_test"),
        minutes.alias("minutes"),
        _features().alias("features"),
    )


def fit_durations(timed: DataFrame, depth: int = 8, bins: int = 256) -> PipelineModel:
    """Fit the tree to the trips that aren't for testing."""
    tree = DecisionTreeRegressor(labelCol="label", featuresCol="features", maxDepth=depth, maxBins=bins, minInstancesPerNode=20)
    return Pipeline(stages=[tree]).fit(timed.where("NOT is_test").select("features", F.log("minutes").alias("label")))


def predicted_frame(timed: DataFrame, model: PipelineModel) -> DataFrame:
    """``trip_id, actual_minutes, predicted_minutes`` of the trips for testing."""
    return model.transform(timed.where("is_test")).select(
        "trip_id", F.col("minutes").alias("actual_minutes"), F.exp("prediction").alias("predicted_minutes")
    )


def trip_duration_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on past trips, save the model over any earlier one, and predict later trips with it."""
    path = model_path or default_model_path(spark, data_dir, "trip_durations")
    timed = timed_trips(read_table(spark, data_dir, "trips"))
    save_model(fit_durations(timed), path)
    return predicted_frame(timed, PipelineModel.load(path))
