"""Money and trends over distinct taxi trips: fares per borough pair, monthly revenue
with subtotals, and a daily series per borough without gaps.

Repeated deliveries of a trip are identical rows, so only the needed columns are read
and their distinct combinations with the trip id are one row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.time import utc_date
from lakeloom.operators.joins import maybe_broadcast
from lakeloom.plans.taxi import DROPOFF_ID, PICKUP, PICKUP_ID, distinct_trips_frame, zone_lookup
from lakeloom.sources.files import read_table

DROPOFF = "tpep_dropoff_datetime"


def _boroughs(zones: DataFrame, key: str, name: str) -> DataFrame:
    """The zone lookup as ``key`` (integer id) and ``name`` (its borough)."""
    return maybe_broadcast(zone_lookup(zones).select(F.col("zone_id").alias(key), F.col("Borough").alias(name)))


def pair_fares_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``pu_borough, do_borough, trips, mean_fare, mean_distance`` over distinct trips of
    positive distance whose two zones are known."""
    kept = trips.where(F.col("trip_distance") > 0).select("trip_id", PICKUP_ID, DROPOFF_ID, "fare_amount", "trip_distance")
    matched = (
        distinct_trips_frame(kept)
        .join(_boroughs(zones, PICKUP_ID, "pu_borough"), PICKUP_ID)
        .join(_boroughs(zones, DROPOFF_ID, "do_borough"), DROPOFF_ID)
    )
    return matched.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def borough_pair_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and mean distance per pair of pickup and drop-off borough."""
    return pair_fares_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def monthly_revenue_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``level, month, pu_borough, trips, revenue``: a row per month and pickup borough, per
    month, and in total.

    Trips are summed per month and borough once; subtotals are made from those few rows.
    """
    paid = distinct_trips_frame(trips.select("trip_id", PICKUP, PICKUP_ID, "total_amount"))
    month = F.trunc(utc_date(F.col(PICKUP)), "month").alias("month")
    per_borough = (
        paid.join(_boroughs(zones, PICKUP_ID, "pu_borough"), PICKUP_ID, "left")
        .groupBy(month, "pu_borough")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    summed = per_borough.rollup("month", "pu_borough").agg(
        F.grouping_id().alias("rolled"), F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )
    level = F.when(F.col("rolled") == 0, "borough").when(F.col("rolled") == 1, "month").otherwise("total")
    return summed.select(level.alias("level"), "month", "pu_borough", "trips", "revenue")


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip revenue per pickup borough, with subtotals and a grand total."""
    return monthly_revenue_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def daily_trend_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``borough, pickup_date, trips, mean_7d``: distinct trips per drop-off borough for every
    date of the whole period, and their mean over the last seven dates."""
    known = distinct_trips_frame(trips.select("trip_id", PICKUP, DROPOFF_ID)).join(
        _boroughs(zones, DROPOFF_ID, "borough").where(F.col("borough").isNotNull()), DROPOFF_ID
    )
    counted = known.groupBy("borough", utc_date(F.col(PICKUP)).alias("pickup_date")).agg(F.count(F.lit(1)).alias("n"))
    period = counted.groupBy("borough").agg(F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last"))
    # One row per borough, so the period's ends are found among a handful of rows.
    ends = period.select("borough", F.min("first").over(Window.partitionBy()).alias("first"),
                         F.max("last").over(Window.partitionBy()).alias("last"))
    calendar = ends.select("borough", F.explode(F.sequence("first", "last")).alias("pickup_date"))
    week = Window.partitionBy("borough").orderBy("pickup_date").rowsBetween(-6, 0)
    daily = calendar.join(counted, ["borough", "pickup_date"], "left").select(
        "borough", "pickup_date", F.coalesce("n", F.lit(0)).cast("long").alias("trips")
    )
    return daily.withColumn("mean_7d", F.avg("trips").over(week))


def borough_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per drop-off borough without gaps, with a seven-day moving mean."""
    return daily_trend_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def trips_under_way_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``borough, from_ts, to_ts, trips``: the spans of time with the same number of trips under
    way to a borough, each from its first moment until right before ``to_ts``.

    Every start adds one trip and every end takes one away. What cancels out at a moment leaves
    no mark, so a trip that ends as another starts begins no new span. The changes are summed
    day by day, and each day starts from the total of the days before it, so a borough with
    most of the trips is spread over many tasks.
    """
    lookup = maybe_broadcast(zone_lookup(zones).where(F.col("Borough").isNotNull()).select("zone_id", "Borough"))
    kept = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select("trip_id", DROPOFF_ID, PICKUP, DROPOFF)
    ends = F.array(
        F.struct(F.col(PICKUP).alias("ts"), F.lit(1).alias("change")), F.struct(F.col(DROPOFF).alias("ts"), F.lit(-1).alias("change"))
    )
    day = F.to_date("ts")
    changes = (
        kept.dropDuplicates(["trip_id"])
        .join(lookup, F.col(DROPOFF_ID) == F.col("zone_id"))
        .select(F.col("Borough").alias("borough"), F.explode(ends).alias("end"))
        .groupBy("borough", F.col("end.ts").alias("ts"))
        .agg(F.sum("end.change").alias("change"))
        .where((F.col("change") != 0) & day.isNotNull())
        # The days' totals and the order within each day are both worked out on these partitions.
        .repartition("borough", day)
        .withColumn("day", day)
    )
    in_order = Window.partitionBy("borough").orderBy("day")
    days = changes.groupBy("borough", "day").agg(F.sum("change").alias("total"), F.min("ts").alias("first")).select(
        "borough",
        "day",
        F.coalesce(F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(in_order).alias("next_day"),
    )
    of_day = Window.partitionBy("borough", "day").orderBy("ts")
    running = changes.select(
        "borough", "day", "ts", F.lead("ts").over(of_day).alias("next"), F.sum("change").over(of_day).alias("running")
    )
    return (
        running.join(days, ["borough", "day"])
        .select(
            "borough",
            F.col("ts").alias("from_ts"),
            F.coalesce("next", "next_day").alias("to_ts"),
            (F.col("before") + F.col("running")).alias("trips"),
        )
        .where("trips > 0")
    )


def borough_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips are under way to each borough at every moment."""
    return trips_under_way_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))
