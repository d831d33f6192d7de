"""Taxi trip reports: borough counts, time-of-day counts, distance statistics,
trip clean-up and partitioned writes.

Conventions shared by every report:

* A trip matches a zone when its location id equals the zone's ``LocationID``
  read as an integer; text that is not an integer matches nothing.
* The zone table is a small lookup, broadcast after a row-count check and
  joined row by row on the map side; the partial aggregate that follows is
  keyed by the report's coarsest key (borough, borough pair, borough and time),
  so each task shuffles only a handful of rows and a hot drop-off zone costs
  nothing extra. Reports keyed by zone count per location id first.
* Times are UTC and truncated to the whole second.

Functions named ``*_frame`` are DataFrame transforms; ranked ones checkpoint
their sorted aggregate when called (see ``operators.ranking``). The functions taking
``(spark, data_dir)`` read the tables ``trips`` and ``zones`` from a folder of
Parquet tables; jobs that write take an output location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import int_key
from lakeloom.functions.time import (
    date_of_epoch_hour,
    epoch_hours,
    epoch_seconds,
    format_seconds_of_day,
    hour_of_epoch_hour,
    seconds_of_day,
    utc_date,
    utc_hour,
)
from lakeloom.operators.joins import maybe_broadcast
from lakeloom.operators.ranking import global_rank, top_k, top_n_per_group
from lakeloom.session import scratch_path
from lakeloom.sinks.files import write_partitioned, write_quarantine, write_single_parquet, write_single_text
from lakeloom.sinks.jdbc import write_table
from lakeloom.sources.files import read_csv_header, read_table
from lakeloom.sources.jdbc import read_table as read_jdbc_table

PICKUP = "tpep_pickup_datetime"
DROPOFF_ID = "DOLocationID"
PICKUP_ID = "PULocationID"


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Zones keyed by their integer id: ``zone_id, Borough, Zone``."""
    return zones.select(
        int_key(F.col("LocationID")).alias("zone_id"),
        F.col("Borough"),
        F.col("Zone"),
    ).where(F.col("zone_id").isNotNull())


def pickup_column(trips: DataFrame, time_column: str | int = PICKUP) -> F.Column:
    """The pickup timestamp, by name or by position (the feed's second column)."""
    if isinstance(time_column, int):
        return F.col(trips.columns[time_column])
    return F.col(time_column)


# ---------------------------------------------------------------- borough counts


def trips_per_location(trips: DataFrame, key: str) -> DataFrame:
    """``location_id, n``: trips per non-null location id (all rows count)."""
    return (
        trips.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("location_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def borough_counts_frame(trips: DataFrame, zones: DataFrame, key: str = DROPOFF_ID) -> DataFrame:
    """``Borough, count, rank``: matched trips per borough of the ``key`` zone.

    The null-borough group is kept with count 0, because the count is of
    non-null boroughs. Ranked by count descending, then borough, null last.
    """
    lookup = zone_lookup(zones).select("zone_id", "Borough")
    kept = trips.select(key).where(F.col(key).isNotNull())
    matched = kept.join(maybe_broadcast(lookup), kept[key] == lookup.zone_id)
    counts = matched.groupBy("Borough").agg(F.count("Borough").alias("count"))
    return global_rank(counts, [F.desc("count"), F.asc_nulls_last("Borough")]).select(
        "Borough", "count", "rank"
    )


def popular_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off borough, most first."""
    return borough_counts_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def popular_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough, most first."""
    return borough_counts_frame(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"), key=PICKUP_ID
    )


def borough_report(
    spark: SparkSession, data_dir: str, zones_csv_path: str, output_path: str | None = None
) -> DataFrame:
    """Drop-off borough report: reads trips as Parquet and zones as a header CSV
    (all strings), writes the ranked rows as one Parquet file in rank order
    (replacing earlier output) and returns what was written."""
    out = output_path or scratch_path(spark, "borough_report")
    zones = read_csv_header(spark, zones_csv_path)
    report = borough_counts_frame(read_table(spark, data_dir, "trips"), zones)
    write_single_parquet(report, out, ["rank"])
    return spark.read.parquet(out)


def pair_counts_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``pu_borough, do_borough, trips`` for trips whose both ids match a zone.

    Both roles of the broadcast lookup are joined row by row, so each task's
    partial aggregate holds at most one row per borough pair."""
    lookup = maybe_broadcast(zone_lookup(zones).select("zone_id", "Borough"))
    pu = lookup.select(F.col("zone_id").alias("pu_zone"), F.col("Borough").alias("pu_borough"))
    do = lookup.select(F.col("zone_id").alias("do_zone"), F.col("Borough").alias("do_borough"))
    kept = trips.select(PICKUP_ID, DROPOFF_ID)
    matched = kept.join(pu, kept[PICKUP_ID] == pu.pu_zone).join(do, kept[DROPOFF_ID] == do.do_zone)
    return matched.groupBy("pu_borough", "do_borough").agg(F.count(F.lit(1)).alias("trips"))


def borough_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (pickup borough, drop-off borough)."""
    return pair_counts_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def intra_borough_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``borough, trips, rank``: trips starting and ending in one borough."""
    same = (
        pair_counts_frame(trips, zones)
        .where(F.col("pu_borough") == F.col("do_borough"))
        .groupBy(F.col("pu_borough").alias("borough"))
        .agg(F.sum("trips").cast("long").alias("trips"))
    )
    return global_rank(same, [F.desc("trips"), F.asc("borough")]).select("borough", "trips", "rank")


def intra_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start and end in the same borough, per borough, most first."""
    return intra_borough_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def busiest_dropoff_zones_frame(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """``location_id, zone, borough, trips, rank`` for the k busiest drop-off zones."""
    per_zone = trips_per_location(trips, DROPOFF_ID)
    lookup = zone_lookup(zones)
    matched = per_zone.join(maybe_broadcast(lookup), per_zone.location_id == lookup.zone_id).select(
        F.col("zone_id").alias("location_id"),
        F.col("Zone").alias("zone"),
        F.col("Borough").alias("borough"),
        F.col("n").cast("long").alias("trips"),
    )
    return top_k(matched, [F.desc("trips"), F.asc("location_id")], k)


def busiest_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten drop-off zones receiving the most trips."""
    return busiest_dropoff_zones_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


# ---------------------------------------------------------------- time of day


def time_counts_frame(trips: DataFrame, time_column: str | int = PICKUP) -> DataFrame:
    """``time, count``: trips per UTC pickup time of day (HH:mm:ss), null pickups
    dropped. Rows are grouped on the integer second of the day (at most 86,400
    groups, so the aggregate is bounded) and only the groups are formatted."""
    ts = pickup_column(trips, time_column)
    return (
        trips.where(ts.isNotNull())
        .groupBy(seconds_of_day(ts).alias("sod"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(format_seconds_of_day(F.col("sod")).alias("time"), "count")
    )


def popular_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup time of day to the second across all dates."""
    return time_counts_frame(read_table(spark, data_dir, "trips"))


def time_of_day_frame(trips: DataFrame, time_column: str | int = PICKUP) -> DataFrame:
    """``time, count, rank, line`` with line ``'<time> <count>'``."""
    ranked = global_rank(time_counts_frame(trips, time_column), [F.desc("count"), F.asc("time")])
    return ranked.select(
        "time", "count", "rank", F.concat_ws(" ", "time", F.col("count").cast("string")).alias("line")
    )


def time_of_day_report(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Count trips per pickup time of day (the feed's second column) and write
    one text file of ``<time> <count>`` lines in rank order, replacing earlier
    output; returns the ranked rows."""
    out = output_path or scratch_path(spark, "time_of_day_report")
    report = time_of_day_frame(read_table(spark, data_dir, "trips"), time_column=1)
    write_single_text(report, out, F.col("line"), ["rank"])
    return report


def top_times_frame(trips: DataFrame, k: int = 20) -> DataFrame:
    """``time, count, rank`` for the k busiest pickup times of day."""
    return top_k(time_counts_frame(trips), [F.desc("count"), F.asc("time")], k)


def top_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup times of day across all dates."""
    return top_times_frame(read_table(spark, data_dir, "trips"))


def approx_top_times_frame(trips: DataFrame, k: int = 20) -> DataFrame:
    """``time, est_count, rank``: the k busiest times of day in bounded memory.

    The time-of-day domain has 86,400 values, so every task's hash table is
    bounded by that regardless of input size, and the counts are exact (an
    estimate with zero error).
    """
    counts = time_counts_frame(trips).withColumnRenamed("count", "est_count")
    return top_k(counts, [F.desc("est_count"), F.asc("time")], k)


def approx_top_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty busiest pickup times of day with estimated counts."""
    return approx_top_times_frame(read_table(spark, data_dir, "trips"))


def borough_top_times_frame(trips: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """``borough, time, count, rank``: the n busiest pickup times per drop-off borough.

    The broadcast zone lookup is joined first, so the partial aggregate is keyed
    by (borough, second of day): a few hundred thousand groups at most, where
    keying by drop-off id would allow tens of millions.
    """
    lookup = zone_lookup(zones).select("zone_id", "Borough")
    kept = trips.select(DROPOFF_ID, PICKUP).where(F.col(PICKUP).isNotNull() & F.col(DROPOFF_ID).isNotNull())
    matched = kept.join(maybe_broadcast(lookup), kept[DROPOFF_ID] == lookup.zone_id).where(
        F.col("Borough").isNotNull()
    )
    counts = matched.groupBy(F.col("Borough").alias("borough"), seconds_of_day(F.col(PICKUP)).alias("sod")).agg(
        F.count(F.lit(1)).alias("count")
    )
    timed = counts.select("borough", format_seconds_of_day(F.col("sod")).alias("time"), "count")
    return top_n_per_group(timed, ["borough"], [F.desc("count"), F.asc("time")], n).select(
        "borough", "time", "count", "rank"
    )


def borough_top_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest pickup times of day within each drop-off borough."""
    return borough_top_times_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def hourly_counts_frame(trips: DataFrame) -> DataFrame:
    """``pickup_date, hour, trips``: all rows per UTC pickup date and hour,
    grouped on one epoch-hour key and split into date and hour afterwards."""
    ts = F.col(PICKUP)
    return (
        trips.where(ts.isNotNull())
        .groupBy(epoch_hours(ts).alias("h"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            date_of_epoch_hour(F.col("h")).alias("pickup_date"),
            hour_of_epoch_hour(F.col("h")).alias("hour"),
            "trips",
        )
    )


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date and hour of day."""
    return hourly_counts_frame(read_table(spark, data_dir, "trips"))


# ---------------------------------------------------------------- distances


def distance_stats_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per drop-off borough: statistics of positive distances.

    ``borough, count, std_distance, mean_distance, max_distance, min_distance,
    rank``; ``count`` counts non-null boroughs (0 for the null group) and the
    standard deviation is the sample one (null for a single trip).
    """
    lookup = zone_lookup(zones).select("zone_id", "Borough")
    kept = trips.select(DROPOFF_ID, "trip_distance").where(
        F.col(DROPOFF_ID).isNotNull() & (F.col("trip_distance") > 0)
    )
    matched = kept.join(maybe_broadcast(lookup), kept[DROPOFF_ID] == lookup.zone_id)
    stats = matched.groupBy(F.col("Borough").alias("borough")).agg(
        F.count("Borough").alias("count"),
        F.stddev_samp("trip_distance").alias("std_distance"),
        F.avg("trip_distance").alias("mean_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.min("trip_distance").alias("min_distance"),
    )
    return global_rank(stats, [F.desc("count"), F.asc_nulls_last("borough")])


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of positive distances per drop-off borough, ranked."""
    return distance_stats_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def distance_report(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str = "distance_distribution",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Distance statistics per drop-off borough, replacing a database table;
    returns the table's contents after the write."""
    stats = distance_stats_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))
    write_table(stats, url, table, mode="overwrite", properties=properties)
    # String columns may come back as character large objects, which some
    # databases cannot compare; the read needs no filter anyway.
    return read_jdbc_table(spark, url, table, properties, push_down_predicate=False).select(
        "borough", "count", "std_distance", "mean_distance", "max_distance", "min_distance", "rank"
    )


def approx_distance_quantiles_frame(trips: DataFrame, zones: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``borough, trips, q25, q50, q75``: approximate quartiles of positive
    distances per drop-off borough (rank error about 1/accuracy of the group).

    The zone lookup is broadcast and joined row by row first, so each task keeps
    one quantile summary per borough (a handful) rather than one per drop-off
    id; the summaries are merged after a shuffle of a few rows per task.
    """
    lookup = zone_lookup(zones).select("zone_id", "Borough")
    kept = trips.select(DROPOFF_ID, "trip_distance").where(
        F.col(DROPOFF_ID).isNotNull() & (F.col("trip_distance") > 0)
    )
    matched = kept.join(maybe_broadcast(lookup), kept[DROPOFF_ID] == lookup.zone_id).where(
        F.col("Borough").isNotNull()
    )
    quartiles = F.percentile_approx("trip_distance", [0.25, 0.5, 0.75], accuracy)
    return matched.groupBy(F.col("Borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("trips"), quartiles.alias("q")
    ).select(
        "borough",
        "trips",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of positive trip distance per drop-off borough."""
    return approx_distance_quantiles_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def approx_distinct_seconds_frame(trips: DataFrame, zones: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``borough, trips, distinct_seconds``: exact matched trips and a
    HyperLogLog++ estimate (about ``rsd`` relative error) of distinct pickup
    seconds per drop-off borough. As with the quartiles, the lookup is joined
    first so each task keeps one sketch per borough."""
    lookup = zone_lookup(zones).select("zone_id", "Borough")
    kept = trips.select(DROPOFF_ID, PICKUP).where(F.col(DROPOFF_ID).isNotNull())
    matched = kept.join(maybe_broadcast(lookup), kept[DROPOFF_ID] == lookup.zone_id).where(
        F.col("Borough").isNotNull()
    )
    return matched.groupBy(F.col("Borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(epoch_seconds(F.col(PICKUP)), rsd).cast("long").alias("distinct_seconds"),
    )


def approx_distinct_pickup_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct pickup seconds per drop-off borough."""
    return approx_distinct_seconds_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


# ---------------------------------------------------------------- clean-up and writes


def distinct_trips_frame(trips: DataFrame) -> DataFrame:
    """One row per trip id. Repeated deliveries are identical rows, so the
    distinct rows are exactly one per trip; a hash aggregate on whole rows merges
    copies inside each input partition first, so even a trip delivered very many
    times moves only once per partition."""
    return trips.distinct()


def trips_dedup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the distinct trips as a Parquet table and return it."""
    out = output_path or scratch_path(spark, "trips_dedup")
    distinct_trips_frame(read_table(spark, data_dir, "trips")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def enriched_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip row with pickup and drop-off zone names and boroughs (nulls
    when an id is null or matches no zone)."""
    lookup = maybe_broadcast(zone_lookup(zones))
    pu = lookup.select(
        F.col("zone_id").alias("pu_id"), F.col("Zone").alias("pu_zone"), F.col("Borough").alias("pu_borough")
    )
    do = lookup.select(
        F.col("zone_id").alias("do_id"), F.col("Zone").alias("do_zone"), F.col("Borough").alias("do_borough")
    )
    return (
        trips.join(pu, trips[PICKUP_ID] == pu.pu_id, "left")
        .join(do, trips[DROPOFF_ID] == do.do_id, "left")
        .select("trip_id", PICKUP, "trip_distance", "pu_zone", "pu_borough", "do_zone", "do_borough")
    )


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach pickup and drop-off zone names and boroughs to every trip."""
    return enriched_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


def quarantine_frame(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct trips with ``reason``: 'no_zone', 'bad_distance' or null (clean)."""
    distinct = distinct_trips_frame(trips)
    ids = maybe_broadcast(zone_lookup(zones).select("zone_id").distinct())
    flagged = distinct.join(ids, distinct[DROPOFF_ID] == ids.zone_id, "left")
    reason = (
        F.when(F.col("zone_id").isNull(), F.lit("no_zone"))
        .when(F.col("trip_distance").isNull() | (F.col("trip_distance") <= 0), F.lit("bad_distance"))
    )
    return flagged.withColumn("reason", reason).drop("zone_id")


def trips_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Split distinct trips into ``<out>/outcome=quarantined`` (with a reason)
    and ``<out>/outcome=clean`` in one pass, and return the quarantined
    ``trip_id, reason`` rows. Every distinct trip lands in exactly one side."""
    out = output_path or scratch_path(spark, "trips_quarantine")
    flagged = quarantine_frame(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))
    return write_quarantine(flagged, out).select("trip_id", "reason")


def trips_partitioned_write(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write distinct trips into one folder per UTC pickup date, replacing only
    the dates present in the input (other date folders stay as they were), and
    return ``pickup_date, rows`` of the dates written, counted from their folders."""
    out = output_path or scratch_path(spark, "trips_by_date")
    trips = read_table(spark, data_dir, "trips")
    dated = distinct_trips_frame(trips).withColumn("pickup_date", utc_date(F.col(PICKUP)))
    write_partitioned(dated, out, ["pickup_date"], sort_cols=["trip_id"])
    present = trips.select(utc_date(F.col(PICKUP)).alias("pickup_date")).distinct()
    counted = (
        spark.read.parquet(out)
        .groupBy(F.col("pickup_date").cast("date").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.join(present, counted.pickup_date.eqNullSafe(present.pickup_date), "left_semi")


def payment_summary_frame(trips: DataFrame) -> DataFrame:
    """``payment_type, trips, mean_fare, mean_total`` over distinct trips."""
    paid = trips.select("trip_id", "payment_type", "fare_amount", "total_amount")
    return distinct_trips_frame(paid).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("total_amount").alias("mean_total"),
    )


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean total amount per payment type, each trip once."""
    return payment_summary_frame(read_table(spark, data_dir, "trips"))


def vendor_hourly_frame(trips: DataFrame) -> DataFrame:
    """``vendor_id, hour, trips``: distinct trips per vendor and UTC pickup hour
    across all dates, the vendor's daily load curve."""
    ts = F.col(PICKUP)
    return (
        distinct_trips_frame(trips.select("trip_id", "VendorID", PICKUP))
        .where(ts.isNotNull())
        .groupBy(F.col("VendorID").alias("vendor_id"), utc_hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def vendor_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor and UTC pickup hour, each trip once."""
    return vendor_hourly_frame(read_table(spark, data_dir, "trips"))


def time_anomalies_frame(
    trips: DataFrame, span_start: str = "2026-01-01", span_end: str = "2026-03-31"
) -> DataFrame:
    """Per vendor over distinct trips: ``vendor_id, trips, dropoff_before_pickup,
    outside_span``. A pickup is outside the span when its UTC date is before
    ``span_start`` or after ``span_end`` (inclusive dates)."""
    pickup, dropoff = F.col(PICKUP), F.col("tpep_dropoff_datetime")
    day = utc_date(pickup)
    outside = (day < F.lit(span_start).cast("date")) | (day > F.lit(span_end).cast("date"))
    timed = trips.select("trip_id", "VendorID", PICKUP, "tpep_dropoff_datetime")
    return distinct_trips_frame(timed).groupBy(F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(dropoff < pickup, F.lit(1))).alias("dropoff_before_pickup"),
        F.count(F.when(outside, F.lit(1))).alias("outside_span"),
    )


def trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor whose drop-off precedes the pickup or whose pickup lies
    outside the main span (2026-01-01 to 2026-03-31)."""
    return time_anomalies_frame(read_table(spark, data_dir, "trips"))
