"""Topic inspection: the newest messages per partition, offsets and gaps.

All functions take a DataFrame of records with Kafka's columns (see
``lakeloom.sources.topics``). Per-partition results come from map-side partial
aggregates or a per-partition top-n, so a partition holding most messages does
not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.ranking import top_n_per_group
from lakeloom.sources.files import read_table, table_path
from lakeloom.sources.topics import read_topic_batch


def topic_log(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Bounded read, earliest to latest offset, of the record table ``topic_log``
    of a folder of Parquet tables (``topic=None`` keeps every topic)."""
    return read_topic_batch(spark, topic, fmt="parquet", path=table_path(data_dir, "topic_log"))


def tail_frame(records: DataFrame, topic: str = "books", n: int = 5) -> DataFrame:
    """The n newest messages of each partition of ``topic``, newest first.

    ``position`` is 1 for the newest; ``heading`` is ``<topic>-<partition>`` and
    ``line`` is ``offset: <offset> | msg: <value>``.
    """
    chosen = records.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", "value")
    tail = top_n_per_group(chosen, ["topic", "partition"], [F.desc("offset")], n, name="position")
    return tail.select(
        "topic",
        "partition",
        "offset",
        "value",
        "position",
        F.format_string("%s-%d", F.col("topic"), F.col("partition")).alias("heading"),
        F.format_string("offset: %d | msg: %s", F.col("offset"), F.col("value")).alias("line"),
    )


def books_topic_tail(spark: SparkSession, data_dir: str, topic: str = "books", n: int = 5) -> DataFrame:
    """The last five messages of each partition of a topic, newest first."""
    return tail_frame(topic_log(spark, data_dir, topic), topic, n)


def last_offsets_frame(records: DataFrame) -> DataFrame:
    """``topic, partition, last_offset``: the newest offset of each partition."""
    return records.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))


def topic_last_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest offset of every topic partition."""
    return last_offsets_frame(topic_log(spark, data_dir))


def window_before_newest_frame(records: DataFrame, topic: str = "books", n: int = 5) -> DataFrame:
    """Messages with ``last - n <= offset < last`` per partition of ``topic``,
    where ``last`` is the partition's newest offset (itself left out).

    Offsets are unique within a partition, so the window lies inside the n + 1
    newest messages: a per-partition top-(n + 1), limited on the map side, finds
    them in one scan, and the newest of those is ``last``.
    """
    chosen = records.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", "value")
    newest = top_n_per_group(chosen, ["topic", "partition"], [F.desc("offset")], n + 1, name="position")
    last = F.max("offset").over(Window.partitionBy("topic", "partition"))
    return (
        newest.withColumn("last_offset", last)
        .where((F.col("offset") >= F.col("last_offset") - n) & (F.col("offset") < F.col("last_offset")))
        .select("topic", "partition", "offset", "value")
    )


def window_before_newest(
    spark: SparkSession, data_dir: str, topic: str = "books", n: int = 5
) -> DataFrame:
    """The window ``last - n <= offset < last`` of each partition of a topic."""
    return window_before_newest_frame(topic_log(spark, data_dir, topic), topic, n)


def partition_summary_frame(records: DataFrame) -> DataFrame:
    """Per partition: message count, offset range, missing offsets inside the
    range, and the earliest and latest timestamps."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .select(
            "topic",
            "partition",
            "messages",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
            "first_ts",
            "last_ts",
        )
    )


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts, offset range and offset gaps per topic partition."""
    return partition_summary_frame(topic_log(spark, data_dir))


#: Offsets per block when messages are counted; bounds what is compared one by one.
LAG_BLOCK = 4096


def consumer_lag_frame(commits: DataFrame, records: DataFrame) -> DataFrame:
    """``group, topic, partition, committed_offset, lag``: messages from each group's
    committed offset on, null where nothing was committed.

    Messages are counted per block of offsets first. A running sum over the few blocks of a
    partition gives what lies in later blocks, and only messages of a commit's own block are
    compared with it one by one.
    """
    place = ["topic", "partition", "block"]
    offsets = records.select("topic", "partition", F.floor(F.col("offset") / LAG_BLOCK).alias("block"), "offset")
    wanted = (
        commits.where(F.col("committed_offset").isNotNull())
        .select("topic", "partition", F.floor(F.col("committed_offset") / LAG_BLOCK).alias("block"), "committed_offset")
        .distinct()
    )
    blocks = offsets.groupBy(*place).agg(F.count(F.lit(1)).alias("messages"))
    marks = wanted.select(*place).distinct().select(*place, F.lit(0).cast("long").alias("messages"))
    # At a commit's own block the range ends just before it, whatever order equal blocks have.
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("block")).rangeBetween(Window.unboundedPreceding, -1)
    after = (
        blocks.unionByName(marks).groupBy(*place).agg(F.sum("messages").alias("messages"))
        .select(*place, F.coalesce(F.sum("messages").over(later), F.lit(0)).alias("after"))
    )
    near = (
        wanted.join(offsets, place)
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("topic", "partition", "committed_offset")
        .agg(F.count(F.lit(1)).alias("near"))
    )
    keys = ["topic", "partition", "committed_offset"]
    lags = wanted.join(after, place).join(near, keys, "left").select(
        *keys, (F.col("after") + F.coalesce("near", F.lit(0))).alias("lag")
    )
    return commits.join(lags, keys, "left").select("group", *keys, "lag")


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that each consumer group has yet to read, per topic partition."""
    return consumer_lag_frame(read_table(spark, data_dir, "consumer_offsets"), topic_log(spark, data_dir))
