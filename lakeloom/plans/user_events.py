"""What users do over time: sessions, the touch before each purchase, and active users.

One user can bring a large share of all events. Events are therefore merged or compared within
short spans of time first, and only one small row per user and span is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.session import scratch_path
from lakeloom.sources.files import read_table

SESSION_GAP = "30 minutes"
TOUCHES = ("view", "click")

#: Log2 of a daily sketch's registers: a standard error of 0.8 % in at most 16 KB.
SKETCH_BITS = 14


# ---------------------------------------------------------------- sessions


def sessions_frame(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """``user_id, session_start, session_end, events``: events of a user with no more than
    ``gap`` between neighbours; ``events`` counts distinct ids.

    Events of a user within one slot as long as the gap always share a session. So slots are
    put in order, not events, and a busy user has as many slots as one who is merely awake.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "event_id", "ts", F.window("ts", gap)["start"].alias("slot")
    )
    slots = known.groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {gap}")
    opened = slots.withColumn("opened", F.when(F.coalesce(begins, F.lit(True)), F.col("first")))
    marked = opened.withColumn("session_start", F.last("opened", ignorenulls=True).over(in_order))
    counts = (
        known.join(marked.select("user_id", "slot", "session_start"), ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    ends = marked.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"))
    return ends.join(counts, ["user_id", "session_start"]).select("user_id", "session_start", "session_end", "events")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's events in sessions that end after half an hour without activity."""
    return sessions_frame(read_table(spark, data_dir, "events"))


# ---------------------------------------------------------------- last touch


def last_touch_frame(events: DataFrame) -> DataFrame:
    """``event_id, user_id, ts, touch_id, touch_type, touch_ts``: for every purchase the same
    user's last view or click strictly before it; of several at that time the largest id, then
    the view.

    Each purchase is compared with the touches of its day in one sorted pass. Only where that
    day had none before it does the last touch of earlier days count, of which there is one
    per user and day.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "event_id", "user_id", "ts", "event_type", F.to_date("ts").alias("day")
    )
    # The order of the fields decides between touches, and "view" sorts after "click".
    touch = F.when(F.col("event_type").isin(*TOUCHES), F.struct("ts", F.col("event_id").alias("id"), F.col("event_type").alias("type")))
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        known.where(F.col("event_type").isin("purchase", *TOUCHES))
        .groupBy("user_id", "day")
        .agg(F.max(touch).alias("newest"))
        .select("user_id", "day", F.max("newest").over(earlier_days).alias("carried"))
    )
    purchases = known.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "day").distinct()
    rows = purchases.withColumn("touch", F.lit(None).cast("struct<ts: timestamp_ntz, id: bigint, type: string>")).unionByName(
        known.where(F.col("event_type").isin(*TOUCHES)).select(F.lit(None).cast("long").alias("event_id"), "user_id", "ts", "day", touch.alias("touch")).distinct()
    ).withColumn("asks", F.col("touch").isNull())
    before = "max(touch) OVER (PARTITION BY user_id, day ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    same_day = rows.withColumn("found", F.expr(before)).where("asks")
    last = F.coalesce("found", "carried")
    return same_day.join(carried, ["user_id", "day"], "left").select(
        "event_id", "user_id", "ts", last["id"].alias("touch_id"), last["type"].alias("touch_type"), last["ts"].alias("touch_ts")
    )


def purchase_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view or click that came last before every purchase."""
    return last_touch_frame(read_table(spark, data_dir, "events"))


# ---------------------------------------------------------------- active users


def daily_summaries(events: DataFrame) -> DataFrame:
    """``date, users``: a sketch of the users with an event on each date."""
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy(F.to_date("ts").alias("date")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def active_between(summaries: DataFrame, first: str, last: str) -> int:
    """About how many users were active from date ``first`` to date ``last``, both included."""
    found = summaries.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return found.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0


def rolling_active_frame(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``date, users_<n>d, ...`` for every calendar date between the first and the last summary:
    the users active in the n days that end with it."""
    calendar = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("date"), "last"
    )
    # A day's summary counts for itself and the days after it.
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    spread = summaries.select("date", "users", reach.alias("age")).select(F.date_add("date", F.col("age")).alias("date"), "age", "users")
    active = spread.groupBy("date").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}d") for n in spans]
    )
    counts = [F.coalesce(f"users_{n}d", F.lit(0)).cast("long").alias(f"users_{n}d") for n in spans]
    return calendar.join(active, "date", "left").select("date", *counts)


def active_users(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users for every date, from stored daily summaries."""
    path = summary_path or scratch_path(spark, "daily_users")
    daily_summaries(read_table(spark, data_dir, "events")).write.mode("overwrite").parquet(path)
    return rolling_active_frame(spark.read.parquet(path))
