"""Events held by staging files: a typed table of all event lines, and events sent again.

Files are selected and split into lines as for compaction (see ``plans.staging``). An
event line is a CSV record ``event_id, ts, kind, amount, note``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.plans.staging import file_lines, selected
from lakeloom.session import checkpoint_root, scratch_path
from lakeloom.sources.files import read_table

EVENT_COLUMNS = ("event_id", "ts", "kind", "amount", "note")
HEADER = ",".join(EVENT_COLUMNS)

_QUOTED = r'"[^"]*"'
_TIMESTAMP = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def event_number(text: Column) -> Column:
    """Text of the digits 0 to 9 only, as a bigint; null for anything else."""
    return F.when(text.rlike(r"^[0-9]+\z"), text).try_cast("bigint")


def parsed_events(files: DataFrame, *more: str) -> DataFrame:
    """``dir, file_name, file_line, line, valid, event``: every line but empty ones and headers,
    with any further columns of ``files`` asked for.

    ``event`` holds the typed fields. A line is valid if it has exactly five fields, leaves
    no quote open, and its id, time and amount can be read.
    """
    lines = file_lines(selected(files), *more).where((F.col("line") != "") & (F.col("line") != HEADER))
    outside = F.regexp_replace("line", _QUOTED, "")
    whole = (F.length(outside) - F.length(F.translate(outside, ",", "")) == len(EVENT_COLUMNS) - 1) & ~outside.contains('"')
    record = F.from_csv(
        F.when(whole, F.col("line")), ", ".join(f"{c} STRING" for c in EVENT_COLUMNS), {"quote": '"', "escape": '"'}
    )
    place = ("dir", "file_name", *more, "file_line", "line")
    fields = lines.select(*place, record.alias("r"))
    event = F.struct(
        event_number(F.col("r.event_id")).alias("event_id"),
        F.when(F.col("r.ts").rlike(_TIMESTAMP), F.concat("r.ts", F.lit("Z"))).try_cast("timestamp").alias("ts"),
        F.coalesce("r.kind", F.lit("")).alias("kind"),
        F.when(F.col("r.amount").rlike(_DECIMAL), F.col("r.amount")).try_cast("double").alias("amount"),
        F.coalesce("r.note", F.lit("")).alias("note"),
    )
    typed = fields.select(*place, event.alias("event"))
    valid = F.col("event.event_id").isNotNull() & F.col("event.ts").isNotNull() & F.col("event.amount").isNotNull()
    return typed.withColumn("valid", valid)


def load_events(files: DataFrame, output_path: str) -> DataFrame:
    """Write valid event lines to ``<out>/events`` and all others, unchanged, to
    ``<out>/rejects``; return the events."""
    parsed = parsed_events(files)
    events = parsed.where("valid").select("dir", "file_name", "event.*")
    events.write.mode("overwrite").parquet(f"{output_path}/events")
    parsed.where("NOT valid").select("dir", "file_name", "line").write.mode("overwrite").parquet(f"{output_path}/rejects")
    return files.sparkSession.read.schema(events.schema).parquet(f"{output_path}/events")


def staged_events_load(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Load the event lines of the finished staging files into one typed table."""
    return load_events(read_table(spark, data_dir, "staged_files"), output_path or scratch_path(spark, "staged_events"))


def repeated_events_frame(files: DataFrame) -> DataFrame:
    """``event_id, dir, file_name, files``: the selected files that hold an event which at
    least one other file holds too, with the number of such files.

    Ids are counted in a partial aggregate, so an event held by very many files is never
    gathered in one task.
    """
    lines = file_lines(selected(files))
    held = (
        lines.select(event_number(F.substring_index("line", ",", 1)).alias("event_id"), "dir", "file_name")
        .where(F.col("event_id").isNotNull())
        .distinct()
    )
    repeated = held.groupBy("event_id").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") > 1)
    return held.join(repeated, "event_id").select("event_id", "dir", "file_name", "files")


def staged_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids that occur in more than one selected file of the resent staging tree."""
    return repeated_events_frame(read_table(spark, data_dir, "resent_files"))


CONTENT_COLUMNS = EVENT_COLUMNS[1:]
PLACE_COLUMNS = ("modified_ts", "dir", "file_name", "file_line")


def event_versions(files: DataFrame) -> DataFrame:
    """Every content that an event has had in valid lines, with the last place that holds it."""
    lines = parsed_events(files, "modified_ts").where("valid").select("event.*", F.struct(*PLACE_COLUMNS).alias("place"))
    return lines.groupBy(*EVENT_COLUMNS).agg(F.max("place").alias("place"))


def merge_events(files: DataFrame, output_path: str, merged_before: str | None = None) -> DataFrame:
    """Merge event files that send events again into a table with each event's newest version.

    Writes ``<out>/events`` (the newest content of every event, and how many it has had),
    ``<out>/history`` (the contents it replaced) and ``<out>/rejects`` (malformed lines), and
    returns the events. The newest version stands in the file modified last, then in the greater
    directory and file name, then in the later line. Give the output of an earlier run as
    ``merged_before`` to add to it: both tables keep the place of every content, so the order
    in which files are merged, and merging them again, makes no difference.
    """
    spark = files.sparkSession
    versions = event_versions(files)
    if merged_before:
        for name in ("events", "history"):
            versions = versions.unionByName(spark.read.parquet(f"{merged_before}/{name}").select(*EVENT_COLUMNS, "place"))
        versions = versions.groupBy(*EVENT_COLUMNS).agg(F.max("place").alias("place"))
    # An event sent very often still has one row per content here.
    own = Window.partitionBy("event_id")
    checkpoint_root(spark)
    ranked = versions.select(
        "*", F.row_number().over(own.orderBy(F.desc("place"))).alias("age"), F.count(F.lit(1)).over(own).alias("versions")
    ).checkpoint()
    newest = ranked.where("age = 1").select(*EVENT_COLUMNS, "versions", "place")
    newest.write.mode("overwrite").parquet(f"{output_path}/events")
    ranked.where("age > 1").select(*EVENT_COLUMNS, "place").write.mode("overwrite").parquet(f"{output_path}/history")
    rejects = parsed_events(files).where("NOT valid").select("dir", "file_name", "file_line", "line")
    rejects.write.mode("overwrite").parquet(f"{output_path}/rejects")
    return spark.read.schema(newest.schema).parquet(f"{output_path}/events").select(*EVENT_COLUMNS, "versions")


def resent_events_merge(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The newest version of every event of a feed that sends events again."""
    return merge_events(read_table(spark, data_dir, "resent_files"), output_path or scratch_path(spark, "merged_events"))
