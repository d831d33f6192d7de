"""Staging-directory jobs: select finished files, count them, and compact each
first-level directory's files into one file.

A staging tree is described by a DataFrame of ``dir, file_name, content`` (one
row per file; ``dir`` is the path below the root, "" for the root itself).
``read_staging_tree`` builds it from real files, hidden names included.

Selection: files directly inside a first-level directory (``dir`` not empty,
without ``/``) whose name does not contain ``.inprogress``. Lines end at ``\\n``,
``\\r\\n`` or the end of the file, so a missing final newline never joins lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.text import line_count, split_lines, utf8_length
from lakeloom.session import checkpoint_root, scratch_path
from lakeloom.sources.files import file_system, read_table

UNFINISHED_MARKER = ".inprogress"

# The file that holds a directory's merged lines.
MERGED_FILE = "part-00000.txt"


def _list_directories(root: str):
    """``mapInPandas`` function: every file below each given first-level entry."""

    def run(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, base = file_system(root)
        base = base.rstrip("/")
        for batch in batches:
            rows = []
            for entry in batch["entry"]:
                info = filesystem.get_file_info(f"{base}/{entry}")
                if info.type == fs.FileType.File:
                    infos = [info]
                else:
                    infos = filesystem.get_file_info(fs.FileSelector(info.path, recursive=True))
                for item in infos:
                    if item.type != fs.FileType.File:
                        continue
                    relative = item.path[len(base) + 1:]
                    folder, _, name = relative.rpartition("/")
                    rows.append((folder, name, item.path))
            yield pd.DataFrame(rows, columns=["dir", "file_name", "path"])

    return run


def _read_contents(root: str):
    """``mapInPandas`` function: the text of each listed file."""

    def run(batches):
        import pandas as pd

        filesystem, _ = file_system(root)
        for batch in batches:
            contents = []
            for path in batch["path"]:
                with filesystem.open_input_stream(path) as stream:
                    contents.append(stream.read().decode("utf-8"))
            yield pd.DataFrame({"dir": batch["dir"], "file_name": batch["file_name"], "content": contents})

    return run


def _default_parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def read_staging_tree(spark: SparkSession, root: str, num_partitions: int | None = None) -> DataFrame:
    """``dir, file_name, content`` for every file below ``root``, names starting
    with ``_`` or ``.`` included (Spark's file sources skip those).

    Only the root's first level is listed on the driver; each entry is listed
    recursively inside a task, the file list is spread evenly over
    ``num_partitions`` tasks, and those tasks read the files.
    """
    from pyarrow import fs

    filesystem, base = file_system(root)
    entries = [info.base_name for info in filesystem.get_file_info(fs.FileSelector(base.rstrip("/") or "/"))]
    parts = num_partitions or _default_parallelism(spark)
    listing = (
        spark.createDataFrame([(e,) for e in entries], "entry STRING")
        .repartition(max(1, min(len(entries), parts)))
        .mapInPandas(_list_directories(root), "dir STRING, file_name STRING, path STRING")
    )
    return listing.repartition(parts).mapInPandas(
        _read_contents(root), "dir STRING, file_name STRING, content STRING"
    )


def first_level(files: DataFrame) -> DataFrame:
    """Files directly inside a first-level directory."""
    return files.where((F.col("dir") != "") & ~F.col("dir").contains("/"))


def selected(files: DataFrame) -> DataFrame:
    """Finished files directly inside a first-level directory."""
    return first_level(files).where(~F.col("file_name").contains(UNFINISHED_MARKER))


def selection_frame(files: DataFrame) -> DataFrame:
    """``dir, file_name, lines, bytes`` of each file compaction would merge."""
    return selected(files).select(
        "dir", "file_name", line_count(F.col("content")).alias("lines"), utf8_length(F.col("content")).alias("bytes")
    )


def staged_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged files that compaction would merge, with their sizes."""
    return selection_frame(read_table(spark, data_dir, "staged_files"))


def inventory_frame(files: DataFrame) -> DataFrame:
    """Per first-level directory: all, unfinished and selected files, and the
    lines of the selected ones."""
    unfinished = F.col("file_name").contains(UNFINISHED_MARKER)
    return first_level(files).groupBy("dir").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(unfinished, F.lit(1))).alias("in_progress"),
        F.count(F.when(~unfinished, F.lit(1))).alias("selected"),
        F.coalesce(F.sum(F.when(~unfinished, line_count(F.col("content")))), F.lit(0)).cast("long").alias(
            "selected_lines"
        ),
    )


def staged_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging directory, count all, unfinished and selected files and lines."""
    return inventory_frame(read_table(spark, data_dir, "staged_files"))


def file_lines(files: DataFrame, *more: str) -> DataFrame:
    """``dir, file_name, file_line, line``: every line of every given file, numbered from 1
    within its file, with any further columns of ``files`` asked for."""
    return files.select(
        "dir", "file_name", *more, F.posexplode(split_lines(F.col("content"))).alias("pos", "line")
    ).select("dir", "file_name", *more, (F.col("pos") + 1).cast("long").alias("file_line"), "line")


def merged_lines_frame(files: DataFrame) -> DataFrame:
    """``dir, line_no, line``: the selected files of each directory merged in
    file-name order (byte order), each file's lines in order.

    Lines are numbered from the files' line counts, one small row per file, so a
    directory with very many lines is never sorted or numbered in one task.
    """
    chosen = selected(files)
    earlier = Window.partitionBy("dir").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    counts = chosen.select("dir", "file_name", line_count(F.col("content")).alias("lines"))
    starts = counts.select("dir", "file_name", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return (
        file_lines(chosen)
        .join(starts, ["dir", "file_name"])
        .select("dir", (F.col("before") + F.col("file_line")).cast("long").alias("line_no"), "line")
    )


def _write_directories(target: str):
    """``mapInArrow`` function: append texts, which come sorted by directory, to one file each."""

    def run(batches):
        import pyarrow as pa

        filesystem, base = file_system(target)
        current, out, size = None, None, 0
        try:
            for batch in batches:
                done = []
                for name, text in zip(batch.column("dir").to_pylist(), batch.column("text")):
                    if name != current:
                        if out is not None:
                            out.close()
                            done.append((current, size))
                        filesystem.create_dir(f"{base.rstrip('/')}/{name}", recursive=True)
                        current, out, size = name, filesystem.open_output_stream(f"{base.rstrip('/')}/{name}/{MERGED_FILE}"), 0
                    plain = text.as_py().encode("utf-8")
                    out.write(plain)
                    size += len(plain)
                if done:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["dir", "bytes"])
        finally:
            if out is not None:
                out.close()
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([size])], ["dir", "bytes"])

    return run


def compact(files: DataFrame, target: str) -> DataFrame:
    """Write one text file in ``<target>/<dir>/`` for every directory with selected
    files, an empty one if they have no lines. A rerun replaces those files and nothing else.

    However many directories there are, one job writes them all: a directory's files meet in
    one task in order of name, and the task appends their text to the directory's file. A task
    that is repeated writes its files anew. Returns ``dir, bytes`` of the files written.
    """
    lines = split_lines(F.col("content"))
    text = F.when(F.size(lines) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    written = (
        selected(files)
        .select("dir", "file_name", text.alias("text"))
        .repartition("dir")
        .sortWithinPartitions("dir", "file_name")
        .mapInArrow(_write_directories(target), "dir STRING, bytes BIGINT")
    )
    checkpoint_root(files.sparkSession)
    return written.checkpoint()


def staging_compaction(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the finished files of each staging directory into one file; return the merged lines."""
    files = read_table(spark, data_dir, "staged_files")
    compact(files, target or scratch_path(spark, "compacted"))
    return merged_lines_frame(files)
