"""File readers: Parquet tables, header CSV folders and fixed-schema JSON."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or folder that Spark can reach; nothing is read.

    Any failure other than a missing path is raised.
    """
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_csv_header(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files with a header line; every column stays a string.

    Double quotes enclose fields, and a doubled quote inside a quoted field is
    one quote character. ``multiline`` allows quoted fields to span lines (such
    files are then read whole, one task per file).
    """
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON documents (each file one value or one array of records) with a
    fixed schema; fields outside the schema are ignored and malformed JSON fails
    the job. Files are read in parallel, one task per file.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly table ``name`` of a folder of Parquet tables.

    File-stream sources need a folder or a glob; this lets a stream read one
    table (a single file or a folder of part files) as its input.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def file_system(location: str):
    """The pyarrow file system that holds ``location`` and the path inside it, for tasks that
    read or write single files (local paths, HDFS, S3 and GCS locations; nothing is decoded)."""
    from pyarrow import fs

    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    host, _, path = rest.removeprefix("//").partition("/")
    filesystem, base = fs.FileSystem.from_uri(f"{scheme}://{host}")
    return filesystem, f"{base.rstrip('/')}/{path}"
