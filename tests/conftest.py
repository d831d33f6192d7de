"""Shared fixtures: one local Spark session, the table-folder root from
TEST_DATA_DIR, and helpers that compare a DataFrame with DuckDB SQL over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeloom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(app_name="lakeloom-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(norm(float(v)) for v in value.toArray())
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(folder: str | Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for entry in Path(folder).iterdir():
        if entry.name.endswith(".parquet"):
            source = f"{entry}/*.parquet" if entry.is_dir() else str(entry)
            con.execute(f"CREATE VIEW {entry.name[:-8]} AS SELECT * FROM read_parquet('{source}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key)


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(folder, sql)
    assert got == want, f"spark={got[:5]} duckdb={want[:5]} ({len(got)} vs {len(want)} rows)"


def write_tables(spark: SparkSession, folder: Path, tables: dict[str, tuple[list, str]]) -> Path:
    """Write small tables built by a test as ``<folder>/<name>.parquet``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return folder
