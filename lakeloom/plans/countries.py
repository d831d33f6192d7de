"""Country records: fixed-schema JSON reading, flattening, largest countries per
region and region summaries.

Areas are read as numbers and truncated toward zero to whole km² (2.9 gives 2,
the unknown marker -1 stays -1); the official name is the country's name and the
first listed capital its capital. Rankings are by area descending (unknown area
last), then name ascending (missing name last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import array_first
from lakeloom.operators.ranking import top_k, top_n_per_group
from lakeloom.session import scratch_path
from lakeloom.sinks.json import write_json_array
from lakeloom.sources.files import read_json_documents, read_table

COUNTRY_SCHEMA = (
    "name STRUCT<common: STRING, official: STRING>, cca3 STRING, capital ARRAY<STRING>, "
    "region STRING, subregion STRING, area DOUBLE"
)


def by_area() -> list[Column]:
    """Largest area first (unknown last), then name (missing last)."""
    return [F.desc_nulls_last("area"), F.asc_nulls_last("name")]


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read country JSON documents with the fixed schema; other fields are
    ignored and malformed JSON fails the read."""
    return read_json_documents(spark, path, COUNTRY_SCHEMA)


def truncated_area(area: Column) -> Column:
    """Area truncated toward zero to a whole number."""
    return area.cast("long")


def flatten_frame(countries: DataFrame) -> DataFrame:
    """One flat row per country."""
    return countries.select(
        "cca3",
        F.col("name.common").alias("common_name"),
        F.col("name.official").alias("official_name"),
        array_first(F.col("capital")).alias("capital"),
        F.when(F.col("capital").isNull(), F.lit(0))
        .otherwise(F.size("capital"))
        .cast("int")
        .alias("capital_count"),
        "region",
        "subregion",
        truncated_area(F.col("area")).alias("area_km2"),
    )


def countries_flatten(spark: SparkSession, json_path: str) -> DataFrame:
    """Read the country JSON document into one flat row per country."""
    return flatten_frame(read_countries(spark, json_path))


def ranked_countries(countries: DataFrame) -> DataFrame:
    """``region, name, capital, area`` ready for ranking."""
    return countries.select(
        "region",
        F.col("name.official").alias("name"),
        array_first(F.col("capital")).alias("capital"),
        truncated_area(F.col("area")).alias("area"),
    )


def largest_frame(countries: DataFrame, region: str = "Africa", k: int = 10) -> DataFrame:
    """``rank, name, capital, area`` for the k largest countries of ``region``."""
    chosen = ranked_countries(countries).where(F.col("region") == F.lit(region))
    return top_k(chosen, by_area(), k).select("rank", "name", "capital", "area")


def countries_largest_json(
    spark: SparkSession, json_path: str, region: str = "Africa", output_path: str | None = None
) -> DataFrame:
    """Pick the ten largest countries of ``region`` from the JSON document and
    write them as one pretty-printed JSON array in rank order."""
    out = output_path or scratch_path(spark, "countries_largest")
    largest = largest_frame(read_countries(spark, json_path), region).checkpoint(eager=True)
    write_json_array(largest, out, ["name", "capital", "area"], "rank")
    return largest


def top_countries(spark: SparkSession, data_dir: str, region: str = "Africa", k: int = 10) -> DataFrame:
    """The k largest countries of ``region`` from the countries table."""
    return largest_frame(read_table(spark, data_dir, "countries"), region, k)


def top_per_region_frame(countries: DataFrame, n: int = 3) -> DataFrame:
    """``region, rank, name, capital, area``: the n largest countries per region."""
    return top_n_per_group(ranked_countries(countries), ["region"], by_area(), n).select(
        "region", "rank", "name", "capital", "area"
    )


def top_countries_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest countries of every region."""
    return top_per_region_frame(read_table(spark, data_dir, "countries"))


def region_summary_frame(countries: DataFrame) -> DataFrame:
    """Country counts and known-area totals per region (area > 0 is known)."""
    known = F.when(F.col("area") > 0, F.col("area"))
    return countries.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.count(known).alias("known_area"),
        F.sum(known).alias("total_area"),
        F.max(known).alias("largest_area"),
    )


def countries_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country counts and total known area per region."""
    return region_summary_frame(read_table(spark, data_dir, "countries"))


def missing_capital_frame(countries: DataFrame) -> DataFrame:
    """Countries whose capital list is null ('null') or empty ('empty')."""
    return countries.where(F.col("capital").isNull() | (F.size("capital") == 0)).select(
        "cca3",
        F.col("name.common").alias("common_name"),
        "region",
        F.when(F.col("capital").isNull(), F.lit("null")).otherwise(F.lit("empty")).alias("reason"),
    )


def countries_missing_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries that have no capital in the source document."""
    return missing_capital_frame(read_table(spark, data_dir, "countries"))
