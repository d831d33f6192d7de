"""Bestseller CSV files to JSON book messages and back.

``parse_books`` reads CSV files whose columns are found by header name in each
file, so files with reordered or extra columns parse alike. Files are grouped by
their header line, each group is read by Spark's CSV reader, which splits large
files over several tasks, and the groups are united by column name.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import scratch_path
from lakeloom.sinks.topics import publish
from lakeloom.sources.files import file_system
from lakeloom.plans import topics

# Output column and the CSV header name it is taken from.
BOOK_COLUMNS = (
    ("name", "Name"),
    ("author", "Author"),
    ("user_rating", "User Rating"),
    ("reviews", "Reviews"),
    ("price", "Price"),
    ("year", "Year"),
    ("genre", "Genre"),
)

# JSON field names of a book message, in message order.
MESSAGE_FIELDS = ("name", "author", "userRating", "reviews", "price", "year", "genre")

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Read at a time until a file's first line is complete.
_HEADER_BYTES = 8192
_GLOB_SIGNS = re.compile(r"([\\{}\[\]*?])")


def _first_lines(batches):
    """``mapInPandas`` function: the first line of every listed file, read from its start only."""
    import pandas as pd

    for batch in batches:
        headers = []
        for path in batch["file"]:
            filesystem, place = file_system(path)
            with filesystem.open_input_stream(place) as stream:
                start = b""
                while b"\n" not in start and (more := stream.read(_HEADER_BYTES)):
                    start += more
            headers.append(start.partition(b"\n")[0].decode("utf-8").removesuffix("\r"))
        yield pd.DataFrame({"file": batch["file"], "header": headers})


def file_layouts(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """``(header line, files)`` for every distinct header of the files below ``path``.

    Tasks read only the start of each file. Like Spark's own file index, the driver holds the
    file names.
    """
    # The text column isn't read, as only the path is asked for.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    files = listed.select(F.col("path").alias("file")).repartition(max(1, spark.sparkContext.defaultParallelism))
    layouts = defaultdict(list)
    for row in files.mapInPandas(_first_lines, "file STRING, header STRING").toLocalIterator():
        layouts[row["header"]].append(row["file"])
    return [(header, sorted(found)) for header, found in sorted(layouts.items())]


def read_layout(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    """The seven text columns of files that share a header line; absent columns and empty
    fields become ''. Of columns with the same name the first counts."""
    names = next(csv.reader([header.removeprefix("\ufeff")]), [])
    schema = ", ".join(f"f{i} STRING" for i in range(len(names)))
    # The reader takes some signs as patterns.
    paths = [_GLOB_SIGNS.sub(r"\\\1", f) for f in files]
    rows = spark.read.options(**_CSV_OPTIONS, maxColumns=max(20_480, len(names) + 1)).schema(schema).csv(paths)
    return rows.select(
        *[
            (F.coalesce(f"f{names.index(title)}", F.lit("")) if title in names else F.lit("")).alias(column)
            for column, title in BOOK_COLUMNS
        ]
    )


def parse_books(spark: SparkSession, path: str) -> DataFrame:
    """Read the bestseller CSV files below ``path`` into seven text columns."""
    layouts = [read_layout(spark, header, files) for header, files in file_layouts(spark, path) if header]
    if not layouts:
        return spark.createDataFrame([], ", ".join(f"{column} STRING" for column, _ in BOOK_COLUMNS))
    return reduce(DataFrame.unionByName, layouts)


def book_messages(books: DataFrame) -> DataFrame:
    """``key, value``: each book as compact JSON, the key equal to the value."""
    source = dict(zip(MESSAGE_FIELDS, [c for c, _ in BOOK_COLUMNS]))
    value = F.to_json(F.struct(*[F.col(source[f]).alias(f) for f in MESSAGE_FIELDS]))
    return books.select(value.alias("key"), value.alias("value"))


def publish_books(
    spark: SparkSession,
    csv_path: str,
    topic: str = "books",
    fmt: str = "parquet",
    topic_path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish every parsed CSV row to ``topic`` as a JSON message whose key
    equals its value; returns the published ``key, value`` rows (for a file
    topic, as read back from it)."""
    out = topic_path or scratch_path(spark, "book_topic")
    messages = book_messages(parse_books(spark, csv_path))
    publish(messages, topic, fmt=fmt, path=out, options=options)
    if fmt == "kafka":
        return messages
    return spark.read.format(fmt).load(out).where(F.col("topic") == F.lit(topic)).select("key", "value")


def author_ratings_frame(books: DataFrame) -> DataFrame:
    """Per author over parsed rows: ``author, books, mean_rating, total_reviews,
    unreadable``. Ratings and review counts are read as numbers where they are
    numbers (spaces trimmed); ``unreadable`` counts rows where either is not."""
    rating = F.trim(F.col("user_rating")).try_cast("double")
    reviews = F.trim(F.col("reviews")).try_cast("long")
    return books.groupBy("author").agg(
        F.count(F.lit(1)).alias("books"),
        F.avg(rating).alias("mean_rating"),
        F.sum(reviews).alias("total_reviews"),
        F.count(F.when(rating.isNull() | reviews.isNull(), F.lit(1))).alias("unreadable"),
    )


def author_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Mean user rating and total reviews per author in the bestseller CSV files."""
    return author_ratings_frame(parse_books(spark, path))


BOOK_MESSAGE_SCHEMA = ", ".join(f"{f} STRING" for f in MESSAGE_FIELDS)


def decode_frame(records: DataFrame, topic: str = "books") -> DataFrame:
    """``partition, offset`` and the seven book fields decoded from JSON values;
    a value that is not a JSON object gives nulls."""
    parsed = F.from_json(F.col("value"), BOOK_MESSAGE_SCHEMA)
    renamed = dict(zip(MESSAGE_FIELDS, [c for c, _ in BOOK_COLUMNS]))
    return records.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", *[parsed[f].alias(renamed[f]) for f in MESSAGE_FIELDS]
    )


def books_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON book messages of the books topic back into columns."""
    return decode_frame(topics.topic_log(spark, data_dir, "books"))
