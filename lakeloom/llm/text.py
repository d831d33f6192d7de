"""Small helpers that the corpus operators share."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Rows whose id falls on this remainder of crc32(id) by 4 are kept for measuring
#: a trained model and never used to train it.
HELD_OUT_REMAINDER = 2


def word_count(text: Column) -> Column:
    """Number of white-space separated words, 0 for null (bigint)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that no model learns from (a null id counts as '')."""
    digest = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")))
    return F.pmod(digest, F.lit(4)) == HELD_OUT_REMAINDER


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_rows(df: DataFrame, key: Column, rows: int, seed: int = 17) -> DataFrame:
    """At most ``rows`` rows of ``df``, always the same ones for the same data.

    A seeded hash of ``key`` first thins the table to about twice the wanted number
    and the smallest hashes are kept, so no task holds more than ``rows`` rows.
    The result is ordered by that hash.
    """
    total = df.count()
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52))
    if total > 4 * rows:
        df = df.where(draw < int((1 << 52) * 2.0 * rows / total))
    return df.orderBy(draw, key).limit(rows)


class SharedModel:
    """A trained model that is sent once to every executor and unpacked once per task."""

    def __init__(self, spark: SparkSession, model: Any):
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
        self._model = None

    @property
    def value(self) -> Any:
        if self._model is None:
            self._model = cloudpickle.loads(self._sent.value)
        return self._model
