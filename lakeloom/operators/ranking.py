"""Ranking without funnelling rows through one task.

``global_rank`` numbers rows 1..n in a total order. Rows are range-partitioned and
sorted by the order, each row gets its position inside its partition, and the
partition sizes (one small row per partition) turn positions into global ranks.
The sorted frame is checkpointed to the session's checkpoint folder first, so the
count and the numbering see the same partitions even after a lost executor.

``top_n_per_group`` keeps the first n rows of each group; Spark plans it with a
partial per-partition limit before the shuffle, so a hot group stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import checkpoint_root

_ID = "__row_id"
_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"
_SIZE = "__size"


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` (int): 1-based position of each row in ``order``.

    ``order`` should be total (end with the key) so the numbering is repeatable.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn(_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_ID), 33)
    tagged = ordered.withColumn(_PART, part).withColumn(
        _POS, F.col(_ID) - F.shiftleft(F.col(_PART), 33)
    )
    # One row per partition, so this lookup is bounded by the partition count.
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET)
    )
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_POS) + 1).cast("int"))
        .drop(_ID, _PART, _POS, _OFFSET)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Keep rows ranked 1..n within each group of ``keys`` and add the rank (int)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(name, F.row_number().over(window).cast("int"))
        .where(F.col(name) <= n)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their rank.

    Spark runs the limit as a per-partition top-k merged on one task, so only
    k rows per partition move; the final numbering covers at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
