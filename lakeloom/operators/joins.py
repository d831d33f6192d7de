"""A checked broadcast for joins of a large table to a lookup table.

A lookup (zones, airports) is broadcast only after checking that its rows and bytes are
within bounds; otherwise the join is left to a shuffle join that adaptive execution may
still turn into a broadcast at run time. The large side is never shuffled on its
(possibly skewed) key when the lookup is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def fits_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of ``max_bytes`` in all, as text.

    At most ``max_rows + 1`` rows are read.
    """
    size = F.octet_length(F.struct("*").cast("string"))
    found = df.limit(max_rows + 1).select(size.alias("size")).agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return found[0] <= max_rows and found[1] <= max_bytes


def maybe_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(df)`` when its size is within the bounds, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df
