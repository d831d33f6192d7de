"""JSON writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_array(
    df: DataFrame, path: str, fields: Sequence[str], order_col: str, pretty: bool = True
) -> None:
    """Write a small ordered result as one JSON array document in one file.

    Objects carry ``fields`` in that order (nulls written as ``null``) and follow
    ``order_col``. The rows are gathered into a single array, so this is meant
    for bounded results such as a top-k list; write large results with
    ``DataFrame.write.json`` (one object per line, many files).
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), *[F.col(f) for f in fields])))
    objects = F.transform(items, lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    options = {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    (
        df.agg(F.to_json(objects, options).alias("value"))
        .select(F.coalesce(F.col("value"), F.lit("[]")).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )
