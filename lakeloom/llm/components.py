"""Connected components of a graph too large for one machine.

Every node keeps a parent, at first itself. In each round a node and its parent take
the smallest parent found among the node's neighbours, then every node moves up to
its parent's parent. Parents only ever get smaller, so the sum of all parents tells
when nothing changed. Each round's parents are checkpointed to the shared folder,
which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import checkpoint_root


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node, root`` for every node named by a link; root is the smallest node reachable.

    ``first`` and ``second`` are bigint columns of ``links``. Links with a null end are
    ignored, repeated links and links of a node to itself do no harm, and no links give
    no rows.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna()
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = ends.select(F.explode(F.array(F.struct("a", "b"), turned)).alias("e")).select("e.a", "e.b").checkpoint()
    parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    parents = parents.select("node", F.least("node", "near").alias("root")).checkpoint()
    before = _total(parents)
    while True:
        parents = _lower(both, parents).checkpoint()
        after = _total(parents)
        if after == before:
            return parents
        before = after


def _total(parents: DataFrame):
    """Sum of all parents, exact for any number of nodes."""
    return parents.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]


def _lower(both: DataFrame, parents: DataFrame) -> DataFrame:
    """One round: take the smallest neighbouring parent, then skip one level."""
    of_neighbour = parents.select(F.col("node").alias("b"), F.col("root").alias("near"))
    near = both.join(of_neighbour, "b").groupBy("a").agg(F.min("near").alias("near"))
    seen = parents.join(near.withColumnRenamed("a", "node"), "node")
    offers = seen.select(
        F.explode(
            F.array(
                F.struct("node", F.least("root", "near").alias("root")),
                F.struct(F.col("root").alias("node"), F.least("root", "near").alias("root")),
            )
        ).alias("o")
    )
    hooked = offers.groupBy(F.col("o.node").alias("node")).agg(F.min("o.root").alias("root"))
    above = hooked.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return hooked.join(above, "root").select("node", F.col("top").alias("root"))
