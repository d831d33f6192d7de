"""Exact top-k search by inner product over sorted lists, without random access.

In a block of vectors every dimension has a list of the vectors, sorted by that component. For
a group of queries, the ends of their weightiest lists first give good vectors, whose scores set
each query's bar. Then the group reads list after list, the weightiest first. What has been read
of a vector is the middle of its possible scores: by the Cauchy-Schwarz inequality the unread
components can add or take away no more than their length times that of the query's. Reading
stops once nearly all vectors stay below the bars, and the scores of those that remain are
resolved exactly.

The best scores found in one block are the bar for the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.text import shuffle_partitions

DEFAULT_K = 5
DEFAULT_SCALE = 256

#: Queries and candidates that meet in one task at most, on average.
QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 16_384

#: Vectors whose lists are sorted together within a task, queries that read them together, and
#: lists read between two looks at the bounds.
_LISTS = 4096
_READERS = 32
_STEP = 8

_EXACT = 2.0**53
_LONG = 2**63
# Products of larger components aren't finite.
_LARGEST = 1e150


class SortedLists:
    """A block of integer-valued vectors with one sorted list per dimension.

    ``entries_read`` and ``entries`` count the list entries read for all queries so far and
    those there were. Bounds are worked out on vectors scaled to at most 1 per component, so
    that components of any size can be squared.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = max(1.0, float(np.abs(vectors).max(initial=0)))
        self.lists = np.ascontiguousarray((vectors / self.scale).T)
        self.lengths = (self.lists**2).sum(axis=0)
        self.rising = np.argsort(self.lists, axis=1)
        self.entries_read = self.entries = 0

    def contenders(self, query: np.ndarray, k: int, bar: int | None = None) -> np.ndarray:
        """Rows that can be among the query's k best with a score of at least ``bar``."""
        bars = np.array([-math.inf if bar is None else bar], np.float64)
        return np.flatnonzero(self.contenders_of_each(query[np.newaxis], k, bars)[0])

    def contenders_of_each(self, queries: np.ndarray, k: int, bars: np.ndarray) -> np.ndarray:
        """For every query a row that tells which vectors can be among its k best with a score of
        at least its bar.

        The queries read the lists together, those first that weigh most for all of them, so
        that a list is fetched once for many queries.
        """
        size = len(self.vectors)
        largest = np.maximum(1.0, np.abs(queries).max(axis=1))
        own = queries / largest[:, np.newaxis]
        by_weight = np.argsort(-(own**2).sum(axis=0))
        # Rounding is far below this share of the largest score possible.
        slack = 1e-9 * np.linalg.norm(own, axis=1) * np.sqrt(self.lengths.max(initial=0)) + 1e-300
        least = bars / (self.scale * largest)
        self.entries += self.lists.size * len(own)
        if np.isneginf(bars).any():
            ends = max(2 * k, size // 32)
            weightiest = self.rising[by_weight[:_STEP]]
            good = np.unique(np.hstack([weightiest[:, :ends], weightiest[:, -ends:]]))
            self.entries_read += 2 * ends * len(weightiest) * len(own)
            if len(good) >= k:
                least = np.maximum(least, np.partition(own @ self.lists[:, good], -k)[:, -k])
        middle, read = np.zeros((len(own), size)), np.zeros(size)
        for at in range(0, len(by_weight), _STEP):
            part = by_weight[at : at + _STEP]
            lists = self.lists[part]
            middle += own[:, part] @ lists
            read += (lists**2).sum(axis=0)
            self.entries_read += lists.size * len(own)
            unread = np.linalg.norm(own[:, by_weight[at + _STEP :]], axis=1)
            highest = np.multiply.outer(unread, np.sqrt(np.maximum(self.lengths - read, 0)))
            highest += middle
            able = highest >= (least - 2 * slack)[:, np.newaxis]
            if np.count_nonzero(able) <= len(own) * max(4 * k, size // 32):
                break
        return able


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Inner products of integer-valued vectors, exact at any size."""
    if float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(1, len(query)) < _EXACT:
        return (vectors @ query).astype(np.int64).tolist()
    whole = [int(x) for x in query]
    return [sum(int(x) * y for x, y in zip(v, whole)) for v in vectors]


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """``(query id, id, score)`` of the k best vectors per query, ties to the smaller id.

    A vector with the query's own id is passed over.
    """
    held: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    for at in range(0, len(ids), _LISTS):
        lists = SortedLists(vectors[at : at + _LISTS])
        own_ids = ids[at : at + _LISTS]
        for start in range(0, len(queries), _READERS):
            readers = range(start, min(start + _READERS, len(queries)))
            bars = np.array([-held[i][k - 1][0] if len(held[i]) >= k else -math.inf for i in readers], np.float64)
            # One more than k, as the query itself can be among them.
            able = lists.contenders_of_each(queries[start : start + _READERS], k + 1, bars)
            for i, marks in zip(readers, able):
                rows = np.flatnonzero(marks)
                scores = exact_scores(lists.vectors[rows], queries[i])
                found = [(-s, v) for s, v in zip(scores, own_ids[rows].tolist()) if v != query_ids[i]]
                held[i] = sorted(held[i] + found)[:k]
    for query_id, best in zip(query_ids, held):
        for score, vec_id in best:
            yield int(query_id), vec_id, -score


def integer_components(vector: Column, scale: int = DEFAULT_SCALE) -> Column:
    """Each component times ``scale``, rounded down, as a double of that whole value."""

    def whole(x: Column) -> Column:
        # From 2^52 on all doubles are whole, and they can be too large for a bigint.
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    return F.transform(vector, lambda x: whole(x.cast("double") * scale))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length; missing components are 0."""
    width = max(map(len, vectors))
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    return np.stack([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in vectors])


def _beyond_long(score: int) -> str:
    """Digits that sort like the scores that don't fit a bigint; empty for those that do."""
    return str(10**320 + score) if not -_LONG < score < _LONG - 1 else ""


def top_k_search(
    items: DataFrame,
    is_query: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = DEFAULT_K,
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best items of every query item.

    Scores are inner products of the components after ``integer_components``. All items
    but the query itself are candidates; ties go to the smaller id, and fewer than k
    candidates are all returned. Rows with a null id, or a vector that is null, empty or
    holds null or non-finite components, take no part. An id stands for one vector:
    repeated rows count once, and of different vectors under one id the smallest counts.
    Shorter vectors are taken to end in zeros. Other columns are ignored. Components can have
    any size that a float can have (doubles: below 1e150 times ``scale``, else the vector takes
    no part); the order is exact, and scores beyond 64 bits are given as the nearest bigint.

    Queries and candidates are dealt to blocks of bounded size, every pair of blocks meets
    in one task, and only k rows per query and pair are shuffled on.
    """
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    own = (
        items.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & sound)
        .select(F.col(vec_id).alias("id"), integer_components(F.col(vector), scale).alias("v"), is_query.alias("asks"))
        .groupBy("id")
        .agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    )
    counts = items.agg(F.count("*").alias("all"), F.count_if(is_query).alias("asking")).first()
    query_blocks = max(1, -(-counts["asking"] // QUERY_BLOCK))
    # Few vectors are still dealt to enough tasks.
    item_blocks = max(1, -(-counts["all"] // CANDIDATE_BLOCK), min(shuffle_partitions(items.sparkSession), counts["all"] // _LISTS))

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Both sides keep the same columns, so that Spark reads and merges the items once for both.
    queries = own.where("asks").select("id", "v", "asks", block(query_blocks, 1).alias("qb"), every(item_blocks).alias("ib"))
    candidates = own.select("id", "v", "asks", every(query_blocks).alias("qb"), block(item_blocks, 2).alias("ib"))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(offered):
            both = _matrix(pd.concat([asked["v"], offered["v"]]))
            found = list(
                best_in_block(asked["id"].to_numpy(), both[: len(asked)], offered["id"].to_numpy(), both[len(asked) :], k)
            )
        rows = [(q, v, max(-_LONG, min(_LONG - 1, score)), _beyond_long(score)) for q, v, score in found]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score", "beyond"])

    found = (
        queries.groupBy("qb", "ib")
        .cogroup(candidates.groupBy("qb", "ib"))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint, beyond string")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("beyond"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
