"""Mixing sources to target weights by whole documents, without sorting them.

Every document draws a fixed number from a hash. A source that has to give only part
of its words gives the documents whose draw lies below the source's threshold. The
threshold comes from histograms: words are summed by source and by the leading bits of
the draw, the bucket in which the wanted words run out is found, and only the documents
of that bucket are counted again by the next bits, until it holds a single draw. A
larger budget only ever adds documents to a smaller one.

A source that has to give more than it has repeats its documents, up to
``max_repeats`` times. The one document at the threshold is taken in part, so that a
source's words meet its target to the word.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeloom.llm.text import WORD_PATTERN, word_count
from lakeloom.operators.joins import maybe_broadcast
from lakeloom.operators.ranking import global_rank
from lakeloom.session import checkpoint_root

DEFAULT_WEIGHTS = (5, 2, 1)
DEFAULT_MAX_REPEATS = 3

DRAW_BITS = 60
LEVEL_BITS = 10


def document_draw(doc_id: Column, text: Column) -> Column:
    """The document's fixed draw, uniform in 0 .. 2^60 - 1. Exact copies of a row share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - DRAW_BITS)


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    max_repeats: int = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code-point order, null last, take the weights in turn and share the sum
    of all sizes. A target stops at ``max_repeats`` times its source's size; what is left
    over is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    shares = ranked.select(
        "source",
        "source_size",
        F.get(turn, (F.col("place") - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"),
    ).checkpoint()
    everything = shares.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(level) >= F.col("most")
        row = shares.agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, F.col("most"))).alias("spent"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (everything - (row["spent"] or 0.0)) / row["open"]
    return shares.select(
        "source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target")
    )


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def source_thresholds(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, copies, edge, edge_size, rest`` per source.

    Every document of the source is taken ``copies`` times, those with a draw below
    ``edge`` once more, and the documents at ``edge`` (``edge_size`` words in all) give
    ``rest`` words. ``measured`` holds ``source, size, draw``.
    """
    wanted = F.round("target").cast("long")
    copies = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    state = targets.select(
        "source", "source_size", "target", copies.cast("long").alias("copies"), F.lit(0).cast("long").alias("edge"),
        F.col("source_size").alias("edge_size"),
        (wanted - copies.cast("long") * F.col("source_size")).alias("rest"),
        (F.col("source_size") == 0).alias("single"),
    ).checkpoint()
    by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    for known in range(0, DRAW_BITS, LEVEL_BITS):
        left = DRAW_BITS - known
        open_sources = state.where(~F.col("single"))
        if open_sources.isEmpty():
            break
        counted = (
            measured.alias("m")
            .join(maybe_broadcast(open_sources).alias("s"), _same_source("m", "s"))
            .where(F.shiftright("draw", left) == F.shiftright("edge", left) if known else F.lit(True))
            .groupBy("m.source", F.shiftright("draw", left - LEVEL_BITS).alias("bucket"))
            .agg(
                F.sum("size").alias("words"), F.min("draw").alias("low"), F.max("draw").alias("high"),
                F.first("rest").alias("rest"),
            )
        )
        before = F.coalesce(F.sum("words").over(by_bucket), F.lit(0))
        found = (
            counted.withColumn("before", before)
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select(
                "source", "words", "low", (F.col("low") == F.col("high")).alias("done"),
                (F.col("rest") - F.col("before")).alias("left"),
            )
        )
        state = (
            state.alias("s")
            .join(found.alias("f"), _same_source("s", "f"), "left")
            .select(
                "s.source", "source_size", "target", "copies",
                F.coalesce("low", "edge").alias("edge"), F.coalesce("words", "edge_size").alias("edge_size"),
                F.coalesce("left", "rest").alias("rest"), F.coalesce("done", "single").alias("single"),
            )
            .checkpoint()
        )
    return state


def taken_words(size: Column, draw: Column) -> Column:
    """Words taken of a document that is joined with its source's thresholds."""
    at_edge = F.floor(size * F.col("rest") / F.col("edge_size")).cast("long")
    part = F.when(draw < F.col("edge"), size).when(draw == F.col("edge"), at_edge).otherwise(0)
    return F.when(size == 0, 0).otherwise(size * F.col("copies") + part).cast("long")


def mix_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    max_repeats: int = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """Decide how many words of every document the mix takes.

    Returns ``document`` (the whole input row as a struct, so that no column name can
    clash) with ``size``, ``source_size``, ``target`` and ``taken``, for every row.
    ``taken // size`` whole copies and ``taken % size`` words of one more make up the
    mix. A null text has size 0, a null source is a source of its own, exact copies of
    the threshold's row share its words in proportion, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        docs[source].alias("source"),
        word_count(docs[text]).alias("size"),
        document_draw(docs[doc_id], docs[text]).alias("draw"),
    )
    measured = rows.select("source", "size", "draw").checkpoint()
    plan = source_thresholds(measured, source_targets(measured, weights, max_repeats))
    return (
        rows.alias("r")
        .join(maybe_broadcast(plan).alias("p"), _same_source("r", "p"))
        .select("document", "size", "source_size", "target", taken_words(F.col("size"), F.col("draw")).alias("taken"))
    )


@F.pandas_udf(StringType())
def first_words(texts: pd.Series, words: pd.Series) -> pd.Series:
    """Each text up to the end of its word number ``words``; null texts stay null."""

    def cut(text: str | None, count: int) -> str | None:
        if text is None:
            return None
        ends = (m.end() for m in re.finditer(WORD_PATTERN, text))
        return text[: next(islice(ends, int(count) - 1, None), len(text))]

    return pd.Series([cut(t, n) for t, n in zip(texts, words)], dtype=object)


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: ``docs``' own columns, each document as often as it is taken.

    A document taken in part comes with its first words only; one that is not taken is
    left out.
    """
    mixed = mix_documents(docs, text=text, **options)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0)
    copies = F.array_repeat(F.lit(0).cast("long"), whole)
    parts = F.when(rest > 0, F.array_append(copies, rest)).otherwise(copies)
    cut = mixed.select("document", F.explode(parts).alias("words"))
    own = F.col(f"document.`{text}`")
    # Only the few documents that are cut travel to Python.
    shortened = first_words(F.when(F.col("words") > 0, own), F.col("words"))
    return cut.select(
        *[
            F.coalesce(shortened, own).alias(c)
            if c == text
            else F.col(f"document.`{c}`").alias(c)
            for c in docs.columns
        ]
    )
