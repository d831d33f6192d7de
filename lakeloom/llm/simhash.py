"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of the
text's word shingles have it set. To find fingerprints within ``max_distance`` bits
without comparing all pairs, the 64 bits are cut into ``max_distance // 2 + 1``
segments, so that two close fingerprints differ by at most one bit in some segment.
Each fingerprint is indexed under every variant of every segment with one bit left
out; close fingerprints share such a variant, so an equality join finds them and a
bit count of the whole fingerprints confirms them.

Equal fingerprints are merged before the join. A fingerprint has at most a few
thousand neighbours within two bits, so even a very large group of near copies gives
a number of links in proportion to its size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.session import checkpoint_root

BITS = 64
DEFAULT_SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2
HASH_SEED = 42

#: Hashes whose bits are counted at once, so that a very long text needs little memory.
_CHUNK = 1 << 16


def shingle_hashes(text: str, words: int = DEFAULT_SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words joined by single spaces, repeats included.

    ASCII letters are lower-cased. A text of fewer words gives one hash of all its
    words, a text without words none.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(tokens) - last].tolist(), ends[last:].tolist())
    return np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], np.uint64)


def fingerprint(text: str | None, words: int = DEFAULT_SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words."""
    hashes = shingle_hashes(text or "", words)
    if len(hashes) <= 1:
        return int(hashes.view(np.int64)[0]) if len(hashes) else 0
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: Column, words: int = DEFAULT_SHINGLE_WORDS) -> Column:
    """The SimHash of a text column (bigint)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return simhash(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def segment_variants(max_distance: int) -> list[tuple[int, int, bool]]:
    """``(kept bits, left-out bit, first of its segment)`` of every one-wildcard variant."""
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    found = []
    for low, high in zip(edges, edges[1:]):
        whole = ((1 << high) - 1) ^ ((1 << low) - 1)
        found += [(_signed(whole & ~(1 << b)), _signed(1 << b), b == low) for b in range(low, high)]
    return found


def near_fingerprints(fingerprints: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of the distinct bigint column ``fingerprint`` that differ in at
    most ``max_distance`` bits. A pair can come once per segment."""
    variants = F.array(
        *[
            F.struct(F.lit(m).alias("mask"), F.lit(w).alias("spare"), F.lit(f).alias("first"))
            for m, w, f in segment_variants(max_distance)
        ]
    )
    keyed = fingerprints.select("fingerprint", F.explode(variants).alias("v")).select(
        "fingerprint",
        F.col("v.mask").alias("mask"),
        F.col("v.spare").alias("spare"),
        F.col("v.first").alias("first"),
        F.col("fingerprint").bitwiseAND(F.col("v.mask")).alias("kept"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Equal segments share all their variants; only the first of them reports the pair.
    reports = (differing.bitwiseAND(F.col("a.spare")) != 0) | F.col("a.first")
    return a.join(
        b,
        (F.col("a.mask") == F.col("b.mask"))
        & (F.col("a.kept") == F.col("b.kept"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differing) <= max_distance)
        & reports,
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a bigint, ``component_id`` the smallest id that chains of links
    reach, the row's own included. A null text counts as empty, and all texts without
    words share the fingerprint 0. A row with a null id takes part through its text;
    its component is null only if no row of the group has an id. Repeated rows come
    back repeated, an empty table gives no rows, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), shingle_words).alias("fingerprint")
    ).checkpoint()
    return marked.join(fingerprint_groups(marked, max_distance), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint_groups(marked: DataFrame, max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """``fingerprint, root, component_id`` for every distinct fingerprint of ``marked``
    (``doc_id, fingerprint``); ``root`` is the group's smallest fingerprint."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_fingerprints(distinct, max_distance), "a", "b")
    rooted = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with a single row of every group of near duplicates, its columns unchanged.

    The row with the smallest id stays, a null id only if the group has no other. Rows are
    told apart by id and text, so rows that repeat an id with another text are judged by
    their own text, and of fully repeated rows one stays.
    """
    checkpoint_root(docs.sparkSession)
    key = F.struct(docs[doc_id].isNull().alias("unnamed"), docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text"))
    marked = docs.select(
        key.alias("key"), docs[doc_id].alias("doc_id"), fingerprint_column(docs[text], shingle_words).alias("fingerprint")
    ).checkpoint()
    groups = fingerprint_groups(marked, max_distance).select("fingerprint", "root")
    kept = marked.join(groups, "fingerprint").groupBy("root").agg(F.min("key").alias("key")).select("key")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key"))
    repeat = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row")))
    single = rows.join(kept, "key").withColumn("repeat", repeat).where(F.col("repeat") == 1)
    return single.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
