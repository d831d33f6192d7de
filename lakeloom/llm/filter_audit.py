"""What each quality filter removes, alone and after others, kept current while documents arrive.

Five filters judge a document: A too few words, B too many repeated words, C too many capitals,
D unwanted signs, and E a text that a document with a smaller id has too. A to D need only the
document itself. E can change later, when a copy with a smaller id arrives.

Files are streamed in micro-batches. The state of each text has the smallest id seen so far and
how its documents were counted. When a smaller id arrives, the count of the earlier holder as a
first copy is taken back and it is counted as a repeat. Every batch writes such changes as
signed counts per part of the corpus and per set of failed filters, so their sum is right at any
time. There are 32 such sets, and all orders of the filters are worked out from their counts.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from lakeloom.operators.joins import maybe_broadcast
from lakeloom.session import scratch_path
from lakeloom.sources.files import path_exists

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
UNWANTED_SIGNS = re.compile(rb"[#$%&*|]")
REPEATED = 1 << FILTERS.index("E")

#: Micro-batches that a table's files are dealt to.
BATCHES = 4

#: Texts that share a state, about.
GROUPED_TEXTS = 64

#: Texts whose counts a task merges before they are sent to their states.
_MERGED_TEXTS = 20_000

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_OTHERS = bytes(b for b in range(256) if b not in _CAPITALS)
_INNER_BYTES = bytes(range(0x80, 0xC0))

#: A document's part, failed filters and labels.
Kind = tuple[str, int, bool, bool]


def failed_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as a sum of 1, 2, 4 and 8; null counts as empty."""
    plain = (text or "").encode("utf-8", "surrogatepass")
    words = plain.split()
    length = len(plain.translate(None, _INNER_BYTES))
    checks = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * len(plain.translate(None, _OTHERS)) > MAX_CAPITALS_PERCENT * length,
        UNWANTED_SIGNS.search(plain) is not None,
    )
    return sum(failed << i for i, failed in enumerate(checks))


#: The smallest id of a text, nulls last, and how many documents of each kind have it.
FirstCopies = tuple[tuple[bool, int], dict[Kind, int]]


def add_copies(
    known: FirstCopies | None, place: tuple[bool, int], kind: Kind, count: int, changes: Counter[Kind]
) -> FirstCopies:
    """Take in further documents of a text, which were counted as first copies.

    Those that aren't, or that were until a smaller id came, are counted as repeats instead in
    ``changes``. Documents that share the smallest id are all first copies.
    """
    if known is None:
        return place, {kind: count}
    if place == known[0]:
        return place, known[1] | {kind: known[1].get(kind, 0) + count}
    later = known[1] if place < known[0] else {kind: count}
    for (part, mask, good, toxic), n in later.items():
        changes[part, mask, good, toxic] -= n
        changes[part, mask | REPEATED, good, toxic] += n
    return (place, {kind: count}) if place < known[0] else known


_KIND = "part STRING, mask INT, good BOOLEAN, toxic BOOLEAN, n BIGINT"
_ROW = ["digest", "unnamed", "first", "part", "mask", "good", "toxic", "n"]
_TYPES = [pa.binary(), pa.bool_(), pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64()]


def text_digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _judge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and kind with its smallest id in this task, and the task's counts.

    Very many copies of a text so reach its state as few rows. The counts have no digest.
    """
    texts: dict[bytes, FirstCopies] = {}
    changes: Counter[Kind] = Counter()

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _TYPES)], _ROW)

    def held() -> list[tuple]:
        return [(digest, *place, *kind, n) for digest, (place, kinds) in texts.items() for kind, n in kinds.items()]

    for batch in batches:
        names = ("doc_id", "part", "good", "toxic")
        for text, doc_id, part, good, toxic in zip(batch.column("text"), *[batch.column(n).to_pylist() for n in names]):
            text = text.as_py() or ""
            kind = (part, failed_filters(text), good, toxic)
            changes[kind] += 1
            digest = text_digest(text)
            texts[digest] = add_copies(texts.get(digest), (doc_id is None, doc_id or 0), kind, 1, changes)
            if len(texts) >= _MERGED_TEXTS:
                yield rows(held())
                texts.clear()
    if texts:
        yield rows(held())
    if changes:
        yield rows([(None, False, 0, *kind, n) for kind, n in changes.items()])


def _update_texts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a batch's documents into the state of their texts and give the changes in the counts."""
    known: dict[bytes, FirstCopies] = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter[Kind] = Counter()
    for batch in batches:
        for digest, unnamed, first, *kind, count in zip(*[batch[name].tolist() for name in _ROW]):
            if digest is None:
                changes[tuple(kind)] += count
            else:
                digest = bytes(digest)
                known[digest] = add_copies(known.get(digest), (unnamed, first), tuple(kind), count, changes)
    state.update((pickle.dumps(known),))
    if changes:
        yield pd.DataFrame([(*kind, n) for kind, n in changes.items()], columns=_ROW[3:])


def stream_filter_counts(docs: DataFrame, labels: DataFrame, table: str, checkpoint: str, groups: int):
    """Start a stream that keeps counts per part, failed filters and labels in ``table``.

    Texts share their state in ``groups`` groups of some dozens, as calling Python for each text
    would take most of the time. A restarted stream must keep that number.

    ``docs`` is a stream with ``doc_id, text, part``. Every micro-batch writes its changes to a
    folder of its own, which a repeated batch replaces, so restarts neither lose nor repeat any.
    """
    flags = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    labelled = docs.join(maybe_broadcast(flags), "doc_id", "left").select(
        "doc_id", "text", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    )
    # Counts go to any group.
    own_hash = F.when(F.col("digest").isNull(), F.xxhash64("part", "mask")).otherwise(F.xxhash64("digest"))
    changes = (
        labelled.mapInArrow(_judge_texts, f"digest BINARY, unnamed BOOLEAN, first BIGINT, {_KIND}")
        .withColumn("texts", F.pmod(own_hash, F.lit(groups)))
        .groupBy("texts")
        .applyInPandasWithState(_update_texts, _KIND, "first_copies BINARY", "append", "NoTimeout")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
        summed.coalesce(1).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return (
        changes.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def filter_effects(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``part, mask, good, toxic, n``.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that
    fail its filter but went before, and ``unique_fails`` those that fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the removed ones with that label, and ``shapley`` is
    what the filter removes in all 120 orders together.
    """
    steps = [
        ("".join(order), step + 1, 1 << FILTERS.index(order[step]), sum(1 << FILTERS.index(f) for f in order[:step]))
        for order in permutations(FILTERS)
        for step in range(len(FILTERS))
    ]
    listed = F.array(*[F.struct(*map(F.lit, s)) for s in steps])
    schema = "array<struct<filter_order: string, step: int, own: int, before: int>>"
    sets = counts.groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("toxic"),
    )
    each = sets.select("part", "mask", "n", "good", "toxic", F.explode(listed.cast(schema)).alias("s")).select("*", "s.*")
    mask, own, before = F.col("mask"), F.col("own"), F.col("before")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0

    def total(condition, value="n"):
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")

    orders = len(steps) // len(FILTERS)
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.when(fails, F.col("n") * F.expr(f"{orders} DIV greatest(bit_count(mask), 1)"))
    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(mask == own).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.coalesce(F.sum(share), F.lit(0)).cast("long").alias("shapley"),
    )


def audit_filters(
    spark: SparkSession, docs: str, labels: DataFrame, part: str = "lang", batches: int = BATCHES
) -> DataFrame:
    """Stream all files of the Parquet table at ``docs`` and return :func:`filter_effects`.

    A null ``part`` counts as the empty string and a null text as empty. A null id counts as
    larger than all others, repeated rows each count, and an id with several labels has all of
    them. An empty table gives no rows, and other columns are ignored.
    """
    found = spark.read.parquet(docs)
    files = len(found.inputFiles())
    # A stream takes a folder or a pattern; this pattern stands for exactly the one path.
    stream = spark.readStream.schema(found.schema).option("maxFilesPerTrigger", max(1, -(-files // batches)))
    own = stream.parquet(f"{docs[:-1]}[{docs[-1]}]").select("doc_id", "text", F.coalesce(F.col(part), F.lit("")).alias("part"))
    out = scratch_path(spark, "filter_audit")
    groups = max(1, found.count() // GROUPED_TEXTS)
    query = stream_filter_counts(own, labels, f"{out}/table", f"{out}/_checkpoint", groups)
    query.awaitTermination()
    if not path_exists(spark, f"{out}/table"):
        return filter_effects(spark.createDataFrame([], _KIND))
    return filter_effects(spark.read.schema(f"{_KIND}, batch INT").parquet(f"{out}/table"))
