"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two. The order of paragraphs does not
matter, and adding or deleting one adds or subtracts its vector without reading the rest.

The vector has two parts. Eight 64-bit lanes come from a cryptographic hash of the whole
paragraph and tell whether two texts hold the same paragraphs. The 32-bit lanes count the
paragraph's byte sequences with random signs, so the lanes of two documents point in
similar directions as far as the documents share content, which gives their likeness.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.text import shuffle_partitions

EXACT_LANES = 8
LIKENESS_LANES = 128
#: Length in bytes of the sequences that are counted; a power of two.
SEQUENCE = 8

_PIECE = 1 << 20
_FACTOR = 0x9E3779B1


def _likeness_lanes(paragraphs: list[bytes]) -> np.ndarray:
    """Signed counts of the byte sequences that start in the paragraphs."""
    gap = bytes(SEQUENCE - 1)
    hashes = np.frombuffer(gap.join([*paragraphs, b""]), np.uint8).astype(np.uint32)
    inside = hashes[: len(hashes) - SEQUENCE + 1] != 0
    hashes += np.uint32(1)
    factor, width = _FACTOR, 1
    while width < SEQUENCE:
        hashes = hashes[:-width] * np.uint32(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 32), width * 2
    lanes = hashes[inside] * np.uint32(_FACTOR) >> np.uint32(24)  # the last bit is the sign
    counts = np.bincount(lanes, minlength=2 * LIKENESS_LANES)
    return (counts[0::2] - counts[1::2]).astype(np.int32)


class Fingerprint:
    """Sum of the vectors of a set of paragraphs, repeats included."""

    def __init__(self, text: str | None = None):
        self.exact = np.zeros(EXACT_LANES, np.uint64)
        self.likeness = np.zeros(LIKENESS_LANES, np.int32)
        if text is not None:
            self.add(text)

    def add(self, text: str, sign: int = 1) -> None:
        """Insert the paragraphs of ``text``, or delete them with ``sign=-1``."""
        paragraphs = text.encode("utf-8", "surrogatepass").split(b"\n")
        digests = b"".join([blake2b(p, digest_size=8 * EXACT_LANES).digest() for p in paragraphs])
        exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)
        likeness, held, size = np.zeros(LIKENESS_LANES, np.int32), [], 0
        for paragraph in paragraphs:  # about a megabyte at a time
            held.append(paragraph)
            size += len(paragraph)
            if size >= _PIECE:
                likeness += _likeness_lanes(held)
                held, size = [], 0
        if held:
            likeness += _likeness_lanes(held)
        self.exact = self.exact + exact if sign > 0 else self.exact - exact
        self.likeness = self.likeness + likeness if sign > 0 else self.likeness - likeness

    def encode(self) -> str:
        """The lanes as text, little-endian and in base64."""
        return base64.b64encode(self.exact.astype("<u8").tobytes() + self.likeness.astype("<i4").tobytes()).decode()

    def similarity(self, other: Fingerprint) -> float:
        """Likeness from 0 to 1: shared content against the content of both; 1 if equal."""
        if (self.exact == other.exact).all():
            return 1.0
        a, b = self.likeness.astype(np.float64), other.likeness.astype(np.float64)
        both = a @ a + b @ b
        return float(np.clip(2 * (a @ b) / both, 0, 1)) if both else 0.0


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def id_ranges(docs: DataFrame, doc_id: str, ranges: int) -> tuple[Bucketizer, list[tuple[int, int]]]:
    """Cut the ids into ranges of about equal row counts.

    Returns the bucketizer of the column ``place`` (the id as a double) to ``range``, and
    the smallest id of every range that has rows, in order. Only the id column is read.
    """
    place = F.col(doc_id).cast("double").alias("place")
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    cuts = docs.select(place).agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0] or [0.0]
    bucketizer = Bucketizer(
        splits=[float("-inf"), *sorted(set(cuts)), float("inf")], inputCol="place", outputCol="range", handleInvalid="error"
    )
    own = docs.select(F.col(doc_id).alias("id"), place).dropna()
    heads = bucketizer.transform(own).groupBy(F.col("range").cast("int").alias("range")).agg(F.min("id").alias("id"))
    return bucketizer, sorted((r["range"], r["id"]) for r in heads.collect())


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text and its edited text, which borrows from the next document.

    Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited,
    near_next`` for every row with an id; the last three compare fingerprints. Documents
    follow each other by id, and by text where rows share an id; after the last comes the
    first. A null text counts as empty, a single document follows itself, rows with a null
    id have no place in the order and are left out, an empty table gives no rows and other
    columns are ignored.

    Texts are shuffled once, to ranges of ids. The first document of a range is also sent
    to the range before, where it follows the last one, so ranges are worked off alone and
    each task holds two documents at a time besides its batch.
    """
    ranges = shuffle_partitions(docs.sparkSession)
    bucketizer, heads = id_ranges(docs, doc_id, ranges)
    kind = dict(docs.dtypes)[doc_id]
    rows = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.col(doc_id).cast("double").alias("place")
    )
    # One entry per range: the id that opens it, and the range that this id also follows.
    schema = f"head {kind}, guest int"
    previous = docs.sparkSession.createDataFrame(
        [(first, heads[i - 1][0]) for i, (_, first) in enumerate(heads)], schema
    )
    placed = (
        bucketizer.transform(rows)
        .join(F.broadcast(previous), F.col("doc_id") == F.col("head"), "left")
        .select(
            "doc_id", "text",
            F.explode(
                F.array_compact(
                    F.array(
                        F.struct(F.col("range").cast("int").alias("range"), F.lit(False).alias("guest")),
                        F.when(
                            F.col("guest").isNotNull(), F.struct(F.col("guest").alias("range"), F.lit(True).alias("guest"))
                        ),
                    )
                )
            ).alias("at"),
        )
        .select("doc_id", "text", "at.range", "at.guest")
        .repartitionById(ranges, "range")
        .sortWithinPartitions("range", "guest", "doc_id", "text")
        .select("doc_id", "text", "guest")
    )
    return placed.mapInArrow(
        _fingerprint_in_order,
        f"doc_id {kind}, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _fingerprint_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the row after it; the first guest closes a range."""
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    waiting = None
    for batch in batches:
        found = []
        for doc_id, text, guest in zip(*[batch.column(i) for i in range(3)]):
            text = text.as_py()
            if guest.as_py() and waiting is None:
                continue
            own = Fingerprint(text)
            if waiting is not None:
                before_id, before, mark = waiting
                edited = edited_text(before, text)
                changed = Fingerprint(edited)
                near = mark.similarity(changed), mark.similarity(own)
                found.append((before_id, len(before), edited, mark.encode(), changed.encode(), *near))
            waiting = None if guest.as_py() else (doc_id.as_py(), text, own)
        if found:
            kinds = [batch.schema.field(0).type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
