"""Packing tokenized documents into fixed-length training sequences.

All documents are joined into one long stream of token ids, each ended by a separator,
and the stream is cut into windows of equal length, so only the very last window can
have padding. No task needs to see the whole stream. The first pass tokenizes every
partition once and notes each document's place within its partition. Prefix sums over
the partitions' totals, one row per partition, then give every document its place in the
stream, and the second pass cuts each document where windows end.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import checkpoint_root

DEFAULT_WINDOW = 1024
SEPARATOR_ID = 0

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: The vocabulary's rule for splitting a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_tokenizer(folder: str, ranks: str | None = None) -> Callable[[str], list[int]]:
    """A function from a text to its token ids.

    ``folder`` holds the vocabulary's rank file; ``ranks`` is that file's content, if it
    was read already. The end-of-text mark in a text becomes its own id.
    """
    if ranks is None:
        ranks = read_ranks(folder)
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    encoding = tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
    )
    return lambda text: encoding.encode(text, allowed_special="all")


def read_ranks(folder: str) -> str:
    with open(os.path.join(folder, VOCABULARY_FILE), encoding="ascii") as file:
        return file.read()


def tokenize_documents(docs: DataFrame, doc_id: str, text: str, tokenizer_dir: str) -> DataFrame:
    """``doc_id, part, start, tokens, ids`` for every row of ``docs``.

    ``start`` counts the tokens before the document in its partition ``part``; ``ids``
    holds the ids, separator included, as little-endian 16-bit numbers.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_tokenizer("", ranks.value)
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [
                np.array([*(encode(t.as_py() or "") if t.is_valid else ()), SEPARATOR_ID], "<u2")
                for t in batch.column(1)
            ]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            ends = place + np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - lengths),
                    pa.array(lengths), pa.array([i.tobytes() for i in ids], pa.binary()),
                ],
                ["doc_id", "part", "start", "tokens", "ids"],
            )
            place = int(ends[-1]) if len(ends) else place

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        tokenize, f"doc_id {kind}, part int, start bigint, tokens bigint, ids binary"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Cut ``docs`` into the pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before the
    piece), ``length``, ``doc_tokens`` (the separator included), ``sequence_id``,
    ``offset`` (the piece's place in its sequence) and ``ids`` (little-endian 32-bit
    numbers). Sequences are numbered from 0 without gaps and are full, but for the last.

    A null or empty text is a single separator, repeated rows are packed as often as
    they occur, null ids are carried along, an empty table gives no pieces and other
    columns are ignored. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    checkpoint_root(docs.sparkSession)
    tokens = tokenize_documents(docs, doc_id, text, tokenizer_dir or os.environ["TOKENIZER_DIR"]).checkpoint()
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row per partition, so the lookup is as small as the list of tasks.
    placed = tokens.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("place"), "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, wholes, places, pieces = [], [], [], [], [], []
            for row, (place, raw) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                ids = np.frombuffer(raw.as_buffer(), "<u2").astype("<u4")
                at = 0
                while at < len(ids):
                    end = min(len(ids), at + window - (place + at) % window)
                    rows.append(row)
                    starts.append(at)
                    lengths.append(end - at)
                    wholes.append(len(ids))
                    places.append(place + at)
                    pieces.append(ids[at:end].tobytes())
                    at = end
            stream = np.array(places, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(wholes, pa.int64()), pa.array(stream // window),
                    pa.array(stream % window), pa.array(pieces, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    kind = dict(docs.dtypes)[doc_id]
    return placed.mapInArrow(
        cut,
        f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )
