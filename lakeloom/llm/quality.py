"""Quality classifier over learned word and character n-gram vectors.

Every word, word pair and character n-gram of a text is hashed to a row of a table of
learned vectors. A text's vector is the average of its word features plus the average of
its character features; a softmax layer turns it into class probabilities. The vectors
and the layer are trained together by stochastic gradient descent in numpy.

The model learns from a bounded sample of labelled documents and then scores every whole
text. Only the text is an input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.text import SharedModel, held_out, sample_rows

BUCKET_BITS = 17
DIMENSIONS = 8
CHARACTER_NGRAMS = (3, 5)
#: A word feature of its own: the word just read is the same as the one before.
REPEATED_WORD = 0

#: Size of the labelled sample that the model learns from: documents and bytes of each.
TRAINING_DOCUMENTS = 3000
TRAINING_TEXT_BYTES = 50_000

#: Documents scored below this are marked as low quality.
KEEP_SCORE = 0.7

_PIECE = 1 << 20
_MIX = np.uint32(2654435761)


def _pieces(text: str | None) -> Iterator[bytes]:
    """The text as UTF-8 in pieces of a megabyte, so that memory stays bounded."""
    data = (text or "").encode("utf-8", "surrogatepass")
    for at in range(0, len(data), _PIECE):
        yield data[at : at + _PIECE]


def text_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words and word pairs, and of the character n-grams, of a piece."""
    words = np.array([crc32(w) for w in data.split()], np.uint32)
    pairs = words[:-1] * np.uint32(31) + words[1:]
    pairs = np.where(words[:-1] == words[1:], np.uint32(REPEATED_WORD), pairs)
    characters = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = []
    for n in CHARACTER_NGRAMS:
        if len(characters) >= n:
            hashed = np.full(len(characters) - n + 1, n, np.uint32)
            for k in range(n):
                hashed = hashed * np.uint32(257) + characters[k : len(characters) - n + 1 + k]
            grams.append(hashed)
    shift = np.uint32(32 - BUCKET_BITS)
    hashed = np.concatenate(grams) if grams else np.empty(0, np.uint32)
    return np.concatenate([words, pairs]) * _MIX >> shift, hashed * _MIX >> shift


@dataclass
class QualityModel:
    """Per table row, its contribution to the log odds of the upper class; and the bias."""

    odds: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability (0 to 1) of the upper class."""
        sums, counts = np.zeros(2), np.zeros(2)
        for data in _pieces(text):
            for k, rows in enumerate(text_features(data)):
                sums[k] += self.odds[rows].sum(dtype=np.float64)
                counts[k] += len(rows)
        logit = self.bias + float((sums / np.maximum(counts, 1)).sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def _averages(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of a text, and the share of each in the text's averages."""
    rows, shares = [np.empty(0, np.int64)], [np.empty(0, np.float32)]
    for found in zip(*[text_features(data) for data in _pieces(text)]):
        ids, counts = np.unique(np.concatenate(found), return_counts=True)
        rows.append(ids.astype(np.int64))
        shares.append((counts / max(1, counts.sum())).astype(np.float32))
    return np.concatenate(rows), np.concatenate(shares)


def train(
    texts: Sequence[str | None], labels: Sequence[int], steps: int = 6000, rate: float = 0.3, seed: int = 7
) -> QualityModel:
    """Fit the model to texts labelled 0 or 1.

    One text is learned from in each of ``steps`` steps, over and over if there are fewer.
    Without texts of both labels there is nothing to tell apart: every score is then that
    of the only label, and 1 without any labels.
    """
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2:
        only = int(labels[0]) if len(labels) else 1
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 40.0 if only else -40.0)
    sparse = [_averages(text) for text in texts]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((2, DIMENSIONS), np.float32)
    bias = np.log(np.bincount(labels, minlength=2) / len(labels)).astype(np.float32)
    done = 0
    while done < steps:
        for i in random.permutation(len(sparse))[: steps - done]:
            rows, shares = sparse[i]
            speed = rate * (1 - done / steps)
            done += 1
            mean = shares @ vectors[rows]
            logits = layer @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ layer
            layer -= speed * np.outer(error, mean)
            bias -= speed * 0.1 * error
            # The share of a row in the average is tiny, so its step is scaled by the root.
            vectors[rows] -= speed * np.sqrt(shares)[:, None] * back
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    documents: int = TRAINING_DOCUMENTS,
    text_bytes: int = TRAINING_TEXT_BYTES,
) -> QualityModel:
    """Fit the model to a sample of ``docs`` labelled 0 or 1 in ``labels``.

    At most ``documents`` labelled ids outside the held-out quarter are drawn, and only
    texts of at most ``text_bytes`` bytes are learned from, so the sample has a fixed
    bound. Null ids and null labels are never drawn, and repeated rows count once.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = sample_rows(known.distinct(), F.col("doc_id"), documents)
    found = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .where(F.octet_length("text") <= text_bytes)
        .join(F.broadcast(drawn), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(documents)
        .collect()
    )
    return train([r["text"] for r in found], [r["label"] for r in found])


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Score of every whole text of ``docs`` (double, 0 to 1).

    Null and empty texts are scored like any other, by what the model knows without words, and
    very long texts are read whole. Repeated rows get the same score, an empty table gives none,
    and other columns are ignored.
    """
    shared = SharedModel(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series([known.score(t) for t in texts], dtype="float64")

    return score(docs[text])
