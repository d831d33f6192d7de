"""Language identification with a bidirectional recurrent network over bytes.

Texts are read as UTF-8 bytes in windows of equal length. One gated recurrent layer
reads each window forwards and another backwards; together they label every position
with language probabilities, and a document's probabilities are the average over all its
positions. The network is trained in numpy by backpropagation through time, on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.text import SharedModel, held_out

HIDDEN = 8
WINDOW = 96
PAD = 256
UNKNOWN = "und"

#: Size of the labelled sample that the network learns from: documents, and windows of each.
TRAINING_DOCUMENTS = 2000
TRAINING_WINDOWS = 4
TRAINING_TEXT_BYTES = 50_000

#: Windows that are read side by side; bounds a worker's memory for texts of any length.
_BATCH = 2048


def _windows(data: bytes, width: int = WINDOW) -> np.ndarray:
    """The bytes as rows of ``width`` symbols, the last one padded."""
    rows = -(-len(data) // width)
    symbols = np.full(rows * width, PAD, np.int16)
    symbols[: len(data)] = np.frombuffer(data, np.uint8)
    return symbols.reshape(rows, width)


def softsign(x: np.ndarray) -> np.ndarray:
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


@dataclass
class Layer:
    """One gated recurrent layer: update and reset gates, then the candidate state.

    ``bytes_in`` (3 x size, symbols) holds what each byte adds to the gates and the
    candidate, ``state_in`` (3 x size, size) what the state adds. Both use the softsign
    x / (1 + |x|), moved to 0 .. 1 for the gates, which costs a fraction of tanh. Windows
    lie side by side in the last axis.
    """

    bytes_in: np.ndarray
    state_in: np.ndarray

    def read(self, symbols: np.ndarray, steps: range, keep: bool = False):
        """Yield ``(step, state)``, and what training needs if ``keep``."""
        size = self.state_in.shape[1]
        state = np.zeros((size, symbols.shape[1]), np.float32)
        for t in steps:
            add = np.take(self.bytes_in, symbols[t], axis=1, mode="clip")
            inner = self.state_in @ state
            gates = softsign(add[: 2 * size] + inner[: 2 * size])
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:size], gates[size:]
            candidate = softsign(add[2 * size :] + reset * inner[2 * size :])
            before = state
            state = candidate + update * (state - candidate)
            yield (t, state, (before, inner[2 * size :], update, reset, candidate)) if keep else (t, state)


@dataclass
class LanguageModel:
    """The languages it knows, its two layers, and the output layer with its bias last."""

    languages: list[str]
    forwards: Layer | None = None
    backwards: Layer | None = None
    output: np.ndarray | None = None

    def label_positions(self, symbols: np.ndarray) -> np.ndarray:
        """Language probabilities (position, language, window) of windows of symbols
        (position, window)."""
        width, size = len(symbols), self.forwards.state_in.shape[1]
        logits = np.empty((width, len(self.languages), symbols.shape[1]), np.float32)
        for t, state in self.forwards.read(symbols, range(width)):
            np.matmul(self.output[:, :size], state, out=logits[t])
        for t, state in self.backwards.read(symbols, range(width - 1, -1, -1)):
            logits[t] += self.output[:, size : 2 * size] @ state
            logits[t] += self.output[:, -1:]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def pooled(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row of average language probabilities per text; zeros for an empty one."""
        totals = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts))
        for rows, owners in _batches(texts, lengths):
            symbols = np.ascontiguousarray(rows.T, np.intp)
            chances = self.label_positions(symbols)
            chances *= (symbols != PAD)[:, None, :]
            np.add.at(totals, owners, chances.sum(axis=0).T)
        return totals / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """``(language, score)`` per text; unknown with score 0 if it has no letter."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        chances = self.pooled(texts)
        return [
            (self.languages[best], float(min(1.0, row[best]))) if text and any(map(str.isalpha, text)) else (UNKNOWN, 0.0)
            for text, row, best in zip(texts, chances, chances.argmax(axis=1))
        ]


def _batches(texts: Sequence[str | None], lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of all texts in batches, with the text each belongs to; fills ``lengths``."""
    waiting, owners, held = [], [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        lengths[i] = len(data)
        for at in range(0, len(data), _BATCH * WINDOW):
            rows = _windows(data[at : at + _BATCH * WINDOW])
            waiting.append(rows)
            owners.append(np.full(len(rows), i))
            held += len(rows)
            if held >= _BATCH:
                yield np.concatenate(waiting), np.concatenate(owners)
                waiting, owners, held = [], [], 0
    if waiting:
        yield np.concatenate(waiting), np.concatenate(owners)


def _layer_gradients(layer: Layer, symbols: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time. ``wanted[t]`` is the error of the state after step t."""
    size = layer.state_in.shape[1]
    d_bytes, d_state_in = np.zeros_like(layer.bytes_in), np.zeros_like(layer.state_in)
    carried = np.zeros((size, symbols.shape[1]), np.float32)
    for t, _, (before, inner, update, reset, candidate) in reversed(trace):
        carried = carried + wanted[t]
        d_candidate = carried * (1 - update) * (1 - np.abs(candidate)) ** 2
        d_update = carried * (before - candidate) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
        d_reset = d_candidate * inner * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
        np.add.at(d_bytes.T, symbols[t], np.concatenate([d_update, d_reset, d_candidate]).T)
        within = np.concatenate([d_update, d_reset, d_candidate * reset])
        d_state_in += within @ before.T
        carried = carried * update + layer.state_in.T @ within
    return d_bytes, d_state_in


def train(
    texts: Sequence[str], languages: Sequence[str], steps: int = 130, rate: float = 0.03, batch: int = 128, seed: int = 5
) -> LanguageModel:
    """Fit the network to texts of known language.

    Up to ``TRAINING_WINDOWS`` windows spread over each text are learned from, ``batch`` of
    them in each of ``steps`` steps.
    """
    names = sorted(set(languages))
    if len(names) < 1:
        return LanguageModel([])
    random = np.random.default_rng(seed)
    rows, targets = [], []
    for text, language in zip(texts, languages):
        found = _windows(text.encode("utf-8", "surrogatepass"))
        picked = np.unique(np.linspace(0, len(found) - 1, TRAINING_WINDOWS).astype(int)) if len(found) else []
        rows += [found[i] for i in picked]
        targets += [names.index(language)] * len(picked)
    scale = 1 / np.sqrt(HIDDEN)
    weights = [
        random.normal(0, 0.3, (3 * HIDDEN, PAD + 1)), random.normal(0, scale, (3 * HIDDEN, HIDDEN)),
        random.normal(0, 0.3, (3 * HIDDEN, PAD + 1)), random.normal(0, scale, (3 * HIDDEN, HIDDEN)),
        random.normal(0, 0.3, (len(names), 2 * HIDDEN + 1)),
    ]
    weights = [w.astype(np.float32) for w in weights]
    model = LanguageModel(names, Layer(*weights[:2]), Layer(*weights[2:4]), weights[4])
    if not rows:
        return model
    symbols, targets = np.stack(rows, axis=1).astype(np.intp), np.array(targets)
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    # Languages with few windows repeat them, so that all are seen equally often.
    own = [found for t in range(len(names)) if len(found := np.flatnonzero(targets == t))]
    while step < steps:
        order = random.permutation(np.concatenate([np.resize(random.permutation(f), max(map(len, own))) for f in own]))
        for at in range(0, len(order), batch)[: steps - step]:
            picked = order[at : at + batch]
            gradients = _gradients(model, symbols[:, picked], targets[picked])
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return model


def _gradients(model: LanguageModel, symbols: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions."""
    width, windows, size = *symbols.shape, model.forwards.state_in.shape[1]
    ahead = list(model.forwards.read(symbols, range(width), keep=True))
    back = list(model.backwards.read(symbols, range(width - 1, -1, -1), keep=True))
    states = np.concatenate(
        [np.stack([s[1] for s in ahead]), np.stack([s[1] for s in reversed(back)]), np.ones((width, 1, windows), np.float32)],
        axis=1,
    )
    error = model.output @ states
    error = np.exp(error - error.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[:, targets, np.arange(windows)] -= 1
    real = (symbols != PAD)[:, None, :]
    error *= real / np.float32(max(1, real.sum()))
    d_output = np.tensordot(error, states, axes=([0, 2], [0, 2]))
    wanted = model.output.T @ error
    return [
        *_layer_gradients(model.forwards, symbols, ahead, wanted[:, :size]),
        *_layer_gradients(model.backwards, symbols, back, wanted[:, size : 2 * size]),
        d_output,
    ]


def train_on_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    documents: int = TRAINING_DOCUMENTS,
    text_bytes: int = TRAINING_TEXT_BYTES,
) -> LanguageModel:
    """Fit the network to a sample of at most ``documents`` documents of known language.

    Texts of up to ``text_bytes`` bytes outside the held-out quarter of ids are drawn, as many of
    each language where there are, so the sample has a fixed bound and no language is too rare
    to be learned. Rows with a null text or language are never drawn.
    """
    known = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(language).alias("language")
    ).where(
        F.col("language").isNotNull() & (F.octet_length("text") <= text_bytes) & ~held_out(F.col("doc_id"))
    )
    totals = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    each = max(1, documents // max(1, len(totals)))
    # A seeded hash thins every language to about twice its share before the exact cut.
    draw = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 52))
    bounds = [x for name, n in totals.items() for x in (F.lit(name), F.lit(int((1 << 52) * min(1, (2 * each + 20) / n))))]
    if bounds:
        known = known.where(draw < F.create_map(*bounds)[F.col("language")])
    place = F.row_number().over(Window.partitionBy("language").orderBy(draw, "doc_id", F.xxhash64("text")))
    found = known.withColumn("place", place).where(F.col("place") <= each).orderBy("language", "place").collect()
    return train([r["text"] for r in found], [r["language"] for r in found])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """``struct<language, score>`` of every whole text of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything
    if the model knows no language. Very long texts are read whole, repeated rows get the same
    answer, an empty table gives none, and other columns are ignored.
    """
    shared = SharedModel(docs.sparkSession, model)

    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["language", "score"])

    return identify(docs[text])
