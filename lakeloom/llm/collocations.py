"""Phrases whose words occur together far more often than apart.

Counting every phrase of up to four words needs only the runs of four words that start at each
word: a shorter phrase occurs as often as all runs that begin with it. A task therefore sorts
the runs of a shard of text and builds a weighted acyclic automaton from them. Each path reads
a phrase, and the weight of the state it ends in is the phrase's count, which is the sum over
the range of runs with that prefix.

The automata are cut into ranges of phrases, the same ones everywhere, and those of a range
are united in one task by summing their weights. A very common word is spread over several
ranges, as ranges also end within the runs that begin with it; its partial sums are added up
afterwards. Only phrases that occur often enough leave the automata. Composing them with the
table of counts, an equality join, gives the counts of their parts.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.text import sample_rows, shuffle_partitions
from lakeloom.operators.joins import maybe_broadcast
from lakeloom.session import checkpoint_root

LONGEST = 4
MIN_COUNT = 30
BEST = 2000

#: Words of text that one automaton is built from, and that one range holds, about.
SHARD_WORDS = 1_000_000
RANGE_WORDS = 1_000_000
MAX_RANGES = 20_000

#: Texts from which the ends of the ranges are drawn, at most, and the longest such text.
SAMPLE_TEXTS = 4_000
SAMPLE_BYTES = 20_000

_CHUNK = 2 << 20
_END = b"."
# One table lower-cases A-Z, ends pieces and turns tabs into spaces.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + _END * 10 + b" ")


class _Numbers(dict):
    """Numbers words from 1 on in the order they are first met; the end of a piece is 0."""

    def __init__(self):
        self.restart()

    def restart(self) -> None:
        self.clear()
        self[_END] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end where a piece ends."""
    at = 0
    while len(text) - at > _CHUNK:
        end = text.rfind(_END, at, at + _CHUNK) + 1 or text.find(_END, at + _CHUNK) + 1 or len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def word_numbers(texts: Iterable[str | None], numbers: _Numbers) -> Iterator[np.ndarray]:
    """The numbers of all words in order, with 0 after every piece."""
    joined, size = [], 0
    for text in chain(texts, [None]):
        plain = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
        joined.append(plain)
        size += len(plain)
        if size > _CHUNK or text is None:
            for part in _chunks(_END.join(joined) + _END):
                words = part.replace(_END, b" . ").split()
                yield np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            joined, size = [], 0


def _sorted_runs(rows: np.ndarray, counts: np.ndarray | None, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order with the sum of their counts (1 each by default)."""
    high, low = (rows[:, i].astype(np.int64) * (words + 1) + rows[:, i + 1] for i in (0, 2))
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1]))))
    total = np.diff(first, append=len(rows)) if counts is None else np.add.reduceat(counts[order], first)
    return rows[order[first]], total


class CountAutomaton:
    """Runs of up to four words and how often each occurs, as a weighted acyclic automaton.

    States are kept level by level: ``labels[d]`` has the word (a place in ``words``, from 1
    on; 0 where a piece ends) that leads to each state after d + 1 words, ``sizes[d]`` the
    number of states that follow it, and ``counts`` the weights of the last level.
    """

    def __init__(self, words: list[bytes], rows: np.ndarray, counts: np.ndarray):
        """``rows`` are distinct, sorted and not empty, and ``words`` is sorted."""
        self.words, self.counts = words, counts
        changed = np.ones(len(rows), bool)
        changed[1:] = False
        starts = []
        for column in rows.T:
            changed[1:] |= column[1:] != column[:-1]
            starts.append(np.flatnonzero(changed))
        self.labels = [column[at] for column, at in zip(rows.T, starts)]
        self.sizes = [np.diff(np.searchsorted(below, above), append=len(below)) for above, below in zip(starts, starts[1:])]

    def pack(self) -> bytes:
        small = [a.astype(np.min_scalar_type(int(a.max()))) for a in (*self.labels, *self.sizes, self.counts)]
        plain = pickle.dumps((b" ".join(self.words), small))
        return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)

    @classmethod
    def unpack(cls, packed: bytes) -> CountAutomaton:
        plain = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
        words, arrays = pickle.loads(plain)
        found = cls.__new__(cls)
        found.words, found.counts = words.split(b" "), arrays.pop().astype(np.int64)
        found.labels, found.sizes = arrays[:LONGEST], arrays[LONGEST:]
        return found

    def spans(self) -> list[np.ndarray]:
        """For each level, the first run of every state's range."""
        found = [np.arange(len(self.counts))]
        for sizes in reversed(self.sizes):
            found.insert(0, found[0][np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)[:-1]))])
        return found

    def rows(self) -> np.ndarray:
        """The runs as rows of labels, in order."""
        total = len(self.counts)
        columns = [np.repeat(own, np.diff(at, append=total)) for own, at in zip(self.labels, self.spans())]
        return np.stack(columns, axis=1)

    @classmethod
    def union(cls, parts: Sequence[CountAutomaton]) -> CountAutomaton:
        """All runs of the parts, the weights of equal ones added up."""
        words = sorted(set().union(*[p.words for p in parts]))
        place = {word: i for i, word in enumerate(words, 1)}
        rows = [np.array([0, *map(place.__getitem__, p.words)], np.int32)[p.rows()] for p in parts]
        return cls(words, *_sorted_runs(np.concatenate(rows), np.concatenate([p.counts for p in parts]), len(words)))

    def phrases(self, min_count: int) -> Iterator[tuple[int, bytes, int]]:
        """``words, phrase, count`` of all phrases with that count at least.

        The first and the last phrase of each length can go on in the ranges next to this one,
        so they are always given. The empty phrase counts all words.
        """
        yield 0, b"", int(self.counts.sum())
        rows = self.rows()
        for depth, (labels, at) in enumerate(zip(self.labels, self.spans()), 1):
            weights = np.add.reduceat(self.counts, at)
            wanted = weights >= min_count
            wanted[[0, -1]] = True
            for i in np.flatnonzero(wanted & (labels > 0)):
                yield depth, b" ".join([self.words[w - 1] for w in rows[at[i], :depth]]), int(weights[i])


def shard_automaton(words: _Numbers, numbers: Sequence[np.ndarray]) -> CountAutomaton | None:
    """The automaton of all runs in numbered text; None without words."""
    text = np.concatenate(numbers)
    known = np.zeros(len(words), bool)
    known[text] = True
    used = sorted(w for w, n in words.items() if n and known[n])
    if not used:
        return None
    place = np.zeros(len(words), np.int32)
    place[[words[w] for w in used]] = np.arange(1, len(used) + 1)
    text = np.concatenate((place[text], np.zeros(LONGEST - 1, np.int32)))
    rows = np.stack([text[i : len(text) - LONGEST + 1 + i] for i in range(LONGEST)], axis=1)
    rows = rows[rows[:, 0] > 0]
    for i in range(1, LONGEST - 1):
        rows[rows[:, i] == 0, i + 1] = 0
    return CountAutomaton(used, *_sorted_runs(rows, None, len(used)))


def cut(automaton: CountAutomaton, ends: Sequence[tuple[bytes, ...]]) -> Iterator[tuple[int, CountAutomaton]]:
    """``(range, automaton)`` for the runs before, between and after the sorted ``ends``."""
    rows, at = automaton.rows(), [0]
    for end in ends:
        low, high = at[-1], len(rows)
        for column, word in zip(rows.T, end):
            place = bisect_left(automaton.words, word)
            known = place < len(automaton.words) and automaton.words[place] == word
            same = np.searchsorted(column[low:high], [place + 1, place + 1 + known])
            low, high = low + int(same[0]), low + int(same[1])
            if low == high:
                break
        at.append(low)
    for number, (low, high) in enumerate(zip(at, [*at[1:], len(rows)])):
        if low < high:
            part = rows[low:high]
            used = np.zeros(len(automaton.words) + 1, np.int32)
            used[part] = 1
            used[0] = 0
            words = [automaton.words[i - 1] for i in np.flatnonzero(used)]
            yield number, CountAutomaton(words, (np.cumsum(used) * used)[part], automaton.counts[low:high])


# ---------------------------------------------------------------- over tables


def _range_ends(texts: DataFrame, ranges: int) -> list[tuple[str, tuple[bytes, ...]]]:
    """``(lang, run of words)`` that cut all runs into about ``ranges`` equal parts.

    They are drawn from a bounded sample, as they decide on the balance of tasks only.
    """
    if ranges < 2:
        return []
    drawn = sample_rows(texts.where(F.octet_length("text") <= SAMPLE_BYTES), F.col("text"), SAMPLE_TEXTS).collect()
    found = []
    for row in drawn:
        words = (row["text"] or "").encode("utf-8", "surrogatepass").translate(_PLAIN).replace(_END, b" ").split()
        found += [(row["lang"], tuple(words[i : i + LONGEST])) for i in range(0, len(words), 16)]
    found.sort()
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, phrase, count`` of every phrase of up to four words that occurs
    ``min_count`` times in a language; the empty phrase has the number of all its words."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(MAX_RANGES, max(2 * shuffle_partitions(spark), size // (6 * RANGE_WORDS)))
    ends = spark.sparkContext.broadcast(_range_ends(texts, ranges))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers(), defaultdict(list), 0

        def finished() -> Iterator[pa.RecordBatch]:
            for own, parts in held.items():
                automaton = shard_automaton(numbers, parts)
                if automaton:
                    before = bisect_left(ends.value, (own, ()))
                    found = [
                        (before + i, own, a.pack())
                        for i, a in cut(automaton, [run for language, run in ends.value if language == own])
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["part", "lang", "packed"])
            numbers.restart()
            held.clear()

        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for own in sorted(set(languages)):
                texts_of = (t.as_py() for t, x in zip(batch.column("text"), languages) if x == own)
                for part in word_numbers(texts_of, numbers):
                    held[own].append(part)
                    size += len(part)
                    if size > SHARD_WORDS:
                        yield from finished()
                        size = 0
        yield from finished()

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, languages = [], set()
        for batch in batches:
            parts += [CountAutomaton.unpack(p.as_py()) for p in batch.column("packed")]
            languages.update(batch.column("lang").to_pylist())
        found = list(CountAutomaton.union(parts).phrases(min_count))
        words, phrases, counts = zip(*found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(languages) * len(found)), pa.array(words, pa.int32()),
                pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
            ],
            ["lang", "words", "phrase", "count"],
        )

    return (
        texts.mapInArrow(build, "part BIGINT, lang STRING, packed BINARY")
        .groupBy("part", "lang")
        .applyInArrow(unite, "lang STRING, words INT, phrase STRING, count BIGINT")
        .groupBy("lang", "words", "phrase")
        .agg(F.sum("count").alias("count"))
        .where((F.col("count") >= min_count) | (F.col("words") == 0))
    )


def _part(first: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def mine_collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT, best: int = BEST
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of every language.

    Texts are lower-cased in ASCII and end a piece at ``.,;:!?`` and line ends; words are what
    spaces and tabs separate. Phrases are 2 to 4 words within a piece that occur ``min_count``
    times (``a``). Each is scored by its weakest cut into two parts that occur l and r times,
    as 2,000,000 a / (l + r) rounded down; the earliest such cut counts. A phrase inside a
    longer one that occurs at least 0.8 times as often is left out. ``n`` counts all words of
    the language. Ties go to the more frequent phrase, then by the bytes of the phrase.

    A null language counts as ``und``. Null and empty texts hold no words, repeated rows count
    each time, an empty table gives no rows, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    counts = phrase_counts(docs, lang, text, min_count).checkpoint()
    phrases = counts.where("words > 1")
    lookup = maybe_broadcast(counts.where("words BETWEEN 1 AND 3").select("lang", F.col("phrase").alias("part"), "count"))

    def counted(df: DataFrame, part: str, name: str) -> DataFrame:
        return df.join(lookup.withColumnsRenamed({"part": part, "count": name}), ["lang", part])

    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("k")), "right": _part(F.col("k") + 1, F.col("words") - F.col("k"))})
    # The products can pass 64 bits.
    score = F.expr("CAST(2000000BD * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)")
    scored = (
        counted(counted(cuts, "left", "l"), "right", "r")
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: _part(i, n)),
        )
    )
    inside = (
        phrases.where("words > 2")
        .select("lang", F.explode(inner).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    alone = F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * 80)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    order = (F.desc("score"), F.desc("a"), "phrase")
    # Most phrases can be of one language: each share of them is cut to its best before all meet.
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))
    return (
        scored.join(inside, ["lang", "phrase"], "left")
        .where(alone)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
        .where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= best)
        .join(maybe_broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
