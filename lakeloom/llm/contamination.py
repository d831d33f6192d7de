"""Benchmark passages in documents, found by winnowing.

A passage counts when ``window`` consecutive words of a benchmark item occur in a document.
Every run of ``gram`` words is hashed, and of each window the smallest hash is kept. Equal
windows keep equal hashes, so a shared passage always shares a fingerprint, while most
neighbouring windows keep the same hash and a text has far fewer fingerprints than words.

Documents and items are joined on these fingerprints. Only in documents with a match are all
windows then looked up as a whole, which extends each match to the passage it belongs to and
drops those that shared a fingerprint only.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import maybe_broadcast
from lakeloom.session import checkpoint_root

WINDOW_WORDS = 10
GRAM_WORDS = 4

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Seeds of the two hashes that together stand for a window's words.
_SEEDS = (0, 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_words(text: Column) -> Column:
    """The words of a text in order, ASCII letters lower-cased; empty for null."""
    return F.array_remove(F.split(_ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null (bigint)."""
    # With a word put before and after the text, no cut leaves an empty string.
    framed = F.concat(F.lit("a "), F.coalesce(text, F.lit("")), F.lit(" a"))
    return (F.size(F.split(framed, _BETWEEN_WORDS)) - 2).cast("long")


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _rolling_hashes(words: Column, length: int, seed: int = 0) -> Column:
    """A hash of the ``length`` words from every word on; the last ones cover fewer."""
    hashes = F.transform(words, lambda w: F.xxhash64(w, F.lit(seed)))
    if length == 1:
        return hashes
    return _once(
        hashes, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(h, *[F.get(all_, i + n) for n in range(1, length)]))
    )


def _rolling_least(values: Column, count: int) -> Column:
    """The least of the ``count`` values from every value on."""

    def smaller(a: Column, b: Column) -> Column:
        return F.least(a, b)

    if count == 1:
        return values
    half = (count + 1) // 2
    return _once(
        _rolling_least(values, half), lambda least: F.zip_with(least, F.slice(least, count - half + 1, F.size(least)), smaller)
    )


def fingerprints(text: Column, window: int, gram: int = GRAM_WORDS) -> Column:
    """The distinct hashes that winnowing keeps of a text's windows.

    All letters are lower-cased, not only those of ASCII. That can only add matches, and whole
    windows decide in the end. How a Greek capital sigma is lowered depends on the letters
    around it, so texts with one are lowered in ASCII only.
    """
    lowered = F.when(F.contains(text, F.lit("\u03a3")), _ascii_lower(text)).otherwise(F.lower(text))
    gram = min(gram, window)
    # The window's length is the seed, so windows of different lengths never match.
    kept = _rolling_least(_rolling_hashes(F.split(lowered, _BETWEEN_WORDS), gram, window), window - gram + 1)
    # The entries after the last whole window cover too few words to tell anything.
    return F.array_distinct(_once(kept, lambda all_: F.slice(all_, 1, F.greatest(F.size(all_) - window + 1, F.lit(0)))))


def whole_windows(words: Column, window: int) -> Column:
    """``array<struct<start, words, first, second>>``: every run of ``window`` words, known by two hashes."""
    first, second = (_rolling_hashes(words, window, seed) for seed in _SEEDS)
    marked = F.zip_with(first, second, lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return F.transform(
        F.slice(marked, 1, F.greatest(F.size(words) - window + 1, F.lit(0))),
        lambda w, i: F.struct(i.alias("start"), F.lit(window).alias("words"), w["first"].alias("first"), w["second"].alias("second")),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, hits`` for every row of ``docs``.

    ``hits`` lists the windows of benchmark items found in the document as ``start, words``
    (start counts words from 0), ``n_hit`` counts the document's words inside any of them,
    and ``item_ids`` has the items they come from, in ascending order. An item of fewer than
    ``window`` words is a single window; those without words or id are ignored.

    Null and empty texts have no words. Repeated rows come back repeated, an empty table gives
    no rows, no items give no hits, and other columns are ignored. Equal texts are judged
    once for all their rows. Only what is small by a checked size is broadcast; otherwise
    fingerprints and matched texts are joined over a shuffle.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    known = items.select(F.col(item_id).alias("item"), F.col(text).alias("text"), lower_words(F.col(text)).alias("in_order"))
    known = known.where(F.col("item").isNotNull() & (F.size("in_order") > 0))
    known = known.withColumn("length", F.least(F.size("in_order"), F.lit(window)))
    # Shorter items need windows of their own length, of which there are few.
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect()) or [window]

    def of_items(part) -> DataFrame:
        by_length = [known.where(F.col("length") == n).select("item", F.explode(part(n)).alias("found")) for n in lengths]
        return reduce(DataFrame.union, by_length)

    def every_length(part) -> Column:
        arrays = [part(n) for n in lengths]
        return arrays[0] if len(arrays) == 1 else F.flatten(F.array(*arrays))

    def marks(length: int) -> Column:
        return fingerprints(F.col("text"), length, gram)

    def windows(length: int) -> Column:
        return whole_windows(F.col("in_order"), length)

    # explode() would work out every text's array once more, in a filter on its size below the join;
    # explode_outer() does not, and its rows for empty arrays match nothing.
    matched = (
        own.select("digest", F.explode_outer(every_length(marks)).alias("found"))
        .join(maybe_broadcast(of_items(marks).select("found").distinct()), "found", "left_semi")
        .select("digest")
        .distinct()
        .checkpoint()
    )
    passages = (
        of_items(windows).select("item", "found.*").groupBy("words", "first", "second").agg(F.collect_set("item").alias("items"))
    )
    suspects = own.join(maybe_broadcast(matched), "digest", "left_semi").select("digest", lower_words(F.col("text")).alias("in_order"))
    found = (
        suspects.select("digest", F.explode_outer(every_length(windows)).alias("found"))
        .select("digest", "found.*")
        .join(maybe_broadcast(passages), ["words", "first", "second"])
        .groupBy("digest")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "words"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .checkpoint()
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda seen, h: F.struct(
            (seen["words"] + F.greatest(F.lit(0), h["start"] + h["words"] - F.greatest(h["start"], seen["upto"]))).alias("words"),
            F.greatest(seen["upto"], h["start"] + h["words"]).alias("upto"),
        ),
        lambda seen: seen["words"],
    )
    none = F.array()
    return own.select("doc_id", "digest", word_count(F.col("text")).alias("n_words")).join(
        maybe_broadcast(found), "digest", "left"
    ).select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none.cast(found.schema["item_ids"].dataType)).alias("item_ids"),
        F.coalesce("hits", none.cast(found.schema["hits"].dataType)).alias("hits"),
    )
