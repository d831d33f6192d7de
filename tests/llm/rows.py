"""Small documents that the tests build, odd ones included. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The last columns have names that operators might use themselves.
SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, "
    "fingerprint STRING, size INT, row INT, target STRING, document INT, place INT, words INT, key STRING"
)

ENGLISH = "the of and to in is that it was for on are with they be at one have this from".split()
FRENCH = "le la les des une est dans que pour qui sur avec pas plus sont été cette être à où".split()


def prose(seed: int, words: int = 60, vocabulary: list[str] = ENGLISH) -> str:
    """Lines of common words mixed with invented ones."""
    draw = random.Random(seed)
    invented = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(3, 8))) for _ in range(40)]
    found = [draw.choice(vocabulary if draw.random() < 0.6 else invented) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + 12]) for i in range(0, words, 12))


ODD_TEXTS = [
    None, "", " \t\n", "one", "two words", "é😀\u0000x", "a" * 100_000, "long text " * 20_000,
    "no\n\nbreak\r\nhere", "Secret ＡＫＩＡ", "... !!! ---",
]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """A documents table with ids from 0, and extra columns of clashing names."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (i, t, "en", s, None if t is None else len(t), "x", 7, 7, "x", 7, 7, 7, "x")
        for i, (t, s) in enumerate(zip(texts, sources))
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd and plain texts, a null id, null columns, and fully repeated rows."""
    plain = documents(spark, [*ODD_TEXTS, *[prose(i) for i in range(6)], prose(0)])
    empty = [None] * 13
    return plain.union(plain.where("doc_id IN (1, 12)")).union(spark.createDataFrame([tuple(empty)] * 2, SCHEMA))


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
