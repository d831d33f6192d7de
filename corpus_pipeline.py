"""A corpus made ready for training in five stages.

Documents of low quality go, one document of each group of near duplicates stays, secrets
are replaced in the texts, sources are mixed by weight, and the rest is cut into training
sequences. Each stage takes ``(spark, docs, data_dir)``; ``docs`` is what the stage before
kept, and all but the last return the columns of ``docs``.

Odd rows are treated alike in all stages. A null text counts as one without words, and very
long texts are read whole. Repeated rows are judged alike, and the second stage keeps one of
them. An empty table stays empty, and further columns are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import mixing, packing, quality, secret_scan, simhash
from lakeloom.session import scratch_path
from lakeloom.sources.files import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, brought in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.when(F.col("n_chars").isNotNull(), F.length("text"))
    return docs.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_on_documents(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(docs, model) >= quality.KEEP_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    model = secret_scan.train_on_documents(docs)
    return _recounted(docs.withColumn("text", secret_scan.redacted_text(docs, model)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of every source, some repeatedly, until its share is reached."""
    return _recounted(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into the pieces that fill training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", remove_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    What a stage returns is written to the session's shared folder and read again, so
    that no stage repeats the work of those before it.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
