"""Each corpus operator applied to a folder of Parquet tables, whole tables at a time.

Every function takes ``(spark, data_dir)``. The operators return texts, spans and ids;
where those are bulky, the queries here return digests of them instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (
    collocations,
    contamination,
    filter_audit,
    fingerprints,
    language,
    licenses,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    topk,
    urls,
)
from lakeloom.llm.text import held_out
from lakeloom.sources.files import read_table, table_path

#: Rules for hosts and paths that pages are judged by.
URL_RULES = (
    ("net/", urls.BLOCK), ("example.net/en/", urls.ALLOW), ("example.com/de/", urls.BLOCK), ("org/fr/", urls.ALLOW)
)

#: Vectors whose id is divisible by this are looked up among all others.
QUERY_EVERY = 50


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in documents: one row per document and stating block of text."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"), licenses.license_templates(spark))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_on_documents(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(docs, model).alias("found"))
    spans = F.col("found")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secret_scan.RULES]
    by_rule = F.filter(spans, lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select("doc_id", *counts, F.sha2(_listed(by_rule), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive fingerprints of documents and of edited copies, with their likeness."""
    marked = fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))
    return marked.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and the verdict."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = urls.filter_urls(pages, rules)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk.top_k_search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    mixed = mixing.mix_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_on_documents(docs, read_table(spark, data_dir, "labels"))
    score = quality.quality_score(docs, model).alias("score")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of documents that fill sequences of 1024 tokens, with checksums of their ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        language.identify_language(docs, language.train_on_documents(docs)).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of how many items."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = contamination.find_contamination(docs, items)
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every language, at every place of every order."""
    labels = read_table(spark, data_dir, "labels")
    return filter_audit.audit_filters(spark, table_path(data_dir, "documents"), labels)


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
