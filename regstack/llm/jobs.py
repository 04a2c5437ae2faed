"""Runnable jobs: each reads tables from a folder of `<table>.parquet` and applies one operator to all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.llm import (
    contamination,
    credentials,
    exact_copies,
    filter_audit,
    licenses,
    lines,
    near_documents,
    packing,
    quality,
    vectors,
    whitening,
)

#: Share of label-1 probability from which a document counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> F.Column:
    """Every fifth document by a checksum of its id is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model of the documents that are not held out."""
    return quality.fit(documents, labels.where(~_held_out()))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the benchmark items they come from."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("hit", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "hit",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability of good quality and the decision."""
    documents = _table(spark, folder, "documents")
    model = quality_model(documents, _table(spark, folder, "labels"))
    scored = model.score(documents.select("doc_id", "text"))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each kind it holds, and where."""
    found = credentials.find_secrets(_table(spark, folder, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in credentials.PATTERNS
    ]
    base = F.filter("secrets", lambda s: s["kind"] != credentials.LEARNED_KIND)

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base_hash = F.sha2(joined(base).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base_hash, joined(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near duplicates and whether it is the one kept."""
    return near_documents.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), tokenizer or packing.default_tokenizer())
    return packing.pack(pieces)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with each long line kept once in the corpus."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, how many others are linked with it, its component, and whether it is the one kept."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where licences are named and which notices it carries."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    named = F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        named.alias("base_labels"),
        F.array_join(F.array_sort(F.map_keys("labels")), ",").alias("labels"),
        "score",
    )


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many have exactly its text, and which one of them stays."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the leading principal components, each scaled to variance 1."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, what each quality filter removes at each place of every order of the filters."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
