"""Cleaning pipeline for a training corpus: from raw documents to packed sequences.

Each stage reads what the one before it wrote, so a lost run starts again at
the last finished stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.llm import contamination, jobs, lines, near_documents, packing
from regstack.llm.columns import unused
from regstack.sources.tables import run_workspace


#: A near copy that lost its repeated lines has less than this share of its text left, and goes as a whole.
LEAST_LEFT = 0.25


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from `labels`, doesn't reject. It judges null texts as empty ones."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused(docs, "_score")
    return model.score(docs, score).where(F.col(score) >= jobs.GOOD_SCORE).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each long line kept once in the corpus, without the scraps that this leaves of near copies."""
    return lines.drop_repeated_lines(docs, LEAST_LEFT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_documents.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of `benchmark`."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all remaining documents in training sequences."""
    return packing.pack(packing.cut_documents(docs, packing.default_tokenizer()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` of the folder, with each one's result written in between."""
    folder = run_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
