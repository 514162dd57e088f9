"""From raw documents to a training mix: quality, near copies, benchmark leaks, secrets, source weights.

Each stage reads what the one before kept. All but the last return the columns
of the documents table; the last returns the mix with shard, position and copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relweave.llm import decontaminate, mixing, quality, secrets, simhash
from relweave.session import materialize
from relweave.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the line-quality model rejects."""
    model = quality.learn(spark, folder)
    scored = quality.with_quality(docs, model, "_quality")
    return scored.filter(f"_quality >= {quality.THRESHOLD}").select(docs.columns) if model else docs


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (three-word shingles, two bits)."""
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
