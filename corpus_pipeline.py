"""A training corpus from raw documents: known languages, one of each near duplicate, no benchmark passages, no secrets, mixed by
source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.benchmark_overlap import drop_overlapping
from tidemark.llm.credential_links import redact_secrets
from tidemark.llm.language_kernel import keep_known_languages, train_languages
from tidemark.llm.simhash_groups import keep_one_of_each_group
from tidemark.llm.source_mixture import mix_sources, repeat_documents
from tidemark.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language; learn from those whose language is given."""
    return keep_known_languages(docs, train_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_overlapping(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to reach the sources' target weights."""
    return repeat_documents(docs, mix_sources(docs, [5, 2, 1]))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("secrets", remove_secrets),
    ("mixture", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is written to the shared folder and read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}", fresh=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
