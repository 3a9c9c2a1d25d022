"""The operators of this subpackage over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    bpe, credentials, decontaminate, licenses, passages, pii, quality, repeats, simhash, toxicity,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return simhash.simhash_components(_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its toxicity score."""
    return toxicity.toxicity_scores(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every test item found in a document, with its alignment score."""
    return decontaminate.benchmark_matches(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.token_digests(_table(spark, sf_dir, "documents"), bpe.vocabulary_path())


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return credentials.secret_report(_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    return quality.quality_verdicts(_table(spark, sf_dir, "documents"))


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence statement in a document, with its family."""
    return licenses.license_statements(_table(spark, sf_dir, "documents"))


def personal_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key=os.environ.get("SURROGATE_KEY", "tillroll"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return passages.remove_repeated_passages(_table(spark, sf_dir, "documents"))


def repeated_words_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without word sequences that stand earlier."""
    return repeats.kept_digests(_table(spark, sf_dir, "documents"))
