"""Corpus jobs over a folder of tables: ``documents``, ``pages`` and ``benchmark``.

Each job takes a session and the folder, reads its table whole and returns the
result with production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import (
    contamination,
    html_text,
    jaccard_join,
    language_model,
    mixing,
    personal_data,
    quality_rules,
    ranked_search,
    repeats,
    secret_scan,
    slots,
    url_filter,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document in 400-byte strings that occur more than once, and the digest of the rest."""
    return repeats.repeat_report(_documents(spark, folder))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of e-mail addresses, IP addresses, card and phone numbers in each document."""
    return personal_data.find_personal_data(_documents(spark, folder))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document."""
    return secret_scan.find_secrets(_documents(spark, folder))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 16, and its number there."""
    return slots.shard_documents(_documents(spark, folder))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and verdict for each document."""
    return quality_rules.document_quality(_documents(spark, folder))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how closely they match."""
    return contamination.find_benchmark_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by a language model trained on the corpus."""
    return language_model.score_texts(_documents(spark, folder))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of near copies."""
    return jaccard_join.similar_components(_documents(spark, folder))


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix_report(_documents(spark, folder))


def urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs to allow, by site rules and character models."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
