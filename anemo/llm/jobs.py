"""Training-data jobs over a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import (
    fingerprints,
    language_id,
    language_model,
    lexical_search,
    mixing,
    packing,
    quality,
    reviewed_quality,
    sharding,
    simhash_groups,
    vector_groups,
    web_archives,
    whitening,
)
from anemo.session import use_utc
from anemo.sources.files import read_table


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written as web archives and read back."""
    return web_archives.archive_round_trip(read_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, from their texts and sources."""
    return quality.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, a third of them held out from learning."""
    return language_id.evaluate_languages(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and near-duplicate group."""
    return vector_groups.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 balanced shards."""
    return sharding.assign_shards(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return simhash_groups.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of the sources takes, in training order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, a fifth of them held out from learning."""
    return language_model.evaluate_language_model(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences, with a checksum of its tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item by their terms."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their four leading components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def reviewed_document_quality(spark: SparkSession, folder: str, split: str = "2026-03-21 00:00:00") -> DataFrame:
    """Quality of every site document, learned from the verdicts given before ``split`` (UTC)."""
    known = F.col("reviewed_at") < F.lit(split).cast("timestamp")
    section = F.regexp_extract("path", "^/?([^/]*)", 1)
    docs = read_table(use_utc(spark), folder, "site_documents")
    return reviewed_quality.rate_documents(docs, F.when(known, F.col("approved")), F.lower("host"), section)
