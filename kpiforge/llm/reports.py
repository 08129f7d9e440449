"""Corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import (
    centroids,
    decontamination,
    host_rules,
    language_id,
    ngram_scoring,
    repeated_spans,
    secrets,
    simhash,
    source_mix,
    web_archive,
)
from kpiforge.llm import token_counts as tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE of ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.token_counts(_table(spark, folder, "documents"), path, limit=1024)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from every document, sources weighted 3, 1, 2 in turn."""
    return source_mix.mix_sources(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a 13-word passage of the benchmark."""
    return decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them, by checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return language_id.identify(_table(spark, folder, "documents"), held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as their web archives hold them, repeated payloads as revisits."""
    return web_archive.archive_in_shared_folder(_table(spark, folder, "pages"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Possible secrets of every document, with the forest's verdict."""
    return secrets.scan(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth, by checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return ngram_scoring.score(_table(spark, folder, "documents"), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that also stand elsewhere."""
    return repeated_spans.remove_repeats(_table(spark, folder, "documents"), length=400)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every whole embedding: 16 clusters, three rounds, first centroids drawn by hash of the id."""
    vectors = centroids.quantised(_table(spark, folder, "embeddings"), dimensions=64, scale=64)
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return centroids.with_inertia(*centroids.cluster(vectors, k=16, rounds=3, draw=draw))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it stays, by its own text and by its source."""
    return host_rules.judge(_table(spark, folder, "documents"), host=F.col("source"))
