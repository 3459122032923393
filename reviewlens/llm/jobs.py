"""The corpus reports: each takes (spark, folder) and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    byte_pairs,
    centroids,
    decontamination,
    near_duplicates,
    neighbours,
    quality,
    repeated_passages,
    secret_scan,
    token_counts,
    token_files,
)
from reviewlens.llm.common import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for each document."""
    rows = quality.ledger(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.POLICIES["base"])).alias("base_failed"),
        quality.passes(quality.POLICIES["v1"]).alias("kept"),
        "n_lines",
        "failures",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts per kind and all spans."""
    documents = _table(spark, folder, "documents")
    model = secret_scan.fit(secret_scan.labelled_tokens(documents))
    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secret_scan.find(documents, model).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.listed(fixed), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also one with its numbers or names replaced."""
    return decontamination.find(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(_table(spark, folder, "documents"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts.count(
        _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of links of each document."""
    return near_duplicates.find(_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once byte strings of 200 that repeat in the corpus are removed."""
    return repeated_passages.remove(_table(spark, folder, "documents")).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Places and checksums of the documents' token ids, as read back from files of them all."""
    path = new_folder(spark)
    token_files.write(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.checksums(token_files.read(spark, path))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of each vector, with the inertia and a digest of its centroid."""
    clustered = centroids.cluster(_table(spark, folder, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clustered.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
