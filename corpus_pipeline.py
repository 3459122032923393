"""Clean a document table and tokenize what is left.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  ``folder``
holds the other tables.  All stages but the last keep the columns of
``documents``.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import byte_pairs, decontamination, near_duplicates, quality, secret_scan
from reviewlens.llm.common import written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality policy."""
    return quality.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return decontamination.remove(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    model = secret_scan.fit(secret_scan.labelled_tokens(docs))
    return secret_scan.redact(docs, model, length_col="n_chars")


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and their byte offsets for each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode(docs, ranks)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, from the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
