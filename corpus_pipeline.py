"""Corpus preparation from raw documents to packed training sequences.

Each stage reads what the stage before it wrote:

1. drop documents whose language cannot be told (no text or no letter);
2. of equal texts, keep one document;
3. of documents linked by near copies, keep one;
4. repeat or drop documents so that the sources meet their shares;
5. pack the documents into token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from possum.llm import stages
from possum.session import work_root

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", stages.known_language),
    ("exact_copies", stages.without_exact_copies),
    ("near_copies", stages.without_near_copies),
    ("source_mix", stages.mixed_to_targets),
    ("packed_sequences", stages.packed),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder, each from the Parquet of the last."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    folder = work_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
