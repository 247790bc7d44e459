"""Stages of corpus preparation: each takes documents and returns those that go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm import exact_copies, languages, mixing, near_copies, packing
from possum.llm.queries import held_out, tokenizer_file
from possum.llm.tables import keeping_columns


def _with_decision(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join decisions (``doc_id`` and others) to the documents; rows that share an id share one."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    return docs.withColumn("_id", key).join(decisions.withColumn("_id", key).drop("doc_id"), "_id")


def known_language(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents without text or letters, which have no language.

    If no document names a language to learn from, all others stay.
    """
    model = languages.learn_languages(docs.where(~held_out() & (F.col("lang") != languages.UNKNOWN)))
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return keeping_columns(docs, lambda rows: languages.with_language(rows, model).where(
        F.col("_lang") != languages.UNKNOWN).select(rows.columns))


def without_exact_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = near_copies.near_copies(docs)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return keeping_columns(docs, lambda rows: _with_decision(rows, kept).select(rows.columns))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; documents taken zero times go."""
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return keeping_columns(docs, lambda rows: _with_decision(rows, copies).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(rows.columns))


def packed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in the sequences."""
    return packing.pack_texts(docs, tokenizer_file())
