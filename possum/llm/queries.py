"""The operators applied to the tables of a corpus folder: ``(spark, corpus_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm import chat, exact_copies, languages, mixing, near_copies, packing, pieces, privacy, repeats, toxicity, vectors


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of all documents, by a checksum of their id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_text_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies.exact_copies(_table(spark, corpus_dir, "documents"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _table(spark, corpus_dir, "documents")
    model = languages.learn_languages(docs.where(~held_out()))
    return languages.predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Words to take from each document so that the sources meet their shares."""
    return mixing.mix_sources(_table(spark, corpus_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return piece_checksums(packing.pack_texts(_table(spark, corpus_dir, "documents"), tokenizer_file(), 2048))


def piece_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32``, the checksum of their little-endian 32-bit ids, for the ids."""
    return packed.mapInArrow(_checksums, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = memoryview(batch.column("ids").flatten().to_numpy(zero_copy_only=False).astype("<i4").tobytes())
        ends = np.cumsum(batch.column("length").to_numpy()) * 4
        found = [zlib.crc32(raw[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
        names = ["ids_crc32" if name == "ids" else name for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()) if name == "ids_crc32" else batch.column(k) for k, name in enumerate(names)], names=names)


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they spell, as digests."""
    return pieces.encode_pieces(_table(spark, corpus_dir, "documents"), piece_model_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.element_at("offsets", -1).cast("long").alias("n_bytes"))


def near_text_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copies.near_copies(_table(spark, corpus_dir, "documents"))


def near_vector_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Links and class of every vector at a cosine of 0.9."""
    return vectors.near_vectors(_table(spark, corpus_dir, "embeddings"))


def toxic_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = _table(spark, corpus_dir, "documents")
    labels = _table(spark, corpus_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    model = toxicity.learn_words(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of every conversation and its loss mask, read back from the formatted text."""
    return chat.format_conversations(rows).mapInPandas(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for formatted, spans in zip(batch["formatted"], batch["loss_spans"]):
            turns = chat.read_turns(formatted)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            loss = "".join(chat.unescaped(formatted[s["start"]:s["end"]]) for s in spans)
            found.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                          hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
        columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pd.concat([batch[["conv_id"]].reset_index(drop=True), pd.DataFrame(found, columns=columns)], axis=1)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too.

    ``n_bytes`` is the size of the whole document; ``text`` is what is left of it.
    """
    removed = F.col("removed")
    length = F.aggregate(removed, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeats.remove_repeats(_table(spark, corpus_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size(removed).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "text")


def private_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data of every document, counted by kind and as spans."""
    found = privacy.find_private(_table(spark, corpus_dir, "documents"))
    spans = F.col("spans")
    counts = [F.size(F.filter(spans, privacy.of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in privacy.PATTERNS]
    by_pattern = F.filter(spans, lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(privacy.spans_text(by_pattern), 256).alias("base_sha256"),
                        privacy.spans_text(spans).alias("spans"))
