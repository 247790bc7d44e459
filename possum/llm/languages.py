"""Language of texts by prediction by partial matching.

Each language has a tree of byte contexts two symbols deep. A symbol is predicted from the
longest context that has been followed by it; each shorter context costs an escape, whose
probability is the share of different symbols seen there (method C). The statistics are frozen
after learning, so the exact code length of every (context, symbol) is a table entry and a text
costs one look-up per byte. The language with the shortest code wins.

Bytes are read as 64 symbols: the letters a-z of either case, white space, digits, other ASCII,
and 35 symbols that the bytes above 127 share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.ragged import slices, text_bytes

SYMBOLS = 64
UNKNOWN = "und"
#: Bytes of text taken at once; working arrays are about thirty times as large.
SLICE = 1_000_000


def _symbols() -> np.ndarray:
    found = np.full(256, 28, dtype=np.int32)
    for k in range(26):
        found[ord("a") + k] = found[ord("A") + k] = k
    found[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 26
    found[ord("0"):ord("9") + 1] = 27
    found[128:] = 29 + np.arange(128) % 35
    return found


_SYMBOL = _symbols()


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of (context, symbol) at each byte; every text starts after white space."""
    symbols = _SYMBOL[data]
    before = np.full((2, len(data)), 26, dtype=np.int32)
    before[0, 1:], before[1, 2:] = symbols[:-1], symbols[:-2]
    first = offsets[:-1][np.diff(offsets) > 0]
    before[:, first] = 26
    second = offsets[:-1][np.diff(offsets) > 1] + 1
    before[1, second] = 26
    return (before[1] * SYMBOLS + before[0]) * SYMBOLS + symbols


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of this partition for each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            langs = part.column("lang").to_pylist()
            data, offsets = text_bytes(part.column("text"))
            grams = trigrams(data, offsets)
            names = sorted(set(langs))
            of = np.repeat(np.searchsorted(names, langs), np.diff(offsets))
            for k, name in enumerate(names):
                found = np.bincount(grams[of == k], minlength=SYMBOLS**3)
                counts[name] = counts.get(name, 0) + found
    for name, found in counts.items():
        grams = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(found[grams])],
            names=["lang", "gram", "seen"])


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every (context, symbol) of one language from its trigram counts."""
    bits = np.full(SYMBOLS, np.log2(SYMBOLS))
    for depth in (0, 1, 2):
        seen = counts.reshape(-1, *(SYMBOLS,) * (depth + 1)).sum(axis=0).astype(np.float64)
        total, different = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            known = np.log2(total + different) - np.log2(seen)
            escape = np.where(different > 0, np.log2(total + different) - np.log2(different), 0)
        bits = np.where(seen > 0, known, escape + bits)
    return bits.reshape(-1)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the table of code lengths, learned from all rows of (``text``, ``lang``).

    Rows without text or language are left out. What comes to the driver is bounded by the
    table: one count for each language and trigram of symbols.
    """
    rows = (labelled.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(_count_trigrams, "lang string, gram int, seen long")
            .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toPandas())
    names = sorted(rows["lang"].unique())
    table = np.zeros((SYMBOLS**3, len(names)), dtype=np.float32)
    for k, name in enumerate(names):
        own = rows[rows["lang"] == name]
        table[:, k] = code_lengths(np.bincount(own["gram"], own["seen"], SYMBOLS**3))
    return names, table


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability of the language given the code lengths of all. A text that is
    null or has no letter gets ``und`` and 0, as do all texts if no language was learned.
    """
    return with_language(docs.select(F.col("doc_id").cast("long"), "text"), model).select(
        "doc_id", F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))


def with_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` with all their columns and ``_lang`` and ``_score`` besides."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, offsets = text_bytes(part.column("text"))
                best, share = np.zeros(part.num_rows, dtype=np.int64), np.zeros(part.num_rows)
                real = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False)
                real = np.asarray(real.to_numpy(zero_copy_only=False), dtype=bool) & (len(names) > 0)
                grams = trigrams(data, offsets)
                for k in np.flatnonzero(real):
                    bits = table[grams[offsets[k]:offsets[k + 1]]].sum(axis=0, dtype=np.float64)
                    best[k] = bits.argmin()
                    share[k] = 1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum()
                found = [names[b] if r else UNKNOWN for b, r in zip(best, real)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(share)],
                                                 names=[*part.schema.names, "_lang", "_score"])

    schema = docs.withColumns({"_lang": F.lit(""), "_score": F.lit(0.0)}).schema
    return docs.mapInArrow(score, schema)
