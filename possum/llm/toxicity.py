"""Toxic passages of texts by maximum-scoring segments.

Each word has a log-odds score: how much more frequent it is in toxic than in clean texts, under
a Dirichlet prior that keeps rare words near zero. A word counts once for each word it follows,
so the words of one much-copied text don't pass for toxic ones. Words that stand out by
``STANDS_OUT`` standard deviations carry their score; any other word costs ``COST``.

One pass over a text finds all its maximal segments, those whose sum nothing around or inside
them improves. As scores are log-odds, chance gives about k * n * exp(-S) segments of at least S
in n words, where k is the share of marked words in toxic texts (the extreme-value law of segment
scores). The text's score is the probability that not all of its segments came about by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.hashing import mix, running_sums, substring_hashes
from possum.llm.ragged import slices, text_bytes
from possum.llm.tables import stored

#: Labelled texts that the word scores are learned from, about.
LEARN_FROM = 20_000
PRIOR = 0.5
STANDS_OUT = 4.0
COST = 0.5

# Letters are a-z and all bytes above 127; A-Z are lower-cased before.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[128:] = True


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of a text."""
    data = np.frombuffer(data.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_LETTER[data].astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    return mix(substring_hashes(running_sums(data), starts, ends)), starts, ends


def segments(at: np.ndarray, scores: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, given the places and scores of the positive words.

    Each segment is (first word, last word, sum); every word between costs ``cost``. An open segment
    keeps the sums before and after it and the place of the last one before it that starts from a
    lower sum. The search follows these places, so no segment is passed twice and the time grows
    with the number of words.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist()):
        total -= cost * (place - last - 1)
        first, before = place, total
        total += score
        lower = len(found) - 1
        while lower >= 0 and found[lower][2] >= before:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < total:
            k = lower
            first, _, before, _, lower = found[k]
            del found[k:]
        found.append((first, place, before, total, lower))
        last = place
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different pairs (word before, word) of the clean and of the toxic texts of each slice."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            raw, labels = data.tobytes(), part.column("toxic").to_pylist()
            for label in set(labels):
                words = [word_hashes(raw[a:b])[0] for a, b, t in zip(offsets[:-1], offsets[1:], labels) if t == label]
                word = np.concatenate(words)
                pair = mix(np.concatenate(([np.uint64(0)], word[:-1]))) ^ word
                pair, first = np.unique(pair, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[first].view(np.int64)), pa.array(pair.view(np.int64)),
                     pa.array(np.full(len(pair), label, dtype=np.int32))], names=["word", "pair", "toxic"])


def learn_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Hashes, sorted, and log-odds of the words that mark toxic texts, and their share there.

    Learned from about ``LEARN_FROM`` rows of ``labelled`` (``text``, ``toxic``), chosen by a hash
    of the text, which bounds the list of words as well. Rows without text or label are left out.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int")).where("text is not null and toxic in (0, 1)")
    share = LEARN_FROM / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(2**30)) < share * 2**30)
    counts = stored(sample.mapInArrow(_word_pairs, "word long, pair long, toxic int").distinct()
                    .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")), "words")
    sums = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.count("*").alias("words")).first()
    if not sums.clean or not sums.toxic:
        return np.empty(0, dtype=np.uint64), np.empty(0), 0.0
    toxic, clean = ((F.col(c) + PRIOR) / (sums[c] + PRIOR * sums.words) for c in ("toxic", "clean"))
    expected = (F.col("toxic") + F.col("clean")) * (sums.toxic / (sums.toxic + sums.clean))
    marked = (counts.where((F.col("toxic") > 2) & (F.col("toxic") - expected >= STANDS_OUT * F.sqrt(expected)))
              .select("word", "toxic", F.log(toxic / clean).alias("score")).where("score > 1").toPandas())
    words = marked["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], marked["score"].to_numpy(dtype=np.float64)[order], float(marked["toxic"].sum() / sums.toxic)


def score_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id``, ``score`` and ``passages`` of every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is between 0 and 1, and 0 for texts that are null, empty or without marked words.
    ``passages`` holds the toxic passages: start and end as UTF-8 byte offsets, and their sum of
    log-odds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, score double, passages array<struct<start:long,end:long,score:double>>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, odds, share = shared.value
        passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                raw, scores, passages = data.tobytes(), [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    words, starts, ends = word_hashes(raw[a:b])
                    row = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                    at = np.flatnonzero(known[row] == words) if len(known) else row[:0]
                    found = segments(at, odds[row[at]], COST) if len(at) else []
                    chance = [-np.expm1(-share * len(words) * np.exp(-s)) for _, _, s in found]
                    scores.append(float(1 - np.prod(chance)) if found else 0.0)
                    passages.append([{"start": int(starts[i]), "end": int(ends[j]), "score": s}
                                     for (i, j, s), p in zip(found, chance) if p < 0.5])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64()),
                                                  pa.array(passages, passage)], names=["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
