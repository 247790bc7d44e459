"""Removal of long passages that stand somewhere else as well, by sampled suffix buckets.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts at another place, in the
same text or in any other. Sorting all suffixes of a corpus would need many times its size, so
only a cover sample of them is kept, as in difference-cover construction: places such that equal
strings of ``LENGTH`` bytes hold a sampled suffix at the same offset. The sample is chosen by
content, the smallest hash of ``SEED`` bytes in each such string, which keeps about one suffix in
a hundred.

1. Sampled suffixes fall into buckets by their first ``SEED`` bytes. A bucket of one is done.
2. Each suffix stands for the strings that chose it, one stretch of text. Equal stretches are
   found by their hash, the rank of the suffix that settles long ties at once.
3. What is left is the ends of passages. Buckets are sorted and taken one after the other, and
   the strings of each stretch are compared one by one. Strings of very large buckets are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.hashing import mix, running_sums, substring_hashes, window_hashes
from possum.llm.ragged import slices, text_bytes
from possum.llm.tables import stored

LENGTH = 400
SEED = 200
#: The strings of buckets of more stretches than this are counted.
LARGE_BUCKET = 5000
_SPANS = "array<struct<start:long,end:long>>"
_PLACE_BITS = np.uint64(32)


def sampled_suffixes(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bucket, stretch hash, first and last string of each sampled suffix of one text."""
    width, count = LENGTH - SEED + 1, len(data) - LENGTH + 1
    if count <= 0:
        none = np.empty(0, dtype=np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    sums = running_sums(data)
    seeds = mix(window_hashes(sums, SEED))
    # the place in the low bits makes the leftmost of equal hashes the smallest
    order = (seeds >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(seeds), dtype=np.uint64)
    rows = np.pad(order, (0, -len(order) % width), constant_values=2**64 - 1).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], count) - 1
    chosen = (least[first] & np.uint64(2**32 - 1)).astype(np.int64)
    stretch = mix(substring_hashes(sums, first, last + LENGTH) + (last - first).astype(np.uint64))
    return seeds[chosen], stretch, first, last


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            found = [sampled_suffixes(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            bucket, stretch, first, last = map(np.concatenate, zip(*found))
            key = np.repeat(part.column("key").to_numpy(), [len(x[0]) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (bucket.view(np.int64), stretch.view(np.int64), key, first, last)],
                names=["bucket", "stretch", "key", "first", "last"])


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[dict, np.ndarray]]]]:
    """Key of each text and its wanted stretches, each with the hashes of its strings."""
    for batch in batches:
        for key, text, wanted in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
            hashes = mix(window_hashes(running_sums(np.frombuffer(text.as_py().encode("utf-8"), dtype=np.uint8)), LENGTH))
            yield key, [(x, hashes[x["first"]:x["last"] + 1]) for x in wanted]


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings of each wanted stretch."""
    for key, wanted in _wanted(batches):
        rows = [(x["bucket"], key, x["first"], own.tobytes()) for x, own in wanted]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=["bucket", "key", "first", "strings"])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string of each wanted stretch."""
    for key, wanted in _wanted(batches):
        strings = np.concatenate([own for _, own in wanted]).view(np.int64)
        starts = np.concatenate([x["first"] + np.arange(len(own)) for x, own in wanted])
        yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(np.full(len(starts), key)), pa.array(starts)],
                                         names=["string", "key", "start"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of stretches whose strings stand twice; whole buckets come one after the other."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(rows.column("strings"))
        hashes, sizes = np.frombuffer(data.tobytes(), dtype=np.uint64), np.diff(offsets) // 8
        bucket = np.repeat(rows.column("bucket").to_numpy(), sizes)
        _, at, times = np.unique(mix(hashes) + bucket.view(np.uint64), return_inverse=True, return_counts=True)
        # a gap after each stretch keeps runs apart
        row = np.repeat(np.arange(len(sizes)), sizes)
        flags = np.zeros(len(hashes) + len(sizes), dtype=bool)
        flags[np.arange(len(hashes)) + row] = times[at] > 1
        starts, ends = _runs(flags)
        begins = np.cumsum(sizes + 1) - (sizes + 1)
        row = np.searchsorted(begins, starts, side="right") - 1
        first = rows.column("first").to_numpy()[row] - begins[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows.column("key").to_numpy()[row]), pa.array(first + starts), pa.array(first + ends - 1 + LENGTH)],
            names=["key", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0  # the last bucket may go on
        if cut:
            yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if sum(x.num_rows for x in held):
        yield compare(pa.Table.from_batches(held))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal runs of the spans of each key."""
    for batch in batches:
        rows = []
        for spans in batch.column("spans").to_pylist():
            removed: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if removed and start <= removed[-1]["end"]:
                    removed[-1]["end"] = max(end, removed[-1]["end"])
                else:
                    removed.append({"start": start, "end": end})
            rows.append(removed)
        spans = pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("key"), spans], names=["key", "removed"])


def _whole_characters(piece: Column) -> Column:
    """A piece of UTF-8 bytes as text, without the characters that its ends cut in two."""
    halves = r"^[\x80-\xBF]+|(?:[\xC2-\xF4]|[\xE0-\xF4][\x80-\xBF]|[\xF0-\xF4][\x80-\xBF]{2})\z"
    return F.encode(F.regexp_replace(F.decode(piece, "ISO-8859-1"), halves, ""), "ISO-8859-1").cast("string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``) without repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal removed runs of bytes, as ``start`` and
    exclusive ``end``), ``kept`` (the bytes left, in UTF-8) and ``text`` (the same as text, without
    characters that a run cuts in two). A null text is empty. A text of ``LENGTH`` bytes or more
    that has an exact copy goes whole. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    copied = (texts.groupBy("key").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).cast("long").alias("end"))
              .where((F.col("copies") > 1) & (F.col("end") >= LENGTH)).select("key", F.lit(0).cast("long").alias("start"), "end"))

    sample = stored(texts.select("key", "text").mapInArrow(_suffixes, "bucket long, stretch long, key long, first long, last long"), "suffixes")
    shared = sample.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    sample = stored(sample.join(shared, "bucket"), "shared-suffixes")
    stretches = stored(sample.groupBy("bucket", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "first", "last")).alias("one")), "stretches")
    equal = (sample.join(stretches.where("times > 1").select("bucket", "stretch"), ["bucket", "stretch"])
             .select("key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")))

    # one text for each key that still matters
    open_texts = stored(texts.select("key", "text").join(sample.select("key").distinct(), "key").dropDuplicates(["key"]), "open-texts")
    several = stretches.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    wanted = stretches.join(several, "bucket").select("bucket", "members", "one.*")

    def with_wanted(rows: DataFrame) -> DataFrame:
        return open_texts.join(rows.groupBy("key").agg(F.collect_list(F.struct("bucket", "first", "last")).alias("wanted")), "key")

    ends = (with_wanted(wanted.where(F.col("members") <= LARGE_BUCKET)).mapInArrow(_strings, "bucket long, key long, first long, strings binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_repeated_strings, "key long, start long, end long"))
    # a string of a large bucket can stand in any share of all texts: it is counted, never gathered
    single = stored(with_wanted(wanted.where(F.col("members") > LARGE_BUCKET)).mapInArrow(_single_strings, "string long, key long, start long"), "strings")
    twice = single.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    ends = ends.unionByName(single.join(twice, "string").select("key", "start", (F.col("start") + LENGTH).alias("end")))
    spans = equal.unionByName(ends).unionByName(copied).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    removed = spans.mapInArrow(_merged, f"key long, removed {_SPANS}")
    raw, size = F.col("text").cast("binary"), F.octet_length("text").cast("long")
    pieces = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end")), F.concat(F.col("removed.start"), F.array(size)),
                        lambda start, end: F.substring(raw, (start + 1).cast("int"), (end - start).cast("int")))
    whole = F.col("removed").isNull()
    return texts.join(removed, "key", "left").select(
        "doc_id", size.alias("n_bytes"), F.coalesce("removed", F.array().cast(_SPANS)).alias("removed"),
        F.when(whole, raw).otherwise(F.aggregate(pieces, F.lit("").cast("binary"), lambda kept, piece: F.concat(kept, piece))).alias("kept"),
        F.when(whole, F.col("text")).otherwise(F.array_join(F.transform(pieces, _whole_characters), "")).alias("text"))
