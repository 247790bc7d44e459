"""Near copies of texts: a Jaccard join on word shingles by token-combination prefixes.

Two texts link when their shingle sets share at least three quarters of their union. The join
never compares all texts that share something frequent:

1. Shingles are put in one random order, that of their hashes. The first ``PREFIX`` of a text
   are its prefix, the first ``SKETCH`` its sketch. Texts that link share three quarters of the
   first shingles of their union, so they share three or more prefix shingles but for one pair
   in ten million.
2. Prefix shingles are indexed by how many texts have them. Those of few texts are indexed
   alone, and two of them must agree. For the others, each text is compared with one hub per
   shingle first; those that hang together by then are a known family and need not meet again.
   What counts from there on is how many texts are foreign to a shingle's largest family: with
   few of them the shingle is indexed alone, in blocks; the others are indexed by pairs, which
   far fewer unrelated texts share. Three shared shingles always meet one of these conditions.
3. Texts that meet in the index are compared by their sketches. Those that share as many of its
   shingles as texts of their sizes that link hang together as a family.
4. Within a family, in blocks again, the whole sets are compared exactly. The texts of a large
   family meet a few of its texts first. The largest class that this makes hangs together
   already, so its texts only meet those outside it.

Equal sets count as one text throughout. Blocks pass on which texts hang together, not every
pair, so large groups of copies cost no more output than small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.ragged import slices, text_bytes
from possum.llm.shingles import shingle_set
from possum.llm.tables import connected_components, guest_blocks, stored

PREFIX = 16
SKETCH = 32
#: How often the sketches of a pair at the threshold may share fewer shingles than asked for.
MISSED = 1e-7
#: A shingle in the prefixes of at most RARE texts is rare; one with more than COMMON texts
#: outside its largest known family is very frequent.
RARE = 32
COMMON = 1000
SKETCH_BLOCK = 1000
SET_BLOCK = 400
#: Texts of a family larger than a block that all others meet first, on average.
HUBS = 32
#: Families smaller than this are compared several at a time.
SMALL_FAMILY = 50


def _least_shared(union: int) -> int:
    """How many sketch shingles two texts that link share, if their sets have ``union`` shingles together."""
    drawn, both, below = min(union, SKETCH), -(-3 * union // 4), 0
    for shared in range(drawn + 1):
        below += comb(both, shared) * comb(union - both, drawn - shared)
        if below > MISSED * comb(union, drawn):
            return shared
    return drawn


#: The same by size of the union; larger ones ask for as much as the last, which is near the limit.
LEAST_SHARED = np.array([_least_shared(union) for union in range(1001)])


def may_link(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` shingles whose sketches have ``shared`` in common can link.

    Sets that link have a union of at most 4/7 of their sizes together. Small sets are their own
    sketches, so for them this asks for nearly what the whole comparison does.
    """
    union = np.minimum(4 * (a + b) // 7, len(LEAST_SHARED) - 1)
    return (shared >= LEAST_SHARED[union]) & (4 * np.minimum(a, b) >= 3 * np.maximum(a, b))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            raw = data.tobytes()
            sizes, digests, sketches = [], [], []
            for start, end in zip(offsets[:-1], offsets[1:]):
                shingles = shingle_set(raw[start:end])
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                sketches.append(shingles[:SKETCH].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*part.select(["row", "doc_id", "text_hash"]).columns, pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                names=["row", "doc_id", "text_hash", "n_shingles", "digest", "sketch"])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.frombuffer(x, dtype=np.int64)[:PREFIX] for x in batch.column("sketch").to_pylist()]
        texts = np.repeat(batch.column("text_id").to_numpy(), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(texts)], names=["entry", "text_id"])


def shared_counts(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Number of values that each of ``sets`` shares with each of ``others``."""
    def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])

    (values, row), (other_values, other_row) = flat(sets), flat(others)
    if sets is others:  # values of one set alone matter only for its own size
        common, times = np.unique(values, return_counts=True)
        common = common[times > 1]
    else:
        common = np.intersect1d(values, other_values)
    counts = np.zeros((len(sets), len(others)), dtype=np.float32)
    if not len(common):
        return counts
    at, other_at = np.searchsorted(common, values), np.searchsorted(common, other_values)
    hit = common[np.minimum(at, len(common) - 1)] == values
    other_hit = common[np.minimum(other_at, len(common) - 1)] == other_values
    at, row, other_at, other_row = at[hit], row[hit], other_at[other_hit], other_row[other_hit]
    width = max(1, 20_000_000 // (len(sets) + len(others)))  # columns at once, to bound memory
    for start in range(0, len(common), width):
        left = np.zeros((len(sets), min(width, len(common) - start)), dtype=np.float32)
        right = np.zeros((len(others), left.shape[1]), dtype=np.float32)
        inside, other_inside = (at // width) == start // width, (other_at // width) == start // width
        left[row[inside], at[inside] - start] = 1
        right[other_row[other_inside], other_at[other_inside] - start] = 1
        counts += left @ right.T
    return counts


def hanging_together(ids: np.ndarray, linked: np.ndarray, columns: np.ndarray) -> pd.DataFrame:
    """Links from each id to the smallest one that it hangs together with inside this block.

    ``linked[i, j]`` tells whether ``ids[i]`` and ``columns[j]`` link.
    """
    some, others = linked.any(axis=1), linked.any(axis=0)  # most have no link at all
    ids, columns, linked = ids[some], columns[others], linked[np.ix_(some, others)]
    nodes, at = np.unique(np.concatenate((ids, columns)), return_inverse=True)
    rows, cols = at[:len(ids)], at[len(ids):]
    root, none = np.arange(len(nodes)), len(nodes)
    while True:
        least = root.copy()
        low = np.where(linked, root[cols], none).min(axis=1, initial=none)
        np.minimum.at(least, root[rows], low)
        np.minimum.at(least, rows, low)
        low = np.where(linked, root[rows][:, None], none).min(axis=0, initial=none)
        np.minimum.at(least, root[cols], low)
        np.minimum.at(least, cols, low)
        least = least[least]
        if (least == root).all():
            break
        root = least
    moved = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})


def _linked_in_block(rows: pd.DataFrame, sets: list[np.ndarray], sizes: np.ndarray, link: Callable) -> pd.DataFrame:
    """Compare the lower with the higher block of a pair, or one block with itself."""
    low, high = (np.flatnonzero(rows["block"] == rows[side].iloc[0]) for side in ("low", "high"))
    if not len(low) or not len(high):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    left = [sets[k] for k in low]
    right = left if rows["low"].iloc[0] == rows["high"].iloc[0] else [sets[k] for k in high]
    ids = rows["text_id"].to_numpy()
    linked = link(shared_counts(left, right), sizes[low][:, None], sizes[high][None, :])
    return hanging_together(ids[low], linked, ids[high])


def _similar_sketches(rows: pd.DataFrame) -> pd.DataFrame:
    sketches = [np.frombuffer(x, dtype=np.uint64) for x in rows["sketch"]]
    return _linked_in_block(rows, sketches, rows["size"].to_numpy(), may_link)


def _similar_sets(rows: pd.DataFrame) -> pd.DataFrame:
    sets = [shingle_set(x.encode("utf-8")) for x in rows["text"]]
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    return _linked_in_block(rows, sets, sizes, lambda shared, a, b: 100 * shared >= 75 * (a + b - shared))


def near_copies(docs: DataFrame) -> DataFrame:
    """Class of near copies of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead
    to, itself included. A text that is null or has no words links with nothing. Rows that share
    a doc_id are compared one by one; a null doc_id comes before all others. Other columns are
    ignored.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    texts = docs.select(doc_id.alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _signatures, "row long, doc_id long, text_hash long, n_shingles long, digest binary, sketch binary"), "signatures")
    # one text for each distinct set
    sets = stored(rows.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("text_id"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
        F.min("sketch").alias("sketch"), F.min("n_shingles").alias("size")), "shingle-sets")

    families = _bundled(connected_components(_alike(sets)))
    # only texts of families are compared whole; they are taken out once
    members = families.select("text_id").join(sets.select("text_id", "first.*"), "text_id")
    whole = stored(texts.join(members, ["doc_id", "text_hash"]).select("text_id", "text").dropDuplicates(["text_id"]), "family-texts")
    classes = _classes(families, whole).withColumnRenamed("node", "text_id")

    named = sets.join(classes, "text_id", "left").withColumn("class", F.coalesce("component", "text_id"))
    least = named.groupBy("class").agg(F.min("first.doc_id").alias("component_id"))
    named = named.join(least, "class").select("digest", "component_id")
    return rows.join(named, "digest", "left").select(
        _or_null("doc_id").alias("doc_id"), "n_shingles",
        _or_null(F.coalesce("component_id", "doc_id")).alias("component_id"))


def _classes(families: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of ``families`` that links between whole sets connect: ``node`` and ``component``."""
    hub = F.pmod(F.hash("text_id"), F.ceil(F.col("members") / HUBS)) == 0
    blocks = guest_blocks(families, "component", "text_id", (F.col("members") <= SET_BLOCK) | hub, SET_BLOCK)
    known = connected_components(_linked_sets(blocks, "component", texts))
    large = families.where(F.col("members") > SET_BLOCK)
    if large.isEmpty():
        return known
    apart = stored(_with_largest(large.join(known.select(F.col("node").alias("text_id"), F.col("component").alias("class")), "text_id", "left").select(
        F.col("component").alias("entry"), "text_id", F.coalesce("class", "text_id").alias("family"))), "apart")
    if apart.isEmpty():
        return known
    blocks = guest_blocks(apart, "entry", "text_id", F.col("family") != F.col("largest"), SET_BLOCK)
    return connected_components(_linked_sets(blocks, "entry", texts).unionByName(
        known.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _linked_sets(blocks: DataFrame, group: str, texts: DataFrame) -> DataFrame:
    """Links between the whole sets of the texts that meet in ``blocks``."""
    return blocks.select(group, "low", "high", "block", "text_id").join(texts, "text_id").groupBy(group, "low", "high").applyInPandas(
        _similar_sets, "a long, b long")


def _or_null(doc_id: str | F.Column) -> F.Column:
    return F.nullif(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-2**63))


def _bundled(families: DataFrame) -> DataFrame:
    """Families by ``text_id``, small ones put together under one negative number, with their ``members``."""
    families = stored(families.withColumnRenamed("node", "text_id"), "families")
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    bundles = max(1, families.count() // (4 * SMALL_FAMILY))
    bundle = -1 - F.pmod(F.xxhash64("component"), F.lit(bundles))
    return families.join(sizes, "component").select(
        "text_id", F.when(F.col("members") < SMALL_FAMILY, bundle).otherwise(F.col("component")).alias("component"), "members")


def _alike(sets: DataFrame) -> DataFrame:
    """Links between texts with similar sketches, found through the index of prefixes."""
    sketches = sets.select("text_id", "sketch", "size")
    entries = sketches.mapInArrow(_prefixes, "entry long, text_id long")
    seen = entries.groupBy("entry").agg(F.count("*").alias("seen")).where("seen > 1")
    entries = stored(entries.join(seen, "entry"), "index-entries")

    rare = entries.where(F.col("seen") <= RARE)
    met = (rare.select("entry", F.col("text_id").alias("a")).join(rare.select("entry", F.col("text_id").alias("b")), "entry")
           .where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared")).where("shared > 1"))

    often = entries.where(F.col("seen") > RARE).select("entry", "text_id")
    hubs = often.groupBy("entry").agg(F.min("text_id").alias("b"))
    near_hub = often.join(hubs, "entry").where("text_id <> b").select(F.col("text_id").alias("a"), "b").distinct()
    known = connected_components(_alike_pairs(near_hub, sketches))

    index = _with_largest(often.join(known.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "entry", "text_id", F.coalesce("component", "text_id").alias("family")))
    index = stored(index, "open-entries")
    common = index.where(F.col("foreign") > COMMON).groupBy("text_id", "family").agg(
        F.sort_array(F.collect_list("entry")).alias("all"))
    pairs = (common.select("text_id", "family", "all", F.posexplode("all").alias("place", "one"))
             .select("text_id", "family", "one", F.explode(F.expr("slice(all, place + 2, size(all))")).alias("two"))
             .select(F.xxhash64("one", "two").alias("entry"), "text_id", "family"))
    index = stored(index.where(F.col("foreign") <= COMMON).unionByName(_with_largest(pairs)), "index")
    blocks = guest_blocks(index, "entry", "text_id", F.col("family") != F.col("largest"), SKETCH_BLOCK)
    found = blocks.select("entry", "text_id", "block", "low", "high").join(sketches, "text_id").groupBy(
        "entry", "low", "high").applyInPandas(_similar_sketches, "a long, b long")
    return (_alike_pairs(met, sketches).unionByName(found)
            .unionByName(known.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _with_largest(index: DataFrame) -> DataFrame:
    """Add the ``largest`` known family of each entry and the number of ``foreign`` texts outside it.

    That family meets the foreign texts, but not itself. Entries without foreign texts go: all
    their texts hang together already.
    """
    families = index.groupBy("entry", "family").agg(F.count("*").alias("texts")).groupBy("entry").agg(
        F.sum("texts").alias("seen"), F.max(F.struct("texts", "family")).alias("top"))
    return index.join(families.select("entry", F.col("top.family").alias("largest"), (F.col("seen") - F.col("top.texts")).alias("foreign"))
                      .where("foreign > 0"), "entry")


def _alike_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of texts whose sketches are similar."""
    return (pairs.join(sketches.select(F.col("text_id").alias("a"), F.col("sketch").alias("one"), F.col("size").alias("size_one")), "a")
            .join(sketches.select(F.col("text_id").alias("b"), F.col("sketch").alias("two"), F.col("size").alias("size_two")), "b")
            .mapInArrow(_similar_pairs, "a long, b long"))


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches ``one`` and ``two`` are similar."""
    for batch in batches:
        sketches = [[np.frombuffer(x, dtype=np.uint64) for x in batch.column(c).to_pylist()] for c in ("one", "two")]
        shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sketches)], dtype=np.int64)
        alike = may_link(shared, *(batch.column(c).to_numpy() for c in ("size_one", "size_two")))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
