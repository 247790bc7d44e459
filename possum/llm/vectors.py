"""Near copies among vectors: spherical k-means cells and blocked cosine products.

Equal vectors count as one. A bounded sample fits the cell centres; every vector belongs to the
cell of its nearest centre. Two vectors in different cells lie on different sides of the plane
between the centres, so one of them is within half their distance of it: a vector is also a
guest in every cell whose plane is that near. Products are taken in double precision between the
members of a cell and between members and guests, never between guests, in blocks, so a crowded
cell is never one task.

The reach of a guest is half the longest difference of two linked vectors, so no link is missed.
Vectors of different lengths have no cosine; each length has cells of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.near_copies import hanging_together
from possum.llm.tables import connected_components, guest_blocks, stored

SAMPLE = 20_000
BLOCK = 3000
#: Most products of vectors and centres that are taken at once, to bound memory.
DEALT = 1_000_000


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors, in double precision, of a column of lists that are equally long."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def fit_cells(sample: pa.ChunkedArray, total: int) -> dict[int, tuple[int, np.ndarray]]:
    """Number of the first cell and the centres for each length of vector in ``sample``.

    ``total`` is the number of all vectors; lengths get cells by their share of the sample.
    """
    cells, first = {}, 0
    widths = pc.list_value_length(sample).to_numpy()
    for width, count in zip(*np.unique(widths, return_counts=True)):
        own = _unit(sample.filter(pa.array(widths == width)))
        centres = spherical_kmeans(own, max(1, min(int(np.sqrt(total * count / len(widths)) / 2), len(own))))
        cells[int(width)] = (first, centres)
        first += len(centres)
    return cells


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and class of every row of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of at least ``threshold``),
    ``component_id`` (smallest vec_id that links lead to) and ``kept`` (whether that is the row
    itself). Vectors that are null, empty or zero or hold null or non-finite components link with
    nothing, and others only with vectors of their length. Rows that share a vec_id are compared
    one by one. Other columns are ignored.
    """
    real = F.expr("embedding is not null and size(embedding) > 0 "
                  "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) "
                  "and exists(embedding, x -> x <> 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.coalesce(real, F.lit(False))
    single = stored(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("times")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    sample = single.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toArrow()
    cells = fit_cells(sample["embedding"], single.count())
    reach = np.sqrt(2 - 2 * threshold) / 2

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column("embedding")).to_numpy()
            for width in np.unique(widths):
                # a length that the sample misses is rare and has one cell, numbered by the length
                first, centres = cells.get(int(width), (-int(width), np.zeros((1, width))))
                own = batch.filter(pa.array(widths == width))
                for start in range(0, own.num_rows, step := max(1, DEALT // len(centres))):
                    yield _visits(own.slice(start, step), first, centres, reach)

    def compare(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(_links_in_block(rows, threshold), preserve_index=False)

    dealt = stored(single.select("node", "embedding").mapInArrow(deal, "cell int, node long, home int, first int, visits binary"), "cells")
    blocks = guest_blocks(dealt, "cell", "node", F.col("home") == F.col("cell"), BLOCK).join(single.select("node", "times", "embedding"), "node")
    found = stored(blocks.groupBy("cell", "low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    classes = connected_components(found.where("a <> b").select("a", "b"))
    named = (single.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(least, "component").select(
        F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), "component_id")
    linked = rows.where(usable).join(known, F.col("embedding") == F.col("same")).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _visits(vectors: pa.RecordBatch, first: int, centres: np.ndarray, reach: float) -> pa.RecordBatch:
    """The cells that each vector belongs to or is a guest in; ``first`` is the number of the first.

    Every row also carries all of its vector's cells, as one bit each.
    """
    near = _unit(vectors.column("embedding")) @ centres.T
    home = near.argmax(axis=1)
    gap = near[np.arange(len(home)), home][:, None] - near
    inside = gap <= reach * np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0)) + 1e-9  # rounding
    inside[np.arange(len(home)), home] = True
    row, cell = np.nonzero(inside)
    visits = pa.array([x.tobytes() for x in np.packbits(inside, axis=1)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(first + cell, pa.int32()), vectors.column("node").take(pa.array(row)), pa.array(first + home[row], pa.int32()),
         pa.array(np.full(len(row), first), pa.int32()), visits.take(pa.array(row))], names=["cell", "node", "home", "first", "visits"])


def _links_in_block(rows: pa.Table, threshold: float) -> pd.DataFrame:
    """Number of links of each vector that this pair of blocks counts, and whom it hangs with."""
    cell, low, high = (rows[c][0].as_py() for c in ("cell", "low", "high"))
    block, home, ids, times = (rows[c].to_numpy() for c in ("block", "home", "node", "times"))
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    unit = _unit(rows["embedding"])
    linked = unit[left] @ unit[right].T >= threshold
    if low == high:
        np.fill_diagonal(linked, False)
    some, others = linked.any(axis=1), linked.any(axis=0)
    left, right, linked = left[some], right[others], linked[np.ix_(some, others)]
    # a member that is a guest in its guest's home meets it there too: the lower of both cells counts
    counted = linked.copy()
    lower, place = np.flatnonzero(home[right] < cell), home[right] - rows["first"][0].as_py()
    for k, visits in enumerate(rows["visits"].take(pa.array(left)).to_pylist()):
        counted[k, lower] &= np.unpackbits(np.frombuffer(visits, dtype=np.uint8))[place[lower]] == 0
    links = np.zeros(len(rows), dtype=np.int64)
    links[left] = counted @ times[right]
    if low != high:
        links[right] = times[left] @ counted
    roots = hanging_together(ids[left], linked, ids[right])
    some = links > 0
    return pd.concat([roots.assign(links=0), pd.DataFrame({"a": ids[some], "b": ids[some], "links": links[some]})])
