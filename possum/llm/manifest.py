"""Tamper-evident manifest of a table: a hash tree over its rows.

Every row is a leaf. The leaves of one source form a tree in the order of their ids, and the
roots of all sources form the tree above them, so one root digest stands for the whole table, and
a row can be checked against it with the digests beside its path alone.

A row that was changed does not need a new tree. It starts a version that copies only the nodes
on the row's path and shares all others. Trees are cut into aligned blocks of three levels. A
block is built and its versions are continued where its rows are; what lies above it comes down
as one path for the block, so no task sees a tree's top with the versions of all rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.tables import stored

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NODES = "tree long, size long, place long, digest string"
# digests to the left and to the right of a path, in its run of nodes on each level
_PATHS = "tree long, block long, path array<struct<left: string, right: string>>, root string, subroot string"


def row_digest(values: list[F.Column]) -> F.Column:
    """Digest of a row's values: each as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number in the whole table by ``order``, and their ``part``.

    The rows are sorted in ranges; only the number of rows of each range meets in one task.
    """
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranges")
    ranges = ranges.select("*", F.shiftright("_at", 33).alias("part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (ranges.join(F.broadcast(before), "part")  # one row per range
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND(F.lit(2**33 - 1))).drop("_at", "_before"))


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """All levels of a block, from its lowest digests up to its one top node."""
    levels = [digests]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        row = levels[-1]
        levels.append([joined_digest("".join(row[i:i + FAN_OUT])) for i in range(0, len(row), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def _beside(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    """What stands beside the path from the node ``at`` of the lowest level to the block's top."""
    path = []
    for row in levels[:-1]:
        start = at - at % FAN_OUT
        path.append({"left": "".join(row[start:at]), "right": "".join(row[at + 1:start + FAN_OUT])})
        at //= FAN_OUT
    return path


def copied_path(digest: str, path: list[dict[str, str]]) -> list[str]:
    """The nodes that a version copies: all above a leaf of ``digest``, up to the root."""
    copied = []
    for level in path:
        digest = joined_digest(level["left"] + digest + level["right"])
        copied.append(digest)
    return copied


def _tops(block: pa.Table) -> pa.Table:
    """The top node of a block, as a node of the next round."""
    block = block.sort_by("place")
    size, place = block["size"][0].as_py(), block["place"][0].as_py()
    top = _levels(block["digest"].to_pylist(), size)[-1][0]
    return pa.table({"tree": [block["tree"][0].as_py()], "size": [-(-size // BLOCK)], "place": [place // BLOCK], "digest": [top]})


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Nodes of every round of blocks, and the one node of each tree that is left at the end."""
    rounds = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        rounds.append(nodes)
        nodes = stored(_in_blocks(nodes.select("tree", "size", "place", "digest")).applyInArrow(_tops, _NODES), "nodes")
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return rounds, nodes


def _in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))


def _split(block: pa.Table, above: pa.Table) -> pa.Table:
    """The path of every node of a block, which is the path of the block below that node."""
    block = block.sort_by("place")
    levels, outer = _levels(block["digest"].to_pylist(), block["size"][0].as_py()), above.to_pylist()[0]
    paths = [_beside(levels, k) + outer["path"] for k in range(len(block))]
    return pa.table({
        "tree": block["tree"], "block": block["place"],
        "path": pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
        "root": pa.array([outer["root"]] * len(block), pa.string()), "subroot": pa.array([outer["subroot"]] * len(block), pa.string())})


def _descend(rounds: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the blocks below the lowest of ``rounds``, from the path of the highest one's block."""
    for nodes in reversed(rounds):
        blocks = _in_blocks(nodes.select("tree", "size", "place", "digest"))
        paths = stored(blocks.cogroup(paths.groupBy("tree", "block")).applyInArrow(_split, _PATHS), "paths")
    return paths


def _versions(block: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf of a block with its proof and the version that starts from it as presented."""
    block = block.sort_by("place")
    leaves, outer = block["digest"].to_pylist(), above.to_pylist()[0]
    levels, proofs, versions = _levels(leaves, block["size"][0].as_py()), [], []
    upper = "".join(level["left"] + level["right"] for level in outer["path"])
    for k, shown in enumerate(block["presented"].to_pylist()):
        path = _beside(levels, k)
        proofs.append(joined_digest("".join(level["left"] + level["right"] for level in path) + upper))
        versions.append(copied_path(shown, path + outer["path"]))
    roots = [version[-1] if version else shown for version, shown in zip(versions, block["presented"].to_pylist())]
    changed = [version if shown != leaf else [] for version, shown, leaf in zip(versions, block["presented"].to_pylist(), leaves)]
    return pa.table({
        "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": [outer["subroot"]] * len(block), "root": [outer["root"]] * len(block),
        "proof_sha256": proofs, "folded_root": roots, "verified": [root == outer["root"] for root in roots],
        "copied": pa.array(changed, pa.list_(pa.string()))})


def hash_manifest(docs: DataFrame, presented: dict[str, F.Column] | None = None) -> DataFrame:
    """Manifest of ``docs``, with a check of every row as it is ``presented``.

    ``presented`` gives other values of some columns, as somebody shows them; by default rows are
    shown as they are. Returns for each row ``doc_id``, ``leaf`` (its digest), ``subroot`` and
    ``root`` (of its source and of the table), ``proof_sha256`` (digest of what stands beside its
    path), ``folded_root`` (the root that follows from the row as shown), ``verified`` (it is the
    true one) and ``copied`` (the nodes of the row's own version from its parent to the root;
    empty if the row is unchanged).

    Null values have a digest of their own; rows without a source are a source, the first one.
    Repeated rows are leaves of their own, beside each other. A table without rows has no manifest.
    """
    shown = {name: F.col(name) for name in COLUMNS} | (presented or {})
    leaves = docs.select(F.col("source").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
                         row_digest([F.col(name) for name in COLUMNS]).alias("digest"),
                         row_digest([shown[name] for name in COLUMNS]).alias("presented"))
    leaves = _numbered(stored(leaves, "digests"), ["source", "doc_id", "digest", "presented"])
    # a source is a run of places; its parts are combined before rows look up where it starts
    whole = Window.partitionBy("source")
    runs = leaves.groupBy("source", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"))
    leaves = stored(leaves.join(runs, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
                    .select("tree", "size", (F.col("place") - F.col("tree")).alias("place"), "doc_id", "digest", "presented"), "leaves")
    rounds, subroots = _climb(leaves)
    # the tree above: its leaves are the sources in order, which is the order of their first rows
    sources = _numbered(subroots.select("tree", F.col("digest")), ["tree"])
    n_sources = sources.count()
    top = stored(sources.select(F.lit(-1).cast("long").alias("tree"), F.lit(n_sources).cast("long").alias("size"), "place", "digest",
                                F.col("tree").alias("source_tree")), "sources")
    top_rounds, root = _climb(top)
    start = root.select("tree", F.col("place").alias("block"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"),
                        F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"))
    paths = _descend(top_rounds, start)
    paths = paths.drop("tree", "subroot").join(top.select(F.col("place").alias("block"), F.col("source_tree").alias("tree"), F.col("digest").alias("subroot")), "block").select(
        "tree", F.lit(0).cast("long").alias("block"), "path", "root", "subroot")
    paths = _descend(rounds[1:], paths)
    return _in_blocks(leaves).cogroup(paths.groupBy("tree", "block")).applyInArrow(
        _versions, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, copied array<string>")
