"""Prefix tree of conversations: which beginnings they share, and what sharing them saves.

A node stands for the first turns of at least one conversation, whatever follows. Conversations
travel as one digest of 16 bytes for each turn, so that those with the same beginning are
neighbours when sorted. The sorted conversations are dealt into ranges, and each range is read
once, in order, by one task.

A node can only lie in several ranges if it begins one of the paths that part them. The tree of
these paths, the skeleton, is small and known to every task. All other nodes are finished where
they are found; for skeleton nodes each range gives partial sums, which are added up afterwards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.tables import stored

TURN_BYTES = 16
SAMPLES_PER_RANGE = 32
IDS_PER_ROW = 50_000  # ids of a skeleton node's conversations that one row lists
_NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_ROWS = pa.schema([(name, pa.int64()) for name in (
    "skeleton", "above", "conv_id", "depth", "parent_conv_id", "size", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [("ends", pa.string())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's ``path``, the digests of its turns in a row, and ``sizes``, their bytes of text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    if a[:high * TURN_BYTES] == b[:high * TURN_BYTES]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[:middle * TURN_BYTES] == b[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle
    return low


class Skeleton:
    """The tree of the paths at which ranges begin; its nodes are numbered, parents first.

    ``numbers[k][d]`` is the node of the first d turns of the path at which range k begins. The
    first range begins with the root, node 0.
    """

    def __init__(self, starts: list[tuple[bytes, int]]):
        self.starts = [(b"", -2**63), *starts]
        self.numbers, self.parents, self.depths = [[0]], [-1], [0]
        for (before, _), (path, _) in zip(self.starts, self.starts[1:]):
            own = self.numbers[-1][:shared_turns(before, path) + 1]
            for depth in range(len(own), len(path) // TURN_BYTES + 1):
                self.parents.append(own[-1])
                self.depths.append(depth)
                own.append(len(self.parents) - 1)
            self.numbers.append(own)

    def range_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.starts, (path, conv_id)) - 1

    def nodes_of(self, part: int, path: bytes) -> list[int]:
        """The skeleton nodes among the beginnings of a path in range ``part``, by depth."""
        found = [self.numbers[k][:shared_turns(path, self.starts[k][0]) + 1] for k in (part, part + 1) if k < len(self.starts)]
        return max(found, key=len)


@dataclass(slots=True)
class _Node:
    depth: int
    size: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    children: list[dict] = field(default_factory=list)  # finished, but for this node's conv_id

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _finished(node: _Node, parent: _Node | None) -> Iterator[dict]:
    """Rows of a node that no later conversation of the range belongs to; its sums go to ``parent``."""
    if node.skeleton is not None:
        for k in range(0, len(node.ends), IDS_PER_ROW):
            yield {"skeleton": node.skeleton, "conv_id": node.ends[k], "ends": _joined(node.ends[k:k + IDS_PER_ROW])}
        yield {"skeleton": node.skeleton, "conv_id": node.conv_id, "size": node.size, "n_convs": node.n_convs,
               "n_children": node.n_children, "n_leaves": node.n_leaves, "saved_tokens": node.saved}
        return
    leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.size
    row = {"conv_id": node.conv_id, "depth": node.depth, "n_convs": node.n_convs, "n_children": node.n_children,
           "n_leaves": leaves, "saved_tokens": saved, "ends": sha256(_joined(node.ends).encode()).hexdigest()}
    for child in node.children:
        yield child | {"parent_conv_id": node.conv_id}
    parent.add(node.conv_id, node.n_convs)
    parent.n_children, parent.n_leaves, parent.saved = parent.n_children + 1, parent.n_leaves + leaves, parent.saved + saved
    if parent.skeleton is None:
        parent.children.append(row)
    else:
        yield row | {"above": parent.skeleton}


def range_nodes(skeleton: Skeleton, conversations: Iterator[tuple[int, int, bytes, list[int]]]) -> Iterator[dict]:
    """Rows of all nodes of sorted conversations: range, conv_id, path and sizes of each."""
    part, before, nodes = -1, b"", []
    for own_part, conv_id, path, sizes in conversations:
        shared = shared_turns(before, path) if own_part == part else -1
        while len(nodes) > shared + 1:
            node = nodes.pop()
            yield from _finished(node, nodes[-1] if nodes else None)
        if len(nodes) <= len(sizes):
            known = skeleton.nodes_of(own_part, path)
            for depth in range(len(nodes), len(sizes) + 1):
                nodes.append(_Node(depth, sizes[depth - 1] if depth else 0, known[depth] if depth < len(known) else None))
        nodes[-1].add(conv_id, 1)
        nodes[-1].ends.append(conv_id)
        part, before = own_part, path
    while nodes:
        node = nodes.pop()
        yield from _finished(node, nodes[-1] if nodes else None)


def _add_up(skeleton: Skeleton, parts: dict[int, dict]) -> list[tuple]:
    """Whole values of the skeleton's nodes from the sums of what is theirs alone."""
    found = {number: _Node(skeleton.depths[number], 0, number) for number in range(len(skeleton.parents))}
    for number in reversed(range(len(found))):
        node, own = found[number], parts.get(number)
        if own:
            if own["n_convs"]:
                node.add(own["conv_id"], own["n_convs"])
            node.size = own["size"]
            node.n_children, node.n_leaves, node.saved = node.n_children + own["n_children"], node.n_leaves + own["n_leaves"], node.saved + own["saved_tokens"]
        node.n_leaves, node.saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.size
        if number:
            parent = found[skeleton.parents[number]]
            parent.add(node.conv_id, node.n_convs)
            parent.n_children, parent.n_leaves, parent.saved = parent.n_children + 1, parent.n_leaves + node.n_leaves, parent.saved + node.saved
    return [(number, node.conv_id, node.depth, found[skeleton.parents[number]].conv_id if number else None, node.n_convs,
             node.n_children, node.n_leaves, node.saved) for number, node in found.items()]


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node over its ids, which come in order and are not gathered."""
    def rows() -> Iterator[tuple[int, str]]:
        for batch in batches:
            yield from zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist())

    for number, texts in groupby(rows(), key=lambda row: row[0]):
        digest = sha256(next(texts)[1].encode())
        for _, text in texts:
            digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_pydict({"skeleton": [number], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations, given as ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` names conversations (``conv_id``) that may have no turn. Each row is a node:
    ``conv_id``, the smallest of its conversations, in which turn number ``depth`` is the node's
    own; ``parent_conv_id``, that of the node above; ``n_convs``, how many conversations begin that
    way; ``n_children``; ``n_leaves``, the nodes without children from here down; ``saved_tokens``,
    the bytes of text that need not be read again when every node of the subtree is read once; and
    ``ends_sha256``, a digest of the ids of the conversations that end here.

    Turns go by ``turn``, null first; rows of the same turn by role and text, and repeated rows stay.
    Null roles and texts are empty. Rows without a conv_id belong to no conversation. Without
    conversations there is no node.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "paths")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted((bytes(row.path), row.conv_id) for row in paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLES_PER_RANGE * ranges)
                    .select("path", "conv_id").collect())
    skeleton = Skeleton(sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)} if sample else []))
    shared = spark.sparkContext.broadcast(skeleton)  # at most one path for each range

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.range_of(path, conv_id) for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.int32())], names=[*batch.schema.names, "part"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("part", "conv_id", "path", "sizes"))))
        found = range_nodes(shared.value, rows)
        while some := list(islice(found, 20_000)):
            yield pa.RecordBatch.from_pylist(some, schema=_ROWS)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, sizes array<int>, part int")
    nodes = stored(dealt.repartitionById(ranges, F.col("part")).sortWithinPartitions("part", "path", "conv_id").mapInArrow(
        read, "skeleton long, above long, conv_id long, depth long, parent_conv_id long, size long, n_convs long, n_children long, "
              "n_leaves long, saved_tokens long, ends string"), "nodes")
    tops = nodes.where("skeleton is not null")
    sums = tops.where("ends is null").groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), *[
        F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    parts = {row.skeleton: row.asDict() for row in sums.collect()}  # at most the skeleton's nodes
    whole = spark.createDataFrame(_add_up(skeleton, parts) if parts else [], (
        "skeleton long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"))
    ends = tops.where("ends is not null").select("skeleton", "conv_id", "ends").repartition("skeleton").sortWithinPartitions(
        "skeleton", "conv_id").mapInArrow(_digest_ends, "skeleton long, ends_sha256 string")
    finished = nodes.where("skeleton is null").withColumnRenamed("ends", "ends_sha256").join(
        F.broadcast(whole.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("_above"))), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    whole = whole.join(ends, "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return whole.select(_NODES).unionByName(finished.select(_NODES))
