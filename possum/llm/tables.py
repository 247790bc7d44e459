"""Shared steps of the operators: stored working tables, blocks of large groups, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.session import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor and are not computed again.
    """
    spark = df.sparkSession
    path = work_root(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Links that one task contracts together, at 16 bytes each. No more than these always settle at once.
LINKS_AT_ONCE = 1_000_000
#: Columns of documents that operators read.
DOCUMENT = ("doc_id", "text", "source", "lang")


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)``, a choice or change of rows, with every column of ``docs`` as it was named.

    While the step runs, columns that it does not read have neutral names, so they never clash with
    those that it adds. The step returns the columns that it was given, in their order.
    """
    names = [name if name in DOCUMENT else f"extra{place}" for place, name in enumerate(docs.columns)]
    return step(docs.toDF(*names)).toDF(*docs.columns)


def guest_blocks(rows: DataFrame, group: str, member: str, own: F.Column, block_rows: int) -> DataFrame:
    """Deal each group out into pairs of blocks, so that no task needs a whole large group.

    Rows are dealt to blocks of about ``block_rows`` by a hash of ``member``. Each is repeated once
    per block that it meets, under the pair (``low``, ``high``) of its own block and the other one;
    ``block`` is its own. Guests of a group, rows that are not its ``own``, never meet: blocks of own
    rows come first, those of guests after them, and an own row meets every block of its group, a
    guest only the own ones. So ``low`` is always a block of own rows. Groups without own rows are
    left out.
    """
    sizes = rows.groupBy(group).agg(
        F.ceil(F.count_if(own) / block_rows).cast("int").alias("_own"),
        F.ceil(F.count_if(~own) / block_rows).cast("int").alias("_guests")).where("_own > 0")
    place = F.xxhash64(member)
    return (rows.join(sizes, group)
            .withColumn("block", F.when(own, F.pmod(place, F.col("_own"))).otherwise(
                F.col("_own") + F.pmod(place, F.greatest("_guests", F.lit(1)))).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_own") - 1 + F.when(own, F.col("_guests")).otherwise(0))))
            .withColumn("low", F.least("block", "_other"))
            .withColumn("high", F.greatest("block", "_other"))
            .drop("_own", "_guests", "_other"))


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node to the smallest one that it hangs together with among the links at hand.

    Up to ``LINKS_AT_ONCE`` links are taken together, which bounds the memory of a task.
    """
    def contract(links: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(links)
        nodes, at = np.unique(np.concatenate([rows["a"].to_numpy(), rows["b"].to_numpy()]), return_inverse=True)
        one, two = at[:rows.num_rows], at[rows.num_rows:]
        root = np.arange(len(nodes))
        while (root[one] != root[two]).any():
            np.minimum.at(root, np.maximum(root[one], root[two]), np.minimum(root[one], root[two]))
            while (root[root] != root).any():
                root = root[root]
        moved = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= LINKS_AT_ONCE:
            yield contract(held)
            held = []
    if held:
        yield contract(held)


def _settled(pairs: DataFrame) -> bool:
    """Whether every ``a`` has one link, and none to a node that links further."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        pairs.select(F.col("b").alias("node"), F.lit(0).alias("up")).distinct())
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where(
        (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("least") == 0))).isEmpty()


def _with_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of ``_contracted``, and one from every smallest node to itself."""
    for links in _contracted(batches):
        roots = pa.array(np.unique(links.column("b").to_numpy()), pa.int64())
        for ends in (links.columns, [roots, roots]):
            yield pa.RecordBatch.from_arrays(ends, names=["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` holds pairs ``a``, ``b`` of longs. Up to ``LINKS_AT_ONCE`` links are few enough for one
    task, which settles them without a shuffle. Of more links, each task first contracts those that
    it holds. Then each round moves every link towards the smallest neighbour of its ends, until few
    enough are left or all point from a node to the smallest node of its component; the number of
    rounds grows with the logarithm of the longest path. A round is two aggregations and two joins,
    written to the shared folder.
    """
    def kept(rows: DataFrame) -> DataFrame:
        return stored(rows.distinct().mapInArrow(_contracted, "a long, b long"), "links")

    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"), "links")
    if pairs.count() > LINKS_AT_ONCE:
        pairs = kept(pairs)
    while pairs.count() > LINKS_AT_ONCE:
        if _settled(pairs):
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # larger neighbours of a node move to its smallest neighbour
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct())
        # then smaller neighbours do, and the node itself
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = kept(smaller.unionByName(least.select("a", F.col("m").alias("b"))))
    return pairs.coalesce(1).mapInArrow(_with_roots, "node long, component long")
