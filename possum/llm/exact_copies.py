"""Exact copies of texts, with very frequent texts settled before the shuffle.

Texts are equal when they are identical after every run of ASCII white space becomes one space;
a null text counts as empty. Each text is read once into a table of digests. A bounded summary
of every partition (Misra-Gries counters) names the digests that may be frequent; their exact
counts are taken, and the winners are broadcast, so their rows are settled where they are. Only
the other digests, none of which is frequent, are shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.tables import keeping_columns, stored

#: Counters of a summary: a digest of more than 1/COUNTERS of all rows is always found.
COUNTERS = 1000


def text_digest(text: str | F.Column) -> F.Column:
    """SHA-256 of the text with white space made single spaces, as lowercase hex."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), 256)


def frequent_counters(counts: pd.Series, most: int) -> pd.Series:
    """Misra-Gries reduction: at most ``most`` counters, each lowered by the same amount."""
    if len(counts) <= most:
        return counts
    counts = counts - counts.nlargest(most + 1).iloc[-1]
    return counts[counts > 0]


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kept = pd.Series(dtype="int64")
    for batch in batches:
        kept = frequent_counters(kept.add(batch["digest"].value_counts(), fill_value=0), COUNTERS)
    yield pd.DataFrame({"digest": kept.index.astype(object), "seen": kept.astype("int64").values})


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which row of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (smallest doc_id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. Exactly one row of a group is kept: a null doc_id comes after
    all others, and of rows that share the smallest doc_id one is chosen. An empty table gives
    an empty result; other columns are ignored.
    """
    digests = stored(docs.select(F.col("doc_id").cast("long"), text_digest("text").alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    likely = (digests.select("digest").mapInPandas(_summaries, "digest string, seen long")
              .groupBy("digest").agg(F.sum("seen").alias("seen"))
              .orderBy(F.desc("seen"), "digest").limit(COUNTERS))
    # at most COUNTERS rows of exact counts
    winners = (digests.join(F.broadcast(likely.select("digest")), "digest")
               .groupBy("digest").agg(F.count("*").alias("group_size"), F.min(rank).alias("first")))
    winners = stored(winners, "frequent-digests")
    settled = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
              .withColumn("group_size", F.count("*").over(group))
              .withColumn("first", F.min(rank).over(group)))
    return settled.unionByName(others).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, one of each group of equal texts."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    kept = exact_copies(docs).where("kept").select(key.alias("_id"), F.col("text_sha256").alias("_digest"))
    # rows that repeat both doc_id and text met the same kept row
    repeated = Window.partitionBy("_id", "_digest").orderBy("_id")
    return keeping_columns(docs, lambda rows: rows.withColumn("_id", key).join(kept, "_id").where(text_digest("text") == F.col("_digest"))
                           .withColumn("_copy", F.row_number().over(repeated)).where("_copy = 1").select(rows.columns))
