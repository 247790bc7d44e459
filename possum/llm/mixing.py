"""Mixing of sources to target shares by entropy balancing, in DataFrame functions only.

Every document gets a rate, the expected number of its copies. Among all rates whose words add
up to the target of every source, entropy balancing takes those closest to one in relative
entropy, weighted by words: the exponential of a multiplier per source. The multipliers minimise a
convex dual, which Newton steps solve on one row of sums per source. With one target a source the
solution is the plain ratio of target to size, the same for all of its documents.

Rates become whole copies by a threshold on a hash of the document: everyone gets the whole
part of the rate, and documents below the threshold one copy more. The threshold is searched on
sums per hash bucket, first over coarse and then over fine buckets, so no source is ever gathered
or sorted in one task. What the last document leaves open is filled from the documents above the
threshold in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.tables import stored

#: Bits of the document hash that each search step looks at.
STEP_BITS = 10
STEPS = 4


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in order of their name, null last, get ``weights`` in turn and share ``total`` times
    all words by weight. No target exceeds ``most`` times its source; the excess is shared anew by
    weight among the others. ``sizes`` has one row per source.

    The final targets are ``min(most * size, weight * level)``: sources are capped in order of
    size per weight, and ``level`` is what the rest share. The windows hold one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    order = everything.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    share = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", share)
              .withColumn("ratio", F.col("source_size") * most / F.col("weight"))
              .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(total)))
              .withColumn("capped", F.coalesce(F.sum(F.col("source_size") * most).over(order), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0)))
              .withColumn("level", (F.col("words") - F.col("capped")) / F.col("open")))
    # the first source, by ratio, that its share does not fill sets the level of all after it
    level = F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return ranked.withColumn("final", level).select(
        "source", "source_size",
        F.least(F.col("source_size") * most, F.coalesce(F.col("weight") * F.col("final"), F.col("source_size") * most)).alias("target"))


def balancing_rates(targets: DataFrame, steps: int = 60) -> DataFrame:
    """Adds ``rate``, the copies per document of each source, by Newton steps on the dual.

    The dual of a source is ``size * exp(x) - target * x``. A step is cut at one, which keeps it
    from overshooting where the dual is flat.
    """
    step = "x + greatest(-1D, least(1D, target / (source_size * exp(x)) - 1))"
    solved = F.expr(f"aggregate(sequence(1, {int(steps)}), 0D, (x, i) -> {step})")
    return targets.withColumn("rate", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.exp(solved)).otherwise(0.0))


def _below(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Threshold per source on ``ticket`` below which the sizes add up to nearly ``need``.

    Each step sums the sizes per bucket of the next ``STEP_BITS`` bits inside the bucket where the
    running sum passes ``need``. ``docs`` has ``source_key``, ``ticket``, ``size``; ``wanted`` has
    ``source_key``, ``need``. Returns ``source_key``, ``low`` and ``rest``, the words still open.
    """
    found = wanted.select("source_key", F.lit(0).cast("long").alias("low"), F.col("need").alias("rest"))
    for step in range(1, STEPS + 1):
        width = 2 ** (STEP_BITS * (STEPS - step))
        span = width * 2 ** STEP_BITS
        inside = docs.join(F.broadcast(found), "source_key").where(
            (F.col("ticket") >= F.col("low")) & (F.col("ticket") < F.col("low") + span))
        sums = inside.groupBy("source_key", "low", "rest", F.floor((F.col("ticket") - F.col("low")) / width).alias("bucket")).agg(
            F.sum("size").alias("size"))
        running = Window.partitionBy("source_key").orderBy("bucket")
        passed = (sums.withColumn("sum", F.sum("size").over(running))
                  .groupBy("source_key", "rest")
                  .agg(F.min(F.when(F.col("sum") > F.col("rest"), F.struct("bucket", (F.col("sum") - F.col("size")).alias("sum")))).alias("at"),
                       F.max("sum").alias("all"))
                  .select("source_key", "at", "all"))
        # a bucket range that holds no document leaves its source as it is
        found = stored(found.join(passed, "source_key", "left").select(
            "source_key",
            F.when(F.col("all").isNull(), F.col("low"))
            .when(F.col("at").isNull(), F.col("low") + span)
            .otherwise(F.col("low") + F.col("at.bucket") * width).cast("long").alias("low"),
            (F.col("rest") - F.coalesce(F.col("at.sum"), F.col("all"), F.lit(0))).alias("rest")), "thresholds")
    return found


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """Copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) that meet the targets.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``rate``,
    ``copies`` and ``taken`` (``copies * size``). No document is taken more than ``most`` times,
    rounded up. The choice depends on doc_id and text alone, so reruns agree. Null texts have no
    words and count as taken once.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long"), "source", F.to_json(F.struct("source")).alias("source_key"), word_count("text").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2 ** (STEP_BITS * STEPS))).alias("ticket")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = stored(balancing_rates(source_targets(sources, weights, total, most))
                   .withColumn("source_key", F.to_json(F.struct("source"))).drop("source"), "rates")
    # whole copies for all; the rest of the target goes to those below the threshold
    open_words = F.col("target") - F.floor(F.col("rate") + 1e-9) * F.col("source_size")
    first = _below(sized, rates.select("source_key", F.greatest(open_words, F.lit(0.0)).alias("need")))
    marked = sized.join(F.broadcast(first.select("source_key", "low", "rest")), "source_key")
    # smaller documents above the threshold fill what is left
    small = marked.where((F.col("ticket") >= F.col("low")) & (F.col("size") <= F.col("rest")) & (F.col("size") > 0))
    second = _below(small.select("source_key", "ticket", "size"), first.select("source_key", F.col("rest").alias("need")))
    extra = (F.col("ticket") < F.col("low")) | ((F.col("size") <= F.col("rest")) & (F.col("ticket") < F.coalesce("fill", F.lit(0))))
    return (marked.join(F.broadcast(second.select("source_key", F.col("low").alias("fill"))), "source_key", "left")
            .join(F.broadcast(rates), "source_key")
            .withColumn("copies", (F.floor(F.col("rate") + 1e-9) + F.when(extra, 1).otherwise(0)).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "rate", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
