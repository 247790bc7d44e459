"""Change processing: merging the order-line and price feeds into the base tables and keeping
the derived product-buyers table current.

The store applied each change in a row trigger. Here a whole batch of changes is merged at
once with set operations. Order lines evolve independently per (order, product) pair, so the
final state of a pair follows from two aggregates over its changes: the last delete, and the
first insert after it. Replayed copies of a change repeat the whole row, so they never alter
those aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.labels import buyer_entry
from possum.operators.relational import buyers_strings
from possum.plans.pos import PosTables

PAIR = ["order_id", "product_id"]


def number_of(changes: DataFrame) -> list[str]:
    """The columns that number a change: ``seq``, after the place of its feed where feeds are joined."""
    return ["feed", "seq"] if "feed" in changes.columns else ["seq"]


def joined_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Several change feeds as one, in which every change of a feed comes before those of the next.

    ``feed`` is the place of a change's feed; its number there is kept.
    """
    placed = [feed.withColumn("feed", F.lit(place)) for place, feed in enumerate(feeds)]
    return reduce(DataFrame.unionByName, placed)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change number (replayed copies are identical rows)."""
    return changes.dropDuplicates(number_of(changes))


def net_line_changes(changes: DataFrame) -> DataFrame:
    """The last change (by change number, not time) per order line, with the number of
    distinct changes the line had. A partial aggregation per pair."""
    return changes.groupBy(*PAIR).agg(
        F.max_by(F.struct("op", "quantity", "ts"), "seq").alias("last"),
        F.count_distinct("seq").alias("changes"),
    ).select(*PAIR, "last.op", "last.quantity", "last.ts", "changes")


@dataclass(frozen=True)
class LineMerge:
    """Result of merging line changes: the new Orderline and the pairs whose line changed."""

    orderline: DataFrame
    touched: DataFrame


def kept_line_changes(changes: DataFrame) -> DataFrame:
    """The changes that can still decide a line: its last delete and every insert after it.

    What a change feed leaves behind is this table. Adding later changes to it and keeping again
    gives the same as keeping from all changes at once, in whatever order they arrive: a late
    delete may uncover any insert that came after it, so all of those stay.
    """
    number, columns = F.struct(*number_of(changes)), [*number_of(changes), "op", *PAIR, "quantity"]
    last_delete = changes.groupBy(*PAIR).agg(F.max(F.when(F.col("op") == "delete", number)).alias("last_delete"))
    deciding = F.col("last_delete").isNull() | (number >= F.col("last_delete"))
    return changes.select(columns).join(last_delete, PAIR, "inner").filter(deciding).select(columns).distinct()


def line_change_summary(kept: DataFrame) -> DataFrame:
    """Per changed pair of ``kept_line_changes``: its last delete and the first insert after it
    (or its first insert when it had no delete). One aggregation that combines map-side."""
    number = F.struct(*number_of(kept))
    insert = F.when(F.col("op") == "insert", F.struct(number.alias("number"), "quantity"))
    return kept.groupBy(*PAIR).agg(
        F.max(F.when(F.col("op") == "delete", number)).alias("last_delete"),
        F.min(insert).alias("ins"),
    ).select(*PAIR, "last_delete", F.col("ins.number").alias("insert_number"),
             F.col("ins.quantity").alias("insert_quantity"))


def resolve_lines(pos: PosTables, initial: DataFrame, summary: DataFrame) -> DataFrame:
    """Final state of every pair in ``summary``, from its line in ``initial`` (the Orderline
    before any of the summarized changes) and its summary.

    A pair whose order or product does not exist never gains a line. Otherwise: after a
    delete the line exists only if an insert came after it; without a delete, an existing
    line stays as it was and a missing one is added by the first insert. Returns pair,
    ``before`` / ``quantity_before`` (in ``initial``) and ``after`` / ``quantity_after``.
    """
    orders = pos.order.select(F.col("id").alias("order_id"), F.lit(True).alias("_order"))
    products = pos.product.select(F.col("id").alias("product_id"), F.lit(True).alias("_product"))
    summary = (
        summary.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .withColumn("valid", F.col("_order").isNotNull() & F.col("_product").isNotNull())
        .drop("_order", "_product")
    )
    current = initial.withColumn("_present", F.lit(True))
    merged = current.join(summary, PAIR, "full_outer")
    present = F.col("_present").isNotNull()
    has_delete = F.col("last_delete").isNotNull()
    inserted = F.col("insert_number").isNotNull() & F.col("valid")
    exists_after = (
        F.when(has_delete, inserted)
        .when(present, F.lit(True))
        .otherwise(F.coalesce(inserted, F.lit(False)))
    )
    quantity_after = (
        F.when(has_delete, F.col("insert_quantity"))
        .when(present, F.col("quantity"))
        .otherwise(F.col("insert_quantity"))
    )
    return merged.select(
        *PAIR,
        present.alias("before"),
        F.col("quantity").alias("quantity_before"),
        exists_after.alias("after"),
        F.when(exists_after, quantity_after).cast("int").alias("quantity_after"),
    )


def changed_pairs(states: DataFrame) -> DataFrame:
    """Pairs whose line appeared, disappeared or changed quantity."""
    return states.filter(
        (F.col("before") != F.col("after"))
        | (F.col("before") & F.col("after")
           & ~F.col("quantity_before").eqNullSafe(F.col("quantity_after")))
    ).select(*PAIR)


def apply_line_changes(pos: PosTables, changes: DataFrame) -> LineMerge:
    """Merge the line change feed into Orderline, changes applied in change-number order.

    An insert adds its line when the pair has no line and both its order and product exist;
    a delete removes the pair's line if there is one. Applying the same feed twice gives the
    same table. Orderline is shuffled once, by pair, in a full outer join with the per-pair
    summary of the changes.
    """
    states = resolve_lines(pos, pos.orderline, line_change_summary(kept_line_changes(changes)))
    orderline = states.filter("after").select(*PAIR, F.col("quantity_after").alias("quantity"))
    return LineMerge(orderline=orderline, touched=changed_pairs(states))


def previous_ops(changes: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """Adds ``previous_op``: the op of the pair's previous change by change number (NULL for
    its first change).

    A plain window over each pair would put a pair with a huge number of changes into one
    task. Instead the changes are cut into chunks of ``chunk`` consecutive change numbers: a
    window over (pair, chunk) gives the previous op inside a chunk, and a second, much smaller
    window over each pair's per-chunk last ops carries the op across chunk boundaries.
    """
    feed = number_of(changes)[:-1]
    chunked = changes.withColumn("_chunk", F.struct(*feed, F.floor(F.col("seq") / F.lit(chunk)).alias("chunk")))
    inside = Window.partitionBy(*PAIR, "_chunk").orderBy("seq")
    local = chunked.withColumn("_prev", F.lag("op").over(inside))
    across = Window.partitionBy(*PAIR).orderBy("_chunk")
    carried = (
        chunked.groupBy(*PAIR, "_chunk")
        .agg(F.max_by("op", "seq").alias("_last"))
        .withColumn("_carry", F.lag("_last").over(across))
        .select(*PAIR, "_chunk", "_carry")
    )
    return local.join(carried, [*PAIR, "_chunk"], "inner").withColumn(
        "previous_op", F.coalesce(F.col("_prev"), F.col("_carry"))
    ).drop("_chunk", "_prev", "_carry")


def rejected_line_changes(pos: PosTables, changes: DataFrame) -> DataFrame:
    """Every change that the merge does not apply, with its reason.

    Reasons: ``order_missing`` / ``product_missing`` (insert of a line whose parent does not
    exist), ``line_exists`` (insert of a line already present) and ``line_missing`` (delete of
    a line that is not there). For a pair whose order and product exist, the line is present
    right after any insert and absent right after any delete, so its state before a change
    follows from the previous change alone (or from Orderline for the pair's first change).
    """
    changes = distinct_changes(changes)
    orders = pos.order.select(F.col("id").alias("order_id"), F.lit(True).alias("_order"))
    products = pos.product.select(F.col("id").alias("product_id"), F.lit(True).alias("_product"))
    lines = pos.orderline.select(*PAIR, F.lit(True).alias("_present"))
    facts = (
        previous_ops(changes)
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(lines, PAIR, "left")
    )
    is_insert = F.col("op") == "insert"
    valid = F.col("_order").isNotNull() & F.col("_product").isNotNull()
    before = F.when(F.col("previous_op").isNull(), F.col("_present").isNotNull()).otherwise(
        F.col("previous_op") == "insert")
    exists = valid & before
    reason = (
        F.when(is_insert & F.col("_order").isNull(), "order_missing")
        .when(is_insert & F.col("_product").isNull(), "product_missing")
        .when(is_insert & exists, "line_exists")
        .when(~is_insert & ~exists, "line_missing")
    )
    return facts.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *number_of(changes), "ts", "op", *PAIR, "quantity", "reason")


def accepted_inserts(pos: PosTables, changes: DataFrame) -> DataFrame:
    """Lines the merge adds when given only the insert rows: the first insert of each pair
    that has no line yet and whose order and product exist."""
    firsts = (
        changes.filter(F.col("op") == "insert")
        .groupBy(*PAIR)
        .agg(F.min(F.struct("seq", "quantity")).alias("ins"))
        .select(*PAIR, F.col("ins.quantity").alias("quantity"))
    )
    return (
        firsts.join(pos.order.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .join(pos.product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .join(pos.orderline.select(*PAIR), PAIR, "left_anti")
    )


def deleted_lines(pos: PosTables, changes: DataFrame) -> DataFrame:
    """Existing lines named by a delete row of the feed."""
    deletes = changes.filter(F.col("op") == "delete").select(*PAIR).distinct()
    return pos.orderline.join(deletes, PAIR, "left_semi")


def buyer_support(pos: PosTables, lines: DataFrame | None = None) -> DataFrame:
    """How many order lines (``lines``; default: all) make each customer a buyer of a product."""
    orders = pos.order.filter(F.col("customer_id").isNotNull()).select(F.col("id").alias("order_id"), "customer_id")
    lines = pos.orderline if lines is None else lines
    return lines.join(orders, "order_id", "inner").groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("lines"))


def support_changes(pos: PosTables, support: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Buyers of whose lines some came or went: ``lines`` after the change and ``before``."""
    delta = buyer_support(pos, added).unionByName(
        buyer_support(pos, removed).withColumn("lines", -F.col("lines"))).groupBy("product_id", "customer_id").agg(F.sum("lines").alias("delta"))
    before = F.coalesce("lines", F.lit(0))
    return delta.filter("delta != 0").join(support, ["product_id", "customer_id"], "left").select(
        "product_id", "customer_id", (before + F.col("delta")).alias("lines"), before.alias("before"))


def support_after(support: DataFrame, changed: DataFrame) -> DataFrame:
    """The support counts after ``support_changes``; counts of zero go."""
    return support.join(changed, ["product_id", "customer_id"], "left_anti").unionByName(
        changed.filter("lines > 0").select("product_id", "customer_id", "lines"))


def refresh_product_buyers(stored: DataFrame, pos: PosTables, support: DataFrame, changed: DataFrame) -> DataFrame:
    """The stored product-buyers table after a change of ``support`` (given as it is afterwards).

    Only products that won their first line of a customer or lost their last one get a new buyers
    string, from the counts alone; all other stored rows stay. Products not stored never appear.
    """
    touched = changed.filter("(before = 0) != (lines = 0)").select(F.col("product_id").alias("productID")).distinct()
    targets = stored.select("productID").join(touched, "productID", "left_semi")
    products = pos.product.join(targets.withColumnRenamed("productID", "id"), "id", "left_semi")
    buyers = support.join(targets.withColumnRenamed("productID", "product_id"), "product_id", "left_semi")
    entries = buyers.join(pos.customer.select(F.col("id").alias("customer_id"), "firstName", "lastName"), "customer_id", "inner").select(
        "product_id", "customer_id", buyer_entry().alias("entry"))
    refreshed = buyers_strings(products, entries)
    return stored.join(targets, "productID", "left_anti").unionByName(refreshed.select(stored.columns))


def _refreshed_buyers(stored: DataFrame, pos: PosTables, added: DataFrame, removed: DataFrame) -> DataFrame:
    support = buyer_support(pos)
    changed = support_changes(pos, support, added, removed)
    return refresh_product_buyers(stored, pos, support_after(support, changed), changed)


def refresh_buyers_on_insert(stored: DataFrame, pos: PosTables, changes: DataFrame) -> DataFrame:
    """Stored product-buyers table after the feed's accepted inserts are added."""
    return _refreshed_buyers(stored, pos, accepted_inserts(pos, changes), pos.orderline.limit(0))


def refresh_buyers_on_delete(stored: DataFrame, pos: PosTables, changes: DataFrame) -> DataFrame:
    """Stored product-buyers table after the feed's deletes of existing lines."""
    return _refreshed_buyers(stored, pos, pos.orderline.limit(0), deleted_lines(pos, changes))


def capture_price_history(updates: DataFrame) -> DataFrame:
    """Price-log rows: saves whose old and new price differ, NULL counting as a value."""
    return (
        distinct_changes(updates)
        .filter(~F.col("oldPrice").eqNullSafe(F.col("newPrice")))
        .select(F.col("seq").alias("id"), "oldPrice", "newPrice", "ts", "product_id")
    )


def apply_price_updates(product: DataFrame, updates: DataFrame) -> DataFrame:
    """Product with each price set to the new price of its latest save (by change number)."""
    latest = updates.groupBy("product_id").agg(
        F.max_by("newPrice", "seq").alias("_price"), F.lit(True).alias("_saved"))
    return product.join(latest.withColumnRenamed("product_id", "id"), "id", "left").select(
        "id", "name",
        F.when(F.col("_saved"), F.col("_price")).otherwise(F.col("currentPrice")).alias("currentPrice"),
        "availableQuantity",
    )


def price_change_summary(log: DataFrame) -> DataFrame:
    """Per product with logged changes: how many, first and last time, and the latest price."""
    return log.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("newPrice", "id").alias("last_price"),
    )


def saves_from_new_prices(product: DataFrame, saves: DataFrame) -> DataFrame:
    """Price saves with ``oldPrice`` filled in, for feeds that carry only the new price.

    The old price of a save is the new price of the product's previous save (by change
    number); the first save of a product takes the stored catalog price. The first save is
    found by its row number, not by a NULL previous value, because NULL is a valid price.
    The window is partitioned by product and ordered by change number.
    """
    saves = distinct_changes(saves)
    order = Window.partitionBy("product_id").orderBy("seq")
    catalog = product.select(F.col("id").alias("product_id"), F.col("currentPrice").alias("_catalog"))
    return (
        saves.withColumn("_n", F.row_number().over(order))
        .withColumn("_previous", F.lag("newPrice").over(order))
        .join(catalog, "product_id", "left")
        .select(
            "seq", "ts", "product_id",
            F.when(F.col("_n") == 1, F.col("_catalog")).otherwise(F.col("_previous")).alias("oldPrice"),
            "newPrice",
        )
    )


def late_line_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """Changes made earlier than a change of the same line that was numbered before them.

    ``feeds`` maps names to change feeds in the order in which their changes were numbered.
    ``latest_ts`` is the latest time among the line's earlier-numbered changes.
    """
    numbered = None
    for place, (name, changes) in enumerate(feeds.items()):
        part = distinct_changes(changes).select(
            F.lit(name).alias("feed"), F.lit(place).alias("place"), "seq", *PAIR, "op", "ts")
        numbered = part if numbered is None else numbered.unionByName(part)
    before = Window.partitionBy(*PAIR).orderBy("place", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return numbered.withColumn("latest_ts", F.max("ts").over(before)).filter(F.col("ts") < F.col("latest_ts")).drop("place")


def price_history_by_month(log: DataFrame) -> DataFrame:
    """Per product and month (in UTC): number of logged price changes, first and last price (by id)."""
    in_utc = F.to_utc_timestamp("ts", F.current_timezone())  # its local fields are those of UTC
    return log.groupBy("product_id", F.date_format(in_utc, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min_by("newPrice", "id").alias("first_price"),
        F.max_by("newPrice", "id").alias("last_price"))
