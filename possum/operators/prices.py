"""Prices as they were at a moment in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.operators.changes import PAIR, kept_line_changes, line_change_summary, number_of
from possum.plans.pos import PosTables


def sold_at(lines: DataFrame, order: DataFrame, changes: DataFrame) -> DataFrame:
    """``lines`` with ``sold_at``: the time of the insert that each line stems from.

    ``changes`` are all changes merged into the lines so far, and ``lines`` has a boolean ``loaded``
    for those that were there before their first change. A line still standing from the load has
    midnight UTC of the day its order was placed.
    """
    number = F.struct(*number_of(changes))
    stems = line_change_summary(kept_line_changes(changes)).filter("insert_number is not null")
    times = changes.filter("op = 'insert'").select(*PAIR, number.alias("insert_number"), "ts").distinct()
    stems = stems.join(times, [*PAIR, "insert_number"], "inner").select(*PAIR, "ts", F.col("last_delete").isNotNull().alias("deleted"))
    placed = F.timestamp_seconds(F.unix_date("datePlaced") * F.lit(86400).cast("bigint"))
    inserted = F.col("ts").isNotNull() & (F.col("deleted") | ~F.col("loaded"))
    return (lines.join(stems, PAIR, "left").join(order.select(F.col("id").alias("order_id"), "datePlaced"), "order_id", "left")
            .select(*lines.columns, F.when(inserted, F.col("ts")).otherwise(placed).alias("sold_at")))


def prices_at(moments: DataFrame, log: DataFrame) -> DataFrame:
    """``price`` of each product at each of ``moments`` (``product_id``, ``at``), by the price log.

    ``price`` is a struct with the field ``value``, since NULL is a valid price: that of the last
    save not after the moment, or the old price of the first save if all are later. It is NULL for a
    product without saves. Each product is cut into months, and the last price of a month is
    carried on to later ones, so a product with very many saves and sales is not one task.
    """
    month = F.date_trunc("month", "at")
    saves = log.select("product_id", F.col("ts").alias("at"), "id", F.struct(F.col("newPrice").alias("value")).alias("price"),
                       F.struct(F.col("oldPrice").alias("value")).alias("old"))
    asked = moments.select("product_id", "at").filter("at is not null").distinct()
    events = saves.drop("old").withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).withColumn("month", month)
    inside = Window.partitionBy("product_id", "month").orderBy("at", "asked", "id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("product_id", "month").agg(
        F.max(F.when(~F.col("asked"), F.struct("at", "id", "price"))).alias("latest")).select(
        "product_id", "month", F.last("latest.price", ignorenulls=True).over(before).alias("carried"))
    first = saves.groupBy("product_id").agg(F.min_by("old", F.struct("at", "id")).alias("first"))
    return (events.withColumn("price", F.last("price", ignorenulls=True).over(inside)).filter("asked")
            .join(carried, ["product_id", "month"], "left").join(first, "product_id", "left")
            .select("product_id", "at", F.coalesce("price", "carried", "first").alias("price")))


def price_drift(pos: PosTables, loaded_lines: DataFrame, loaded_product: DataFrame, changes: DataFrame) -> DataFrame:
    """Every order line with its product's price when it was sold, and what changed since.

    ``loaded_lines`` and ``loaded_product`` are the tables as the nightly load wrote them, and
    ``changes`` the line changes merged since; ``pos`` holds the present tables and the price log.
    ``drift`` is the difference of both prices times the quantity.
    """
    loaded = loaded_lines.select(*PAIR, F.lit(True).alias("was_loaded"))
    lines = pos.orderline.join(loaded, PAIR, "left").select(
        *pos.orderline.columns, F.coalesce("was_loaded", F.lit(False)).alias("loaded"))
    lines = sold_at(lines, pos.order, changes)
    then = prices_at(lines.select("product_id", F.col("sold_at").alias("at")), pos.price_history).withColumnRenamed("at", "sold_at")
    catalog = pos.product.select(F.col("id").alias("product_id"), F.col("currentPrice").alias("price_now")).join(
        loaded_product.select(F.col("id").alias("product_id"), F.col("currentPrice").alias("first_price")), "product_id", "left")
    price_then = F.when(F.col("sold_at").isNull(), None).when(F.col("price").isNotNull(), F.col("price.value")).otherwise(F.col("first_price"))
    return (lines.join(then, ["product_id", "sold_at"], "left").join(catalog, "product_id", "left")
            .withColumn("price_then", price_then)
            .select(*PAIR, "quantity", "sold_at", "price_then", "price_now",
                    ((F.col("price_now") - F.col("price_then")) * F.col("quantity")).cast("decimal(17,2)").alias("drift")))
