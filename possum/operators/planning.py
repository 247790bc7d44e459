"""Reports for merchandising and planning: baskets, returning customers and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.labels import order_month
from possum.operators.relational import priced_lines
from possum.plans.pos import PosTables

BLOCK = 500  # products of one order that are paired with each other in one group


def product_pairs(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of different products of each order, once, the smaller id as ``product_a``.

    The products of an order are dealt into blocks of about ``block``, and each pair of blocks is a
    group of its own, so a very large order is shared among tasks. Usual orders have one block.
    """
    products = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    dealt = (
        lines.select("order_id", "product_id", F.ceil(products / block).alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "product_id")
    )
    group = ["order_id", "low", "high"]
    a = dealt.select(*group, F.col("own").alias("own_a"), F.col("product_id").alias("product_a"))
    b = dealt.select(*group, F.col("own").alias("own_b"), F.col("product_id").alias("product_b"))
    # products of the same block also meet in groups with another block; only their own one counts
    once = (F.col("product_a") < F.col("product_b")) & ((F.col("own_a") != F.col("own_b")) | (F.col("low") == F.col("high")))
    return a.join(b, group, "inner").filter(once).select("order_id", "product_a", "product_b")


def bought_together(pos: PosTables) -> DataFrame:
    """Per pair of products: orders that contain both, orders of each, and ``lift``, how much more
    often they meet in an order than they would by chance."""
    orders = pos.orderline.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    together = product_pairs(pos.orderline).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    all_orders = pos.orderline.select(F.count_distinct("order_id").cast("double")).scalar()
    return (
        together.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a", "inner")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b", "inner")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def customer_retention(pos: PosTables) -> DataFrame:
    """Per month of first order and number of months since: how many of its customers ordered.

    The months of a customer are a small set that combines before the shuffle, however many
    orders there are.
    """
    month = F.year("datePlaced") * 12 + F.month("datePlaced")
    customers = pos.order.filter(F.col("customer_id").isNotNull() & F.col("datePlaced").isNotNull()).groupBy("customer_id").agg(
        F.min("datePlaced").alias("first"), F.collect_set(month).alias("months"))
    counts = customers.select(order_month("first").alias("first_month"), F.explode(
        F.transform("months", lambda m: m - F.array_min("months"))).alias("months_since")).groupBy("first_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"))
    cohort = Window.partitionBy("first_month")
    return counts.withColumn("new_customers", F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(cohort))


def stock_shortfall(pos: PosTables, months: int = 3) -> DataFrame:
    """Per product: units missing if the coming months sell as much as the latest ``months``.

    The period is that many calendar months in a row up to the latest month with an order; months
    without orders count as months.
    """
    latest = pos.order.select(F.max("datePlaced")).scalar()
    recent = pos.order.filter(F.col("datePlaced") >= F.add_months(F.trunc(latest, "MM"), 1 - months)).select(F.col("id").alias("order_id"))
    units = priced_lines(pos).join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    ordered = F.coalesce("units", F.lit(0)).cast("bigint")
    return pos.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                              F.col("availableQuantity").alias("available_quantity")).join(units, "product_id", "left").select(
        "product_id", "product_name", "available_quantity", ordered.alias("units_ordered"),
        F.when(F.col("available_quantity").isNotNull(), F.greatest(ordered - F.col("available_quantity"), F.lit(0))).cast("bigint").alias("shortfall"))
