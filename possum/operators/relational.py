"""Joins and aggregations over the base tables.

These are the building blocks of the documents and reports. Aggregations run before joins to
wide rows wherever the semantics allow, so that shuffles carry one row per key instead of one
per line. No side is broadcast unless its size is bounded by construction; Spark's own
size-checked broadcast and adaptive skew-join splitting handle the rest (the hottest product
holds about a tenth of all order lines, the walk-in customer a twentieth of all orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.arrays import ordered_string_agg
from possum.functions.labels import buyer_entry, city_line, full_name, order_month, street_line
from possum.plans.pos import PosTables


def priced_lines(pos: PosTables) -> DataFrame:
    """Every order line at the product's current price; line_total = price x quantity."""
    product = pos.product.select(F.col("id").alias("product_id"), F.col("currentPrice").alias("current_price"))
    return pos.orderline.join(product, "product_id", "inner").select(
        "order_id",
        "product_id",
        "quantity",
        "current_price",
        (F.col("current_price") * F.col("quantity")).alias("line_total"),
    )


def order_totals(pos: PosTables, *columns: str) -> DataFrame:
    """Total of every order at current prices; 0.00 when it has no priced line.

    ``columns`` of the orders are kept between ``order_id`` and ``order_total``.
    """
    sums = priced_lines(pos).groupBy("order_id").agg(F.sum("line_total").alias("order_total"))
    return pos.order.select(F.col("id").alias("order_id"), *columns).join(sums, "order_id", "left").select(
        "order_id", *columns, F.coalesce("order_total", F.lit(0).cast("decimal(27,2)")).alias("order_total")
    )


def customers_with_city(pos: PosTables) -> DataFrame:
    """Every customer with city and state of its zip; NULL when the zip has no City row.

    City is bounded by the five-digit zip domain, so it is broadcast.
    """
    return pos.customer.join(F.broadcast(pos.city), "zip", "left").select(
        F.col("id").alias("customer_id"), "zip", "city", "state"
    )


def mailing_labels(pos: PosTables) -> DataFrame:
    """Display name and two printed address lines of every customer."""
    return pos.customer.join(F.broadcast(pos.city), "zip", "left").select(
        F.col("id").alias("customer_id"),
        full_name("firstName", "lastName").alias("customer_name"),
        street_line().alias("printed_address_1"),
        city_line().alias("printed_address_2"),
        "email",
        "state",
    )


def customer_mailing_labels(pos: PosTables) -> DataFrame:
    return mailing_labels(pos).select("customer_id", "customer_name", "printed_address_1",
                                      "printed_address_2")


def product_sales_outer(pos: PosTables) -> DataFrame:
    """Product -> line -> order -> customer, keeping products, lines and orders without a
    match further down."""
    product = pos.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    lines = pos.orderline.select("product_id", "order_id", "quantity")
    orders = pos.order.select(F.col("id").alias("order_id"), "customer_id")
    customers = pos.customer.select(
        F.col("id").alias("customer_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    columns = ["product_id", "product_name", "order_id", "quantity", "customer_id", "first_name", "last_name"]
    # the lines lead, so that a hot product or customer can be split; unsold products follow
    sold = (lines.join(product, "product_id", "inner").join(orders, "order_id", "left")
            .join(customers, "customer_id", "left").select(columns))
    unsold = product.join(lines.select("product_id").distinct(), "product_id", "left_anti")
    return sold.unionByName(unsold, allowMissingColumns=True).select(columns)


def shipped_orders(pos: PosTables) -> DataFrame:
    """Shipped orders whose customer has a zip with a City row, with the state they ship to.

    Two columns of many customers look small enough to broadcast, but are not bounded; the hint
    keeps them off the driver.
    """
    customers = pos.customer.filter(F.col("zip").isNotNull()).select(
        F.col("id").alias("customer_id"), "zip"
    )
    return (
        pos.order.filter(F.col("dateShipped").isNotNull() & F.col("customer_id").isNotNull())
        .join(customers.hint("merge"), "customer_id", "inner")
        .join(F.broadcast(pos.city.select("zip", "state")), "zip", "inner")
        .select(F.col("id").alias("order_id"), F.col("dateShipped").alias("shipping_date"),
                "state", "customer_id")
    )


def shipping_groups(pos: PosTables) -> DataFrame:
    """Distinct (ship date, state) groups; a NULL state is a group of its own."""
    return shipped_orders(pos).select("shipping_date", "state").distinct()


def order_months(pos: PosTables) -> DataFrame:
    """Distinct 'yyyy-MM' months of orders with a placed date, with or without lines."""
    return (
        pos.order.filter(F.col("datePlaced").isNotNull())
        .select(order_month("datePlaced").alias("month"))
        .distinct()
    )


def _line_facts(pos: PosTables) -> DataFrame:
    """Order lines with their order's month, customer and placed date."""
    orders = pos.order.select(
        F.col("id").alias("order_id"), "customer_id", "datePlaced",
        order_month("datePlaced").alias("month"),
    )
    return pos.orderline.join(orders, "order_id", "inner")


def product_buyer_pairs(pos: PosTables) -> DataFrame:
    """Each distinct (product, buyer) once, with the buyer's display name."""
    pairs = (
        _line_facts(pos).filter(F.col("customer_id").isNotNull())
        .select("product_id", "customer_id")
        .distinct()
    )
    names = pos.customer.select(
        F.col("id").alias("customer_id"), full_name("firstName", "lastName").alias("customer_name")
    )
    return pairs.join(names, "customer_id", "inner").select("product_id", "customer_id", "customer_name")


def monthly_active_products(pos: PosTables) -> DataFrame:
    """Each product sold in each order month, once, with its stored name."""
    active = (
        _line_facts(pos).filter(F.col("datePlaced").isNotNull())
        .select("month", "product_id").distinct()
    )
    names = pos.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return active.join(names, "product_id", "inner").select("month", "product_id", "product_name")


def monthly_product_buyers(pos: PosTables) -> DataFrame:
    """Each (month, product, buyer) once, for dated orders with a customer."""
    triples = (
        _line_facts(pos)
        .filter(F.col("datePlaced").isNotNull() & F.col("customer_id").isNotNull())
        .select("month", "product_id", "customer_id").distinct()
    )
    names = pos.customer.select(
        F.col("id").alias("customer_id"), full_name("firstName", "lastName").alias("customer_name")
    )
    return triples.join(names, "customer_id", "inner").select(
        "month", "product_id", "customer_id", "customer_name"
    )


def monthly_product_totals(pos: PosTables) -> DataFrame:
    """Units and revenue of each product in each order month (current prices)."""
    orders = pos.order.filter(F.col("datePlaced").isNotNull()).select(
        F.col("id").alias("order_id"), order_month("datePlaced").alias("month")
    )
    return (
        priced_lines(pos).join(orders, "order_id", "inner")
        .groupBy("month", "product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_units_ordered"),
            F.coalesce(F.sum("line_total"), F.lit(0).cast("decimal(27,2)")).alias("total_revenue"),
        )
    )


def product_buyers_view(pos: PosTables) -> DataFrame:
    """Every product with its distinct buyers as 'id first last' entries joined by ', ' in
    numeric id order; '' for products without named buyers."""
    entries = product_buyer_pairs_with_entries(pos)
    return buyers_strings(pos.product, entries)


def product_buyer_pairs_with_entries(pos: PosTables, lines: DataFrame | None = None) -> DataFrame:
    """Distinct (product, customer) pairs of ``lines`` (default: all order lines) with the
    buyer entry text; buyers without a full name have a NULL entry."""
    lines = pos.orderline if lines is None else lines
    orders = pos.order.filter(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id"
    )
    pairs = lines.select("order_id", "product_id").join(orders, "order_id", "inner").select(
        "product_id", "customer_id").distinct()
    names = pos.customer.select(F.col("id").alias("customer_id"), "firstName", "lastName")
    return pairs.join(names, "customer_id", "inner").select(
        "product_id", "customer_id", buyer_entry().alias("entry")
    )


def buyers_strings(product: DataFrame, entries: DataFrame) -> DataFrame:
    """Fold buyer entries (one row per distinct product and customer) per product into the
    view's string and attach it to ``product``."""
    folded = entries.groupBy("product_id").agg(
        ordered_string_agg("customer_id", "entry", rows_distinct=True).alias("customers")
    )
    return product.select(F.col("id").alias("productID"), F.col("name").alias("productName")).join(
        folded.withColumnRenamed("product_id", "productID"), "productID", "left"
    ).select("productID", "productName", F.coalesce("customers", F.lit("")).alias("customers"))
