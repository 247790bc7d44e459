"""Business questions over the document collections and the base tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.labels import full_name, order_month
from possum.operators import nested
from possum.operators.relational import (
    mailing_labels,
    order_totals,
    priced_lines,
    shipped_orders,
)
from possum.plans.pos import PosTables

def zero_money():
    return F.lit(0).cast("decimal(27,2)")
MONEY = "decimal(27,2)"

# Defaults of the parameterised questions.
CAMPAIGN_STATE = "TX"
RECALL_PRODUCT = "Everyday Canvas Market Tote"
FRAUD_THRESHOLD = 9000
BULK_MIN_QTY = 20
BULK_MIN_PRICE = 100
MANIFEST_DAY = dt.date(2024, 12, 2)


# Questions over the Customers collection.

def customers_in_state(customers: DataFrame, code: str = CAMPAIGN_STATE, n: int = 10) -> DataFrame:
    """Customers whose printed city line contains ``code`` anywhere (case-sensitive), the
    first ``n`` by name then city line, NULL names first."""
    return nested.top_k(
        nested.filter_contains(customers, "printed_address_2", code).select(
            "customer_name", "printed_address_2"),
        [F.col("customer_name").asc_nulls_first(), F.col("printed_address_2").asc_nulls_first()],
        n,
    )


def with_total_spent(customers: DataFrame) -> DataFrame:
    return customers.withColumn("total_spent", nested.sum_array_field("Orders", "Order Total", MONEY))


def top_customer(customers: DataFrame, k: int = 1) -> DataFrame:
    """The highest lifetime spenders at current prices; ties go to the smallest name."""
    return nested.top_k(
        with_total_spent(customers).select("customer_name", "total_spent"),
        [F.col("total_spent").desc(), F.col("customer_name").asc_nulls_last()],
        k,
    )


def most_frequent_customer(customers: DataFrame, k: int = 1) -> DataFrame:
    """The customers with the most orders; ties by smallest name, then largest spend."""
    ranked = with_total_spent(customers).select(
        "customer_name", F.size("Orders").alias("order_count"), "total_spent")
    return nested.top_k(
        ranked,
        [F.col("order_count").desc(), F.col("customer_name").asc_nulls_last(),
         F.col("total_spent").desc()],
        k,
    ).select("customer_name", "order_count")


def recall_customers(customers: DataFrame, product_name: str = RECALL_PRODUCT) -> DataFrame:
    """Every customer document with any item of the named product, once per document."""
    return nested.filter_any(
        customers, ["Orders", "Items"], "Product Name", lambda v: v == F.lit(product_name)
    ).select("customer_name")


def suspicious_orders(customers: DataFrame, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """Customers with an order total strictly above ``threshold``, with all their totals."""
    return nested.filter_any(
        customers, ["Orders"], "Order Total", lambda v: v > F.lit(threshold)
    ).select("customer_name", nested.pluck("Orders", "Order Total").alias("order_totals"))


def bulk_purchases(customers: DataFrame, products: DataFrame, min_qty: int = BULK_MIN_QTY,
                   min_price=BULK_MIN_PRICE) -> DataFrame:
    """Order items of at least ``min_qty`` units of a product priced at least ``min_price``.

    Items are filtered before the join to the product prices, so only bulk items cross the
    shuffle.
    """
    orders = nested.unwind(customers.select("customer_name", "Orders"), "Orders", "o")
    items = orders.select(
        "customer_name", F.col("o")["Order Date"].alias("order_date"),
        F.explode(F.col("o")["Items"]).alias("i"),
    ).filter(F.col("i")["Quantity"] >= min_qty)
    prices = products.filter(F.col("currentPrice") >= F.lit(min_price)).select(
        F.col("ProductID").alias("product_id"), F.col("currentPrice").alias("current_price"))
    return items.select(
        "customer_name", "order_date",
        F.col("i")["Product ID"].alias("product_id"),
        F.col("i")["Product Name"].alias("product_name"),
        F.col("i")["Quantity"].alias("quantity"),
    ).join(prices, "product_id", "inner").select(
        "customer_name", "order_date", "product_id", "product_name", "quantity", "current_price",
        (F.col("current_price") * F.col("quantity")).alias("line_value"),
    )


# The same questions answered from the base tables, without building documents.

def top_spenders(pos: PosTables, k: int = 1) -> DataFrame:
    """``top_customer`` from sums per customer id."""
    return nested.top_k(
        customer_lifetime_spend(pos).select("customer_name", "total_spent"),
        [F.col("total_spent").desc(), F.col("customer_name").asc_nulls_last()], k)


def most_frequent_buyers(pos: PosTables, k: int = 1) -> DataFrame:
    """``most_frequent_customer`` from counts per customer id."""
    return nested.top_k(
        customer_lifetime_spend(pos).select("customer_name", F.col("orders").cast("int").alias("order_count"), "total_spent"),
        [F.col("order_count").desc(), F.col("customer_name").asc_nulls_last(), F.col("total_spent").desc()], k,
    ).select("customer_name", "order_count")


def large_order_customers(pos: PosTables, threshold=FRAUD_THRESHOLD) -> DataFrame:
    """``suspicious_orders``: the customers are found first, then only their totals collected."""
    totals = order_totals(replace(pos, order=pos.order.filter(F.col("customer_id").isNotNull())), "customer_id")
    found = totals.filter(F.col("order_total") > F.lit(threshold)).select("customer_id").distinct()
    kept = totals.join(found, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("order_id", "order_total")))["order_total"].alias("order_totals"))
    return pos.customer.select(F.col("id").alias("customer_id"), full_name("firstName", "lastName").alias("customer_name")).join(
        kept, "customer_id", "inner").select("customer_name", "order_totals")


def bulk_lines(pos: PosTables, min_qty: int = BULK_MIN_QTY, min_price=BULK_MIN_PRICE) -> DataFrame:
    """``bulk_purchases`` from the order lines that are large enough."""
    products = pos.product.filter(F.col("currentPrice") >= F.lit(min_price)).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("currentPrice").alias("current_price"))
    orders = pos.order.select(F.col("id").alias("order_id"), "customer_id", F.col("datePlaced").alias("order_date"))
    customers = pos.customer.select(F.col("id").alias("customer_id"), full_name("firstName", "lastName").alias("customer_name"))
    return (pos.orderline.filter(F.col("quantity") >= min_qty)
            .join(products, "product_id", "inner").join(orders, "order_id", "inner").join(customers, "customer_id", "inner")
            .select("customer_name", "order_date", "product_id", "product_name", "quantity", "current_price",
                    (F.col("current_price") * F.col("quantity")).alias("line_value")))


def only_product(pos: PosTables, product_name: str = RECALL_PRODUCT) -> PosTables:
    """The base tables with the named product and its order lines alone."""
    named = pos.product.filter(F.col("name") == F.lit(product_name))
    lines = pos.orderline.join(named.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return pos.with_product(named).with_orderline(lines)


def only_shipped_to(pos: PosTables, state: str = CAMPAIGN_STATE, day: dt.date | None = None) -> PosTables:
    """The base tables with the orders shipped to ``state`` (on ``day``) and their lines alone."""
    city = pos.city.filter(F.col("state") == F.lit(state))
    customers = pos.customer.join(F.broadcast(city.select("zip")), "zip", "left_semi")
    orders = pos.order.filter(F.col("dateShipped") == F.lit(day) if day else F.col("dateShipped").isNotNull())
    orders = orders.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select(pos.order.columns)
    lines = pos.orderline.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select(pos.orderline.columns)
    return replace(pos, city=city, customer=customers.select(pos.customer.columns), order=orders, orderline=lines)


# Questions over the Products collection.

def recall_by_product(products: DataFrame, product_name: str = RECALL_PRODUCT) -> DataFrame:
    """The buyer array of every product document with exactly that name."""
    return nested.filter_equal(products, "productName", product_name).select("ProductID", "customers")


# Questions over the delivery manifests.

def state_manifests(manifests: DataFrame, state: str = CAMPAIGN_STATE, n: int = 10) -> DataFrame:
    """The ``n`` earliest manifests of a state with their recipients in order-id order."""
    return nested.top_k(
        nested.filter_equal(manifests, "state", state).select(
            "shipping_date", "state", nested.pluck("orders", "customer_name").alias("recipients")),
        [F.col("shipping_date").asc()],
        n,
    )


def manifest_for_day(manifests: DataFrame, state: str = CAMPAIGN_STATE,
                     day: dt.date = MANIFEST_DAY) -> DataFrame:
    """Every order going to ``state`` on ``day``, with labels, total and unit count."""
    picked = manifests.filter((F.col("state") == F.lit(state)) & (F.col("shipping_date") == F.lit(day)))
    return nested.unwind(picked.select("orders"), "orders", "o").select(
        F.col("o")["OrderID"].alias("OrderID"),
        F.col("o")["customer_name"].alias("customer_name"),
        F.col("o")["printed_address_1"].alias("printed_address_1"),
        F.col("o")["printed_address_2"].alias("printed_address_2"),
        F.col("o")["order_total"].alias("order_total"),
        F.aggregate(F.col("o")["items"], F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x["quantity"].cast("bigint"), F.lit(0).cast("bigint"))
                    ).alias("units"),
    )


# Questions over the monthly-demand collection.

def product_months_from_documents(demand: DataFrame) -> DataFrame:
    """The product elements of the monthly-demand documents as rows.

    ``inline(arrays_zip(...))`` reads only the named fields of the product array, so a
    nested-schema scan skips the much larger customers subtree.
    """
    return demand.select(
        "month",
        F.inline(F.arrays_zip(
            F.col("products.ProductID").alias("ProductID"),
            F.col("products.productName").alias("productName"),
            F.col("products.total_revenue").alias("total_revenue"),
            F.col("products.total_units_ordered").alias("total_units_ordered"),
        )),
    )


def top_product_months(product_months: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product-months with the largest revenue; ties by month, then product id."""
    return nested.top_k(
        product_months,
        [F.col("total_revenue").desc(), F.col("month").asc(), F.col("ProductID").asc()],
        k,
    ).select("productName", "total_revenue", "total_units_ordered")


# Reports over the base tables.

def _order_facts(pos: PosTables) -> DataFrame:
    """Per order with lines: units and total at current prices (one row per order)."""
    return priced_lines(pos).groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("order_total"))


def customer_lifetime_spend(pos: PosTables) -> DataFrame:
    """Orders, units and spend at current prices of every customer."""
    per_customer = (
        pos.order.filter(F.col("customer_id").isNotNull())
        .select(F.col("id").alias("order_id"), "customer_id")
        .join(_order_facts(pos), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
             F.sum("order_total").cast(MONEY).alias("total_spent"))
    )
    return pos.customer.select(
        F.col("id").alias("customer_id"), full_name("firstName", "lastName").alias("customer_name")
    ).join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("total_spent", zero_money()).alias("total_spent"),
    )


def product_revenue_totals(pos: PosTables) -> DataFrame:
    """All-time units, orders, distinct buyers and revenue per product, unsold ones included."""
    # units are summed before the price is joined, so the hottest product is one row by then
    per_product = pos.orderline.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("orders"))
    orders = pos.order.filter(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id")
    buyers = (
        pos.orderline.select("order_id", "product_id").join(orders, "order_id", "inner")
        .select("product_id", "customer_id").distinct()
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    )
    return (
        pos.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "currentPrice")
        .join(per_product, "product_id", "left")
        .join(buyers, "product_id", "left")
        .select(
            "product_id", "product_name",
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
            F.coalesce((F.col("currentPrice") * F.col("units")).cast(MONEY), zero_money()).alias("revenue"),
        )
    )


def monthly_revenue(pos: PosTables) -> DataFrame:
    """Store-wide orders, units and revenue per order month."""
    return (
        pos.order.filter(F.col("datePlaced").isNotNull())
        .select(F.col("id").alias("order_id"), order_month("datePlaced").alias("month"))
        .join(_order_facts(pos), "order_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("order_total"), zero_money()).cast(MONEY).alias("revenue"),
        )
    )


def state_daily_shipments(pos: PosTables) -> DataFrame:
    """Orders, units and value to ship per ship date and destination state."""
    return (
        shipped_orders(pos)
        .join(_order_facts(pos), "order_id", "left")
        .groupBy("shipping_date", "state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("order_total"), zero_money()).cast(MONEY).alias("value"),
        )
    )


def pick_list(pos: PosTables) -> DataFrame:
    """Units and orders of each product to ship per ship date and state."""
    names = pos.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        shipped_orders(pos).select("order_id", "shipping_date", "state")
        .join(pos.orderline, "order_id", "inner")
        .groupBy("shipping_date", "state", "product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
             F.count(F.lit(1)).alias("orders"))
        .join(names, "product_id", "inner")
        .select("shipping_date", "state", "product_id", "product_name", "units", "orders")
    )


def recall_contacts(pos: PosTables, product_name: str = RECALL_PRODUCT) -> DataFrame:
    """Contact details of every customer who bought any product with the given name."""
    recalled = pos.product.filter(F.col("name") == F.lit(product_name)).select(
        F.col("id").alias("product_id"))
    orders = pos.order.filter(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id", "datePlaced")
    per_customer = (
        pos.orderline.join(recalled, "product_id", "left_semi")
        .join(orders, "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"),
             F.max("datePlaced").alias("last_order_date"))
    )
    return mailing_labels(pos).join(per_customer, "customer_id", "inner").select(
        "customer_id", "customer_name", "printed_address_1", "printed_address_2", "email",
        "units", "last_order_date",
    )


def unsold_products(pos: PosTables) -> DataFrame:
    """Products that no order line includes, with price and stock."""
    return pos.product.join(
        pos.orderline.select(F.col("product_id").alias("id")).distinct(), "id", "left_anti"
    ).select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
             F.col("currentPrice").alias("current_price"),
             F.col("availableQuantity").alias("available_quantity"))


def customers_without_orders(pos: PosTables) -> DataFrame:
    """Customers that no order names, for reactivation mailings."""
    return pos.customer.join(
        pos.order.select(F.col("customer_id").alias("id")).distinct(), "id", "left_anti"
    ).select(F.col("id").alias("customer_id"),
             full_name("firstName", "lastName").alias("customer_name"), "email")


def orders_without_lines(pos: PosTables) -> DataFrame:
    """Orders without any order line; they show total 0.00 in the documents."""
    return pos.order.join(
        pos.orderline.select(F.col("order_id").alias("id")), "id", "left_anti"
    ).select(F.col("id").alias("order_id"), "customer_id", "datePlaced", "dateShipped")


def state_campaign_list(pos: PosTables, state: str = CAMPAIGN_STATE) -> DataFrame:
    """Every customer whose City row lies in ``state`` (exact), with labels and e-mail."""
    return mailing_labels(pos).filter(F.col("state") == F.lit(state)).select(
        "customer_id", "customer_name", "printed_address_1", "printed_address_2", "email")


def approx_distinct_buyers(pos: PosTables, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct buyers per product (HyperLogLog++, relative standard
    deviation ``rsd``); exactly 0 for products without buyers.

    Each task keeps one small sketch per product and only sketches cross the shuffle, so the
    cost does not depend on how many buyers the hottest product has.
    """
    orders = pos.order.filter(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id")
    sketches = (
        pos.orderline.select("order_id", "product_id").join(orders, "order_id", "inner")
        .groupBy("product_id").agg(F.approx_count_distinct("customer_id", rsd).alias("n"))
    )
    return pos.product.select(F.col("id").alias("product_id")).join(
        sketches, "product_id", "left"
    ).select("product_id", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("buyers_estimate"))
