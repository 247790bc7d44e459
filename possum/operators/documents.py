"""Builders of the four document collections.

Children are aggregated into arrays *before* the join to their parent, so a parent without
children gets ``[]`` rather than one all-NULL element. Arrays are ordered by the child's id;
where the document exposes no id (a customer's orders) the id leads the struct while sorting
and is dropped afterwards. Every fold is a ``groupBy`` + ``collect_list`` over keys that were
already reduced, so each shuffle carries one row per child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.functions.arrays import nest_or_empty
from possum.functions.labels import city_line, full_name, order_month, street_line
from possum.operators.relational import mailing_labels, order_months, priced_lines, product_buyer_pairs
from possum.plans.pos import PosTables

#: Columns that hold the items of an order, and the field of its lines that each one lists.
ITEM_FIELDS = {"product_ids": "product_id", "quantities": "quantity", "names": "name", "prices": "price"}


def zero_money():
    return F.lit(0).cast("decimal(27,2)")


def customers_of_orders(pos: PosTables) -> DataFrame:
    """Every order with name, address lines and state of its customer.

    ``buyer_id`` is the customer's id, NULL where an order has no known customer, and ``has_city``
    tells whether the customer's zip has a City row. Shared by all four collections.
    """
    cities = F.broadcast(pos.city.withColumn("has_city", F.lit(True)))
    customers = pos.customer.join(cities, "zip", "left").select(
        F.col("id").alias("customer_id"), F.col("id").alias("buyer_id"),
        full_name("firstName", "lastName").alias("customer_name"), street_line().alias("printed_address_1"),
        city_line().alias("printed_address_2"), "state", F.coalesce("has_city", F.lit(False)).alias("has_city"))
    return _orders(pos).join(customers, "customer_id", "left")


def _orders(pos: PosTables) -> DataFrame:
    return pos.order.select(F.col("id").alias("order_id"), "customer_id", "datePlaced", "dateShipped")


def with_contents(orders: DataFrame, pos: PosTables) -> DataFrame:
    """Add each order's total at current prices and its items, sorted by product id.

    Items are held as one array per field, which take less room in a shuffle than an array of rows.
    All are NULL for orders without lines.
    """
    product = pos.product.select(F.col("id").alias("product_id"), "name", F.col("currentPrice").alias("price"))
    contents = (
        pos.orderline.join(product, "product_id", "inner")
        .groupBy("order_id")
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("order_total"),
            F.sort_array(F.collect_list(F.struct("product_id", "quantity", "name", "price"))).alias("items"),
        )
        .select("order_id", "order_total", *[F.col("items")[field].alias(column) for column, field in ITEM_FIELDS.items()])
    )
    return orders.join(contents, "order_id", "left")


def _items(order: Column, **names: str) -> Column:
    """The items of an order as an array of rows; ``names`` maps fields of ``ITEM_FIELDS`` to those of the rows."""
    return F.coalesce(
        F.transform(order["product_ids"], lambda _, place: F.struct(
            *[order[column][place].alias(name) for column, name in names.items()])),
        F.array())


def product_documents(pos: PosTables, orders: DataFrame | None = None) -> DataFrame:
    """Products collection: every product with its current price and distinct buyers.

    ``orders``, if given, are those of ``customers_of_orders`` with their contents.
    """
    if orders is None:
        pairs = product_buyer_pairs(pos)
    else:
        pairs = orders.filter(F.col("buyer_id").isNotNull()).select(
            F.explode("product_ids").alias("product_id"), "customer_id", "customer_name").repartition("product_id").distinct()
    buyers = pairs.groupBy("product_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col("customer_id").alias("CustomerID"),
                         F.col("customer_name").alias("Customer Name"))
            )
        ).alias("customers")
    )
    return (
        pos.product.select(F.col("id").alias("product_id"), "currentPrice", "name")
        .join(buyers, "product_id", "left")
        .select(
            F.col("product_id").alias("ProductID"),
            "currentPrice",
            F.col("name").alias("productName"),
            nest_or_empty(F.col("customers"),
                          "struct<CustomerID:bigint,`Customer Name`:string>").alias("customers"),
        )
    )


def customer_documents_keyed(pos: PosTables, orders: DataFrame | None = None) -> DataFrame:
    """Customers collection with the customer id kept in ``customer_id`` (for incremental
    maintenance); the published documents drop it."""
    orders = with_contents(_orders(pos), pos) if orders is None else orders
    nested = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            "order_id", "order_total", "datePlaced", "dateShipped", "product_ids", "quantities", "names"))).alias("orders"))
        .select(
            "customer_id",
            F.transform(
                "orders",
                lambda o: F.struct(
                    F.coalesce(o["order_total"], zero_money()).alias("Order Total"),
                    o["datePlaced"].alias("Order Date"),
                    o["dateShipped"].alias("Shipping Date"),
                    _items(o, product_ids="Product ID", quantities="Quantity", names="Product Name").alias("Items")),
            ).alias("Orders"),
        )
    )
    return (
        mailing_labels(pos)
        .join(nested, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "printed_address_1",
            "printed_address_2",
            nest_or_empty(
                F.col("Orders"),
                "struct<`Order Total`:decimal(27,2),`Order Date`:date,`Shipping Date`:date,"
                "Items:array<struct<`Product ID`:bigint,Quantity:int,`Product Name`:string>>>",
            ).alias("Orders"),
        )
    )


def customer_documents(pos: PosTables, orders: DataFrame | None = None) -> DataFrame:
    """Customers collection: printed name and address, orders with totals, dates and items."""
    return customer_documents_keyed(pos, orders).drop("customer_id")


def delivery_manifests(pos: PosTables, orders: DataFrame | None = None) -> DataFrame:
    """Delivery manifests: per ship date and state, every shipped order with label, total and
    items, ascending by order id."""
    def shipped(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("dateShipped").isNotNull() & F.col("has_city"))

    orders = with_contents(shipped(customers_of_orders(pos)), pos) if orders is None else shipped(orders)
    return (
        orders.groupBy(F.col("dateShipped").alias("shipping_date"), "state")
        .agg(F.sort_array(F.collect_list(F.struct(
            "order_id", "customer_name", "printed_address_1", "printed_address_2", "order_total",
            "product_ids", "quantities", "names"))).alias("orders"))
        .select(
            "shipping_date",
            "state",
            F.transform(
                "orders",
                lambda o: F.struct(
                    o["order_id"].alias("OrderID"),
                    *[o[k].alias(k) for k in ("customer_name", "printed_address_1", "printed_address_2")],
                    F.coalesce(o["order_total"], zero_money()).alias("order_total"),
                    _items(o, product_ids="ProductID", names="productName", quantities="quantity").alias("items")),
            ).alias("orders"),
        )
    )


def _dated_lines(pos: PosTables, orders: DataFrame | None) -> DataFrame:
    """Lines of dated orders at current prices, with their order's date and known customer."""
    buyer = ["order_id", "datePlaced", "buyer_id", "customer_name"]
    if orders is not None:
        items = orders.filter(F.col("datePlaced").isNotNull()).select(
            *buyer, "quantities", "prices", F.posexplode("product_ids").alias("place", "product_id"))
        quantity, price = F.col("quantities")[F.col("place")], F.col("prices")[F.col("place")]
        return items.select(*buyer, "product_id", quantity.alias("quantity"), (price * quantity).alias("line_total"))
    names = pos.customer.select(F.col("id").alias("customer_id"), F.col("id").alias("buyer_id"),
                                full_name("firstName", "lastName").alias("customer_name"))
    dated = _orders(pos).filter(F.col("datePlaced").isNotNull()).join(names, "customer_id", "left").select(buyer)
    return priced_lines(pos).join(dated, "order_id", "inner")


def monthly_demand_products(pos: PosTables, orders: DataFrame | None = None, whole_months: bool = False) -> DataFrame:
    """Product level of the monthly-demand documents: one row per (month, product) sold.

    Units and revenue count every dated order's lines, with or without customer; the nested
    customers and their order lines cover orders with a customer only. At scale this level,
    not the month fold, is the table to store and query. All folds follow one shuffle by month
    and product, or by month alone with ``whole_months``, so that a month can be folded on the spot.
    """
    order_line = F.struct(F.col("order_id").alias("OrderID"), F.col("datePlaced").alias("Order Date"),
                          F.col("quantity").alias("Quantity"), F.col("line_total").alias("Line Total"))
    per_customer = (
        _dated_lines(pos, orders).withColumn("month", order_month("datePlaced"))
        .repartition("month", *([] if whole_months else ["product_id"]))
        .groupBy("month", "product_id", "buyer_id")
        .agg(F.max("customer_name").alias("customer_name"), F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"),
             F.sort_array(F.collect_list(F.when(F.col("buyer_id").isNotNull(), order_line))).alias("orders"))
    )
    customer = F.struct(F.col("buyer_id").alias("CustomerID"), "customer_name", "orders")
    demand = per_customer.groupBy("month", "product_id").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units_ordered"),
        F.coalesce(F.sum("revenue").cast("decimal(27,2)"), zero_money()).alias("total_revenue"),
        F.sort_array(F.collect_list(F.when(F.col("buyer_id").isNotNull(), customer))).alias("customers"))
    product = pos.product.select(F.col("id").alias("product_id"), F.col("name").alias("productName"))
    return demand.join(product, "product_id", "inner").select(
        "month", F.col("product_id").alias("ProductID"), "productName", "total_units_ordered", "total_revenue", "customers")


def monthly_demand(pos: PosTables, products: DataFrame | None = None) -> DataFrame:
    """Monthly-demand collection: one document per order month, products sorted by id;
    months whose orders have no lines get ``products: []``."""
    products = monthly_demand_products(pos, whole_months=True) if products is None else products
    folded = products.groupBy("month").agg(
        F.sort_array(
            F.collect_list(
                F.struct("ProductID", "productName", "total_units_ordered", "total_revenue",
                         "customers")
            )
        ).alias("products")
    )
    return order_months(pos).join(folded, "month", "left").select(
        "month",
        nest_or_empty(
            F.col("products"),
            "struct<ProductID:bigint,productName:string,total_units_ordered:bigint,"
            "total_revenue:decimal(27,2),customers:array<struct<CustomerID:bigint,"
            "customer_name:string,orders:array<struct<OrderID:bigint,`Order Date`:date,"
            "Quantity:int,`Line Total`:decimal(17,2)>>>>>",
        ).alias("products"),
    )
