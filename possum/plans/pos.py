"""The store's six base tables ("POS tables"): typing, quarantine and the nightly load.

The load types the four feeds, collapses identical rows, and quarantines rows whose key is
NULL or on two different rows, City zips that name two places, and rows whose reference has no
parent left. Parents are decided first (City and Product, then Customer, Order, Orderline).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum import schemas
from possum.operators import normalize, quality
from possum.sources.feeds import Feeds
from possum.sources.versions import TableStore

KEYS = {
    "City": ["zip"],
    "Customer": ["id"],
    "Order": ["id"],
    "Product": ["id"],
    "Orderline": ["order_id", "product_id"],
}
TABLE_ORDER = ("City", "Customer", "Order", "Product", "Orderline", "PriceHistory")


@dataclass(frozen=True)
class PosTables:
    """The base tables of the store."""

    city: DataFrame
    customer: DataFrame
    order: DataFrame
    product: DataFrame
    orderline: DataFrame
    price_history: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "City": self.city,
            "Customer": self.customer,
            "Order": self.order,
            "Product": self.product,
            "Orderline": self.orderline,
            "PriceHistory": self.price_history,
        }

    def with_orderline(self, orderline: DataFrame) -> "PosTables":
        return PosTables(self.city, self.customer, self.order, self.product, orderline,
                         self.price_history)

    def with_product(self, product: DataFrame) -> "PosTables":
        return PosTables(self.city, self.customer, self.order, product, self.orderline,
                         self.price_history)


def empty_price_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.PRICE_HISTORY)


def typed_rows(feeds: Feeds) -> dict[str, DataFrame]:
    """Every feed row typed into its table's shape (City with its conflict flag)."""
    return {
        "City": normalize.load_city(feeds.customers),
        "Customer": normalize.load_customer(feeds.customers),
        "Order": normalize.load_order(feeds.orders),
        "Product": normalize.load_product(feeds.products),
        "Orderline": normalize.load_orderline(feeds.orderlines),
    }


def classified_cities(feeds: Feeds) -> DataFrame:
    """One row per zip with its smallest spellings, ``copies`` and ``reason`` (see ``classify``)."""
    return (
        normalize.fold_spellings(normalize.spellings(feeds.customers))
        .withColumnRenamed("row_count", "copies")
        .withColumn("reason", F.when(F.col("conflict"), F.lit("city_conflict")).cast("string"))
        .drop("conflict")
    )


def row_variants(feeds: Feeds) -> dict[str, DataFrame]:
    """What ``validation_report`` reads of the classification, without whole rows or parent checks.

    Rows are collapsed to their key, their reference and a hash of all values. A report alone
    needs no ``reason`` but that of City, so no table is joined with its parents, where all lines
    of a much-bought product would meet in one task.
    """
    typed = typed_rows(feeds)

    def collapsed(name: str, *references: str) -> DataFrame:
        rows = typed[name].select(*KEYS[name], *references, quality.values_hash(typed[name]).alias("values"))
        return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))

    return {"City": classified_cities(feeds), "Customer": collapsed("Customer", "zip"),
            "Order": collapsed("Order", "customer_id"), "Product": collapsed("Product"),
            "Orderline": typed["Orderline"].withColumn("copies", F.lit(1).cast("bigint"))}


def classify(feeds: Feeds, persist: bool = False) -> dict[str, DataFrame]:
    """Typed, collapsed rows of the five keyed tables with ``copies`` and ``reason`` columns.

    ``copies`` is the number of feed rows a collapsed row stands for (for City, the customer
    rows giving its zip). ``reason`` is NULL for rows to write, else the first reason that
    applies: ``null_key``, ``duplicate_key``, ``city_conflict`` or ``missing_parent``. With
    ``persist`` each level is kept for the next one, so the cascade of parent checks and the
    validation report are computed from one pass over the feeds.
    """
    typed = typed_rows(feeds)

    def keep(df: DataFrame) -> DataFrame:
        return df.persist() if persist else df

    city = keep(classified_cities(feeds))
    product = keep(quality.classify_keys(typed["Product"], KEYS["Product"]))

    def written_keys(df: DataFrame, key: str) -> DataFrame:
        return df.filter(F.col("reason").isNull()).select(key)

    # The zip domain has five digits, so the City side is at most 100,000 rows.
    customer = keep(
        quality.mark_missing_parent(
            quality.classify_keys(typed["Customer"], KEYS["Customer"]),
            "zip",
            written_keys(city, "zip"),
            broadcast_parent=True,
        )
    )
    order = keep(
        quality.mark_missing_parent(
            quality.classify_keys(typed["Order"], KEYS["Order"]),
            "customer_id",
            written_keys(customer, "id"),
        )
    )
    # Order lines are unique per (order, product) after the load's count.
    orderline = typed["Orderline"].withColumn("copies", F.lit(1).cast("bigint")).withColumn(
        "reason", F.lit(None).cast("string"))
    orderline = quality.mark_missing_parent(orderline, "order_id", written_keys(order, "id"))
    orderline = keep(quality.mark_missing_parent(orderline, "product_id", written_keys(product, "id")))
    return {"City": city, "Customer": customer, "Order": order, "Product": product,
            "Orderline": orderline}


def written(classified: dict[str, DataFrame], spark: SparkSession) -> PosTables:
    """The rows the load writes, in the base-table schemas."""

    def ok(name: str, schema) -> DataFrame:
        df = classified[name].filter(F.col("reason").isNull())
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])

    return PosTables(
        city=ok("City", schemas.CITY),
        customer=ok("Customer", schemas.CUSTOMER),
        order=ok("Order", schemas.ORDER),
        product=ok("Product", schemas.PRODUCT),
        orderline=ok("Orderline", schemas.ORDERLINE),
        price_history=empty_price_history(spark),
    )


def quarantined(classified: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows of every table: table_name, key_value, reason and the row as JSON."""
    frames = []
    for name, df in classified.items():
        data_cols = [c for c in df.columns if c not in ("reason", "copies")]
        frames.append(
            df.filter(F.col("reason").isNotNull()).select(
                F.lit(name).alias("table_name"),
                quality.key_text(KEYS[name]).alias("key_value"),
                "reason",
                F.to_json(F.struct(*data_cols)).alias("record"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows counted per table, key and reason."""
    return quarantine.groupBy("table_name", "key_value", "reason").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def pos_tables(spark: SparkSession, feeds: Feeds) -> PosTables:
    """The base tables as lazy DataFrames over the feeds, exactly as the load writes them."""
    return written(classify(feeds), spark)


def read_pos_tables(store: TableStore, version: dict | None = None) -> PosTables:
    """The base tables of a complete store version (the newest by default)."""
    version = version or store.latest()
    return PosTables(
        **{
            attr: store.read(name, schemas.BASE_TABLES[name], version)
            for attr, name in zip(
                ("city", "customer", "order", "product", "orderline", "price_history"),
                TABLE_ORDER,
            )
        }
    )


def load_pos_tables(spark: SparkSession, feeds: Feeds, store: TableStore) -> DataFrame:
    """Nightly load: type, validate and quarantine the feeds, then replace the base tables.

    Writes one complete store version holding the six base tables, the quarantine table
    (rejected rows with reasons), the validation report (key, reference and domain checks)
    and the product-buyers snapshot. Returns table_name, rows_written and rows_quarantined
    per base table.

    The typed rows and each level of the classification are persisted for the length of the
    job, so the parsing and the parent cascade run once for all eight outputs; lost blocks are
    recomputed from the feeds.
    """
    classified = classify(feeds, persist=True)
    try:
        # One job materializes every persisted level; the writes then run concurrently.
        counts = [
            df.groupBy(F.lit(name).alias("table_name")).agg(
                F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_written"),
                F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_quarantined"),
            )
            for name, df in classified.items()
        ]
        rows = reduce(lambda a, b: a.unionByName(b), counts).collect()
        from possum.operators.relational import product_buyers_view

        loaded = written(classified, spark)
        store.publish(
            {**loaded.as_dict(), "Quarantine": quarantined(classified),
             "Validation": validation_report(feeds, classified),
             "ProductBuyers": product_buyers_view(loaded).sortWithinPartitions("productID")},
            info={"kind": "pos_tables"},
        )
    finally:
        for df in classified.values():
            df.unpersist()
    found = {r["table_name"]: (r["rows_written"], r["rows_quarantined"]) for r in rows}
    result = [(name, *found.get(name, (0, 0))) for name in TABLE_ORDER]
    return spark.createDataFrame(
        result, "table_name string, rows_written bigint, rows_quarantined bigint")


def validation_report(feeds: Feeds, classified: dict[str, DataFrame]) -> DataFrame:
    """Key, reference and domain findings of a load in one table of (check, subject, key,
    problem, row_count).

    Key and reference findings come from the collapsed rows of ``classify`` or ``row_variants`` and
    their ``copies`` counts, so a load needs no second pass over the typed feeds.
    """
    frames = [
        quality.key_problems_of_variants(classified[name], KEYS[name], name)
        for name in ("Customer", "Order", "Product", "Orderline")
    ]
    frames.append(
        classified["City"].filter(F.col("reason") == "city_conflict").select(
            F.lit("City").alias("table_name"), F.col("zip").cast("string").alias("key_value"),
            F.lit("conflict").alias("problem"), F.col("copies").alias("row_count"))
    )
    pk = reduce(lambda a, b: a.unionByName(b), frames).select(
        F.lit("primary_key").alias("check"), F.col("table_name").alias("subject"),
        F.col("key_value").alias("key"), "problem", F.col("row_count").cast("bigint").alias("row_count"))
    refs = [
        quality.missing_references_of_variants(classified[c], col, classified[p], pk_col, rel)
        for rel, c, col, p, pk_col in quality.FOREIGN_KEYS
    ]
    fk = reduce(lambda a, b: a.unionByName(b), refs).select(
        F.lit("foreign_key").alias("check"), F.col("relationship").alias("subject"),
        F.col("missing_key").cast("string").alias("key"), F.lit("missing_parent").alias("problem"),
        "row_count")
    dom = quality.check_domains(feeds).select(
        F.lit("domain").alias("check"), F.concat_ws(".", "feed", "feed_column").alias("subject"),
        F.lit(None).cast("string").alias("key"), "problem", "row_count")
    return pk.unionByName(fk).unionByName(dom)
