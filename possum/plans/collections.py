"""Building, exporting and publishing the four document collections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum import schemas
from possum.operators import documents
from possum.operators.changes import LineMerge, apply_line_changes
from possum.operators.relational import product_buyers_view
from possum.plans.pos import PosTables
from possum.sources.json_lines import export_json_lines, import_json_lines
from possum.sources.versions import TableStore, write_all

COLLECTION_ORDER = ("Products", "Customers", "Custom1", "Custom2")


def build_collections(pos: PosTables, orders: DataFrame | None = None,
                      demand_products: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four collections from one snapshot of the base tables.

    ``orders`` (every order with its customer and contents) feeds all documents, and
    ``demand_products`` (the (month, product) level of the monthly demand) the month documents;
    pass persisted or stored copies to compute each once.
    """
    return {
        "Products": documents.product_documents(pos, orders),
        "Customers": documents.customer_documents(pos, orders),
        "Custom1": documents.delivery_manifests(pos, orders),
        "Custom2": documents.monthly_demand(pos, demand_products),
    }


def write_collections(collections: dict[str, DataFrame], store: TableStore, version: int, attempt: str) -> dict[str, str]:
    """Export every collection as JSON Lines into a version that is being built; returns their
    locations (the caller commits)."""
    locations = {name: store.path(name, version, attempt) for name in collections}
    write_all({locations[name]: (lambda d=docs, t=locations[name]: export_json_lines(d, t))
               for name, docs in collections.items()})
    return locations


def read_collection(spark: SparkSession, store: TableStore, name: str,
                    version: dict | None = None, schema=None) -> DataFrame:
    """A published collection, read with its declared schema or with the part of it in ``schema``."""
    return import_json_lines(spark, store.location(name, version), schema or schemas.COLLECTIONS[name])


def collection_counts(spark: SparkSession, store: TableStore, version: dict | None = None) -> DataFrame:
    """Number of documents of each published collection of a version (one per line of the
    exported files, counted without parsing them)."""
    version = version or store.latest()
    frames = [
        spark.read.text(store.location(name, version))
        .agg(F.count(F.lit(1)).alias("documents"))
        .select(F.lit(name).alias("collection"), "documents")
        for name in COLLECTION_ORDER
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def rebuild_collections(pos: PosTables, store: TableStore, version: int, attempt: str) -> dict[str, str]:
    """Build the four collections from one snapshot and write them, with the ``Custom2Products``
    table, into a version that is being built; returns their locations.

    The (month, product) level of the monthly demand is stored as Parquet next to the month
    documents: at scale it is the table to query, since one month document holds a whole
    month of order lines.
    """
    orders = documents.with_contents(documents.customers_of_orders(pos), pos).persist()
    demand = documents.monthly_demand_products(pos, orders, whole_months=True).persist()
    path = store.path("Custom2Products", version, attempt)
    try:
        # This write fills both caches, which the concurrent ones read.
        demand.write.mode("errorifexists").parquet(path)
        return write_collections(build_collections(pos, orders, demand), store, version, attempt) | {"Custom2Products": path}
    finally:
        demand.unpersist()
        orders.unpersist()


def rebuild_and_publish(pos: PosTables, store: TableStore, info: dict | None = None,
                        version: int | None = None) -> int:
    """Build the four collections from one snapshot, export them and publish them together;
    returns the published version."""
    version, attempt = store.begin(version)
    return store.commit(version, attempt, rebuild_collections(pos, store, version, attempt), info)


def refresh_collections(spark: SparkSession, pos: PosTables, store: TableStore,
                        info: dict | None = None, version: int | None = None) -> DataFrame:
    """Rebuild the four collections from one snapshot, export and publish them together.

    Returns collection and documents (counted on the published files). Running it twice on
    unchanged tables publishes equal collections.
    """
    published = rebuild_and_publish(pos, store, info, version)
    return collection_counts(spark, store, store.latest(before=published + 1))


def materialize_product_buyers(pos: PosTables, store: TableStore, info: dict | None = None) -> DataFrame:
    """Store a snapshot of the product-buyers view, sorted by product id within files so
    that keyed lookups skip row groups; returns the stored rows read back."""
    view = product_buyers_view(pos).sortWithinPartitions("productID")
    store.publish({"ProductBuyers": view}, info=info)
    return store.read("ProductBuyers")


def json_round_trip(spark: SparkSession, docs: DataFrame, path: str, schema) -> DataFrame:
    """Export documents as JSON Lines into a new folder and read them back with the schema."""
    export_json_lines(docs, path)
    return import_json_lines(spark, path, schema)


def incremental_customer_documents(keyed: DataFrame, pos: PosTables, merge: LineMerge) -> DataFrame:
    """Customers collection (keyed by customer id) after a line merge: documents of customers
    with a changed order are rebuilt, all others are carried over unchanged."""
    orders = pos.order.select(F.col("id").alias("order_id"), "customer_id")
    touched = (
        merge.touched.select("order_id").distinct()
        .join(orders, "order_id", "inner")
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id").distinct()
    )
    after = pos.with_orderline(merge.orderline)
    scoped = PosTables(
        city=after.city,
        customer=after.customer.join(touched.withColumnRenamed("customer_id", "id"), "id", "left_semi"),
        order=after.order.join(touched, "customer_id", "left_semi"),
        product=after.product,
        orderline=after.orderline.join(
            after.order.join(touched, "customer_id", "left_semi").select(F.col("id").alias("order_id")),
            "order_id", "left_semi"),
        price_history=after.price_history,
    )
    rebuilt = documents.customer_documents_keyed(scoped)
    kept = keyed.join(touched, "customer_id", "left_anti")
    return kept.unionByName(rebuilt)


def update_customer_documents(spark: SparkSession, pos: PosTables, changes: DataFrame,
                              store: TableStore) -> DataFrame:
    """Publish the keyed Customers collection, merge the line changes, and publish the
    incrementally maintained collection as a new complete version; returns the documents."""
    if store.latest() is None:
        store.publish({"CustomersKeyed": documents.customer_documents_keyed(pos)},
                      info={"kind": "customers"})
    keyed = store.read("CustomersKeyed")
    merge = apply_line_changes(pos, changes)
    updated = incremental_customer_documents(keyed, pos, merge)
    version, attempt = store.begin()
    keyed_path = store.path("CustomersKeyed", version, attempt)
    updated.write.mode("errorifexists").parquet(keyed_path)
    stored = spark.read.parquet(keyed_path)
    json_path = store.path("Customers", version, attempt)
    export_json_lines(stored.drop("customer_id"), json_path)
    store.commit(version, attempt, {"CustomersKeyed": keyed_path, "Customers": json_path},
                 info={"kind": "customers"})
    return import_json_lines(spark, json_path, schemas.CUSTOMER_DOCUMENT)
