"""Named jobs: each takes a session and the folder of the store's feeds and returns a
DataFrame.

Reports and document queries run over the base tables as the nightly load writes them. The
first job that needs them for a feed folder runs the load once into a fresh folder under the
cluster's shared checkpoint folder; later jobs in the same application read that snapshot.
Writing jobs publish into their own fresh folders and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum import schemas
from possum.operators import business, changes, documents, forecast, normalize, planning, prices, quality, relational
from possum.plans import changed_documents, collections, maintain, pos as pos_plan, questions, recovery, sync
from possum.plans.pos import PosTables
from possum.session import application_id, work_root
from possum.sources.feeds import read_change_feed, read_feed_tables
from possum.sources.versions import TableStore

_SNAPSHOTS: dict[tuple[str, str], str] = {}


def _key(spark: SparkSession, feed_dir: str) -> tuple[str, str]:
    return application_id(spark), feed_dir.rstrip("/")


def load_into(spark: SparkSession, feed_dir: str, root: str) -> DataFrame:
    """Run the nightly load of ``feed_dir`` into the store at ``root``; returns the counts."""
    store = TableStore(spark, root)
    result = pos_plan.load_pos_tables(spark, read_feed_tables(spark, feed_dir), store)
    _SNAPSHOTS[_key(spark, feed_dir)] = root
    return result


def pos_store(spark: SparkSession, feed_dir: str) -> TableStore:
    """The store holding a loaded snapshot of the feed folder's base tables."""
    root = _SNAPSHOTS.get(_key(spark, feed_dir))
    if root is None:
        root = work_root(spark, "pos")
        load_into(spark, feed_dir, root).collect()
    return TableStore(spark, root)


def pos_tables(spark: SparkSession, feed_dir: str) -> PosTables:
    """The base tables of the feed folder, as the nightly load writes them."""
    store = pos_store(spark, feed_dir)
    return pos_plan.read_pos_tables(store, store.versions()[0])


# Loads and checks.

def load_pos_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_into(spark, feed_dir, work_root(spark, "pos"))


def quarantine_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = pos_store(spark, feed_dir)
    return pos_plan.quarantine_report(store.read("Quarantine", version=store.versions()[0]))


def load_city(spark, feed_dir):
    return normalize.load_city(read_feed_tables(spark, feed_dir).customers)


def load_customer(spark, feed_dir):
    return normalize.load_customer(read_feed_tables(spark, feed_dir).customers)


def load_order(spark, feed_dir):
    return normalize.load_order(read_feed_tables(spark, feed_dir).orders)


def load_product(spark, feed_dir):
    return normalize.load_product(read_feed_tables(spark, feed_dir).products)


def load_orderline(spark, feed_dir):
    return normalize.load_orderline(read_feed_tables(spark, feed_dir).orderlines)


def check_primary_keys(spark, feed_dir):
    feeds = read_feed_tables(spark, feed_dir)
    return quality.check_primary_keys(pos_plan.typed_rows(feeds), feeds.customers)


def check_foreign_keys(spark, feed_dir):
    return quality.check_foreign_keys(pos_plan.typed_rows(read_feed_tables(spark, feed_dir)))


def check_domains(spark, feed_dir):
    return quality.check_domains(read_feed_tables(spark, feed_dir))


# Joins and aggregates over the base tables.

def priced_lines(spark, feed_dir):
    return relational.priced_lines(pos_tables(spark, feed_dir))


def order_totals(spark, feed_dir):
    return relational.order_totals(pos_tables(spark, feed_dir))


def customers_with_city(spark, feed_dir):
    return relational.customers_with_city(pos_tables(spark, feed_dir))


def customer_mailing_labels(spark, feed_dir):
    return relational.customer_mailing_labels(pos_tables(spark, feed_dir))


def product_sales_outer(spark, feed_dir):
    return relational.product_sales_outer(pos_tables(spark, feed_dir))


def shipped_orders(spark, feed_dir):
    return relational.shipped_orders(pos_tables(spark, feed_dir))


def shipping_groups(spark, feed_dir):
    return relational.shipping_groups(pos_tables(spark, feed_dir))


def order_months(spark, feed_dir):
    return relational.order_months(pos_tables(spark, feed_dir))


def product_buyer_pairs(spark, feed_dir):
    return relational.product_buyer_pairs(pos_tables(spark, feed_dir))


def monthly_active_products(spark, feed_dir):
    return relational.monthly_active_products(pos_tables(spark, feed_dir))


def monthly_product_buyers(spark, feed_dir):
    return relational.monthly_product_buyers(pos_tables(spark, feed_dir))


def monthly_product_totals(spark, feed_dir):
    return relational.monthly_product_totals(pos_tables(spark, feed_dir))


def product_buyers_view(spark, feed_dir):
    return relational.product_buyers_view(pos_tables(spark, feed_dir))


# Reports.

def customer_lifetime_spend(spark, feed_dir):
    return business.customer_lifetime_spend(pos_tables(spark, feed_dir))


def product_revenue_totals(spark, feed_dir):
    return business.product_revenue_totals(pos_tables(spark, feed_dir))


def monthly_revenue(spark, feed_dir):
    return business.monthly_revenue(pos_tables(spark, feed_dir))


def state_daily_shipments(spark, feed_dir):
    return business.state_daily_shipments(pos_tables(spark, feed_dir))


def pick_list(spark, feed_dir):
    return business.pick_list(pos_tables(spark, feed_dir))


def recall_contacts(spark, feed_dir):
    return business.recall_contacts(pos_tables(spark, feed_dir))


def unsold_products(spark, feed_dir):
    return business.unsold_products(pos_tables(spark, feed_dir))


def customers_without_orders(spark, feed_dir):
    return business.customers_without_orders(pos_tables(spark, feed_dir))


def orders_without_lines(spark, feed_dir):
    return business.orders_without_lines(pos_tables(spark, feed_dir))


def state_campaign_list(spark, feed_dir):
    return business.state_campaign_list(pos_tables(spark, feed_dir))


def approx_distinct_buyers(spark, feed_dir):
    return business.approx_distinct_buyers(pos_tables(spark, feed_dir))


def bought_together(spark, feed_dir):
    return planning.bought_together(pos_tables(spark, feed_dir))


def customer_retention(spark, feed_dir):
    return planning.customer_retention(pos_tables(spark, feed_dir))


def stock_shortfall(spark, feed_dir):
    return planning.stock_shortfall(pos_tables(spark, feed_dir))


def demand_forecast(spark, feed_dir):
    return forecast.demand_forecast(pos_tables(spark, feed_dir))


# Documents and the questions over them.

def product_documents(spark, feed_dir):
    return documents.product_documents(pos_tables(spark, feed_dir))


def customer_documents(spark, feed_dir):
    return documents.customer_documents(pos_tables(spark, feed_dir))


def delivery_manifests(spark, feed_dir):
    return documents.delivery_manifests(pos_tables(spark, feed_dir))


def monthly_demand(spark, feed_dir):
    return documents.monthly_demand(pos_tables(spark, feed_dir))


def customers_in_state(spark, feed_dir):
    return business.customers_in_state(customer_documents(spark, feed_dir))


def top_customer(spark, feed_dir):
    return business.top_spenders(pos_tables(spark, feed_dir))


def most_frequent_customer(spark, feed_dir):
    return business.most_frequent_buyers(pos_tables(spark, feed_dir))


def recall_customers(spark, feed_dir):
    return business.recall_contacts(pos_tables(spark, feed_dir)).select("customer_name")


def suspicious_orders(spark, feed_dir):
    return business.large_order_customers(pos_tables(spark, feed_dir))


def bulk_purchases(spark, feed_dir):
    return business.bulk_lines(pos_tables(spark, feed_dir))


def recall_by_product(spark, feed_dir):
    return business.recall_by_product(
        documents.product_documents(business.only_product(pos_tables(spark, feed_dir))))


def state_manifests(spark, feed_dir):
    return business.state_manifests(
        documents.delivery_manifests(business.only_shipped_to(pos_tables(spark, feed_dir))))


def manifest_for_day(spark, feed_dir):
    return business.manifest_for_day(documents.delivery_manifests(
        business.only_shipped_to(pos_tables(spark, feed_dir), day=business.MANIFEST_DAY)))


def top_product_months(spark, feed_dir):
    return business.top_product_months(
        documents.monthly_demand_products(pos_tables(spark, feed_dir)))


# Writers: publishing, snapshots and change merges.

def refresh_collections(spark, feed_dir):
    pos = pos_tables(spark, feed_dir)
    return collections.refresh_collections(spark, pos, TableStore(spark, work_root(spark, "collections")))


def materialize_product_buyers(spark, feed_dir):
    pos = pos_tables(spark, feed_dir)
    return collections.materialize_product_buyers(pos, TableStore(spark, work_root(spark, "views")))


def bootstrap_store(spark, feed_dir):
    root = work_root(spark, "store")
    loaded = load_into(spark, feed_dir, f"{root}/pos")
    counts = [(r["table_name"], r["rows_written"]) for r in loaded.collect()]
    pos = pos_plan.read_pos_tables(TableStore(spark, f"{root}/pos"))
    buyers = collections.materialize_product_buyers(pos, TableStore(spark, f"{root}/views"))
    counts.append(("ProductBuyers", buyers.count()))
    published = collections.refresh_collections(spark, pos, TableStore(spark, f"{root}/collections"))
    counts.extend((r["collection"], r["documents"]) for r in published.collect())
    return spark.createDataFrame(counts, "name string, row_count bigint")


def json_round_trip(spark, feed_dir):
    docs = customer_documents(spark, feed_dir)
    target = f"{work_root(spark, 'export')}/Customers"
    return collections.json_round_trip(spark, docs, target, schemas.CUSTOMER_DOCUMENT)


def fork_store(spark: SparkSession, feed_dir: str, purpose: str) -> TableStore:
    """A fresh store whose first version points at the loaded base tables."""
    source = pos_store(spark, feed_dir)
    first = source.versions()[0]
    store = TableStore(spark, work_root(spark, purpose))
    version, attempt = store.begin()
    store.commit(version, attempt, dict(first["tables"]), {"kind": "pos_tables"})
    return store


def net_line_changes(spark, feed_dir):
    return changes.net_line_changes(read_change_feed(spark, feed_dir, "line_changes"))


def apply_line_changes(spark, feed_dir):
    store = fork_store(spark, feed_dir, "orderline")
    return maintain.merge_line_changes(spark, store, read_change_feed(spark, feed_dir, "line_changes"))


def capture_price_history(spark, feed_dir):
    log = changes.capture_price_history(read_change_feed(spark, feed_dir, "price_updates"))
    store = TableStore(spark, work_root(spark, "price-log"))
    version, attempt = store.begin()
    parts = store.append("PriceHistory", log, version, attempt, None)
    store.commit(version, attempt, {"PriceHistory": parts})
    return store.read("PriceHistory", schemas.PRICE_HISTORY)


def price_change_summary(spark, feed_dir):
    log = changes.capture_price_history(read_change_feed(spark, feed_dir, "price_updates"))
    return changes.price_change_summary(log)


def apply_price_updates(spark, feed_dir):
    store = fork_store(spark, feed_dir, "prices")
    return maintain.merge_price_updates(spark, store, read_change_feed(spark, feed_dir, "price_updates"))


def _views_store(spark: SparkSession, pos: PosTables) -> TableStore:
    views = TableStore(spark, work_root(spark, "views"))
    collections.materialize_product_buyers(pos, views)
    return views


def refresh_buyers_on_insert(spark, feed_dir):
    pos = pos_tables(spark, feed_dir)
    feed = read_change_feed(spark, feed_dir, "line_changes")
    return maintain.buyers_after_inserts(pos, _views_store(spark, pos), feed)


def refresh_buyers_on_delete(spark, feed_dir):
    pos = pos_tables(spark, feed_dir)
    feed = read_change_feed(spark, feed_dir, "line_changes")
    return maintain.buyers_after_deletes(pos, _views_store(spark, pos), feed)


def incremental_customer_documents(spark, feed_dir):
    pos = pos_tables(spark, feed_dir)
    feed = read_change_feed(spark, feed_dir, "line_changes")
    store = TableStore(spark, work_root(spark, "customers"))
    return collections.update_customer_documents(spark, pos, feed, store)


def rejected_line_changes(spark, feed_dir):
    """Line changes the merge does not apply, with the reason for each."""
    return changes.rejected_line_changes(
        pos_tables(spark, feed_dir), read_change_feed(spark, feed_dir, "line_changes"))


def validation_report(spark, feed_dir):
    """Key, reference and domain findings of the nightly load, as the load stores them."""
    feeds = read_feed_tables(spark, feed_dir)
    return pos_plan.validation_report(feeds, pos_plan.row_variants(feeds))


def late_line_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Line changes made before an earlier-numbered change of the same line."""
    return changes.late_line_changes({name: read_change_feed(spark, feed_dir, name).select("seq", "ts", "op", "order_id", "product_id")
                                      for name in ("line_changes", "offline_changes")})


def price_history_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Price changes per product and month, read from the stored price log."""
    return changes.price_history_by_month(capture_price_history(spark, feed_dir))


def _line_feeds(spark: SparkSession, feed_dir: str) -> list[DataFrame]:
    return [read_change_feed(spark, feed_dir, name) for name in ("line_changes", "offline_changes")]


def sync_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge all line and price changes into the loaded store and republish its collections;
    returns the delivery manifests."""
    return sync.sync_store(fork_store(spark, feed_dir, "sync"), _line_feeds(spark, feed_dir), read_change_feed(spark, feed_dir, "price_updates"))


def price_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge all line and price changes into the loaded store and compare the price of each line
    when it was sold with that of today."""
    store = fork_store(spark, feed_dir, "drift")
    sync.merge_changes(store, _line_feeds(spark, feed_dir), read_change_feed(spark, feed_dir, "price_updates"))
    loaded = pos_plan.read_pos_tables(store, store.versions()[0])
    return prices.price_drift(pos_plan.read_pos_tables(store), loaded.orderline, loaded.product, store.read("LineChanges", maintain.LINE_LOG))


def recover_city_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Settle conflicting names of zips in the loaded store and take back the rows rejected for them."""
    return recovery.recover_city_conflicts(fork_store(spark, feed_dir, "recovery"), read_feed_tables(spark, feed_dir).customers)


def publish_changed_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge the line changes into the loaded store and publish the documents that they alter."""
    return changed_documents.publish_changed_documents(
        fork_store(spark, feed_dir, "documents"), read_change_feed(spark, feed_dir, "line_changes"))


def answer_from_collections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The standing business questions, answered from freshly published collections."""
    store = TableStore(spark, work_root(spark, "collections"))
    collections.rebuild_and_publish(pos_tables(spark, feed_dir), store)
    return questions.answer_from_collections(store)
