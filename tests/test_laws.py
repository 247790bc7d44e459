"""Laws the reports and documents must satisfy among themselves."""

from pyspark.sql import functions as F

from possum.plans import collections, jobs
from possum.sources.versions import TableStore


def test_lifetime_spend_adds_up_to_order_totals(spark, sf_small):
    spend = jobs.customer_lifetime_spend(spark, sf_small).agg(F.sum("total_spent")).first()[0]
    pos = jobs.pos_tables(spark, sf_small)
    with_customer = pos.order.filter(F.col("customer_id").isNotNull()).select(F.col("id").alias("order_id"))
    totals = jobs.order_totals(spark, sf_small).join(with_customer, "order_id", "left_semi")
    assert spend == totals.agg(F.sum("order_total")).first()[0]


def test_pick_list_and_shipments_agree(spark, sf_small):
    picked = jobs.pick_list(spark, sf_small).groupBy("shipping_date", "state").agg(
        F.sum("units").alias("units"))
    shipped = jobs.state_daily_shipments(spark, sf_small).filter(F.col("units") > 0).select(
        "shipping_date", "state", "units")
    assert picked.exceptAll(shipped).count() == 0 and shipped.exceptAll(picked).count() == 0
    manifests = jobs.delivery_manifests(spark, sf_small).select(
        "shipping_date", "state", F.size("orders").cast("bigint").alias("orders"))
    daily = jobs.state_daily_shipments(spark, sf_small).select("shipping_date", "state", "orders")
    assert manifests.exceptAll(daily).count() == 0 and daily.exceptAll(manifests).count() == 0


def test_quarantine_report_adds_up(spark, sf_small):
    loaded = {r.table_name: r.rows_quarantined for r in jobs.load_pos_tables(spark, sf_small).collect()}
    report = {r.table_name: r.n for r in jobs.quarantine_report(spark, sf_small)
              .groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert all(report.get(name, 0) == n for name, n in loaded.items())


def test_refreshing_twice_publishes_equal_collections(spark, sf_small, scratch):
    pos = jobs.pos_tables(spark, sf_small)
    store = TableStore(spark, f"{scratch}/collections")
    collections.refresh_collections(spark, pos, store)
    collections.refresh_collections(spark, pos, store)
    first, second = store.versions()
    for name in collections.COLLECTION_ORDER:
        a = collections.read_collection(spark, store, name, first)
        b = collections.read_collection(spark, store, name, second)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_demand_product_level_is_published(spark, sf_small, scratch):
    from possum.operators import business

    pos = jobs.pos_tables(spark, sf_small)
    store = TableStore(spark, f"{scratch}/published")
    collections.refresh_collections(spark, pos, store)
    level = store.read("Custom2Products")
    months = collections.read_collection(spark, store, "Custom2")
    flat = business.product_months_from_documents(months)
    cols = ["month", "ProductID", "productName", "total_revenue", "total_units_ordered"]
    assert level.select(cols).exceptAll(flat.select(cols)).count() == 0
    assert flat.select(cols).exceptAll(level.select(cols)).count() == 0
    assert business.top_product_months(level).collect() == business.top_product_months(flat).collect()


def test_monthly_revenue_adds_up(spark, sf_small):
    pos = jobs.pos_tables(spark, sf_small)
    dated = pos.order.filter(F.col("datePlaced").isNotNull()).select(F.col("id").alias("order_id"))
    want = jobs.order_totals(spark, sf_small).join(dated, "order_id", "left_semi").agg(
        F.sum("order_total")).first()[0]
    assert jobs.monthly_revenue(spark, sf_small).agg(F.sum("revenue")).first()[0] == want
    assert jobs.monthly_product_totals(spark, sf_small).agg(F.sum("total_revenue")).first()[0] == want
    orders = jobs.monthly_revenue(spark, sf_small).agg(F.sum("orders")).first()[0]
    assert orders == dated.count()
