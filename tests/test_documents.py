"""Document collections equal DuckDB's nested lists, and survive JSON Lines export."""

import pytest
from pyspark.sql import functions as F

from possum import schemas
from possum.operators import business, changes as ops, documents
from possum.plans import jobs, jobs_sql
from possum.sources.feeds import read_change_feed
from tests.compare import diff, duckdb_rows


@pytest.mark.parametrize("name", ["customer_documents", "product_documents", "delivery_manifests"])
def test_documents_match_nested_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    rows = df.collect()
    cols, expected = duckdb_rows(sf_small, getattr(jobs_sql, f"{name.upper()}_SQL"))
    assert cols == df.columns
    assert diff(rows, expected) == ""


def test_json_round_trip_is_lossless(spark, sf_small):
    back = jobs.json_round_trip(spark, sf_small)
    assert back.schema.simpleString() == schemas.CUSTOMER_DOCUMENT.simpleString()
    original = jobs.customer_documents(spark, sf_small)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_incremental_documents_equal_rebuild(spark, sf_small):
    got = jobs.incremental_customer_documents(spark, sf_small)
    pos = jobs.pos_tables(spark, sf_small)
    final = ops.apply_line_changes(pos, read_change_feed(spark, sf_small, "line_changes")).orderline
    want = documents.customer_documents(pos.with_orderline(final))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_demand_folds_product_level(spark, sf_small):
    pos = jobs.pos_tables(spark, sf_small)
    demand = documents.monthly_demand(pos)
    assert demand.count() == jobs.order_months(spark, sf_small).count()
    flat = business.product_months_from_documents(demand)
    totals = jobs.monthly_product_totals(spark, sf_small).select(
        "month", F.col("product_id").alias("ProductID"), "total_revenue", "total_units_ordered")
    assert flat.select(totals.columns).exceptAll(totals).count() == 0
    assert totals.exceptAll(flat.select(totals.columns)).count() == 0
    buyers = demand.select("month", F.explode("products").alias("p")).select(
        "month", F.col("p.ProductID").alias("product_id"), F.explode("p.customers").alias("c")
    ).select("month", "product_id", F.col("c.CustomerID").alias("customer_id"),
             F.col("c.customer_name").alias("customer_name"))
    expected = jobs.monthly_product_buyers(spark, sf_small)
    assert buyers.exceptAll(expected).count() == 0 and expected.exceptAll(buyers).count() == 0


def test_approximate_buyers_within_five_percent(spark, sf_small):
    est = {r.product_id: r.buyers_estimate for r in jobs.approx_distinct_buyers(spark, sf_small).collect()}
    exact = {r.product_id: r.buyers for r in jobs.product_revenue_totals(spark, sf_small).collect()}
    assert est.keys() == exact.keys()
    for pid, n in exact.items():
        if n == 0:
            assert est[pid] == 0
        else:
            assert abs(est[pid] - n) <= 0.05 * n
