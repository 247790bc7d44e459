"""Plan checks: no Python in the hot path, no cartesian products, pruned scans."""

import contextlib
import glob
import io
import os
import re

import pytest

from possum.operators import business, documents, quality
from possum.plans import jobs

READERS = ["load_city", "check_domains", "check_primary_keys", "check_foreign_keys", "priced_lines",
           "order_totals", "product_buyers_view", "customer_documents", "delivery_manifests",
           "monthly_demand", "product_documents", "top_customer", "recall_customers",
           "suspicious_orders", "bulk_purchases", "top_product_months", "pick_list",
           "customer_lifetime_spend", "approx_distinct_buyers", "net_line_changes",
           "price_change_summary"]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", READERS)
def test_no_python_or_cartesian(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small), "extended")
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_top_product_months_prunes_customers(spark, sf_small, scratch):
    demand = documents.monthly_demand(jobs.pos_tables(spark, sf_small))
    demand.write.parquet(f"{scratch}/demand")
    stored = spark.read.parquet(f"{scratch}/demand")
    text = plan_text(business.top_product_months(business.product_months_from_documents(stored)))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("customers" not in line for line in schema_lines)
    assert "TakeOrderedAndProject" in text


def test_feed_scans_read_only_needed_columns(spark, sf_small):
    text = plan_text(jobs.load_orderline(spark, sf_small))
    assert "ReadSchema: struct<OID:string,PID:string>" in text
    text = plan_text(jobs.customers_in_state(spark, sf_small))
    assert "TakeOrderedAndProject" in text


def test_questions_equal_their_document_versions(spark, sf_small):
    pos = jobs.pos_tables(spark, sf_small)
    customers, manifests = documents.customer_documents(pos), documents.delivery_manifests(pos)
    products = documents.product_documents(pos)
    pairs = [
        (jobs.top_customer, business.top_customer(customers)),
        (jobs.most_frequent_customer, business.most_frequent_customer(customers)),
        (jobs.recall_customers, business.recall_customers(customers)),
        (jobs.suspicious_orders, business.suspicious_orders(customers)),
        (jobs.bulk_purchases, business.bulk_purchases(customers, products)),
        (jobs.recall_by_product, business.recall_by_product(products)),
        (jobs.state_manifests, business.state_manifests(manifests)),
        (jobs.manifest_for_day, business.manifest_for_day(manifests)),
    ]
    for job, wanted in pairs:
        found = job(spark, sf_small)
        assert found.dtypes == wanted.dtypes, job.__name__
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect())), job.__name__


def test_key_checks_keep_no_whole_rows(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (2, "b", "c"), (2, "b", "c"), (3, "d", "e"), (None, "f", "g"), (None, "f", "h")],
                                 "id long, first string, last string")
    found = quality.key_problems(rows, ["id"], "T")
    assert {tuple(r)[1:] for r in found.collect()} == {("1", "duplicate", 2), ("2", "repeat", 2), (None, "null", 2)}
    grouped = re.findall(r"keys=\[([^\]]*)\]", plan_text(found, "simple"))
    assert grouped and all("first" not in keys for keys in grouped)
    pairs = rows.selectExpr("id as a", "if(first = 'f', 1, null) as b")
    assert [tuple(r)[1:] for r in quality.key_problems(pairs, ["a", "b"], "T").collect()] == [(None, "null", 7)]


def test_shipped_orders_broadcast_cities_alone(spark, sf_small):
    text = plan_text(jobs.shipped_orders(spark, sf_small), "simple")
    assert text.count("BroadcastHashJoin") == 1 and "SortMergeJoin" in text


def test_suspicious_orders_join_orders_once_per_use(spark, sf_small):
    text = plan_text(jobs.suspicious_orders(spark, sf_small), "simple")
    assert len(re.findall(r"(?:Hash|Merge)Join", text)) <= 6


@pytest.mark.parametrize("name", ["product_buyers_view", "product_documents", "customer_documents", "delivery_manifests", "monthly_demand"])
def test_arrays_are_sorted_without_comparator(spark, sf_small, name):
    assert "array_sort(" not in plan_text(getattr(jobs, name)(spark, sf_small), "extended")


def test_monthly_demand_shuffles_lines_once_by_month(spark, sf_small):
    text = plan_text(jobs.monthly_demand(spark, sf_small), "simple")
    # one for the lines, one for the distinct months
    assert len(re.findall(r"Exchange hashpartitioning\(month", text)) <= 2
