"""Conflicting zips settled after the load give what a load of settled feeds writes."""

import unicodedata
from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from possum.operators.normalize import city_rows
from possum.plans import jobs, pos as pos_plan, recovery
from possum.sources.feeds import read_feed_tables
from possum.sources.versions import TableStore
from tests.compare import diff


def _settled(names):
    """The most frequent name, by plain counting; equal names differ in case or accents only."""
    spelled = defaultdict(Counter)
    for name in filter(None, names):
        folded = unicodedata.normalize("NFD", name.casefold())
        spelled["".join(c for c in folded if not unicodedata.combining(c))][name] += 1
    return min(((-sum(x.values()), min(x)) for x in spelled.values()), default=(0, None))[1]


def test_equals_a_load_of_settled_feeds(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    feeds = read_feed_tables(spark, folder)
    store = jobs.fork_store(spark, folder, "recovery")
    before = store.newest()
    report = recovery.recover_city_conflicts(store, feeds.customers).collect()
    assert report and sum(r.orderlines for r in report)

    rows = defaultdict(list)
    for r in city_rows(feeds.customers).collect():
        rows[r.zip].append(r)
    names = [(r.zip, _settled(x.city for x in rows[r.zip]), _settled(x.state for x in rows[r.zip])) for r in report]
    assert sorted(tuple(r)[:3] for r in report) == sorted(names)

    settled = spark.createDataFrame(names, "zip int, city string, state string")
    typed = feeds.customers.withColumn("zip", pos_plan.normalize.clean_zip("ZP")).join(F.broadcast(settled), "zip", "left")
    known = F.col("city").isNotNull() | F.col("state").isNotNull()
    customers = typed.withColumn("CT", F.when(known, F.col("city")).otherwise(F.col("CT"))).withColumn(
        "ST", F.when(known, F.col("state")).otherwise(F.col("ST"))).select(feeds.customers.columns)
    other = TableStore(spark, f"{scratch}/settled")
    pos_plan.load_pos_tables(spark, replace(feeds, customers=customers), other)
    for table in ("City", "Customer", "Order", "Product", "Orderline", "ProductBuyers", "Quarantine"):
        assert diff(store.read(table).collect(), other.read(table).collect()) == "", table
    for table, column in (("Customer", "customers"), ("Order", "orders"), ("Orderline", "orderlines")):
        assert store.read(table).count() - store.read(table, version=before).count() == sum(r[column] for r in report)

    # nothing is left to settle
    done = store.newest()["version"]
    assert recovery.recover_city_conflicts(store, feeds.customers).collect() == []
    assert store.newest()["version"] == done


def test_names_are_settled_by_rows_then_spelling(spark):
    # made-up places
    rows = [(1, "Żar", None, 2), (1, "ZAR", None, 1), (1, "Bor", None, 2), (2, "b", "X", 1), (2, "A", "x", 1), (2, "a", "Y", 1), (3, None, "Q", 4)]
    spelled = spark.createDataFrame(rows, "zip int, city string, state string, row_count long")
    assert {tuple(r) for r in recovery.settled_name(spelled, "city").collect()} == {(1, "ZAR"), (2, "A")}
    assert {tuple(r) for r in recovery.settled_name(spelled, "state").collect()} == {(2, "X"), (3, "Q")}
