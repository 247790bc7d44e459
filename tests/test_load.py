"""The nightly load publishes one complete version with every table it promises."""

from pyspark.sql import functions as F

from possum.operators.relational import product_buyers_view
from possum.plans import pos as pos_plan
from possum.sources.feeds import read_feed_tables
from possum.sources.versions import TableStore


def test_load_publishes_whole_versions(spark, sf_small, scratch):
    store = TableStore(spark, f"{scratch}/store")
    feeds = read_feed_tables(spark, sf_small)
    counts = {r.table_name: (r.rows_written, r.rows_quarantined)
              for r in pos_plan.load_pos_tables(spark, feeds, store).collect()}
    first = store.latest()
    assert set(first["tables"]) == {"City", "Customer", "Order", "Product", "Orderline",
                                    "PriceHistory", "Quarantine", "Validation", "ProductBuyers"}
    tables = pos_plan.read_pos_tables(store, first)
    for name, df in tables.as_dict().items():
        assert df.count() == counts[name][0]
    assert counts["PriceHistory"] == (0, 0)
    rejected = {r.table_name: r.n for r in store.read("Quarantine", version=first)
                .groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(rejected.get(name, 0) == counts[name][1] for name in counts)
    stored = sorted(map(tuple, store.read("ProductBuyers", version=first).collect()))
    assert stored == sorted(map(tuple, product_buyers_view(tables).collect()))
    # A second load adds a version; the first stays readable as it was.
    pos_plan.load_pos_tables(spark, feeds, store)
    assert [v["version"] for v in store.versions()] == [1, 2]
    assert store.read("Orderline", version=store.versions()[0]).count() == counts["Orderline"][0]
