"""A small hand-made store (made up for this test) run through loads, documents and queries.

The rows carry the dirt the loads must handle: padded names, a unit line of spaces, a zip
without leading zeros and a ZIP+4, US and ISO dates with and without times, a cancelled and
a zero date, money text, a blank stock count and an order-line row without an order id.
"""

import datetime as dt
from decimal import Decimal

import pytest

from possum import schemas
from possum.operators import business, changes as ops, documents, relational
from possum.plans import collections, pos as pos_plan
from possum.sources.feeds import Feeds

CUSTOMERS = [
    ("2", " Ada ", "Stone", "Austin", "TX", "73301", "1 Oak St", "", "ada@example.com", "3/7/1990"),
    ("10", "Ben", "Reyes", "Austin", "TX", "73301", "2 Elm St, Rear", "4B", "ben@example.com", "1985-11-02"),
    ("11", None, "Kim", "Holtsville", "NY", "501", "3 Ash St", " ", None, "00/00/0000"),
    ("12", "Dee", "Shah", None, None, None, "4 Fir St", None, "dee@example.com", None),
    ("13", "Eli", "Park", "Holtsville", "NY", "00501-1234", "5 Yew St", None, "eli@example.com", "unknown"),
]
PRODUCTS = [("1", "Desk", "$4,500.00", "5"), ("2", "Lamp", "$ 19.99", None), ("3", "Rug", "250", "0")]
ORDERS = [
    ("100", "2", "2024-01-05 09:30:00", "2024-01-07"),
    ("101", "10", "1/6/2024", "1/7/2024 08:00:00"),
    ("102", "2", "2024-02-01", "Cancelled"),
    ("103", "11", "2024-01-06", "2024-01-07"),
    ("104", "12", "0000-00-00", "2024-01-07"),
    ("105", "10", "2024-03-09", "2024-03-10"),
]
ORDERLINES = [("100", "1"), ("100", "1"), ("101", "1"), ("101", "1"), ("101", "2"), ("102", "1"),
              ("102", "2"), ("103", "2"), ("104", "2"), (None, "2")]
D = Decimal


@pytest.fixture(scope="module")
def pos(spark):
    feeds = Feeds(
        customers=spark.createDataFrame(CUSTOMERS, schemas.STG_CUSTOMERS),
        products=spark.createDataFrame(PRODUCTS, schemas.STG_PRODUCTS),
        orders=spark.createDataFrame(ORDERS, schemas.STG_ORDERS),
        orderlines=spark.createDataFrame(ORDERLINES, schemas.STG_ORDERLINES),
    )
    tables = pos_plan.pos_tables(spark, feeds)
    return pos_plan.PosTables(**{k: v.cache() for k, v in vars(tables).items()})


def test_loads(pos):
    assert sorted(tuple(r) for r in pos.city.collect()) == [(501, "Holtsville", "NY"), (73301, "Austin", "TX")]
    births = {r.id: r.birthdate for r in pos.customer.collect()}
    assert births == {2: dt.date(1990, 3, 7), 10: dt.date(1985, 11, 2), 11: None, 12: None, 13: None}
    orders = {r.id: (r.datePlaced, r.dateShipped) for r in pos.order.collect()}
    assert orders[102][1] is None and orders[104][0] is None
    assert orders[101] == (dt.date(2024, 1, 6), dt.date(2024, 1, 7))
    prices = {r.id: (r.currentPrice, r.availableQuantity) for r in pos.product.collect()}
    assert prices == {1: (D("4500.00"), 5), 2: (D("19.99"), None), 3: (D("250.00"), 0)}
    lines = {(r.order_id, r.product_id): r.quantity for r in pos.orderline.collect()}
    assert len(lines) == 7 and lines[(100, 1)] == 2 and lines[(101, 1)] == 2


def test_labels_and_totals(pos):
    labels = {r.customer_id: r for r in relational.customer_mailing_labels(pos).collect()}
    assert labels[10].printed_address_1 == "2 Elm St, Rear #4B"
    assert labels[11].customer_name is None
    assert labels[11].printed_address_1 == "3 Ash St"
    assert labels[11].printed_address_2 == "Holtsville, NY   00501"
    assert labels[12].printed_address_2 is None
    totals = {r.order_id: r.order_total for r in relational.order_totals(pos).collect()}
    assert totals == {100: D("9000.00"), 101: D("9019.99"), 102: D("4519.99"), 103: D("19.99"),
                      104: D("19.99"), 105: D("0.00")}


def test_view_and_product_documents(pos):
    view = {r.productName: r.customers for r in relational.product_buyers_view(pos).collect()}
    assert view == {"Desk": "2 Ada Stone, 10 Ben Reyes", "Lamp": "2 Ada Stone, 10 Ben Reyes, 12 Dee Shah",
                    "Rug": ""}
    docs = {r.productName: [(c.CustomerID, c["Customer Name"]) for c in r.customers]
            for r in documents.product_documents(pos).collect()}
    assert docs["Desk"] == [(2, "Ada Stone"), (10, "Ben Reyes")]
    assert docs["Lamp"] == [(2, "Ada Stone"), (10, "Ben Reyes"), (11, None), (12, "Dee Shah")]
    assert docs["Rug"] == []


def test_customer_documents_and_questions(spark, pos, scratch):
    docs = documents.customer_documents(pos)
    assert docs.schema.simpleString() == schemas.CUSTOMER_DOCUMENT.simpleString()
    by_name = {r.printed_address_1: r for r in docs.collect()}
    assert len(by_name) == 5
    assert by_name["5 Yew St"].Orders == []
    ben = by_name["2 Elm St, Rear #4B"].Orders
    assert [o["Order Total"] for o in ben] == [D("9019.99"), D("0.00")]
    assert ben[1].Items == []
    assert [tuple(r) for r in business.customers_in_state(docs).collect()] == [
        ("Ada Stone", "Austin, TX   73301"), ("Ben Reyes", "Austin, TX   73301")]
    assert [tuple(r) for r in business.top_customer(docs).collect()] == [("Ada Stone", D("13519.99"))]
    assert sorted(r.customer_name for r in business.recall_customers(docs, "Desk").collect()) == [
        "Ada Stone", "Ben Reyes"]
    flagged = [(r.customer_name, r.order_totals) for r in business.suspicious_orders(docs).collect()]
    assert flagged == [("Ben Reyes", [D("9019.99"), D("0.00")])]
    assert [tuple(r) for r in business.most_frequent_customer(docs).collect()] == [("Ada Stone", 2)]
    back = collections.json_round_trip(spark, docs, f"{scratch}/customers", schemas.CUSTOMER_DOCUMENT)
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))


def test_manifests_and_demand(pos):
    manifests = {(r.shipping_date, r.state): [o.OrderID for o in r.orders]
                 for r in documents.delivery_manifests(pos).collect()}
    assert manifests == {(dt.date(2024, 1, 7), "NY"): [103], (dt.date(2024, 1, 7), "TX"): [100, 101],
                         (dt.date(2024, 3, 10), "TX"): [105]}
    assert business.state_manifests(documents.delivery_manifests(pos)).count() == 2
    demand = documents.monthly_demand(pos)
    assert demand.schema.simpleString() == schemas.DEMAND_DOCUMENT.simpleString()
    months = {r.month: [(p.productName, p.total_units_ordered, p.total_revenue) for p in r.products]
              for r in demand.collect()}
    assert months == {"2024-01": [("Desk", 4, D("18000.00")), ("Lamp", 2, D("39.98"))],
                      "2024-02": [("Desk", 1, D("4500.00")), ("Lamp", 1, D("19.99"))],
                      "2024-03": []}
    top = business.top_product_months(business.product_months_from_documents(demand), k=5)
    assert [(r.productName, r.total_revenue) for r in top.collect()] == [
        ("Desk", D("18000.00")), ("Desk", D("4500.00")), ("Lamp", D("39.98")), ("Lamp", D("19.99"))]
    flat = business.top_product_months(documents.monthly_demand_products(pos), k=5)
    assert flat.collect() == top.collect()


def test_buyer_refresh_sequence(spark, pos):
    ts = dt.datetime(2025, 1, 1)
    stored = relational.product_buyers_view(pos).cache()

    def rows_of(df, schema):
        # Rebuild small results from their rows so each step starts from a short plan.
        return spark.createDataFrame(df.collect(), schema)

    def step(feed_rows, current_pos, current_stored, fn):
        feed = spark.createDataFrame([(s, ts, op, o, p, q) for s, op, o, p, q in feed_rows],
                                     schemas.LINE_CHANGES)
        return rows_of(fn(current_stored, current_pos, feed), stored.schema), feed

    after, feed = step([(1, "insert", 104, 3, 1)], pos, stored, ops.refresh_buyers_on_insert)
    assert {r.productName: r.customers for r in after.collect()}["Rug"] == "12 Dee Shah"
    merged = pos.with_orderline(rows_of(ops.apply_line_changes(pos, feed).orderline, schemas.ORDERLINE))
    deletes = [(2, "delete", 100, 1, None), (3, "delete", 102, 1, None), (4, "delete", 101, 1, None)]
    expected = ["2 Ada Stone, 10 Ben Reyes", "10 Ben Reyes", ""]
    current = after
    for change, want in zip(deletes, expected):
        current, feed = step([change], merged, current, ops.refresh_buyers_on_delete)
        assert {r.productName: r.customers for r in current.collect()}["Desk"] == want
        merged = merged.with_orderline(rows_of(ops.apply_line_changes(merged, feed).orderline, schemas.ORDERLINE))
