"""Change merges against a brute-force, one-change-at-a-time replay of the feed."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from possum import schemas
from possum.operators import changes as ops
from possum.plans import jobs, pos as pos_plan
from possum.plans.pos import PosTables, empty_price_history
from possum.sources.feeds import read_change_feed, read_feed_tables


def replay(orderline, orders, products, feed):
    """Apply changes one by one in change-number order, as the store's triggers would."""
    lines = {(o, p): q for o, p, q in orderline}
    rejected = {}
    seen = set()
    for seq, op, o, p, q in sorted(feed, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        if op == "insert":
            if o not in orders:
                rejected[seq] = "order_missing"
            elif p not in products:
                rejected[seq] = "product_missing"
            elif (o, p) in lines:
                rejected[seq] = "line_exists"
            else:
                lines[(o, p)] = q
        else:
            if (o, p) in lines:
                del lines[(o, p)]
            else:
                rejected[seq] = "line_missing"
    return lines, rejected


def _tables(spark, orderline, orders, products):
    return PosTables(
        city=spark.createDataFrame([], schemas.CITY),
        customer=spark.createDataFrame([], schemas.CUSTOMER),
        order=spark.createDataFrame([(o, None, None, None) for o in orders], schemas.ORDER),
        product=spark.createDataFrame([(p, f"p{p}", Decimal("1.00"), 1) for p in products], schemas.PRODUCT),
        orderline=spark.createDataFrame(orderline, schemas.ORDERLINE),
        price_history=empty_price_history(spark),
    )


def _feed(spark, rows):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(s, ts, op, o, p, q) for s, op, o, p, q in rows], schemas.LINE_CHANGES)


def test_small_feed_with_odd_rows(spark):
    orderline = [(1, 1, 2), (1, 2, 1), (2, 1, 5)]
    orders, products = {1, 2, 3}, {1, 2, 3}
    rows = [
        (1, "insert", 1, 1, 9),      # line exists
        (2, "delete", 1, 1, None),   # removes (1, 1)
        (3, "insert", 1, 1, 4),      # re-adds with 4
        (4, "insert", 1, 1, 7),      # exists again
        (5, "delete", 3, 3, 1),      # nothing to delete
        (6, "insert", 9, 1, 1),      # no such order
        (7, "insert", 3, 9, 1),      # no such product
        (8, "insert", 3, 3, None),   # NULL quantity is kept
        (3, "insert", 1, 1, 4),      # replayed copy of change 3
        (9, "delete", 2, 1, None),
        (10, "delete", 2, 1, None),  # already gone
        (11, "insert", 2, 1, 6),
    ]
    pos = _tables(spark, orderline, orders, products)
    expected, rejected = replay(orderline, orders, products, [(s, op, o, p, q) for s, op, o, p, q in rows])
    merge = ops.apply_line_changes(pos, _feed(spark, rows))
    got = {(r.order_id, r.product_id): r.quantity for r in merge.orderline.collect()}
    assert got == expected
    got_rejected = {r.seq: r.reason for r in ops.rejected_line_changes(pos, _feed(spark, rows)).collect()}
    assert got_rejected == rejected
    touched = {(r.order_id, r.product_id) for r in merge.touched.collect()}
    assert touched == {(1, 1), (3, 3), (2, 1)}
    # Merging the same feed again changes nothing.
    again = ops.apply_line_changes(pos.with_orderline(merge.orderline), _feed(spark, rows))
    assert {(r.order_id, r.product_id): r.quantity for r in again.orderline.collect()} == expected


def test_feed_matches_replay(spark, sf_small):
    pos = jobs.pos_tables(spark, sf_small)
    feed = read_change_feed(spark, sf_small, "line_changes")
    orderline = [tuple(r) for r in pos.orderline.collect()]
    orders = {r.id for r in pos.order.select("id").collect()}
    products = {r.id for r in pos.product.select("id").collect()}
    raw = [(r.seq, r.op, r.order_id, r.product_id, r.quantity) for r in feed.collect()]
    expected, rejected = replay(orderline, orders, products, raw)
    merged = jobs.apply_line_changes(spark, sf_small).collect()
    assert {(r.order_id, r.product_id): r.quantity for r in merged} == expected
    got_rejected = {r.seq: r.reason for r in ops.rejected_line_changes(pos, feed).collect()}
    assert got_rejected == rejected


def test_net_line_changes_picks_highest_seq(spark):
    rows = [(5, "insert", 1, 1, 2), (7, "delete", 1, 1, None), (7, "delete", 1, 1, None),
            (6, "insert", 1, 1, 3), (1, "insert", 2, 2, 1)]
    got = {(r.order_id, r.product_id): (r.op, r.quantity, r.changes)
           for r in ops.net_line_changes(_feed(spark, rows)).collect()}
    assert got == {(1, 1): ("delete", None, 3), (2, 2): ("insert", 1, 1)}


def _view(rows):
    return {r.productID: (r.productName, r.customers) for r in rows}


def test_refresh_buyers_equals_recompute(spark, sf_small):
    pos = jobs.pos_tables(spark, sf_small)
    feed = read_change_feed(spark, sf_small, "line_changes")
    from possum.operators.relational import product_buyers_view

    on_insert = _view(jobs.refresh_buyers_on_insert(spark, sf_small).collect())
    added = ops.accepted_inserts(pos, feed)
    recomputed = _view(product_buyers_view(pos.with_orderline(pos.orderline.unionByName(added))).collect())
    assert on_insert == recomputed

    on_delete = _view(jobs.refresh_buyers_on_delete(spark, sf_small).collect())
    gone = ops.deleted_lines(pos, feed).select("order_id", "product_id")
    after = pos.with_orderline(pos.orderline.join(gone, ["order_id", "product_id"], "left_anti"))
    assert on_delete == _view(product_buyers_view(after).collect())


def test_price_log_is_null_safe(spark):
    ts = dt.datetime(2025, 1, 1)
    d = Decimal
    rows = [(1, ts, 3, d("250.00"), d("240.00")), (2, ts, 3, d("240.00"), None),
            (3, ts, 3, None, None), (4, ts, 3, None, d("260.00")), (5, ts, 3, d("260.00"), d("260.00")),
            (4, ts, 3, None, d("260.00"))]
    updates = spark.createDataFrame(rows, schemas.PRICE_UPDATES)
    log = sorted((r.id, r.oldPrice, r.newPrice) for r in ops.capture_price_history(updates).collect())
    assert log == [(1, d("250.00"), d("240.00")), (2, d("240.00"), None), (4, None, d("260.00"))]
    product = spark.createDataFrame([(3, "Rug", d("250.00"), 0), (4, "Desk", d("9.00"), 1)], schemas.PRODUCT)
    prices = {r.id: r.currentPrice for r in ops.apply_price_updates(product, updates).collect()}
    assert prices == {3: d("260.00"), 4: d("9.00")}
    summary = ops.price_change_summary(ops.capture_price_history(updates)).collect()
    assert [(r.product_id, r.changes, r.last_price) for r in summary] == [(3, 3, d("260.00"))]


def test_validation_report_holds_the_checks(spark, sf_small):
    report = jobs.validation_report(spark, sf_small)
    counts = {r["check"]: r["n"] for r in report.groupBy("check").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["primary_key"] == jobs.check_primary_keys(spark, sf_small).count()
    assert counts["foreign_key"] == jobs.check_foreign_keys(spark, sf_small).count()
    assert counts["domain"] == jobs.check_domains(spark, sf_small).count()


def test_validation_report_joins_no_rows_with_their_parents(spark, sf_small, capsys):
    feeds = read_feed_tables(spark, sf_small)
    variants = pos_plan.row_variants(feeds)
    for rows in variants.values():
        rows.explain()
    assert "Join" not in capsys.readouterr().out
    assert "email" not in variants["Customer"].columns
    of_load = pos_plan.validation_report(feeds, pos_plan.classify(feeds)).collect()
    assert Counter(of_load) == Counter(pos_plan.validation_report(feeds, variants).collect())


def test_old_prices_derived_from_new_prices(spark):
    ts = dt.datetime(2025, 1, 1)
    d = Decimal
    saves = spark.createDataFrame(
        [(1, ts, 3, None, d("240.00")), (2, ts, 3, None, None), (3, ts, 3, None, None),
         (4, ts, 3, None, d("260.00")), (5, ts, 4, None, d("8.00")), (2, ts, 3, None, None)],
        schemas.PRICE_UPDATES)
    product = spark.createDataFrame([(3, "Rug", d("250.00"), 0), (4, "Desk", None, 1)], schemas.PRODUCT)
    derived = ops.saves_from_new_prices(product, saves.drop("oldPrice"))
    got = sorted((r.seq, r.oldPrice, r.newPrice) for r in derived.collect())
    assert got == [(1, d("250.00"), d("240.00")), (2, d("240.00"), None), (3, None, None),
                   (4, None, d("260.00")), (5, None, d("8.00"))]
    log = sorted(r.id for r in ops.capture_price_history(derived).collect())
    assert log == [1, 2, 4, 5]


def test_previous_op_across_chunks(spark):
    rows = [(s, "insert" if s % 3 else "delete", 1, 1, 1) for s in range(1, 40)] + [(5, "insert", 2, 2, 1)]
    got = {r.seq: r.previous_op for r in ops.previous_ops(_feed(spark, rows), chunk=4).collect()
           if r.order_id == 1}
    ordered = sorted(r for r in rows if r[2] == 1)
    want = {ordered[i][0]: (ordered[i - 1][1] if i else None) for i in range(len(ordered))}
    assert got == want


def test_late_changes_in_any_order_and_cut(spark):
    """Keeping changes batch by batch gives what replaying all of them in order gives."""
    rng = random.Random(7)
    orders, products, orderline = {1, 2}, set(range(1, 41)), [(1, p, 9) for p in range(1, 41, 3)]
    rows, seq = [(10, "insert", 2, 1, 1), (20, "insert", 2, 1, 2), (15, "delete", 2, 1, None)], 30
    for p in range(2, 41):
        for _ in range(rng.randint(1, 6)):
            seq += 1
            rows.append((seq, rng.choice(["insert", "insert", "delete"]), rng.choice([1, 2]), p, rng.randint(1, 5)))
    expected, _ = replay(orderline, orders, products, rows)
    assert expected[(2, 1)] == 2
    late = rows[:2] + rng.sample(rows[3:], len(rows) - 3) + rows[2:3]
    pos, kept = _tables(spark, orderline, orders, products), None
    for start in range(0, len(late), 30):
        batch = _feed(spark, late[start:start + 30]).select("seq", "op", "order_id", "product_id", "quantity")
        found = ops.kept_line_changes(batch if kept is None else kept.unionByName(batch))
        kept = spark.createDataFrame(found.collect(), found.schema)
    states = ops.resolve_lines(pos, pos.orderline, ops.line_change_summary(kept)).filter("after")
    assert {(r.order_id, r.product_id): r.quantity_after for r in states.collect()} == expected


def test_late_line_changes(spark):
    ts = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    first = spark.createDataFrame([(1, ts[1], "insert", 1, 1, 1), (2, ts[0], "delete", 1, 1, None), (2, ts[0], "delete", 1, 1, None),
                                   (3, ts[1], "insert", 1, 1, 1)], schemas.LINE_CHANGES)
    later = spark.createDataFrame([(9, ts[0], "insert", 1, 1, 1), (8, ts[2], "insert", 1, 1, 1), (7, ts[0], "insert", 2, 1, 1)], schemas.LINE_CHANGES)
    got = sorted((r.feed, r.seq, r.latest_ts) for r in ops.late_line_changes({"first": first, "later": later}).collect())
    assert got == [("first", 2, ts[1]), ("later", 9, ts[2])]
