"""Prices at the time of sale, against a replay of all changes one by one."""

import datetime as dt
from decimal import Decimal

from possum import schemas
from possum.operators import prices
from possum.plans import jobs

UTC = dt.timezone.utc


def _day(n):
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=n)


def test_price_at_a_moment(spark):
    log = [(1, Decimal(1), Decimal(2), _day(5), 7), (2, Decimal(2), None, _day(40), 7), (4, Decimal(3), Decimal(4), _day(90), 7),
           (3, None, Decimal(3), _day(90), 7), (9, None, Decimal(8), _day(9), 8)]
    asked = [(7, _day(0)), (7, _day(5)), (7, _day(39)), (7, _day(41)), (7, _day(80)), (7, _day(90)), (7, _day(400)), (8, _day(1)), (9, _day(1)), (9, None)]
    found = prices.prices_at(spark.createDataFrame(asked, "product_id long, at timestamp"), spark.createDataFrame(log, schemas.PRICE_HISTORY)).collect()
    days = {(r.product_id, (r.at.astimezone(UTC) - _day(0)).days): r.price and (r.price.value,) for r in found}
    assert days == {(7, 0): (1,), (7, 5): (2,), (7, 39): (2,), (7, 41): (None,), (7, 80): (None,), (7, 90): (4,), (7, 400): (4,), (8, 1): (None,), (9, 1): None}


def test_drift_equals_a_replay(spark, sf_small):
    pos = jobs.pos_tables(spark, sf_small)
    placed = {r.id: r.datePlaced for r in pos.order.collect()}
    product = {r.id: r.currentPrice for r in pos.product.collect()}
    lines = {(r.order_id, r.product_id): (r.quantity, None) for r in pos.orderline.collect()}
    for feed in jobs._line_feeds(spark, sf_small):
        for r in sorted(set(feed.select("seq", "ts", "op", "order_id", "product_id", "quantity").collect()), key=lambda r: r.seq):
            pair = (r.order_id, r.product_id)
            if r.op == "delete":
                lines.pop(pair, None)
            elif pair not in lines and r.order_id in placed and r.product_id in product:
                lines[pair] = (r.quantity, r.ts.astimezone(UTC))
    saves = sorted(set(jobs.read_change_feed(spark, sf_small, "price_updates").select("seq", "ts", "product_id", "oldPrice", "newPrice").collect()),
                   key=lambda r: r.seq)
    now = product | {r.product_id: r.newPrice for r in saves}
    log = sorted((r for r in saves if r.oldPrice != r.newPrice), key=lambda r: (r.ts, r.seq))

    def then(product_id, at):
        own = [r for r in log if r.product_id == product_id]
        earlier = [r for r in own if r.ts.astimezone(UTC) <= at]
        return earlier[-1].newPrice if earlier else own[0].oldPrice if own else product[product_id]

    want = set()
    for (order, item), (quantity, at) in lines.items():
        if at is None and placed[order]:
            at = dt.datetime.combine(placed[order], dt.time(), UTC)
        price = then(item, at) if at else None
        known = None not in (price, now[item], quantity)
        want.add((order, item, quantity, at, price, now[item], (now[item] - price) * quantity if known else None))
    found = [(*r[:3], r.sold_at and r.sold_at.astimezone(UTC), *r[4:]) for r in jobs.price_drift(spark, sf_small).collect()]
    assert len(found) == len(want) and set(found) == want
