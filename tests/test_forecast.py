"""Forecasts are better than last year's figures and never look at the months they are tested on."""

from dataclasses import replace

from pyspark.sql import functions as F

from possum.functions.labels import order_month
from possum.operators.forecast import demand_forecast
from possum.operators.relational import monthly_product_totals
from possum.plans import jobs


def test_beats_the_same_month_of_last_year(spark, data_dir):
    pos = jobs.pos_tables(spark, f"{data_dir}/sf0.01")
    rows = demand_forecast(pos).collect()
    sold = {(r.product_id, r.month): r.total_units_ordered for r in monthly_product_totals(pos).collect()}
    months = sorted({r.month for r in rows})
    products = pos.product.count()
    assert len(months) == 6 and len(rows) == len({(r.product_id, r.month) for r in rows}) == 6 * products
    tested = [r for r in rows if r.actual_units is not None]
    assert {r.month for r in tested} == set(months[:3]) and all(r.forecast >= 0 for r in rows)
    assert all(r.actual_units == sold.get((r.product_id, r.month), 0) for r in tested)
    year_before = [sold.get((r.product_id, f"{int(r.month[:4]) - 1}{r.month[4:]}"), 0) for r in tested]
    error = sum((r.forecast - r.actual_units) ** 2 for r in tested)
    assert error < sum((r.actual_units - x) ** 2 for r, x in zip(tested, year_before))

    late = pos.order.filter(order_month("datePlaced").isin(months[:3])).select(F.col("id").alias("order_id"))
    without = demand_forecast(pos.with_orderline(pos.orderline.join(late, "order_id", "left_anti"))).filter("actual_units is not null").collect()
    assert {(r.product_id, r.month, r.forecast) for r in without} == {(r.product_id, r.month, r.forecast) for r in tested}


def test_short_and_empty_histories(spark, sf_small):
    pos = jobs.pos_tables(spark, sf_small)
    assert demand_forecast(replace(pos, order=pos.order.limit(0))).count() == 0
    first = pos.order.agg(F.min(order_month("datePlaced"))).first()[0]
    month = demand_forecast(replace(pos, order=pos.order.filter(order_month("datePlaced") == first))).collect()
    tested = [r for r in month if r.actual_units is not None]
    assert {r.month for r in tested} == {first} and {r.forecast for r in tested} == {0.0}
    coming = [r for r in month if r.actual_units is None]
    assert sum(r.forecast for r in coming) == 3 * sum(r.actual_units for r in tested)
