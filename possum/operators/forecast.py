"""Demand forecast per product and month, proved on the latest months already known.

Many products sell a few units a month, too few to fit a season of their own. So the season, the
share of a year's units that falls into each calendar month, comes from all products together,
and each product adds only its level, the mean of its latest whole years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.operators.relational import monthly_product_totals, order_months
from possum.plans.pos import PosTables

#: Whole years of history that levels and seasons are taken from, at most.
YEARS = 3


def _number(month: str) -> F.Column:
    """Months since year 0 of a 'yyyy-MM' label, so that neighbours differ by one."""
    return (F.substring_index(month, "-", 1).cast("int") * 12 + F.substring_index(month, "-", -1).cast("int") - 1)


def _label(number: str) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12).cast("int"), F.pmod(number, F.lit(12)) + 1)


def _expected(product: DataFrame, units: DataFrame, first: int, cut: int, last: int) -> DataFrame:
    """``forecast`` of each product for the months ``cut`` + 1 to ``last``, from ``first`` to ``cut`` alone."""
    known = cut - first + 1
    span = min(known - known % 12, 12 * YEARS) or known  # less than a year has no season
    used = units.filter((F.col("number") > cut - span) & (F.col("number") <= cut))
    levels = used.groupBy("product_id").agg((F.sum("units") / max(span, 1)).alias("level"))
    season = used.groupBy(F.pmod("number", F.lit(12)).alias("calendar_month")).agg(F.sum("units").alias("units"))
    total = season.select(F.sum("units")).scalar()
    season = season.select("calendar_month", (F.col("units") * 12 / total).alias("season"))
    months = product.select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(cut + 1), F.lit(last))).alias("number"))
    # a calendar month in which nothing was ever sold has no row in a whole year
    factor = F.coalesce("season", F.lit(0.0)) if span >= 12 else F.lit(1.0)
    return (months.join(levels, "product_id", "left")
            .withColumn("calendar_month", F.pmod("number", F.lit(12))).join(F.broadcast(season), "calendar_month", "left")
            .select("product_id", "number", F.coalesce(F.greatest(F.col("level") * factor, F.lit(0.0)), F.lit(0.0)).alias("forecast")))


def demand_forecast(pos: PosTables, months: int = 3) -> DataFrame:
    """Expected units of every product in the latest ``months`` months and in as many coming ones.

    The latest months are forecast only from those before them and carry their ``actual_units``,
    which shows how far the forecast can be trusted. Products that never sold are expected to sell
    nothing. Without a dated order there are no months and no rows.
    """
    ends = order_months(pos).select(_number("month").alias("number")).agg(F.min("number"), F.max("number")).first()
    first, last = (0, -1) if ends[0] is None else ends
    units = monthly_product_totals(pos).select("product_id", _number("month").alias("number"), F.col("total_units_ordered").alias("units"))
    cut = max(first - 1, last - months)
    product = pos.product if ends[0] is not None else pos.product.limit(0)
    tested = _expected(product, units, first, cut, last).join(units, ["product_id", "number"], "left").withColumn(
        "actual_units", F.coalesce("units", F.lit(0)).cast("bigint"))
    coming = _expected(product, units, first, last, last + months).withColumn("actual_units", F.lit(None).cast("bigint"))
    columns = ["product_id", _label("number").alias("month"), "forecast", "actual_units"]
    return tested.select(columns).unionByName(coming.select(columns))
