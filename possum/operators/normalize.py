"""Typing the staging feeds into the store's base-table shapes.

Each load keeps one row per feed row (repeats included) except the City and Orderline loads,
which aggregate. Deduplication and key checks happen later, in the quality jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.cleanse import (
    clean_birthdate,
    clean_id,
    clean_order_date,
    clean_price,
    clean_stock,
    clean_text,
    clean_zip,
    is_blank,
)

# Case- and accent-insensitive comparison of city and state spellings.
FOLDED = "UNICODE_CI_AI"


def city_rows(stg_customers: DataFrame) -> DataFrame:
    """(zip, city, state) of every customer row that gives a postal code."""
    return (
        stg_customers.filter(~is_blank("ZP"))
        .select(
            clean_zip("ZP").alias("zip"),
            clean_text("CT").alias("city"),
            clean_text("ST").alias("state"),
        )
        .filter(F.col("zip").isNotNull())
    )


def spellings(stg_customers: DataFrame) -> DataFrame:
    """Distinct (zip, city, state) spellings with the number of feed rows giving each.

    A plain hash aggregation on the exact text; it shrinks the customer feed to the few
    spellings per zip before any case- and accent-insensitive comparison.
    """
    return city_rows(stg_customers).groupBy("zip", "city", "state").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def _differs(c: str):
    folded = F.collate(F.col(c), FOLDED)
    return F.coalesce(F.min(folded) != F.max(folded), F.lit(False))


def fold_spellings(spelled: DataFrame) -> DataFrame:
    """Per zip: smallest city and state spelling, conflict flag and number of feed rows."""
    return spelled.groupBy("zip").agg(
        F.min("city").alias("city"),
        F.min("state").alias("state"),
        (_differs("city") | _differs("state")).alias("conflict"),
        F.sum("row_count").alias("row_count"),
    )


def load_city(stg_customers: DataFrame) -> DataFrame:
    """One row per typed zip with its smallest city and state spelling and a conflict flag.

    ``conflict`` is true when the rows of a zip name different cities or states, ignoring
    case and accents. The feed is first reduced to distinct spellings by a partial hash
    aggregation; only those few rows reach the collation-aware comparison. The zip domain is
    bounded, so both shuffles stay small however many customers there are.
    """
    return fold_spellings(spellings(stg_customers)).drop("row_count")


def load_customer(stg_customers: DataFrame) -> DataFrame:
    """Type every customer feed row; ``phone`` is always NULL."""
    return stg_customers.select(
        clean_id("ID").alias("id"),
        clean_text("FN").alias("firstName"),
        clean_text("LN").alias("lastName"),
        clean_text("EM").alias("email"),
        clean_text("S1").alias("address1"),
        clean_text("S2").alias("address2"),
        F.lit(None).cast("string").alias("phone"),
        clean_birthdate("BD").alias("birthdate"),
        clean_zip("ZP").alias("zip"),
    )


def load_order(stg_orders: DataFrame) -> DataFrame:
    """Type every order feed row: ids and the placed and shipped dates."""
    return stg_orders.select(
        clean_id("OID").alias("id"),
        clean_order_date("Ordered").alias("datePlaced"),
        clean_order_date("Shipped").alias("dateShipped"),
        clean_id("CID").alias("customer_id"),
    )


def load_product(stg_products: DataFrame) -> DataFrame:
    """Type every product feed row: id, name, two-place price and signed stock."""
    return stg_products.select(
        clean_id("ID").alias("id"),
        clean_text("Name").alias("name"),
        clean_price("Price").alias("currentPrice"),
        clean_stock("QtyOnHand").alias("availableQuantity"),
    )


def load_orderline(stg_orderlines: DataFrame) -> DataFrame:
    """Count the one-row-per-unit feed into one line per (order, product).

    Rows whose ids are not all digits are dropped. The count is a partial aggregation, so a
    product bought far more than any other does not pile up in one task.
    """
    return (
        stg_orderlines.select(clean_id("OID").alias("order_id"), clean_id("PID").alias("product_id"))
        .filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).cast("int").alias("quantity"))
    )
