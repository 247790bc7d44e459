"""Reading the store's raw feeds.

The four staging feeds arrive either as comma-separated files (read by column position, every
column text) or as tables with the same all-text columns. The two change feeds are typed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum import schemas
from possum.functions.cleanse import NULL_MARKERS

# File names of the feeds inside a feed folder.
FEED_TABLES = {
    "customers": "stg_customers",
    "products": "stg_products",
    "orders": "stg_orders",
    "orderlines": "stg_orderlines",
}
CHANGE_TABLES = {
    "line_changes": schemas.LINE_CHANGES,
    "offline_changes": schemas.LINE_CHANGES,
    "price_updates": schemas.PRICE_UPDATES,
}


@dataclass(frozen=True)
class Feeds:
    """The four all-text staging feeds."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    orderlines: DataFrame


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


def read_feed_tables(spark: SparkSession, feed_dir: str) -> Feeds:
    """Read the staging feeds stored as Parquet tables ``stg_<feed>.parquet`` in a folder."""
    base = feed_dir.rstrip("/")
    frames = {
        feed: _conform(spark.read.parquet(f"{base}/{table}.parquet"), schemas.STAGING[feed])
        for feed, table in FEED_TABLES.items()
    }
    return Feeds(**frames)


def read_change_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one typed change feed (``line_changes``, ``offline_changes`` or ``price_updates``) from a folder."""
    schema = CHANGE_TABLES[name]
    df = spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_staging(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a comma-separated feed by column position as all-text rows.

    One header line is skipped; fields may be double-quoted with doubled inner quotes. Empty
    fields (quoted or not) and the markers ``\\N`` and ``NULL`` become NULL; every other field is kept byte for
    byte, spaces and case included. The schema is explicit, so there is no inference pass,
    and files stay splittable (no multi-line records).
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(
        [F.when(~F.col(f.name).isin("", *NULL_MARKERS), F.col(f.name)).alias(f.name)
         for f in schema.fields]
    )


def read_staging_feeds(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read the four feed files into one all-text frame: ``feed`` then ``c1`` .. ``c10``.

    ``paths`` maps feed name (customers, products, orders, orderlines) to a file or folder.
    Fields past a feed's width are NULL; repeated lines stay.
    """
    parts = []
    for feed, path in paths.items():
        schema = schemas.STAGING[feed]
        df = read_staging(spark, path, schema)
        cols = [F.lit(feed).alias("feed")]
        for i in range(10):
            if i < len(schema.fields):
                cols.append(F.col(schema.fields[i].name).alias(f"c{i + 1}"))
            else:
                cols.append(F.lit(None).cast("string").alias(f"c{i + 1}"))
        parts.append(df.select(cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
