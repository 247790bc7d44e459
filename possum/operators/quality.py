"""Data-quality jobs: key checks, reference checks, domain checks and quarantine.

The store's database would enforce keys and references on write; on Spark they become jobs
that return the offending rows, so that a load can quarantine them instead of failing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.cleanse import (
    DATE_SENTINELS,
    clean_birthdate,
    clean_id,
    clean_order_date,
    clean_price,
    clean_stock,
    clean_zip,
    is_blank,
    price_out_of_range,
)
from possum.operators.normalize import fold_spellings, spellings


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(keys: list[str]) -> Column:
    """The key as decimal text, composite keys joined by ','; NULL when a part is NULL."""
    parts = [F.col(k).cast("string") for k in keys]
    if len(parts) == 1:
        return parts[0]
    return F.concat(*[p for k in parts for p in (k, F.lit(","))][:-1])


def values_hash(rows: DataFrame) -> Column:
    """Hash of all values of a row and of which ones are NULL; two different rows share one once in 10^19."""
    return F.xxhash64(*[part for c in rows.columns for part in (F.col(c), F.col(c).isNull())])


def key_problems(rows: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """NULL, repeated and conflicting keys of one typed table.

    ``repeat``: two or more rows with the key, all identical. ``duplicate``: two or more rows
    that differ. ``null``: rows whose key is NULL, reported once with a NULL key value.
    Rows of a key are compared by ``values_hash``, so an aggregation keeps four numbers for each
    key and never whole rows.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    found = rows.select(*keys, values_hash(rows).alias("_values")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("_values").alias("_least"), F.max("_values").alias("_most"))
    problem = F.when(any_null, "null").when(
        F.col("row_count") > 1, F.when(F.col("_least") == F.col("_most"), "repeat").otherwise("duplicate"))
    problems = found.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"),
                            problem.alias("problem"), "row_count").filter(F.col("problem").isNotNull())
    if len(keys) == 1:
        return problems
    # composite keys with different parts missing are one NULL key
    return problems.groupBy("table_name", "key_value", "problem").agg(F.sum("row_count").alias("row_count"))


def city_conflicts(stg_customers: DataFrame) -> DataFrame:
    """Zips whose feed rows name different places, with the number of feed rows per zip."""
    return (
        fold_spellings(spellings(stg_customers))
        .filter("conflict")
        .select(
            F.lit("City").alias("table_name"),
            F.col("zip").cast("string").alias("key_value"),
            F.lit("conflict").alias("problem"),
            "row_count",
        )
    )


def check_primary_keys(typed: dict[str, DataFrame], stg_customers: DataFrame) -> DataFrame:
    """Key problems of the typed Customer, Order, Product and Orderline rows and City zips.

    ``typed`` holds the rows of the customer, order, product and order-line loads under their
    table names.
    """
    keys = {"Customer": ["id"], "Order": ["id"], "Product": ["id"],
            "Orderline": ["order_id", "product_id"]}
    frames = [key_problems(typed[name], k, name) for name, k in keys.items()]
    frames.append(city_conflicts(stg_customers))
    return _union(frames)


# Child column, parent table and parent key of each reference the store declares.
FOREIGN_KEYS = (
    ("Customer.zip", "Customer", "zip", "City", "zip"),
    ("Order.customer_id", "Order", "customer_id", "Customer", "id"),
    ("Orderline.order_id", "Orderline", "order_id", "Order", "id"),
    ("Orderline.product_id", "Orderline", "product_id", "Product", "id"),
)


def missing_references(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str, relationship: str
) -> DataFrame:
    """Non-NULL child values with no parent row, and how many child rows carry each.

    The child side is counted per value before the anti join, so a hot value crosses the
    shuffle once per map task instead of once per row.
    """
    counted = child.select(column).withColumn("copies", F.lit(1).cast("bigint"))
    return missing_references_of_variants(counted, column, parent, parent_key, relationship)


def check_foreign_keys(typed: dict[str, DataFrame]) -> DataFrame:
    """References from customers, orders and order lines to parents that do not exist.

    ``typed`` holds the rows of every load (City included) under their table names.
    """
    return _union(
        [
            missing_references(typed[c], col, typed[p], pk, rel)
            for rel, c, col, p, pk in FOREIGN_KEYS
        ]
    )


# Longest trimmed text each feed column may hold.
TEXT_LIMITS = {
    "customers": {"FN": 32, "LN": 30, "EM": 128, "S1": 100, "S2": 50, "CT": 32, "ST": 4},
    "products": {"Name": 128},
}

# Typing rule of every feed column that must parse.
TYPED_COLUMNS = {
    "customers": {"ID": clean_id, "ZP": clean_zip, "BD": clean_birthdate},
    "orders": {"OID": clean_id, "CID": clean_id, "Ordered": clean_order_date,
               "Shipped": clean_order_date},
    "products": {"ID": clean_id, "Price": clean_price, "QtyOnHand": clean_stock},
    "orderlines": {"OID": clean_id, "PID": clean_id},
}


def domain_counts(feed: str, stg: DataFrame) -> DataFrame:
    """Counts of domain problems of one feed, in one scan and one global aggregation."""
    checks: list[tuple[str, str, Column]] = []
    for col, limit in TEXT_LIMITS.get(feed, {}).items():
        checks.append((col, "too_long", F.length(F.trim(F.col(col))) > limit))
    for col, rule in TYPED_COLUMNS.get(feed, {}).items():
        c = F.col(col)
        present = ~is_blank(c) & ~F.trim(c).isin(*DATE_SENTINELS)
        checks.append((col, "unparsable", present & rule(c).isNull()))
    if feed == "products":
        checks.append(("Price", "out_of_range", F.coalesce(price_out_of_range("Price"), F.lit(False))))
    sums = stg.agg(
        *[F.sum(F.when(flag, 1).otherwise(0)).alias(f"{col}|{problem}") for col, problem, flag in checks]
    )
    stacked = ", ".join(
        f"'{col}', '{problem}', `{col}|{problem}`" for col, problem, _ in checks
    )
    return (
        sums.selectExpr(f"stack({len(checks)}, {stacked}) as (feed_column, problem, row_count)")
        .filter(F.col("row_count") > 0)
        .select(F.lit(feed).alias("feed"), "feed_column", "problem",
                F.col("row_count").cast("bigint").alias("row_count"))
    )


def check_domains(feeds) -> DataFrame:
    """Overlong text, values that do not parse, and prices out of range, per feed column."""
    return _union(
        [domain_counts(name, getattr(feeds, name))
         for name in ("customers", "products", "orders", "orderlines")]
    )


def classify_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse identical rows and mark keys that are NULL or on different rows.

    Adds ``copies`` (how many input rows each distinct row stands for) and ``reason``:
    ``null_key``, ``duplicate_key`` or NULL. The collapse is a partial aggregation, so copies
    of one row merge map-side before any shuffle; the per-key count then sees only the
    distinct variants of a key, however many copies a hot key had.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])

    def collapse(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))

    nulls = collapse(rows.filter(any_null)).withColumn("reason", F.lit("null_key"))
    per_key = Window.partitionBy(*keys)
    marked = collapse(rows.filter(~any_null)).withColumn(
        "reason",
        F.when(F.count(F.lit(1)).over(per_key) > 1, F.lit("duplicate_key")).cast("string"),
    )
    return marked.unionByName(nulls)


def key_problems_of_variants(variants: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """``key_problems`` computed from collapsed rows that carry their ``copies`` count."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = (
        variants.filter(any_null)
        .agg(F.sum("copies").alias("row_count"))
        .filter(F.col("row_count") > 0)
        .select(F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("key_value"),
                F.lit("null").alias("problem"), "row_count")
    )
    repeated = (
        variants.filter(~any_null)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("row_count") >= 2)
        .select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"),
                F.when(F.col("variants") == 1, "repeat").otherwise("duplicate").alias("problem"),
                "row_count")
    )
    return nulls.unionByName(repeated)


def missing_references_of_variants(child: DataFrame, column: str, parent: DataFrame,
                                   parent_key: str, relationship: str) -> DataFrame:
    """``missing_references`` computed from collapsed child rows with ``copies`` counts."""
    counts = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_key"))
        .agg(F.sum("copies").alias("row_count"))
    )
    parents = parent.select(F.col(parent_key).alias("missing_key"))
    return counts.join(parents, "missing_key", "left_anti").select(
        F.lit(relationship).alias("relationship"),
        F.col("missing_key").cast("bigint").alias("missing_key"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def mark_missing_parent(rows: DataFrame, column: str, parent_keys: DataFrame, broadcast_parent: bool = False) -> DataFrame:
    """Set ``reason`` to ``missing_parent`` on unmarked rows whose non-NULL ``column``
    has no row in ``parent_keys`` (a one-column frame of distinct keys)."""
    flag = f"_has_{column}"
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias(column), F.lit(True).alias(flag))
    if broadcast_parent:
        parents = F.broadcast(parents)
    joined = rows.join(parents, column, "left")
    missing = F.col("reason").isNull() & F.col(column).isNotNull() & F.col(flag).isNull()
    return joined.withColumn(
        "reason", F.when(missing, F.lit("missing_parent")).otherwise(F.col("reason"))
    ).drop(flag).select(rows.columns)
