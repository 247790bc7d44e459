"""Taking back what a load rejected because a zip names two places."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from possum import schemas
from possum.operators.normalize import FOLDED, spellings
from possum.operators.quality import key_text
from possum.operators.relational import product_buyers_view
from possum.plans.pos import KEYS, read_pos_tables
from possum.sources.versions import TableStore, write_all


def settled_name(spelled: DataFrame, column: str) -> DataFrame:
    """Per zip, the name in ``column`` that most feed rows give.

    Spellings that differ in case or accents only are one name, stored as the smallest of them;
    of names given equally often, the one with the smallest spelling wins.
    """
    names = spelled.filter(F.col(column).isNotNull()).groupBy("zip", F.collate(F.col(column), FOLDED).alias("name")).agg(
        F.sum("row_count").alias("rows"), F.min(column).alias("spelling"))
    return names.groupBy("zip").agg(F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias(column))


def recover_city_conflicts(store: TableStore, stg_customers: DataFrame) -> DataFrame:
    """Settle the City rows in quarantine by majority and write them and all that hangs on them.

    Works on a store as the nightly load left it. Rejected customers, orders and lines come from the
    quarantine, so only the customer feed is read again, for the names. City, Customer, Order and
    Orderline gain a part each in one new version, without the recovered rows in its quarantine
    and with the buyers table to match. The load's validation report stays, as it is about the
    feeds. Returns per settled zip its names and how many customers, orders and lines came back. A
    second run finds nothing to settle and writes no version.
    """
    state = store.newest()
    pos, quarantine = read_pos_tables(store, state), store.read("Quarantine", version=state)
    conflicts = quarantine.filter("reason = 'city_conflict'").select(F.col("key_value").cast("int").alias("zip"))
    version, attempt = store.begin()
    tables = dict(state["tables"])

    def rejected(table: str, schema: StructType) -> DataFrame:
        rows = quarantine.filter((F.col("table_name") == table) & (F.col("reason") == "missing_parent"))
        return rows.select(F.from_json("record", schema).alias("row")).select("row.*")

    def recovered(table: str, rows: DataFrame) -> DataFrame:
        tables[table] = store.append(table, rows, version, attempt, state)
        return store.spark.read.schema(schemas.BASE_TABLES[table]).parquet(tables[table][-1])

    spelled = spellings(stg_customers).join(F.broadcast(conflicts), "zip", "left_semi")
    city = conflicts.join(settled_name(spelled, "city"), "zip", "left").join(settled_name(spelled, "state"), "zip", "left")
    city = recovered("City", city.select("zip", "city", "state"))
    if city.isEmpty():
        return _report(city, pos.customer.limit(0), pos.order.limit(0), pos.orderline.limit(0))
    customer = recovered("Customer", rejected("Customer", schemas.CUSTOMER).join(F.broadcast(city.select("zip")), "zip", "left_semi")
                         .select(schemas.CUSTOMER.fieldNames()))
    order = recovered("Order", rejected("Order", schemas.ORDER).join(
        customer.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select(schemas.ORDER.fieldNames()))
    lines = rejected("Orderline", schemas.ORDERLINE).join(order.select(F.col("id").alias("order_id")), "order_id", "left_semi").join(
        pos.product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    lines = recovered("Orderline", lines.select(schemas.ORDERLINE.fieldNames()))

    back = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), key_text(KEYS[name]).alias("key_value"),
                    F.lit("city_conflict" if name == "City" else "missing_parent").alias("reason"))
        for name, rows in (("City", city), ("Customer", customer), ("Order", order), ("Orderline", lines))])
    left = quarantine.join(back, ["table_name", "key_value", "reason"], "left_anti").select(quarantine.columns)
    buyers = product_buyers_view(read_pos_tables(store, {"tables": tables})).sortWithinPartitions("productID")
    tables |= {name: store.path(name, version, attempt) for name in ("Quarantine", "ProductBuyers")}
    write_all({"left": lambda: left.write.mode("errorifexists").parquet(tables["Quarantine"]),
               "buyers": lambda: buyers.write.mode("errorifexists").parquet(tables["ProductBuyers"])})
    store.commit(version, attempt, tables, state["info"])
    return _report(city, customer, order, lines)


def _report(city: DataFrame, customer: DataFrame, order: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows that came back, counted at the zip of their customer."""
    customers = customer.select("zip", F.col("id").alias("customer_id"))
    orders = order.select("customer_id", F.col("id").alias("order_id")).join(customers, "customer_id", "inner")
    found = {"customers": customers, "orders": orders, "orderlines": lines.join(orders, "order_id", "inner")}
    for name, rows in found.items():
        city = city.join(rows.groupBy("zip").agg(F.count(F.lit(1)).alias(name)), "zip", "left")
    return city.select("zip", "city", "state", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in found])
