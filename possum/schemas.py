"""Schemas of the feeds, the typed base tables and the document collections."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(6, 2)
LINE_MONEY = DecimalType(17, 2)
MONEY = DecimalType(27, 2)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Staging feeds: every column is text, in file order.
STG_CUSTOMERS = _text("ID", "FN", "LN", "CT", "ST", "ZP", "S1", "S2", "EM", "BD")
STG_PRODUCTS = _text("ID", "Name", "Price", "QtyOnHand")
STG_ORDERS = _text("OID", "CID", "Ordered", "Shipped")
STG_ORDERLINES = _text("OID", "PID")

STAGING = {
    "customers": STG_CUSTOMERS,
    "products": STG_PRODUCTS,
    "orders": STG_ORDERS,
    "orderlines": STG_ORDERLINES,
}

# Change feeds written by the store database.
LINE_CHANGES = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("op", StringType()),
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
    ]
)
PRICE_UPDATES = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("product_id", LongType()),
        StructField("oldPrice", PRICE),
        StructField("newPrice", PRICE),
    ]
)

# Typed base tables.
CITY = StructType(
    [
        StructField("zip", IntegerType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
    ]
)
CUSTOMER = StructType(
    [
        StructField("id", LongType()),
        StructField("firstName", StringType()),
        StructField("lastName", StringType()),
        StructField("email", StringType()),
        StructField("address1", StringType()),
        StructField("address2", StringType()),
        StructField("phone", StringType()),
        StructField("birthdate", DateType()),
        StructField("zip", IntegerType()),
    ]
)
ORDER = StructType(
    [
        StructField("id", LongType()),
        StructField("datePlaced", DateType()),
        StructField("dateShipped", DateType()),
        StructField("customer_id", LongType()),
    ]
)
PRODUCT = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("currentPrice", PRICE),
        StructField("availableQuantity", IntegerType()),
    ]
)
ORDERLINE = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
    ]
)
PRICE_HISTORY = StructType(
    [
        StructField("id", LongType()),
        StructField("oldPrice", PRICE),
        StructField("newPrice", PRICE),
        StructField("ts", TimestampType()),
        StructField("product_id", LongType()),
    ]
)
CITY_WITH_CONFLICT = StructType(CITY.fields + [StructField("conflict", BooleanType())])

BASE_TABLES = {
    "City": CITY,
    "Customer": CUSTOMER,
    "Order": ORDER,
    "Product": PRODUCT,
    "Orderline": ORDERLINE,
    "PriceHistory": PRICE_HISTORY,
}

# Document collections.
PRODUCT_DOCUMENT = StructType(
    [
        StructField("ProductID", LongType()),
        StructField("currentPrice", PRICE),
        StructField("productName", StringType()),
        StructField(
            "customers",
            ArrayType(
                StructType(
                    [
                        StructField("CustomerID", LongType()),
                        StructField("Customer Name", StringType()),
                    ]
                )
            ),
        ),
    ]
)

CUSTOMER_ITEM = StructType(
    [
        StructField("Product ID", LongType()),
        StructField("Quantity", IntegerType()),
        StructField("Product Name", StringType()),
    ]
)
CUSTOMER_ORDER = StructType(
    [
        StructField("Order Total", MONEY),
        StructField("Order Date", DateType()),
        StructField("Shipping Date", DateType()),
        StructField("Items", ArrayType(CUSTOMER_ITEM)),
    ]
)
CUSTOMER_DOCUMENT = StructType(
    [
        StructField("customer_name", StringType()),
        StructField("printed_address_1", StringType()),
        StructField("printed_address_2", StringType()),
        StructField("Orders", ArrayType(CUSTOMER_ORDER)),
    ]
)

MANIFEST_ITEM = StructType(
    [
        StructField("ProductID", LongType()),
        StructField("productName", StringType()),
        StructField("quantity", IntegerType()),
    ]
)
MANIFEST_ORDER = StructType(
    [
        StructField("OrderID", LongType()),
        StructField("customer_name", StringType()),
        StructField("printed_address_1", StringType()),
        StructField("printed_address_2", StringType()),
        StructField("order_total", MONEY),
        StructField("items", ArrayType(MANIFEST_ITEM)),
    ]
)
MANIFEST_DOCUMENT = StructType(
    [
        StructField("shipping_date", DateType()),
        StructField("state", StringType()),
        StructField("orders", ArrayType(MANIFEST_ORDER)),
    ]
)

DEMAND_ORDER = StructType(
    [
        StructField("OrderID", LongType()),
        StructField("Order Date", DateType()),
        StructField("Quantity", IntegerType()),
        StructField("Line Total", LINE_MONEY),
    ]
)
DEMAND_CUSTOMER = StructType(
    [
        StructField("CustomerID", LongType()),
        StructField("customer_name", StringType()),
        StructField("orders", ArrayType(DEMAND_ORDER)),
    ]
)
DEMAND_PRODUCT = StructType(
    [
        StructField("ProductID", LongType()),
        StructField("productName", StringType()),
        StructField("total_units_ordered", LongType()),
        StructField("total_revenue", MONEY),
        StructField("customers", ArrayType(DEMAND_CUSTOMER)),
    ]
)
DEMAND_DOCUMENT = StructType(
    [
        StructField("month", StringType()),
        StructField("products", ArrayType(DEMAND_PRODUCT)),
    ]
)

COLLECTIONS = {
    "Products": PRODUCT_DOCUMENT,
    "Customers": CUSTOMER_DOCUMENT,
    "Custom1": MANIFEST_DOCUMENT,
    "Custom2": DEMAND_DOCUMENT,
}
