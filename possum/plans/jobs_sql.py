"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is one query over the raw feed tables registered as views under their names
(``stg_customers``, ``stg_products``, ``stg_orders``, ``stg_orderlines``, ``line_changes``,
``price_updates``). The SQL is written independently of the Spark jobs, straight from the
typing, quarantine and report rules, and the tests compare the jobs with it.
"""

from __future__ import annotations


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') IN ('', '\\N', 'NULL'))"


def _text(c: str) -> str:
    return f"CASE WHEN NOT {_blank(c)} THEN trim({c}, ' ') END"


def _id(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+') "
            f"THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END")


def _zip(c: str) -> str:
    p = f"substr(lpad(trim({c}, ' '), 5, '0'), 1, 5)"
    return f"CASE WHEN NOT {_blank(c)} AND regexp_full_match({p}, '[0-9]{{5}}') THEN CAST({p} AS INTEGER) END"


def _sentinel(c: str) -> str:
    return f"trim({c}, ' ') IN ('0000-00-00', '00/00/0000')"


def _calendar(d: str) -> str:
    return f"(CASE WHEN ({d}) >= DATE '0001-01-01' THEN ({d}) END)"


def _birthdate(c: str) -> str:
    return _calendar(_birthdate_shapes(c))


def _birthdate_shapes(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"CASE WHEN {_blank(c)} OR {_sentinel(c)} THEN NULL "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def _order_date(c: str) -> str:
    return _calendar(_order_date_shapes(c))


def _order_date_shapes(c: str) -> str:
    return (
        f"CASE WHEN {_blank(c)} OR {_sentinel(c)} THEN NULL "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    )


def _money_text(c: str) -> str:
    return f"replace(replace(replace({c}, '$', ''), ',', ''), ' ', '')"


_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _price(c: str) -> str:
    t = _money_text(c)
    return (f"CASE WHEN NOT {_blank(c)} AND regexp_full_match({t}, {_NUMBER}) "
            f"THEN TRY_CAST({t} AS DECIMAL(6,2)) END")


def _price_number(c: str) -> str:
    t = _money_text(c)
    return f"CASE WHEN regexp_full_match({t}, {_NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END"


def _stock(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END")


def _fold(c: str) -> str:
    return f"lower(strip_accents({c}))"


# Typed feed rows, one per feed row.
LOAD_CUSTOMER_SQL = f"""
SELECT {_id('ID')} AS id, {_text('FN')} AS firstName, {_text('LN')} AS lastName,
       {_text('EM')} AS email, {_text('S1')} AS address1, {_text('S2')} AS address2,
       CAST(NULL AS VARCHAR) AS phone, {_birthdate('BD')} AS birthdate, {_zip('ZP')} AS zip
FROM stg_customers
"""

LOAD_ORDER_SQL = f"""
SELECT {_id('OID')} AS id, {_order_date('Ordered')} AS datePlaced,
       {_order_date('Shipped')} AS dateShipped, {_id('CID')} AS customer_id
FROM stg_orders
"""

LOAD_PRODUCT_SQL = f"""
SELECT {_id('ID')} AS id, {_text('Name')} AS name, {_price('Price')} AS currentPrice,
       {_stock('QtyOnHand')} AS availableQuantity
FROM stg_products
"""

LOAD_ORDERLINE_SQL = f"""
SELECT order_id, product_id, CAST(count(*) AS INTEGER) AS quantity
FROM (SELECT {_id('OID')} AS order_id, {_id('PID')} AS product_id FROM stg_orderlines)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
"""

_CITY_ROWS = f"""
SELECT {_zip('ZP')} AS zip, {_text('CT')} AS city, {_text('ST')} AS state
FROM stg_customers WHERE NOT {_blank('ZP')} AND {_zip('ZP')} IS NOT NULL
"""

LOAD_CITY_SQL = f"""
SELECT zip, min(city) AS city, min(state) AS state,
       (count(DISTINCT {_fold('city')}) > 1 OR count(DISTINCT {_fold('state')}) > 1) AS conflict
FROM ({_CITY_ROWS}) GROUP BY zip
"""

# The base tables after collapsing identical rows and quarantining bad keys and references.
POS_CTES = f"""
WITH
city_t AS ({LOAD_CITY_SQL}),
city_w AS (SELECT zip, city, state FROM city_t WHERE NOT conflict),
prod_d AS (SELECT DISTINCT * FROM ({LOAD_PRODUCT_SQL})),
prod_w AS (SELECT * FROM prod_d WHERE id IN
           (SELECT id FROM prod_d WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cust_d AS (SELECT DISTINCT * FROM ({LOAD_CUSTOMER_SQL})),
cust_k AS (SELECT * FROM cust_d WHERE id IN
           (SELECT id FROM cust_d WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
cust_w AS (SELECT * FROM cust_k WHERE zip IS NULL OR zip IN (SELECT zip FROM city_w)),
ord_d AS (SELECT DISTINCT * FROM ({LOAD_ORDER_SQL})),
ord_k AS (SELECT * FROM ord_d WHERE id IN
          (SELECT id FROM ord_d WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)),
ord_w AS (SELECT * FROM ord_k WHERE customer_id IS NULL OR customer_id IN (SELECT id FROM cust_w)),
line_t AS ({LOAD_ORDERLINE_SQL}),
line_w AS (SELECT * FROM line_t WHERE order_id IN (SELECT id FROM ord_w)
           AND product_id IN (SELECT id FROM prod_w)),
priced AS (SELECT l.order_id, l.product_id, l.quantity, p.currentPrice AS current_price,
                  p.currentPrice * l.quantity AS line_total
           FROM line_w l JOIN prod_w p ON p.id = l.product_id),
totals AS (SELECT o.id AS order_id,
                  coalesce((SELECT sum(line_total) FROM priced x WHERE x.order_id = o.id), 0) AS order_total
           FROM ord_w o),
labels AS (SELECT c.id AS customer_id, c.firstName || ' ' || c.lastName AS customer_name,
                  CASE WHEN c.address2 IS NOT NULL AND trim(c.address2, ' ') <> ''
                       THEN c.address1 || ' #' || c.address2 ELSE c.address1 END AS printed_address_1,
                  ci.city || ', ' || ci.state || '   ' || lpad(CAST(ci.zip AS VARCHAR), 5, '0') AS printed_address_2,
                  c.email, ci.state
           FROM cust_w c LEFT JOIN city_w ci ON ci.zip = c.zip),
shipped AS (SELECT o.id AS order_id, o.dateShipped AS shipping_date, ci.state, o.customer_id
            FROM ord_w o JOIN cust_w c ON c.id = o.customer_id JOIN city_w ci ON ci.zip = c.zip
            WHERE o.dateShipped IS NOT NULL)
"""


def _pos(select: str) -> str:
    return POS_CTES + select


CHECK_PRIMARY_KEYS_SQL = f"""
WITH typed AS (
  SELECT 'Customer' AS t, CAST(id AS VARCHAR) AS k, id IS NULL AS nk, md5(CAST(ROW(id, firstName, lastName, email, address1, address2, phone, birthdate, zip) AS VARCHAR)) AS r FROM ({LOAD_CUSTOMER_SQL})
  UNION ALL SELECT 'Order', CAST(id AS VARCHAR), id IS NULL, md5(CAST(ROW(id, datePlaced, dateShipped, customer_id) AS VARCHAR)) FROM ({LOAD_ORDER_SQL})
  UNION ALL SELECT 'Product', CAST(id AS VARCHAR), id IS NULL, md5(CAST(ROW(id, name, currentPrice, availableQuantity) AS VARCHAR)) FROM ({LOAD_PRODUCT_SQL})
  UNION ALL SELECT 'Orderline', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), false, md5(CAST(ROW(order_id, product_id, quantity) AS VARCHAR)) FROM ({LOAD_ORDERLINE_SQL})
)
SELECT t AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS problem, count(*) AS row_count
FROM typed WHERE nk GROUP BY t
UNION ALL
SELECT t, k, CASE WHEN count(DISTINCT r) = 1 THEN 'repeat' ELSE 'duplicate' END, count(*)
FROM typed WHERE NOT nk GROUP BY t, k HAVING count(*) >= 2
UNION ALL
SELECT 'City', CAST(zip AS VARCHAR), 'conflict', count(*)
FROM ({_CITY_ROWS}) GROUP BY zip
HAVING count(DISTINCT {_fold('city')}) > 1 OR count(DISTINCT {_fold('state')}) > 1
"""

CHECK_FOREIGN_KEYS_SQL = f"""
WITH c AS ({LOAD_CUSTOMER_SQL}), o AS ({LOAD_ORDER_SQL}), p AS ({LOAD_PRODUCT_SQL}),
     l AS ({LOAD_ORDERLINE_SQL}), z AS ({LOAD_CITY_SQL})
SELECT 'Customer.zip' AS relationship, CAST(zip AS BIGINT) AS missing_key, count(*) AS row_count
FROM c WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM z) GROUP BY zip
UNION ALL SELECT 'Order.customer_id', customer_id, count(*) FROM o
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM c WHERE id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'Orderline.order_id', order_id, count(*) FROM l
WHERE order_id NOT IN (SELECT id FROM o WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'Orderline.product_id', product_id, count(*) FROM l
WHERE product_id NOT IN (SELECT id FROM p WHERE id IS NOT NULL) GROUP BY product_id
"""


def _domain(feed: str, table: str, col: str, problem: str, cond: str) -> str:
    return (f"SELECT '{feed}' AS feed, '{col}' AS feed_column, '{problem}' AS problem, "
            f"count(*) AS row_count FROM {table} WHERE {cond} HAVING count(*) > 0")


def _unparsable(c: str, typed: str) -> str:
    return f"NOT {_blank(c)} AND NOT {_sentinel(c)} AND ({typed}) IS NULL"


_DOMAIN_PARTS = (
    [_domain("customers", "stg_customers", c, "too_long", f"length(trim({c}, ' ')) > {n}")
     for c, n in (("FN", 32), ("LN", 30), ("EM", 128), ("S1", 100), ("S2", 50), ("CT", 32), ("ST", 4))]
    + [_domain("products", "stg_products", "Name", "too_long", "length(trim(Name, ' ')) > 128")]
    + [_domain("customers", "stg_customers", "ID", "unparsable", _unparsable("ID", _id("ID"))),
       _domain("customers", "stg_customers", "ZP", "unparsable", _unparsable("ZP", _zip("ZP"))),
       _domain("customers", "stg_customers", "BD", "unparsable", _unparsable("BD", _birthdate("BD"))),
       _domain("orders", "stg_orders", "OID", "unparsable", _unparsable("OID", _id("OID"))),
       _domain("orders", "stg_orders", "CID", "unparsable", _unparsable("CID", _id("CID"))),
       _domain("orders", "stg_orders", "Ordered", "unparsable", _unparsable("Ordered", _order_date("Ordered"))),
       _domain("orders", "stg_orders", "Shipped", "unparsable", _unparsable("Shipped", _order_date("Shipped"))),
       _domain("products", "stg_products", "ID", "unparsable", _unparsable("ID", _id("ID"))),
       _domain("products", "stg_products", "Price", "unparsable", _unparsable("Price", _price("Price"))),
       _domain("products", "stg_products", "QtyOnHand", "unparsable", _unparsable("QtyOnHand", _stock("QtyOnHand"))),
       _domain("orderlines", "stg_orderlines", "OID", "unparsable", _unparsable("OID", _id("OID"))),
       _domain("orderlines", "stg_orderlines", "PID", "unparsable", _unparsable("PID", _id("PID"))),
       _domain("products", "stg_products", "Price", "out_of_range",
               f"({_price_number('Price')}) < 0 OR abs({_price_number('Price')}) >= 10000")]
)
CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(_DOMAIN_PARTS)

_QUARANTINE = f"""
quarantine AS (
  SELECT 'City' AS table_name, CAST(zip AS VARCHAR) AS key_value, 'city_conflict' AS reason FROM city_t WHERE conflict
  UNION ALL SELECT 'Product', CAST(id AS VARCHAR), CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate_key' END
  FROM prod_d WHERE id IS NULL OR id NOT IN (SELECT id FROM prod_w)
  UNION ALL SELECT 'Customer', CAST(id AS VARCHAR),
    CASE WHEN id IS NULL THEN 'null_key' WHEN id NOT IN (SELECT id FROM cust_k) THEN 'duplicate_key' ELSE 'missing_parent' END
  FROM cust_d WHERE id IS NULL OR id NOT IN (SELECT id FROM cust_w)
  UNION ALL SELECT 'Order', CAST(id AS VARCHAR),
    CASE WHEN id IS NULL THEN 'null_key' WHEN id NOT IN (SELECT id FROM ord_k) THEN 'duplicate_key' ELSE 'missing_parent' END
  FROM ord_d WHERE id IS NULL OR id NOT IN (SELECT id FROM ord_w)
  UNION ALL SELECT 'Orderline', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), 'missing_parent'
  FROM line_t WHERE order_id NOT IN (SELECT id FROM ord_w) OR product_id NOT IN (SELECT id FROM prod_w)
)
"""

QUARANTINE_REPORT_SQL = _pos(f", {_QUARANTINE} SELECT table_name, key_value, reason, count(*) AS row_count FROM quarantine GROUP BY ALL")

LOAD_POS_TABLES_SQL = _pos(f""", {_QUARANTINE},
written AS (
  SELECT 'City' AS table_name, count(*) AS n FROM city_w UNION ALL SELECT 'Customer', count(*) FROM cust_w
  UNION ALL SELECT 'Order', count(*) FROM ord_w UNION ALL SELECT 'Product', count(*) FROM prod_w
  UNION ALL SELECT 'Orderline', count(*) FROM line_w UNION ALL SELECT 'PriceHistory', 0)
SELECT w.table_name, w.n AS rows_written,
       (SELECT count(*) FROM quarantine q WHERE q.table_name = w.table_name) AS rows_quarantined
FROM written w
""")

PRICED_LINES_SQL = _pos("SELECT * FROM priced")
ORDER_TOTALS_SQL = _pos("SELECT order_id, CAST(order_total AS DECIMAL(27,2)) AS order_total FROM totals")
CUSTOMERS_WITH_CITY_SQL = _pos(
    "SELECT c.id AS customer_id, c.zip, ci.city, ci.state FROM cust_w c LEFT JOIN city_w ci ON ci.zip = c.zip")
CUSTOMER_MAILING_LABELS_SQL = _pos(
    "SELECT customer_id, customer_name, printed_address_1, printed_address_2 FROM labels")
PRODUCT_SALES_OUTER_SQL = _pos("""
SELECT p.id AS product_id, p.name AS product_name, l.order_id, l.quantity, o.customer_id,
       c.firstName AS first_name, c.lastName AS last_name
FROM prod_w p LEFT JOIN line_w l ON l.product_id = p.id LEFT JOIN ord_w o ON o.id = l.order_id
LEFT JOIN cust_w c ON c.id = o.customer_id
""")
SHIPPED_ORDERS_SQL = _pos("SELECT * FROM shipped")
SHIPPING_GROUPS_SQL = _pos("SELECT DISTINCT shipping_date, state FROM shipped")
ORDER_MONTHS_SQL = _pos("SELECT DISTINCT strftime(datePlaced, '%Y-%m') AS month FROM ord_w WHERE datePlaced IS NOT NULL")
PRODUCT_BUYER_PAIRS_SQL = _pos("""
SELECT p.product_id, p.customer_id, c.firstName || ' ' || c.lastName AS customer_name
FROM (SELECT DISTINCT l.product_id, o.customer_id FROM line_w l JOIN ord_w o ON o.id = l.order_id
      WHERE o.customer_id IS NOT NULL) p JOIN cust_w c ON c.id = p.customer_id
""")
MONTHLY_ACTIVE_PRODUCTS_SQL = _pos("""
SELECT DISTINCT strftime(o.datePlaced, '%Y-%m') AS month, l.product_id, p.name AS product_name
FROM line_w l JOIN ord_w o ON o.id = l.order_id JOIN prod_w p ON p.id = l.product_id
WHERE o.datePlaced IS NOT NULL
""")
MONTHLY_PRODUCT_BUYERS_SQL = _pos("""
SELECT DISTINCT strftime(o.datePlaced, '%Y-%m') AS month, l.product_id, o.customer_id,
       c.firstName || ' ' || c.lastName AS customer_name
FROM line_w l JOIN ord_w o ON o.id = l.order_id JOIN cust_w c ON c.id = o.customer_id
WHERE o.datePlaced IS NOT NULL
""")
MONTHLY_PRODUCT_TOTALS_SQL = _pos("""
SELECT strftime(o.datePlaced, '%Y-%m') AS month, x.product_id,
       CAST(coalesce(sum(x.quantity), 0) AS BIGINT) AS total_units_ordered,
       CAST(coalesce(sum(x.line_total), 0) AS DECIMAL(27,2)) AS total_revenue
FROM priced x JOIN ord_w o ON o.id = x.order_id WHERE o.datePlaced IS NOT NULL GROUP BY 1, 2
""")
PRODUCT_BUYERS_VIEW_SQL = _pos("""
SELECT p.id AS productID, p.name AS productName,
       coalesce((SELECT string_agg(e.entry, ', ' ORDER BY e.customer_id) FROM (
           SELECT DISTINCT o.customer_id, CAST(o.customer_id AS VARCHAR) || ' ' || c.firstName || ' ' || c.lastName AS entry
           FROM line_w l JOIN ord_w o ON o.id = l.order_id JOIN cust_w c ON c.id = o.customer_id
           WHERE l.product_id = p.id AND c.firstName IS NOT NULL AND c.lastName IS NOT NULL) e), '') AS customers
FROM prod_w p
""")
MATERIALIZE_PRODUCT_BUYERS_SQL = PRODUCT_BUYERS_VIEW_SQL

CUSTOMER_LIFETIME_SPEND_SQL = _pos("""
SELECT c.id AS customer_id, c.firstName || ' ' || c.lastName AS customer_name,
       (SELECT count(*) FROM ord_w o WHERE o.customer_id = c.id) AS orders,
       CAST(coalesce((SELECT sum(l.quantity) FROM line_w l JOIN ord_w o ON o.id = l.order_id WHERE o.customer_id = c.id), 0) AS BIGINT) AS units,
       CAST(coalesce((SELECT sum(t.order_total) FROM totals t JOIN ord_w o ON o.id = t.order_id WHERE o.customer_id = c.id), 0) AS DECIMAL(27,2)) AS total_spent
FROM cust_w c
""")
PRODUCT_REVENUE_TOTALS_SQL = _pos("""
SELECT p.id AS product_id, p.name AS product_name,
       CAST(coalesce((SELECT sum(quantity) FROM line_w l WHERE l.product_id = p.id), 0) AS BIGINT) AS units,
       (SELECT count(DISTINCT order_id) FROM line_w l WHERE l.product_id = p.id) AS orders,
       (SELECT count(DISTINCT o.customer_id) FROM line_w l JOIN ord_w o ON o.id = l.order_id WHERE l.product_id = p.id) AS buyers,
       CAST(coalesce((SELECT sum(line_total) FROM priced x WHERE x.product_id = p.id), 0) AS DECIMAL(27,2)) AS revenue
FROM prod_w p
""")
MONTHLY_REVENUE_SQL = _pos("""
SELECT strftime(o.datePlaced, '%Y-%m') AS month, count(*) AS orders,
       CAST(coalesce(sum((SELECT sum(quantity) FROM line_w l WHERE l.order_id = o.id)), 0) AS BIGINT) AS units,
       CAST(sum(t.order_total) AS DECIMAL(27,2)) AS revenue
FROM ord_w o JOIN totals t ON t.order_id = o.id WHERE o.datePlaced IS NOT NULL GROUP BY 1
""")
STATE_DAILY_SHIPMENTS_SQL = _pos("""
SELECT s.shipping_date, s.state, count(*) AS orders,
       CAST(coalesce(sum((SELECT sum(quantity) FROM line_w l WHERE l.order_id = s.order_id)), 0) AS BIGINT) AS units,
       CAST(sum(t.order_total) AS DECIMAL(27,2)) AS value
FROM shipped s JOIN totals t ON t.order_id = s.order_id GROUP BY 1, 2
""")
PICK_LIST_SQL = _pos("""
SELECT s.shipping_date, s.state, l.product_id, p.name AS product_name,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units, count(DISTINCT l.order_id) AS orders
FROM shipped s JOIN line_w l ON l.order_id = s.order_id JOIN prod_w p ON p.id = l.product_id
GROUP BY 1, 2, 3, 4
""")
RECALL_CONTACTS_SQL = _pos("""
SELECT lb.customer_id, lb.customer_name, lb.printed_address_1, lb.printed_address_2, lb.email,
       CAST(sum(l.quantity) AS BIGINT) AS units, max(o.datePlaced) AS last_order_date
FROM line_w l JOIN prod_w p ON p.id = l.product_id JOIN ord_w o ON o.id = l.order_id
JOIN labels lb ON lb.customer_id = o.customer_id
WHERE p.name = 'Everyday Canvas Market Tote'
GROUP BY 1, 2, 3, 4, 5
""")
UNSOLD_PRODUCTS_SQL = _pos("""
SELECT id AS product_id, name AS product_name, currentPrice AS current_price,
       availableQuantity AS available_quantity
FROM prod_w WHERE id NOT IN (SELECT product_id FROM line_w)
""")
CUSTOMERS_WITHOUT_ORDERS_SQL = _pos("""
SELECT id AS customer_id, firstName || ' ' || lastName AS customer_name, email
FROM cust_w c WHERE NOT EXISTS (SELECT 1 FROM ord_w o WHERE o.customer_id = c.id)
""")
ORDERS_WITHOUT_LINES_SQL = _pos("""
SELECT id AS order_id, customer_id, datePlaced, dateShipped
FROM ord_w o WHERE NOT EXISTS (SELECT 1 FROM line_w l WHERE l.order_id = o.id)
""")
STATE_CAMPAIGN_LIST_SQL = _pos("""
SELECT customer_id, customer_name, printed_address_1, printed_address_2, email
FROM labels WHERE state = 'TX'
""")

_SPENT = """
spent AS (SELECT lb.customer_id, lb.customer_name, lb.printed_address_2,
                 (SELECT count(*) FROM ord_w o WHERE o.customer_id = lb.customer_id) AS order_count,
                 CAST(coalesce((SELECT sum(t.order_total) FROM totals t JOIN ord_w o ON o.id = t.order_id
                                WHERE o.customer_id = lb.customer_id), 0) AS DECIMAL(27,2)) AS total_spent
          FROM labels lb)
"""
TOP_CUSTOMER_SQL = _pos(f""", {_SPENT}
SELECT customer_name, total_spent FROM spent
ORDER BY total_spent DESC, customer_name ASC NULLS LAST LIMIT 1
""")
MOST_FREQUENT_CUSTOMER_SQL = _pos(f""", {_SPENT}
SELECT customer_name, CAST(order_count AS INTEGER) AS order_count FROM spent
ORDER BY order_count DESC, customer_name ASC NULLS LAST, total_spent DESC LIMIT 1
""")
CUSTOMERS_IN_STATE_SQL = _pos("""
SELECT customer_name, printed_address_2 FROM labels
WHERE contains(printed_address_2, 'TX')
ORDER BY customer_name ASC NULLS FIRST, printed_address_2 ASC NULLS FIRST LIMIT 10
""")
RECALL_CUSTOMERS_SQL = _pos("""
SELECT lb.customer_name FROM labels lb
WHERE EXISTS (SELECT 1 FROM line_w l JOIN ord_w o ON o.id = l.order_id JOIN prod_w p ON p.id = l.product_id
              WHERE o.customer_id = lb.customer_id AND p.name = 'Everyday Canvas Market Tote')
""")
TOP_PRODUCT_MONTHS_SQL = _pos("""
SELECT productName, total_revenue, total_units_ordered FROM (
  SELECT strftime(o.datePlaced, '%Y-%m') AS month, x.product_id, p.name AS productName,
         CAST(coalesce(sum(x.line_total), 0) AS DECIMAL(27,2)) AS total_revenue,
         CAST(coalesce(sum(x.quantity), 0) AS BIGINT) AS total_units_ordered
  FROM priced x JOIN ord_w o ON o.id = x.order_id JOIN prod_w p ON p.id = x.product_id
  WHERE o.datePlaced IS NOT NULL GROUP BY 1, 2, 3)
ORDER BY total_revenue DESC, month ASC, product_id ASC LIMIT 5
""")
MANIFEST_FOR_DAY_SQL = _pos("""
SELECT s.order_id AS OrderID, lb.customer_name, lb.printed_address_1, lb.printed_address_2,
       CAST(t.order_total AS DECIMAL(27,2)) AS order_total,
       CAST(coalesce((SELECT sum(quantity) FROM line_w l WHERE l.order_id = s.order_id), 0) AS BIGINT) AS units
FROM shipped s JOIN labels lb ON lb.customer_id = s.customer_id JOIN totals t ON t.order_id = s.order_id
WHERE s.state = 'TX' AND s.shipping_date = DATE '2024-12-02'
""")
BULK_PURCHASES_SQL = _pos("""
SELECT lb.customer_name, o.datePlaced AS order_date, l.product_id, p.name AS product_name,
       l.quantity, p.currentPrice AS current_price, p.currentPrice * l.quantity AS line_value
FROM line_w l JOIN ord_w o ON o.id = l.order_id JOIN labels lb ON lb.customer_id = o.customer_id
JOIN prod_w p ON p.id = l.product_id
WHERE l.quantity >= 20 AND p.currentPrice >= 100
""")
REFRESH_COLLECTIONS_SQL = _pos("""
SELECT 'Products' AS collection, count(*) AS documents FROM prod_w
UNION ALL SELECT 'Customers', count(*) FROM cust_w
UNION ALL SELECT 'Custom1', count(*) FROM (SELECT DISTINCT shipping_date, state FROM shipped)
UNION ALL SELECT 'Custom2', count(*) FROM (SELECT DISTINCT strftime(datePlaced, '%Y-%m') FROM ord_w WHERE datePlaced IS NOT NULL)
""")
BOOTSTRAP_STORE_SQL = _pos("""
SELECT 'City' AS name, count(*) AS row_count FROM city_w
UNION ALL SELECT 'Customer', count(*) FROM cust_w
UNION ALL SELECT 'Order', count(*) FROM ord_w
UNION ALL SELECT 'Product', count(*) FROM prod_w
UNION ALL SELECT 'Orderline', count(*) FROM line_w
UNION ALL SELECT 'PriceHistory', 0
UNION ALL SELECT 'ProductBuyers', count(*) FROM prod_w
UNION ALL SELECT 'Products', count(*) FROM prod_w
UNION ALL SELECT 'Customers', count(*) FROM cust_w
UNION ALL SELECT 'Custom1', count(*) FROM (SELECT DISTINCT shipping_date, state FROM shipped)
UNION ALL SELECT 'Custom2', count(*) FROM (SELECT DISTINCT strftime(datePlaced, '%Y-%m') FROM ord_w WHERE datePlaced IS NOT NULL)
""")

# Change feeds.
_CHANGES = "(SELECT DISTINCT * FROM line_changes)"
_SAVES = "(SELECT DISTINCT * FROM price_updates)"

NET_LINE_CHANGES_SQL = f"""
SELECT order_id, product_id, last.op AS op, last.quantity AS quantity, last.ts AS ts, changes
FROM (SELECT order_id, product_id, arg_max({{'op': op, 'quantity': quantity, 'ts': ts}}, seq) AS last,
             count(DISTINCT seq) AS changes
      FROM {_CHANGES} GROUP BY order_id, product_id)
"""
CAPTURE_PRICE_HISTORY_SQL = f"""
SELECT seq AS id, oldPrice, newPrice, ts, product_id FROM {_SAVES}
WHERE oldPrice IS DISTINCT FROM newPrice
"""
PRICE_CHANGE_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS changes, min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT newPrice FROM ({CAPTURE_PRICE_HISTORY_SQL}) y WHERE y.product_id = x.product_id
        ORDER BY id DESC LIMIT 1) AS last_price
FROM ({CAPTURE_PRICE_HISTORY_SQL}) x GROUP BY product_id
"""
APPLY_PRICE_UPDATES_SQL = _pos(f"""
SELECT p.id, p.name,
       CASE WHEN EXISTS (SELECT 1 FROM {_SAVES} s WHERE s.product_id = p.id)
            THEN (SELECT s.newPrice FROM {_SAVES} s WHERE s.product_id = p.id ORDER BY s.seq DESC LIMIT 1)
            ELSE p.currentPrice END AS currentPrice,
       p.availableQuantity
FROM prod_w p
""")

# Nested documents, as DuckDB lists of structs.
_ITEMS = """(SELECT list({'Product ID': l.product_id, 'Quantity': l.quantity, 'Product Name': p.name}
                  ORDER BY l.product_id)
            FROM line_w l JOIN prod_w p ON p.id = l.product_id WHERE l.order_id = o.id)"""
CUSTOMER_DOCUMENTS_SQL = _pos(f"""
SELECT lb.customer_name, lb.printed_address_1, lb.printed_address_2,
       coalesce((SELECT list({{'Order Total': CAST(t.order_total AS DECIMAL(27,2)), 'Order Date': o.datePlaced,
                     'Shipping Date': o.dateShipped, 'Items': coalesce({_ITEMS}, [])}} ORDER BY o.id)
        FROM ord_w o JOIN totals t ON t.order_id = o.id WHERE o.customer_id = lb.customer_id), []) AS Orders
FROM labels lb
""")
PRODUCT_DOCUMENTS_SQL = _pos("""
SELECT p.id AS ProductID, p.currentPrice, p.name AS productName,
       coalesce((SELECT list({'CustomerID': b.customer_id, 'Customer Name': b.customer_name} ORDER BY b.customer_id)
        FROM (SELECT DISTINCT o.customer_id, c.firstName || ' ' || c.lastName AS customer_name
              FROM line_w l JOIN ord_w o ON o.id = l.order_id JOIN cust_w c ON c.id = o.customer_id
              WHERE l.product_id = p.id) b), []) AS customers
FROM prod_w p
""")
DELIVERY_MANIFESTS_SQL = _pos("""
SELECT g.shipping_date, g.state,
       (SELECT list({'OrderID': s.order_id, 'customer_name': lb.customer_name,
                     'printed_address_1': lb.printed_address_1, 'printed_address_2': lb.printed_address_2,
                     'order_total': CAST(t.order_total AS DECIMAL(27,2)),
                     'items': coalesce((SELECT list({'ProductID': l.product_id, 'productName': p.name,
                                                     'quantity': l.quantity} ORDER BY l.product_id)
                                        FROM line_w l JOIN prod_w p ON p.id = l.product_id
                                        WHERE l.order_id = s.order_id), [])} ORDER BY s.order_id)
        FROM shipped s JOIN labels lb ON lb.customer_id = s.customer_id JOIN totals t ON t.order_id = s.order_id
        WHERE s.shipping_date = g.shipping_date AND s.state IS NOT DISTINCT FROM g.state) AS orders
FROM (SELECT DISTINCT shipping_date, state FROM shipped) g
""")
JSON_ROUND_TRIP_SQL = CUSTOMER_DOCUMENTS_SQL

SUSPICIOUS_ORDERS_SQL = _pos("""
SELECT lb.customer_name,
       (SELECT list(CAST(t.order_total AS DECIMAL(27,2)) ORDER BY o.id)
        FROM ord_w o JOIN totals t ON t.order_id = o.id WHERE o.customer_id = lb.customer_id) AS order_totals
FROM labels lb
WHERE EXISTS (SELECT 1 FROM ord_w o JOIN totals t ON t.order_id = o.id
              WHERE o.customer_id = lb.customer_id AND t.order_total > 9000)
""")
STATE_MANIFESTS_SQL = _pos("""
SELECT g.shipping_date, g.state,
       (SELECT list(lb.customer_name ORDER BY s.order_id)
        FROM shipped s JOIN labels lb ON lb.customer_id = s.customer_id
        WHERE s.shipping_date = g.shipping_date AND s.state = g.state) AS recipients
FROM (SELECT DISTINCT shipping_date, state FROM shipped WHERE state = 'TX') g
ORDER BY g.shipping_date LIMIT 10
""")
RECALL_BY_PRODUCT_SQL = f"""
SELECT ProductID, customers FROM ({PRODUCT_DOCUMENTS_SQL})
WHERE productName = 'Everyday Canvas Market Tote'
"""
MONTHLY_DEMAND_SQL = _pos("""
, facts AS (
  SELECT strftime(o.datePlaced, '%Y-%m') AS month, x.product_id, o.customer_id, o.id AS order_id,
         o.datePlaced, x.quantity, x.line_total
  FROM priced x JOIN ord_w o ON o.id = x.order_id WHERE o.datePlaced IS NOT NULL),
per_customer AS (
  SELECT f.month, f.product_id, f.customer_id, c.firstName || ' ' || c.lastName AS customer_name,
         list({'OrderID': f.order_id, 'Order Date': f.datePlaced, 'Quantity': f.quantity,
               'Line Total': f.line_total} ORDER BY f.order_id) AS orders
  FROM facts f JOIN cust_w c ON c.id = f.customer_id GROUP BY ALL),
per_product AS (
  SELECT f.month, f.product_id, p.name AS productName,
         CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_units_ordered,
         CAST(coalesce(sum(f.line_total), 0) AS DECIMAL(27,2)) AS total_revenue
  FROM facts f JOIN prod_w p ON p.id = f.product_id GROUP BY ALL),
products AS (
  SELECT pp.month, list({'ProductID': pp.product_id, 'productName': pp.productName,
                         'total_units_ordered': pp.total_units_ordered, 'total_revenue': pp.total_revenue,
                         'customers': coalesce((SELECT list({'CustomerID': pc.customer_id,
                                                             'customer_name': pc.customer_name,
                                                             'orders': pc.orders} ORDER BY pc.customer_id)
                                                FROM per_customer pc
                                                WHERE pc.month = pp.month AND pc.product_id = pp.product_id), [])}
                        ORDER BY pp.product_id) AS products
  FROM per_product pp GROUP BY pp.month)
SELECT m.month, coalesce(p.products, []) AS products
FROM (SELECT DISTINCT strftime(datePlaced, '%Y-%m') AS month FROM ord_w WHERE datePlaced IS NOT NULL) m
LEFT JOIN products p ON p.month = m.month
""")

# Order lines after the change feed: a pair whose order and product exist ends present when
# its last change is an insert; its quantity is that of the insert that re-created it (the
# first insert after its last delete), or the stored quantity when it was never deleted.
_FINAL_LINES = f"""
line_w AS (
  WITH ch AS (SELECT DISTINCT * FROM line_changes),
  per_pair AS (
    SELECT order_id, product_id, max(seq) FILTER (WHERE op = 'delete') AS last_delete,
           arg_max(op, seq) AS last_op
    FROM ch GROUP BY order_id, product_id),
  reinsert AS (
    SELECT c.order_id, c.product_id, arg_min({{'q': c.quantity}}, c.seq).q AS quantity
    FROM ch c JOIN per_pair p USING (order_id, product_id)
    WHERE c.op = 'insert' AND (p.last_delete IS NULL OR c.seq > p.last_delete)
    GROUP BY c.order_id, c.product_id)
  SELECT l.* FROM line_w0 l
  WHERE NOT EXISTS (SELECT 1 FROM per_pair p WHERE p.order_id = l.order_id AND p.product_id = l.product_id)
  UNION ALL
  SELECT p.order_id, p.product_id,
         CASE WHEN p.last_delete IS NULL AND l.order_id IS NOT NULL THEN l.quantity ELSE r.quantity END
  FROM per_pair p LEFT JOIN line_w0 l USING (order_id, product_id) LEFT JOIN reinsert r USING (order_id, product_id)
  WHERE p.last_op = 'insert' AND p.order_id IN (SELECT id FROM ord_w) AND p.product_id IN (SELECT id FROM prod_w)
),
"""


def _after_changes(sql: str) -> str:
    """The same query over the order lines as they stand after the line change feed."""
    head, sep, tail = sql.partition("priced AS (")
    head = head.replace("line_w AS (", "line_w0 AS (", 1)
    return head + _FINAL_LINES + sep + tail


APPLY_LINE_CHANGES_SQL = _after_changes(_pos("SELECT order_id, product_id, quantity FROM line_w"))
INCREMENTAL_CUSTOMER_DOCUMENTS_SQL = _after_changes(CUSTOMER_DOCUMENTS_SQL)
STREAM_PRODUCT_BUYERS_SQL = _after_changes(PRODUCT_BUYERS_VIEW_SQL)
STREAM_REFRESH_COLLECTIONS_SQL = _after_changes(PRODUCT_DOCUMENTS_SQL)
STREAM_PRICE_HISTORY_SQL = CAPTURE_PRICE_HISTORY_SQL


def _lines_then(extra: str, sql: str) -> str:
    """The same query over the order lines changed by ``extra`` (a CTE body over line_w0)."""
    head, sep, tail = sql.partition("priced AS (")
    head = head.replace("line_w AS (", "line_w0 AS (", 1)
    return head + f"line_w AS ({extra}),\n" + sep + tail


# Inserts accepted when only the insert rows are applied: the first insert of a pair that has
# no line yet and whose order and product exist.
_WITH_INSERTS = """
  SELECT * FROM line_w0
  UNION ALL
  SELECT order_id, product_id, arg_min({'q': quantity}, seq).q FROM (SELECT DISTINCT * FROM line_changes) c
  WHERE op = 'insert' AND order_id IN (SELECT id FROM ord_w) AND product_id IN (SELECT id FROM prod_w)
    AND NOT EXISTS (SELECT 1 FROM line_w0 l WHERE l.order_id = c.order_id AND l.product_id = c.product_id)
  GROUP BY order_id, product_id
"""
_WITHOUT_DELETES = """
  SELECT * FROM line_w0 l
  WHERE NOT EXISTS (SELECT 1 FROM line_changes c WHERE c.op = 'delete'
                    AND c.order_id = l.order_id AND c.product_id = l.product_id)
"""
REFRESH_BUYERS_ON_INSERT_SQL = _lines_then(_WITH_INSERTS, PRODUCT_BUYERS_VIEW_SQL)
REFRESH_BUYERS_ON_DELETE_SQL = _lines_then(_WITHOUT_DELETES, PRODUCT_BUYERS_VIEW_SQL)

REJECTED_LINE_CHANGES_SQL = _pos("""
, ch AS (SELECT *, lag(op) OVER (PARTITION BY order_id, product_id ORDER BY seq) AS previous_op
         FROM (SELECT DISTINCT * FROM line_changes)),
judged AS (
  SELECT ch.*,
         (order_id IN (SELECT id FROM ord_w) AND product_id IN (SELECT id FROM prod_w)) AS valid,
         CASE WHEN previous_op IS NULL
              THEN EXISTS (SELECT 1 FROM line_w l WHERE l.order_id = ch.order_id AND l.product_id = ch.product_id)
              ELSE previous_op = 'insert' END AS was_present
  FROM ch)
SELECT seq, ts, op, order_id, product_id, quantity, reason FROM (
  SELECT *, CASE
    WHEN op = 'insert' AND order_id NOT IN (SELECT id FROM ord_w) THEN 'order_missing'
    WHEN op = 'insert' AND product_id NOT IN (SELECT id FROM prod_w) THEN 'product_missing'
    WHEN op = 'insert' AND valid AND was_present THEN 'line_exists'
    WHEN op = 'delete' AND NOT (valid AND was_present) THEN 'line_missing' END AS reason
  FROM judged)
WHERE reason IS NOT NULL
""")
VALIDATION_REPORT_SQL = f"""
SELECT 'primary_key' AS "check", table_name AS subject, key_value AS "key", problem, row_count
FROM ({CHECK_PRIMARY_KEYS_SQL})
UNION ALL
SELECT 'foreign_key', relationship, CAST(missing_key AS VARCHAR), 'missing_parent', row_count
FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL
SELECT 'domain', feed || '.' || feed_column, CAST(NULL AS VARCHAR), problem, row_count
FROM ({CHECK_DOMAINS_SQL})
"""

BOUGHT_TOGETHER_SQL = _pos("""
, n AS (SELECT product_id, count(*) AS orders FROM line_w GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM line_w) AS DOUBLE) / (any_value(na.orders) * any_value(nb.orders)) AS lift
FROM line_w a JOIN line_w b ON b.order_id = a.order_id AND b.product_id > a.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
""")
CUSTOMER_RETENTION_SQL = _pos("""
, dated AS (SELECT customer_id, datePlaced, min(datePlaced) OVER (PARTITION BY customer_id) AS first
            FROM ord_w WHERE customer_id IS NOT NULL AND datePlaced IS NOT NULL),
cohorts AS (SELECT strftime(first, '%Y-%m') AS first_month, count(DISTINCT customer_id) AS n FROM dated GROUP BY 1)
SELECT d.first_month, d.months_since, count(DISTINCT d.customer_id) AS customers, any_value(c.n) AS new_customers
FROM (SELECT customer_id, strftime(first, '%Y-%m') AS first_month,
             CAST(date_diff('month', first, datePlaced) AS INTEGER) AS months_since FROM dated) d
JOIN cohorts c USING (first_month)
GROUP BY d.first_month, d.months_since
""")
STOCK_SHORTFALL_SQL = _pos("""
, recent AS (
  SELECT product_id, sum(quantity) AS units FROM line_w l JOIN ord_w o ON o.id = l.order_id
  WHERE date_trunc('month', o.datePlaced) >= (SELECT date_trunc('month', max(datePlaced)) - INTERVAL 2 MONTH FROM ord_w)
  GROUP BY product_id)
SELECT p.id AS product_id, p.name AS product_name, p.availableQuantity AS available_quantity,
       CAST(coalesce(r.units, 0) AS BIGINT) AS units_ordered,
       CAST(CASE WHEN p.availableQuantity IS NOT NULL THEN greatest(coalesce(r.units, 0) - p.availableQuantity, 0) END AS BIGINT) AS shortfall
FROM prod_w p LEFT JOIN recent r ON r.product_id = p.id
""")

# The lines after all of line_changes and then all of offline_changes, at the latest saved prices.
_JOINED_CHANGES = """SELECT * EXCLUDE (feed) REPLACE (row_number() OVER (ORDER BY feed, seq) AS seq)
         FROM (SELECT DISTINCT 0 AS feed, * FROM line_changes UNION ALL SELECT DISTINCT 1 AS feed, * FROM offline_changes)"""


def _after_sync(sql: str) -> str:
    """The same query over the lines and prices of a store that took up all changes."""
    saved = APPLY_PRICE_UPDATES_SQL[len(POS_CTES):].replace("FROM prod_w p", "FROM prod_w0 p")
    sql = _after_changes(sql).replace("SELECT DISTINCT * FROM line_changes", _JOINED_CHANGES)
    sql = sql.replace("prod_w AS (SELECT", "prod_w0 AS (SELECT", 1)
    return sql.replace("cust_d AS (", f"prod_w AS ({saved}),\ncust_d AS (", 1)


SYNC_STORE_SQL = _after_sync(DELIVERY_MANIFESTS_SQL)

ANSWER_FROM_COLLECTIONS_SQL = _pos(f"""
, {_SPENT},
large AS (SELECT lb.customer_name, max(t.order_total) AS largest
          FROM labels lb JOIN ord_w o ON o.customer_id = lb.customer_id JOIN totals t ON t.order_id = o.id
          GROUP BY lb.customer_id, lb.customer_name HAVING max(t.order_total) > 9000),
product_months AS ({MONTHLY_PRODUCT_TOTALS_SQL[len(POS_CTES):]}),
answers AS (
  SELECT 'state_customers' AS question, count(*) AS matches, NULL AS name, NULL AS amount
  FROM labels WHERE regexp_matches(printed_address_2, 'TX')
  UNION ALL
  SELECT 'best_customer', (SELECT count(*) FROM spent), (SELECT customer_name FROM spent ORDER BY total_spent DESC, customer_name NULLS LAST LIMIT 1),
         (SELECT max(total_spent) FROM spent)
  UNION ALL
  SELECT 'recall', count(DISTINCT o.customer_id), NULL, NULL FROM line_w l JOIN ord_w o ON o.id = l.order_id JOIN prod_w p ON p.id = l.product_id
  WHERE p.name = 'Everyday Canvas Market Tote'
  UNION ALL
  SELECT 'suspicious_orders', (SELECT count(*) FROM large), (SELECT customer_name FROM large ORDER BY largest DESC, customer_name NULLS LAST LIMIT 1),
         (SELECT max(largest) FROM large)
  UNION ALL
  SELECT 'state_shipments', count(DISTINCT shipping_date), NULL, NULL FROM shipped WHERE state = 'TX'
  UNION ALL
  SELECT 'best_product_month', (SELECT count(*) FROM product_months),
         (SELECT p.name FROM product_months m JOIN prod_w p ON p.id = m.product_id ORDER BY m.total_revenue DESC, m.month, m.product_id LIMIT 1),
         (SELECT max(total_revenue) FROM product_months))
SELECT question, matches, name, CAST(amount AS DECIMAL(27,2)) AS amount FROM answers
""")


def _changed(collection: str, key: str, sql: str) -> str:
    """Keys of the documents of ``sql`` that the line change feed alters."""
    return f"""SELECT DISTINCT '{collection}' AS collection, {key} AS document_key
FROM (({_after_changes(sql)}) EXCEPT ALL ({sql}))"""


_KEYED_CUSTOMERS_SQL = CUSTOMER_DOCUMENTS_SQL.replace("SELECT lb.customer_name", "SELECT lb.customer_id, lb.customer_name")
PUBLISH_CHANGED_DOCUMENTS_SQL = "\nUNION ALL\n".join([
    _changed("Products", "CAST(ProductID AS VARCHAR)", PRODUCT_DOCUMENTS_SQL),
    _changed("Customers", "CAST(customer_id AS VARCHAR)", _KEYED_CUSTOMERS_SQL),
    _changed("Custom1", "strftime(shipping_date, '%Y-%m-%d') || ',' || coalesce(state, '')", DELIVERY_MANIFESTS_SQL),
    _changed("Custom2", "month", MONTHLY_DEMAND_SQL),
])
