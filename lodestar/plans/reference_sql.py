"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant is named after the job whose result it states and reads the
stored tables (``order_line_extract``, ``src_order``, ...) as views of those
names. The SQL is written the plain way, with global windows and the joins in
their natural order, so it checks the distributed plans rather than repeating
them. Jobs whose result is open (which lines a seeded sample takes, dashboards,
holiday rules) have no constant; their tests check laws instead.
"""

from __future__ import annotations


def _clean(x: str) -> str:
    """Trim edge spaces, lower-case, capitalise the first character of each space-separated word.

    DuckDB's ``lower`` uses simple case mapping; the dotted capital I is mapped
    to its full Unicode lower case (i followed by a combining dot) first.
    """
    return (f"array_to_string(list_transform(string_split(lower(replace(trim({x}, ' '), '\u0130', 'i\u0307')), ' '), "
            f"lambda w: concat(upper(w[1]), w[2:])), ' ')")


def _date(x: str, slash_only: bool = False) -> str:
    """Day-first date parsing: d/M/yyyy, then d-M-yyyy, then yyyy-M-d, whole text only."""
    forms = [("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"), ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
             ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")]
    if slash_only:
        forms = forms[:1]
    parts = [f"CASE WHEN regexp_full_match({x}, '{rx}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END"
             for rx, fmt in forms]
    return f"COALESCE({', '.join(parts)})"


def _amount(x: str) -> str:
    return f"CAST(trim(replace({x}, ',', ''), ' ') AS DECIMAL(18,4))"


# ---------------------------------------------------------------- reports

_PRODUCT_TOTALS = """
per_product AS (
  SELECT d.product_fk, count(*) AS n_lines, sum(CAST(d.profit AS DOUBLE)) AS total_profit
  FROM src_order_details d
  WHERE d.order_fk IN (SELECT id FROM src_order)
  GROUP BY d.product_fk
),
totals AS (
  SELECT p.id AS product_pk, p.product_id, p.name AS product_name, p.subcategory_fk, t.n_lines, t.total_profit
  FROM per_product t JOIN src_product p ON t.product_fk = p.id
)"""

PRODUCT_PROFIT_TOTALS = f"""
WITH {_PRODUCT_TOTALS}
SELECT product_pk, product_id, product_name, n_lines, total_profit,
       row_number() OVER (ORDER BY total_profit DESC, product_id ASC NULLS FIRST, product_pk ASC) AS rank
FROM totals
"""

REPORT_TOP_PRODUCT = f"""
WITH {_PRODUCT_TOTALS}
SELECT product_id, product_name, total_profit
FROM totals
ORDER BY total_profit DESC, product_id ASC NULLS FIRST, product_pk ASC
LIMIT 1
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {_PRODUCT_TOTALS},
placed AS (
  SELECT t.*, {_clean('c.name')} AS category
  FROM totals t
  LEFT JOIN src_subcategory s ON t.subcategory_fk = s.id
  LEFT JOIN src_category c ON s.category_fk = c.id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY total_profit DESC, product_id ASC NULLS FIRST, product_pk ASC) AS rank
  FROM placed
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, total_profit
FROM ranked WHERE rank <= 10
"""

REPORT_LATEST_ORDERS = """
SELECT CAST(row_number() OVER (ORDER BY o.order_date DESC, o.order_id ASC NULLS FIRST, o.id ASC, c.id ASC)
            AS INTEGER) AS rank,
       o.order_id, o.order_date, o.ship_date, c.name AS customer_name, c.segment, c.state
FROM src_order o JOIN src_customer c ON o.customer_fk = c.id
ORDER BY rank
LIMIT 30
"""

# ---------------------------------------------------------------- star schema

_LOAD_TS = "(SELECT CAST(greatest(max(order_date), max(ship_date)) + INTERVAL 1 DAY AS TIMESTAMP) FROM src_order)"

_STAR = f"""
bounds AS (
  SELECT least(min(order_date), min(ship_date)) AS lo, greatest(max(order_date), max(ship_date)) AS hi
  FROM src_order
),
days AS (
  SELECT lo, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS date_value
  FROM bounds WHERE lo IS NOT NULL
),
dim_date AS (
  SELECT CAST(date_diff('day', lo, date_value) + 1 AS INTEGER) AS date_tk, date_value,
         CAST(day(date_value) AS INTEGER) AS day, CAST(month(date_value) AS INTEGER) AS month,
         CAST(quarter(date_value) AS INTEGER) AS quarter, CAST(year(date_value) AS INTEGER) AS year,
         0 AS is_holiday, CAST(dayofweek(date_value) + 1 AS INTEGER) AS day_of_week,
         dayname(date_value) AS day_name, monthname(date_value) AS month_name
  FROM days
),
geo AS (
  SELECT c.id AS customer_id, {_clean('c.name')} AS customer_name, {_clean('c.segment')} AS segment,
         {_clean('c.state')} AS state, {_clean('k.name')} AS country, {_clean('k.region')} AS region,
         {_clean('k.market')} AS market
  FROM src_customer c LEFT JOIN src_country k ON c.country_fk = k.id
),
survivor AS (
  SELECT *, row_number() OVER (PARTITION BY customer_name, country, state ORDER BY customer_id) AS rn FROM geo
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY country NULLS FIRST, state NULLS FIRST, customer_name NULLS FIRST)
           AS customer_tk,
         1 AS version, {_LOAD_TS} AS date_from, CAST(NULL AS TIMESTAMP) AS date_to,
         customer_id, customer_name, segment, state, country, region, market
  FROM survivor WHERE rn = 1
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY p.id) AS product_tk, 1 AS version, {_LOAD_TS} AS date_from,
         CAST(NULL AS TIMESTAMP) AS date_to, CAST(p.id AS VARCHAR) AS product_id,
         {_clean('p.name')} AS product_name, {_clean('s.name')} AS subcategory, {_clean('c.name')} AS category
  FROM src_product p
  LEFT JOIN src_subcategory s ON p.subcategory_fk = s.id
  LEFT JOIN src_category c ON s.category_fk = c.id
),
dim_ship_mode AS (
  SELECT row_number() OVER (ORDER BY {_clean('name')} NULLS FIRST, id) AS ship_mode_tk, 1 AS version,
         {_LOAD_TS} AS date_from, CAST(NULL AS TIMESTAMP) AS date_to, id AS ship_mode_id,
         {_clean('name')} AS ship_mode_name
  FROM src_ship_mode
),
dim_order_priority AS (
  SELECT row_number() OVER (ORDER BY {_clean('name')} NULLS FIRST, id) AS order_priority_tk, 1 AS version,
         {_LOAD_TS} AS date_from, CAST(NULL AS TIMESTAMP) AS date_to, id AS order_priority_id,
         {_clean('name')} AS order_priority_name
  FROM src_order_priority
),
dim_order AS (
  SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, id) AS order_tk, order_id FROM src_order
),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY d.id, dord.order_tk) AS fact_sales_tk,
         dd1.date_tk, dc.customer_tk, dp.product_tk, dsm.ship_mode_tk, dop.order_priority_tk, dord.order_tk,
         dd2.date_tk AS ship_date_tk, d.quantity, d.sales, d.discount, d.profit, d.shipping_cost
  FROM src_order_details d
  JOIN src_order o ON d.order_fk = o.id
  JOIN dim_date dd1 ON o.order_date = dd1.date_value
  JOIN dim_date dd2 ON o.ship_date = dd2.date_value
  JOIN dim_customer dc ON o.customer_fk = dc.customer_id
  JOIN dim_product dp ON d.product_fk = CAST(dp.product_id AS BIGINT)
  JOIN dim_ship_mode dsm ON o.ship_mode_fk = dsm.ship_mode_id
  JOIN dim_order_priority dop ON o.order_priority_fk = dop.order_priority_id
  JOIN dim_order dord ON o.order_id = dord.order_id
)"""

DATE_BOUNDS = f"WITH {_STAR} SELECT lo, hi FROM bounds"
DATE_SPINE = f"WITH {_STAR} SELECT date_value FROM days"
DIM_DATE = f"WITH {_STAR} SELECT * FROM dim_date"
DIM_CUSTOMER = f"WITH {_STAR} SELECT * FROM dim_customer"
DIM_PRODUCT = f"WITH {_STAR} SELECT * FROM dim_product"
DIM_SHIP_MODE = f"WITH {_STAR} SELECT * FROM dim_ship_mode"
DIM_ORDER_PRIORITY = f"WITH {_STAR} SELECT * FROM dim_order_priority"
DIM_ORDER = f"WITH {_STAR} SELECT * FROM dim_order"
FACT_SALES = f"WITH {_STAR} SELECT * FROM fact_sales"

ROLE_PLAYING_DATES = f"""
WITH {_STAR}
SELECT o.id AS order_pk, a.date_tk, b.date_tk AS ship_date_tk
FROM src_order o JOIN dim_date a ON o.order_date = a.date_value JOIN dim_date b ON o.ship_date = b.date_value
"""

ROLLUP_SALES_CALENDAR = f"""
WITH {_STAR},
f AS (SELECT d.year, d.quarter, d.month, x.sales, x.profit FROM fact_sales x JOIN dim_date d USING (date_tk))
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
       year, quarter, month, count(*) AS n_lines, sum(CAST(sales AS DOUBLE)) AS sales,
       sum(CAST(profit AS DOUBLE)) AS profit
FROM f GROUP BY ROLLUP (year, quarter, month)
"""

ROLLUP_SALES_GEOGRAPHY = f"""
WITH {_STAR},
f AS (SELECT c.country, c.region, c.state, c.customer_tk, x.sales, x.profit
      FROM fact_sales x JOIN dim_customer c USING (customer_tk))
SELECT CASE grouping(country, region, state, customer_tk) WHEN 0 THEN 'customer' WHEN 1 THEN 'state'
            WHEN 3 THEN 'region' WHEN 7 THEN 'country' ELSE 'total' END AS level,
       country, region, state, customer_tk, count(*) AS n_lines, sum(CAST(sales AS DOUBLE)) AS sales,
       sum(CAST(profit AS DOUBLE)) AS profit
FROM f GROUP BY ROLLUP (country, region, state, customer_tk)
"""

ROLLUP_SALES_PRODUCT = f"""
WITH {_STAR},
f AS (SELECT p.category, p.subcategory, p.product_tk, x.sales, x.profit
      FROM fact_sales x JOIN dim_product p USING (product_tk))
SELECT CASE grouping(category, subcategory, product_tk) WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory'
            WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category, subcategory, product_tk, count(*) AS n_lines, sum(CAST(sales AS DOUBLE)) AS sales,
       sum(CAST(profit AS DOUBLE)) AS profit
FROM f GROUP BY ROLLUP (category, subcategory, product_tk)
"""

AUDIT_JOIN_FUNNEL = f"""
WITH {_STAR},
s1 AS (SELECT d.*, o.order_id AS code, o.order_date, o.ship_date, o.customer_fk, o.ship_mode_fk,
              o.order_priority_fk
       FROM src_order_details d JOIN src_order o ON d.order_fk = o.id),
s2 AS (SELECT s1.* FROM s1 JOIN dim_date a ON s1.order_date = a.date_value),
s3 AS (SELECT s2.* FROM s2 JOIN dim_date b ON s2.ship_date = b.date_value),
s4 AS (SELECT s3.* FROM s3 JOIN dim_customer c ON s3.customer_fk = c.customer_id),
s5 AS (SELECT s4.* FROM s4 JOIN dim_product p ON s4.product_fk = CAST(p.product_id AS BIGINT)),
s6 AS (SELECT s5.* FROM s5 JOIN dim_ship_mode m ON s5.ship_mode_fk = m.ship_mode_id),
s7 AS (SELECT s6.* FROM s6 JOIN dim_order_priority q ON s6.order_priority_fk = q.order_priority_id),
s8 AS (SELECT s7.* FROM s7 JOIN dim_order r ON s7.code = r.order_id)
SELECT 0 AS step_no, 'lines' AS step, (SELECT count(*) FROM src_order_details) AS n_rows
UNION ALL SELECT 1, 'order', (SELECT count(*) FROM s1)
UNION ALL SELECT 2, 'order_date', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'ship_date', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'customer', (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'product', (SELECT count(*) FROM s5)
UNION ALL SELECT 6, 'ship_mode', (SELECT count(*) FROM s6)
UNION ALL SELECT 7, 'order_priority', (SELECT count(*) FROM s7)
UNION ALL SELECT 8, 'order_dim', (SELECT count(*) FROM s8)
"""

_STAR_COUNTS = """
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS n
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_ship_mode', (SELECT count(*) FROM dim_ship_mode)
UNION ALL SELECT 'dim_order_priority', (SELECT count(*) FROM dim_order_priority)
UNION ALL SELECT 'dim_order', (SELECT count(*) FROM dim_order)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
"""

BUILD_STAR_SCHEMA = f"WITH {_STAR}, counts AS ({_STAR_COUNTS}) SELECT table_name, n AS n_rows FROM counts"
WAREHOUSE_INVENTORY = BUILD_STAR_SCHEMA
LOAD_STAR_REFRESH = f"WITH {_STAR}, counts AS ({_STAR_COUNTS}) SELECT table_name, n AS n_rows_loaded FROM counts"
ETL_END_TO_END = LOAD_STAR_REFRESH
SINK_SKIP_EMPTY_FACT = f"WITH {_STAR} SELECT count(*) > 0 AS written, count(*) AS n_rows FROM fact_sales"

JOIN_HEADER_LINES = """
SELECT d.id AS detail_id, o.id AS order_pk, o.order_id, o.order_date, o.ship_date, o.customer_fk, d.product_fk,
       d.quantity, d.sales, d.discount, d.profit, d.shipping_cost
FROM src_order_details d JOIN src_order o ON d.order_fk = o.id
"""

FLATTEN_CUSTOMER_GEOGRAPHY = """
SELECT c.id AS customer_id, c.name, c.segment, c.state, k.name AS country, k.region, k.market
FROM src_customer c LEFT JOIN src_country k ON c.country_fk = k.id
"""

FLATTEN_PRODUCT_HIERARCHY = """
SELECT p.id AS product_pk, p.product_id, p.name, s.name AS subcategory, c.name AS category
FROM src_product p LEFT JOIN src_subcategory s ON p.subcategory_fk = s.id LEFT JOIN src_category c ON s.category_fk = c.id
"""

CONFORM_CUSTOMERS = f"""
WITH {_STAR},
grouped AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, country, state) AS survivor_id,
                   count(*) OVER (PARTITION BY customer_name, country, state) AS group_size FROM geo)
SELECT customer_id, survivor_id, customer_id = survivor_id AS is_survivor, group_size FROM grouped
"""

CUSTOMER_MERGE_LOSS = f"""
WITH {_STAR},
grouped AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, country, state) AS survivor_id
            FROM geo)
SELECT g.customer_id, g.survivor_id,
       (SELECT count(*) FROM src_order o WHERE o.customer_fk = g.customer_id) AS n_orders,
       (SELECT count(*) FROM src_order_details d JOIN src_order o ON d.order_fk = o.id
        WHERE o.customer_fk = g.customer_id) AS n_lines,
       COALESCE((SELECT sum(CAST(d.sales AS DOUBLE)) FROM src_order_details d JOIN src_order o ON d.order_fk = o.id
                 WHERE o.customer_fk = g.customer_id), 0) AS sales
FROM grouped g WHERE g.customer_id <> g.survivor_id
"""

CUSTOMER_RETENTION = f"""
WITH {_STAR},
grouped AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY customer_name, country, state) AS survivor_id
            FROM geo),
bought AS (SELECT survivor_id, o.id, date_trunc('month', o.order_date) AS month,
                  min(date_trunc('month', o.order_date)) OVER (PARTITION BY survivor_id) AS cohort
           FROM src_order o JOIN grouped g ON o.customer_fk = g.customer_id),
sizes AS (SELECT cohort, count(DISTINCT survivor_id) AS n_customers FROM bought GROUP BY cohort)
SELECT CAST(b.cohort AS DATE) AS cohort, CAST(date_diff('month', b.cohort, b.month) AS INTEGER) AS months_since,
       any_value(n_customers) AS n_customers, count(DISTINCT survivor_id) AS n_active,
       COALESCE(sum((SELECT sum(CAST(d.sales AS DOUBLE)) FROM src_order_details d WHERE d.order_fk = b.id)), 0) AS sales
FROM bought b JOIN sizes USING (cohort) GROUP BY b.cohort, b.month
"""

# ---------------------------------------------------------------- checks

_NOT_NULL = [("src_country", c) for c in ("name", "region", "market")] + \
    [("src_customer", c) for c in ("name", "segment", "state")] + \
    [(t, "name") for t in ("src_ship_mode", "src_order_priority", "src_category", "src_subcategory")] + \
    [("src_product", c) for c in ("product_id", "name")] + \
    [("src_order", c) for c in ("order_id", "order_date", "ship_date", "year")] + \
    [("src_order_details", c) for c in ("quantity", "sales", "discount", "profit", "shipping_cost")]
_MAX_LENGTH = [("src_country", "name", 45), ("src_country", "region", 45), ("src_country", "market", 45),
               ("src_customer", "name", 100), ("src_customer", "segment", 45), ("src_customer", "state", 100),
               ("src_ship_mode", "name", 45), ("src_order_priority", "name", 45), ("src_category", "name", 45),
               ("src_subcategory", "name", 45), ("src_product", "product_id", 45), ("src_product", "name", 255),
               ("src_order", "order_id", 45)]

CHECK_COLUMNS = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL) "
     f"AS n_bad FROM {t}" for t, c in _NOT_NULL]
    + [f"SELECT '{t}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}"
       for t, c, n in _MAX_LENGTH]
)

_KEYS = [(t, "id") for t in ("src_country", "src_customer", "src_ship_mode", "src_order_priority", "src_category",
                             "src_subcategory", "src_product", "src_order", "src_order_details")] + \
    [(t, "name") for t in ("src_country", "src_ship_mode", "src_order_priority", "src_category", "src_subcategory")] + \
    [("src_product", "product_id")]

CHECK_UNIQUE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS n_dup_values, COALESCE(sum(n), 0) AS n_dup_rows "
    f"FROM (SELECT {k}, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
    for t, k in _KEYS
)

_REFS = [("src_customer", "country_fk", "src_country"), ("src_subcategory", "category_fk", "src_category"),
         ("src_product", "subcategory_fk", "src_subcategory"), ("src_order", "customer_fk", "src_customer"),
         ("src_order", "ship_mode_fk", "src_ship_mode"), ("src_order", "order_priority_fk", "src_order_priority"),
         ("src_order_details", "order_fk", "src_order"), ("src_order_details", "product_fk", "src_product")]

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)) AS n_orphans "
    f"FROM {t}"
    for t, c, p in _REFS
)

SCAN_SOURCE_BUNDLE = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS table_name, count(*) AS n_rows FROM src_{m}"
    for m in ("country", "customer", "ship_mode", "order_priority", "category", "subcategory", "product", "order",
              "order_details")
)

CREATE_WAREHOUSE_SCHEMA = """
SELECT * FROM (VALUES
    ('country', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('country', 2, 'name', 'string', FALSE, FALSE, 45, NULL),
    ('country', 3, 'region', 'string', FALSE, FALSE, 45, NULL),
    ('country', 4, 'market', 'string', FALSE, FALSE, 45, NULL),
    ('customer', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('customer', 2, 'name', 'string', FALSE, FALSE, 100, NULL),
    ('customer', 3, 'segment', 'string', FALSE, FALSE, 45, NULL),
    ('customer', 4, 'state', 'string', FALSE, FALSE, 100, NULL),
    ('customer', 5, 'country_fk', 'bigint', FALSE, TRUE, NULL, 'country.id'),
    ('ship_mode', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('ship_mode', 2, 'name', 'string', FALSE, FALSE, 45, NULL),
    ('order_priority', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('order_priority', 2, 'name', 'string', FALSE, FALSE, 45, NULL),
    ('category', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('category', 2, 'name', 'string', FALSE, FALSE, 45, NULL),
    ('subcategory', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('subcategory', 2, 'name', 'string', FALSE, FALSE, 45, NULL),
    ('subcategory', 3, 'category_fk', 'bigint', FALSE, TRUE, NULL, 'category.id'),
    ('product', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('product', 2, 'product_id', 'string', FALSE, FALSE, 45, NULL),
    ('product', 3, 'name', 'string', FALSE, FALSE, 255, NULL),
    ('product', 4, 'subcategory_fk', 'bigint', FALSE, TRUE, NULL, 'subcategory.id'),
    ('order', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('order', 2, 'order_id', 'string', FALSE, FALSE, 45, NULL),
    ('order', 3, 'order_date', 'date', FALSE, FALSE, NULL, NULL),
    ('order', 4, 'ship_date', 'date', FALSE, FALSE, NULL, NULL),
    ('order', 5, 'year', 'int', FALSE, FALSE, NULL, NULL),
    ('order', 6, 'customer_fk', 'bigint', FALSE, TRUE, NULL, 'customer.id'),
    ('order', 7, 'ship_mode_fk', 'bigint', FALSE, TRUE, NULL, 'ship_mode.id'),
    ('order', 8, 'order_priority_fk', 'bigint', FALSE, TRUE, NULL, 'order_priority.id'),
    ('order_details', 1, 'id', 'bigint', TRUE, FALSE, NULL, NULL),
    ('order_details', 2, 'order_fk', 'bigint', FALSE, TRUE, NULL, 'order.id'),
    ('order_details', 3, 'product_fk', 'bigint', FALSE, TRUE, NULL, 'product.id'),
    ('order_details', 4, 'quantity', 'int', FALSE, FALSE, NULL, NULL),
    ('order_details', 5, 'sales', 'decimal(18,4)', FALSE, FALSE, NULL, NULL),
    ('order_details', 6, 'discount', 'decimal(18,4)', FALSE, FALSE, NULL, NULL),
    ('order_details', 7, 'profit', 'decimal(18,4)', FALSE, FALSE, NULL, NULL),
    ('order_details', 8, 'shipping_cost', 'decimal(18,4)', FALSE, FALSE, NULL, NULL)
) AS t(table_name, position, column_name, data_type, is_key, nullable, max_length, refers_to)
"""

# ---------------------------------------------------------------- extract

_ALL_LINES = "SELECT * FROM order_line_extract"
SCAN_EXTRACT_TYPED = _ALL_LINES
SINK_CSV_ROUNDTRIP = _ALL_LINES
PROFILE_HEAD = "SELECT * FROM order_line_extract ORDER BY line_no LIMIT 5"
PROFILE_SHAPE = "SELECT count(*) AS n_rows, 22 AS n_columns FROM order_line_extract"

CLEAN_NUMERIC_SALES = f"SELECT line_no, sales AS sales_text, {_amount('sales')} AS sales FROM order_line_extract"
CLEAN_DATES_MULTI_FORMAT = (f"SELECT line_no, {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date "
                            f"FROM order_line_extract")
PARSE_DATES_SINGLE_FORMAT = (f"SELECT line_no, {_date('order_date', True)} AS order_date, "
                             f"{_date('ship_date', True)} AS ship_date FROM order_line_extract")
FILTER_REQUIRED_DATES = f"""
SELECT * FROM (SELECT line_no, order_id, {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date
               FROM order_line_extract)
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
"""

STREAM_EXTRACT_INGEST = f"""
SELECT line_no, order_id, {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date, ship_mode,
       customer_name, segment, state, country, market, region, product_id, category, sub_category, product_name,
       {_amount('sales')} AS sales, CAST(quantity AS INTEGER) AS quantity, CAST(discount AS DECIMAL(18,4)) AS discount,
       CAST(profit AS DECIMAL(18,4)) AS profit, CAST(shipping_cost AS DECIMAL(18,4)) AS shipping_cost,
       order_priority, CAST(year AS INTEGER) AS year
FROM order_line_extract
"""

_LABELS = ("ship_mode", "customer_name", "segment", "state", "country", "market", "region", "category",
           "sub_category", "order_priority")
CLEAN_LABELS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, {_clean(c)} AS clean_value, count(*) AS n_lines "
    f"FROM order_line_extract WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in _LABELS
)

LOOKUP_COUNTRY_FK = """
SELECT l.line_no, l.country, k.id AS country_fk
FROM order_line_extract l LEFT JOIN (SELECT name, min(id) AS id FROM src_country GROUP BY name) k ON l.country = k.name
"""

LOOKUP_CUSTOMER_LAST_WINS = """
SELECT l.line_no, l.customer_name, c.id AS customer_fk, COALESCE(c.n, 0) AS n_candidates
FROM order_line_extract l
LEFT JOIN (SELECT name, max(id) AS id, count(*) AS n FROM src_customer GROUP BY name) c ON l.customer_name = c.name
"""

RESOLVED_ORDER_LINES = """
SELECT l.line_no, o.id AS order_fk, p.id AS product_fk
FROM order_line_extract l
JOIN (SELECT order_id, min(id) AS id FROM src_order GROUP BY order_id) o ON l.order_id = o.order_id
JOIN (SELECT product_id, min(id) AS id FROM src_product GROUP BY product_id) p ON l.product_id = p.product_id
"""

_CONFLICT_PAIRS = [("order_id", a) for a in ("order_date", "ship_date", "ship_mode", "customer_name", "segment",
                                              "order_priority", "year")] + \
    [("product_id", a) for a in ("product_name", "category", "sub_category")] + \
    [("country", a) for a in ("region", "market")]
NATURAL_KEY_CONFLICTS = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_column, {k} AS key_value, '{a}' AS attribute, count(DISTINCT CAST({a} AS VARCHAR)) "
    f"AS n_values, count(*) AS n_lines, "
    f"(array_agg(CAST({a} AS VARCHAR) ORDER BY line_no, CAST({a} AS VARCHAR) NULLS FIRST))[1] AS first_value "
    f"FROM order_line_extract WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(DISTINCT CAST({a} AS VARCHAR)) > 1"
    for k, a in _CONFLICT_PAIRS
)

CUSTOMER_NAME_AMBIGUITY = """
SELECT customer_name, count(DISTINCT {'s': segment, 't': state, 'c': country}) AS n_customers,
       count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM order_line_extract
WHERE customer_name IS NOT NULL AND segment IS NOT NULL AND state IS NOT NULL
GROUP BY customer_name
HAVING count(DISTINCT {'s': segment, 't': state, 'c': country}) > 1
"""

# ---------------------------------------------------------------- normalisation

_NORM = f"""
lines AS (SELECT * FROM order_line_extract),
norm_country AS (
  SELECT line_no AS id, country AS name, region, market FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY line_no) AS rn FROM lines WHERE country IS NOT NULL)
  WHERE rn = 1
),
norm_ship_mode AS (
  SELECT row_number() OVER (ORDER BY first, name) AS id, name
  FROM (SELECT ship_mode AS name, min(line_no) AS first FROM lines WHERE ship_mode IS NOT NULL GROUP BY ship_mode)
),
norm_order_priority AS (
  SELECT row_number() OVER (ORDER BY first, name) AS id, name
  FROM (SELECT order_priority AS name, min(line_no) AS first FROM lines WHERE order_priority IS NOT NULL
        GROUP BY order_priority)
),
norm_category AS (
  SELECT row_number() OVER (ORDER BY first, name) AS id, name
  FROM (SELECT category AS name, min(line_no) AS first FROM lines WHERE category IS NOT NULL GROUP BY category)
),
norm_subcategory AS (
  SELECT row_number() OVER (ORDER BY s.first, s.sub_category, s.category NULLS FIRST) AS id, s.sub_category AS name,
         c.id AS category_fk
  FROM (SELECT sub_category, category, min(line_no) AS first FROM lines WHERE sub_category IS NOT NULL
        GROUP BY sub_category, category) s
  LEFT JOIN norm_category c ON s.category = c.name
),
first_product AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn FROM lines
                 WHERE product_id IS NOT NULL) WHERE rn = 1
),
norm_product AS (
  SELECT row_number() OVER (ORDER BY f.line_no, f.product_id) AS id, f.product_id, f.product_name AS name,
         s.id AS subcategory_fk
  FROM first_product f
  LEFT JOIN (SELECT name, max(id) AS id FROM norm_subcategory GROUP BY name) s ON f.sub_category = s.name
),
norm_customer AS (
  SELECT row_number() OVER (ORDER BY t.first, t.customer_name, t.segment, t.state, t.country NULLS FIRST) AS id,
         t.customer_name AS name, t.segment, t.state, k.id AS country_fk
  FROM (SELECT customer_name, segment, state, country, min(line_no) AS first FROM lines
        WHERE customer_name IS NOT NULL AND segment IS NOT NULL AND state IS NOT NULL
        GROUP BY customer_name, segment, state, country) t
  LEFT JOIN norm_country k ON t.country = k.name
),
first_order AS (
  SELECT line_no, order_id, {_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date,
         CAST(year AS INTEGER) AS year, customer_name, ship_mode, order_priority
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn FROM lines
        WHERE order_id IS NOT NULL)
  WHERE rn = 1
),
norm_order AS (
  SELECT row_number() OVER (ORDER BY f.line_no, f.order_id) AS id, f.order_id, f.order_date, f.ship_date, f.year,
         c.id AS customer_fk, m.id AS ship_mode_fk, p.id AS order_priority_fk
  FROM first_order f
  LEFT JOIN (SELECT name, max(id) AS id FROM norm_customer GROUP BY name) c ON f.customer_name = c.name
  LEFT JOIN norm_ship_mode m ON f.ship_mode = m.name
  LEFT JOIN norm_order_priority p ON f.order_priority = p.name
  WHERE f.order_date IS NOT NULL AND f.ship_date IS NOT NULL
),
norm_order_details AS (
  SELECT row_number() OVER (ORDER BY l.line_no, o.id, p.id) AS id, o.id AS order_fk, p.id AS product_fk,
         CAST(l.quantity AS INTEGER) AS quantity, {_amount('l.sales')} AS sales,
         CAST(l.discount AS DECIMAL(18,4)) AS discount, CAST(l.profit AS DECIMAL(18,4)) AS profit,
         CAST(l.shipping_cost AS DECIMAL(18,4)) AS shipping_cost
  FROM lines l JOIN norm_order o ON l.order_id = o.order_id JOIN norm_product p ON l.product_id = p.product_id
),
rejected AS (
  SELECT l.line_no, l.order_id, l.product_id,
         CASE WHEN o.order_id IS NULL THEN 'missing_order' WHEN l.product_id IS NULL THEN 'missing_product' END
           AS reason
  FROM lines l LEFT JOIN norm_order o ON l.order_id = o.order_id
  WHERE o.order_id IS NULL OR l.product_id IS NULL
)"""

NORM_COUNTRY = f"WITH {_NORM} SELECT * FROM norm_country"
NORM_SHIP_MODE = f"WITH {_NORM} SELECT * FROM norm_ship_mode"
NORM_ORDER_PRIORITY = f"WITH {_NORM} SELECT * FROM norm_order_priority"
NORM_CATEGORY = f"WITH {_NORM} SELECT * FROM norm_category"
NORM_SUBCATEGORY = f"WITH {_NORM} SELECT * FROM norm_subcategory"
NORM_PRODUCT = f"WITH {_NORM} SELECT * FROM norm_product"
NORM_CUSTOMER = f"WITH {_NORM} SELECT * FROM norm_customer"
NORM_ORDER = f"WITH {_NORM} SELECT * FROM norm_order"
NORM_ORDER_DETAILS = f"WITH {_NORM} SELECT * FROM norm_order_details"
REJECT_UNRESOLVED_LINES = f"WITH {_NORM} SELECT * FROM rejected"

NORMALIZE_EXTRACT = f"""
WITH {_NORM}
SELECT 'country' AS table_name, (SELECT count(*) FROM norm_country) AS n_rows
UNION ALL SELECT 'customer', (SELECT count(*) FROM norm_customer)
UNION ALL SELECT 'ship_mode', (SELECT count(*) FROM norm_ship_mode)
UNION ALL SELECT 'order_priority', (SELECT count(*) FROM norm_order_priority)
UNION ALL SELECT 'category', (SELECT count(*) FROM norm_category)
UNION ALL SELECT 'subcategory', (SELECT count(*) FROM norm_subcategory)
UNION ALL SELECT 'product', (SELECT count(*) FROM norm_product)
UNION ALL SELECT 'order', (SELECT count(*) FROM norm_order)
UNION ALL SELECT 'order_details', (SELECT count(*) FROM norm_order_details)
"""

RECONCILE_EXTRACT_LAYERS = f"""
WITH {_NORM}
SELECT 'extract' AS layer, count(*) AS n_rows, CAST(COALESCE(sum({_amount('sales')}), 0) AS DECIMAL(28,4)) AS sales,
       CAST(COALESCE(sum(CAST(profit AS DECIMAL(18,4))), 0) AS DECIMAL(28,4)) AS profit
FROM lines
UNION ALL
SELECT 'order_details', count(*), CAST(COALESCE(sum(sales), 0) AS DECIMAL(28,4)),
       CAST(COALESCE(sum(profit), 0) AS DECIMAL(28,4))
FROM norm_order_details
UNION ALL
SELECT 'rejected', count(*), CAST(COALESCE(sum({_amount('l.sales')}), 0) AS DECIMAL(28,4)),
       CAST(COALESCE(sum(CAST(l.profit AS DECIMAL(18,4))), 0) AS DECIMAL(28,4))
FROM lines l WHERE l.line_no IN (SELECT line_no FROM rejected)
"""

# ---------------------------------------------------------------- profiles

_EXTRACT_COLUMNS = [
    ("line_no", "bigint"), ("order_id", "string"), ("order_date", "string"), ("ship_date", "string"),
    ("ship_mode", "string"), ("customer_name", "string"), ("segment", "string"), ("state", "string"),
    ("country", "string"), ("market", "string"), ("region", "string"), ("product_id", "string"),
    ("category", "string"), ("sub_category", "string"), ("product_name", "string"), ("sales", "string"),
    ("quantity", "bigint"), ("discount", "double"), ("profit", "double"), ("shipping_cost", "double"),
    ("order_priority", "string"), ("year", "bigint"),
]


def _missing_sql(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"({c} IS NULL)"


def _value_sql(c: str, t: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} + 0.0 END" if t == "double" else c


PROFILE_NULLS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, t)}) AS n_null FROM order_line_extract"
    for c, t in _EXTRACT_COLUMNS
)

PROFILE_DISTINCT = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_value_sql(c, t)}) AS n_distinct FROM order_line_extract"
    for c, t in _EXTRACT_COLUMNS
)

PROFILE_SCHEMA = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type" for i, (c, t) in enumerate(_EXTRACT_COLUMNS, 1)
)

_VALUE_COUNT_COLUMNS = ("ship_mode", "segment", "country", "market", "region", "category", "sub_category",
                        "order_priority")
PROFILE_VALUE_COUNTS = "SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM order_line_extract WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in _VALUE_COUNT_COLUMNS
) + ")"

_NUMBER_RX = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _role_sql(c: str, t: str) -> str:
    if t != "string":
        return f"CASE WHEN count({c}) = 0 THEN 'qualitative' ELSE 'quantitative' END"
    dates = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_date(c)} IS NOT NULL)"
    numbers = f"count(*) FILTER (WHERE regexp_full_match(replace({c}, ',', ''), '{_NUMBER_RX}'))"
    return (f"CASE WHEN count({c}) = 0 THEN 'qualitative' WHEN {dates} * 10 >= count({c}) * 9 THEN 'temporal' "
            f"WHEN {numbers} * 10 >= count({c}) * 9 THEN 'quantitative' ELSE 'qualitative' END")


PROFILE_COLUMN_ROLES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_role_sql(c, t)} AS role FROM order_line_extract" for c, t in _EXTRACT_COLUMNS
)

PROFILE_EXTRACT_REPORT = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {_missing_sql(c, t)}) AS n_null, count(DISTINCT {_value_sql(c, t)}) AS n_distinct, "
    f"{_role_sql(c, t)} AS role FROM order_line_extract"
    for i, (c, t) in enumerate(_EXTRACT_COLUMNS, 1)
)

PROFILE_READINESS = f"""
WITH roles AS ({PROFILE_COLUMN_ROLES}),
cells AS (SELECT count(*) AS n_rows, {' + '.join(f"count(*) FILTER (WHERE {_missing_sql(c, t)})" for c, t in _EXTRACT_COLUMNS)}
            AS missing FROM order_line_extract)
SELECT 'rows' AS check, CAST(n_rows AS DOUBLE) AS observed, n_rows > 15000 AS passed FROM cells
UNION ALL SELECT 'columns', 22.0, true
UNION ALL SELECT 'temporal', CAST((SELECT count(*) FROM roles WHERE role = 'temporal') AS DOUBLE),
                 (SELECT count(*) FROM roles WHERE role = 'temporal') >= 1
UNION ALL SELECT 'kinds', CAST(least((SELECT count(*) FROM roles WHERE role = 'quantitative'),
                                     (SELECT count(*) FROM roles WHERE role = 'qualitative')) AS DOUBLE),
                 least((SELECT count(*) FROM roles WHERE role = 'quantitative'),
                       (SELECT count(*) FROM roles WHERE role = 'qualitative')) >= 1
UNION ALL SELECT 'missing', CASE WHEN n_rows > 0 THEN missing / (n_rows * 22.0) ELSE 0.0 END,
                 CASE WHEN n_rows > 0 THEN missing / (n_rows * 22.0) ELSE 0.0 END <= 0.05 FROM cells
"""

CLEAN_HEADERS = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS original_name, '{c}' AS clean_name" for i, (c, _) in enumerate(_EXTRACT_COLUMNS, 1)
)


def reference_queries() -> dict[str, str]:
    """Job name to reference SQL, for every job whose result the SQL can state."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}
