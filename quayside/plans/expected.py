"""Reference SQL (DuckDB dialect) stating what the queries return, used to test them.

Each constant is a complete query over the exported tables registered as views under
their table names. They restate the rules of the mappings independently of the Spark
code, so a test can compare the two on the same input.
"""

from __future__ import annotations

_WS = r"'^\s+|\s+$', '', 'g'"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, {_WS})"


def _bigint(col: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS BIGINT) END"


def _money(col: str) -> str:
    return rf"CASE WHEN regexp_matches({col}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST({col} AS DECIMAL(18,2)) END"


def _dmy(col: str) -> str:
    return rf"CASE WHEN regexp_matches({col}, '^[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}$') THEN CAST(TRY_STRPTIME({col}, '%d.%m.%Y') AS DATE) END"


def _iso(col: str) -> str:
    return rf"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(TRY_STRPTIME({col}, '%Y-%m-%d') AS DATE) END"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR length({_strip(col)}) = 0)"


ORDER_RAW = "order_no, client_no, item_no, state, amount, placed_on, done_on, changed_at, rev, note, received_at, file_name"
ORDER_ROW = "source_id, order_id, customer_id, product_id, status, total, order_date, done_date, order_year, changed_at, rev"

# Partner order feed rows with typed warehouse columns and the list of rejection reasons.
TYPED_ORDERS = f"""
typed_orders AS (
  SELECT {ORDER_RAW},
    'partner' AS source_id,
    {_bigint('order_no')} AS order_id,
    {_bigint('client_no')} AS customer_id,
    {_bigint('item_no')} AS product_id,
    upper({_strip('state')}) AS status,
    {_money('amount')} AS total,
    {_dmy('placed_on')} AS order_date,
    {_dmy('done_on')} AS done_date,
    changed_at AS ts, rev AS r
  FROM order_feed
),
checked_orders AS (
  SELECT *, year(order_date) AS order_year, ts AS changed_at_t, r AS rev_t,
    list_filter([
      CASE WHEN order_no IS NULL THEN 'order_id:missing' END,
      CASE WHEN order_no IS NOT NULL AND order_id IS NULL THEN 'order_id:invalid' END,
      CASE WHEN client_no IS NULL THEN 'customer_id:missing' END,
      CASE WHEN client_no IS NOT NULL AND customer_id IS NULL THEN 'customer_id:invalid' END,
      CASE WHEN item_no IS NULL THEN 'product_id:missing' END,
      CASE WHEN item_no IS NOT NULL AND product_id IS NULL THEN 'product_id:invalid' END,
      CASE WHEN {_blank('state')} THEN 'status:missing' END,
      CASE WHEN amount IS NULL THEN 'total:missing' END,
      CASE WHEN amount IS NOT NULL AND total IS NULL THEN 'total:invalid' END,
      CASE WHEN placed_on IS NULL THEN 'order_date:missing' END,
      CASE WHEN placed_on IS NOT NULL AND order_date IS NULL THEN 'order_date:invalid' END,
      CASE WHEN done_on IS NOT NULL AND done_date IS NULL THEN 'done_date:invalid' END,
      CASE WHEN changed_at IS NULL THEN 'changed_at:missing' END,
      CASE WHEN rev IS NULL THEN 'rev:missing' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM typed_orders
),
valid_orders AS (
  SELECT source_id, order_id, customer_id, product_id, status, total, order_date, done_date, order_year,
         changed_at_t AS changed_at, rev_t AS rev, received_at, file_name
  FROM checked_orders WHERE len(reasons) = 0
),
latest_orders AS (
  SELECT {ORDER_ROW} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC,
      total DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
      order_date DESC NULLS LAST, done_date DESC NULLS LAST) AS rn
    FROM valid_orders) WHERE rn = 1
)
"""

CUSTOMER_ROW = "source_id, customer_id, full_name, email, city, birth_date, changed_at, rev"
CLIENT_RAW = "client_no, full_name, email, phone, city, address, birth_date, changed_at, rev, received_at"

# Partner client feed rows with typed warehouse columns and rejection reasons.
TYPED_CUSTOMERS = f"""
typed_customers AS (
  SELECT {CLIENT_RAW} ,
    'partner' AS source_id,
    {_bigint('client_no')} AS t_customer_id,
    CASE WHEN length({_strip('full_name')}) > 0 THEN {_strip('full_name')} END AS t_full_name,
    lower({_strip('email')}) AS t_email,
    {_iso('birth_date')} AS t_birth_date
  FROM client_feed
),
checked_customers AS (
  SELECT *, list_filter([
      CASE WHEN client_no IS NULL THEN 'customer_id:missing' END,
      CASE WHEN client_no IS NOT NULL AND t_customer_id IS NULL THEN 'customer_id:invalid' END,
      CASE WHEN {_blank('full_name')} THEN 'full_name:missing' END,
      CASE WHEN birth_date IS NOT NULL AND t_birth_date IS NULL THEN 'birth_date:invalid' END,
      CASE WHEN changed_at IS NULL THEN 'changed_at:missing' END,
      CASE WHEN rev IS NULL THEN 'rev:missing' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM typed_customers
),
valid_customers AS (
  SELECT source_id, t_customer_id AS customer_id, t_full_name AS full_name, t_email AS email, city,
         t_birth_date AS birth_date, changed_at, rev, received_at
  FROM checked_customers WHERE len(reasons) = 0
),
latest_customers AS (
  SELECT {CUSTOMER_ROW} FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, rev DESC,
      full_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn
    FROM valid_customers) WHERE rn = 1
)
"""

PRODUCT_ROW = "source_id, product_id, title, category, price, changed_at, rev"
ITEM_RAW = "item_no, title, category, description, price, changed_at, rev, received_at"

# Partner item feed rows with typed warehouse columns and rejection reasons.
TYPED_PRODUCTS = f"""
typed_products AS (
  SELECT {ITEM_RAW},
    'partner' AS source_id,
    {_bigint('item_no')} AS t_product_id,
    {_strip('title')} AS t_title,
    lower({_strip('category')}) AS t_category,
    {_money('price')} AS t_price
  FROM item_feed
),
checked_products AS (
  SELECT *, list_filter([
      CASE WHEN item_no IS NULL THEN 'product_id:missing' END,
      CASE WHEN item_no IS NOT NULL AND t_product_id IS NULL THEN 'product_id:invalid' END,
      CASE WHEN {_blank('title')} THEN 'title:missing' END,
      CASE WHEN {_blank('category')} THEN 'category:missing' END,
      CASE WHEN price IS NULL THEN 'price:missing' END,
      CASE WHEN price IS NOT NULL AND t_price IS NULL THEN 'price:invalid' END,
      CASE WHEN changed_at IS NULL THEN 'changed_at:missing' END,
      CASE WHEN rev IS NULL THEN 'rev:missing' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM typed_products
),
valid_products AS (
  SELECT source_id, t_product_id AS product_id, t_title AS title, t_category AS category, t_price AS price,
         changed_at, rev, received_at
  FROM checked_products WHERE len(reasons) = 0
),
latest_products AS (
  SELECT {PRODUCT_ROW} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, rev DESC,
      price DESC NULLS LAST, title DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM valid_products) WHERE rn = 1
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


ORDERS = _with(TYPED_ORDERS)
CUSTOMERS = _with(TYPED_CUSTOMERS)
PRODUCTS = _with(TYPED_PRODUCTS)
NEXT_LOAD_ID = "(SELECT max(load_id) + 1 FROM load_log)"

READ_ORDER_FEED_SQL = "SELECT * FROM order_feed"

CONFORMED_ORDERS_SQL = ORDERS + f"""
SELECT source_id, order_id, customer_id, product_id, status, total, order_date, done_date, order_year,
       changed_at_t AS changed_at, rev_t AS rev,
       list_filter([
         CASE WHEN order_no IS NOT NULL AND order_id IS NULL THEN 'order_id' END,
         CASE WHEN client_no IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END,
         CASE WHEN item_no IS NOT NULL AND product_id IS NULL THEN 'product_id' END,
         CASE WHEN amount IS NOT NULL AND total IS NULL THEN 'total' END,
         CASE WHEN placed_on IS NOT NULL AND order_date IS NULL THEN 'order_date' END,
         CASE WHEN done_on IS NOT NULL AND done_date IS NULL THEN 'done_date' END
       ], lambda x: x IS NOT NULL) AS failed
FROM checked_orders
"""

CONFORMED_CUSTOMERS_SQL = CUSTOMERS + """
SELECT source_id, t_customer_id AS customer_id, t_full_name AS full_name, t_email AS email, city,
       t_birth_date AS birth_date, changed_at, rev,
       list_filter([
         CASE WHEN client_no IS NOT NULL AND t_customer_id IS NULL THEN 'customer_id' END,
         CASE WHEN birth_date IS NOT NULL AND t_birth_date IS NULL THEN 'birth_date' END
       ], lambda x: x IS NOT NULL) AS failed
FROM checked_customers
"""

CONFORMED_PRODUCTS_SQL = PRODUCTS + """
SELECT source_id, t_product_id AS product_id, t_title AS title, t_category AS category, t_price AS price,
       changed_at, rev,
       list_filter([
         CASE WHEN item_no IS NOT NULL AND t_product_id IS NULL THEN 'product_id' END,
         CASE WHEN price IS NOT NULL AND t_price IS NULL THEN 'price' END
       ], lambda x: x IS NOT NULL) AS failed
FROM checked_products
"""

SPLIT_ORDERS_SQL = ORDERS + f"SELECT {ORDER_RAW}, len(reasons) = 0 AS valid, reasons FROM checked_orders"
SPLIT_CUSTOMERS_SQL = CUSTOMERS + f"SELECT {CLIENT_RAW}, len(reasons) = 0 AS valid, reasons FROM checked_customers"
SPLIT_PRODUCTS_SQL = PRODUCTS + f"SELECT {ITEM_RAW}, len(reasons) = 0 AS valid, reasons FROM checked_products"

LATEST_ORDERS_SQL = ORDERS + "SELECT * FROM latest_orders"

SAMPLE_INCREMENT_SQL = """
SELECT * FROM order_feed
WHERE changed_at IS NULL
   OR (changed_at >= TIMESTAMP '2024-06-23 12:00:00' AND changed_at <= TIMESTAMP '2024-12-31 23:59:59')
"""

ORDERS_AS_OF_SQL = ORDERS + f"""
SELECT {ORDER_ROW} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC,
    total DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
    order_date DESC NULLS LAST, done_date DESC NULLS LAST) AS rn
  FROM valid_orders WHERE changed_at <= TIMESTAMP '2024-03-31 23:59:59') WHERE rn = 1
"""

REJECT_REASONS_SQL = ORDERS + f"""
SELECT reason, count(*) AS rows, count(DISTINCT {_strip('order_no')}) AS distinct_orders
FROM (SELECT unnest(reasons) AS reason, order_no FROM checked_orders WHERE len(reasons) > 0)
GROUP BY reason
"""

REJECT_RATE_SQL = ORDERS + """
, per_file AS (
  SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE len(reasons) > 0) AS rejected
  FROM checked_orders GROUP BY file_name
), per_reason AS (
  SELECT file_name, reason, count(*) AS n FROM (
    SELECT file_name, unnest(reasons) AS reason FROM checked_orders) GROUP BY ALL
), top AS (
  SELECT file_name, reason AS top_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, reason) AS rn FROM per_reason)
  WHERE rn = 1
)
SELECT p.file_name, rows, rejected, CAST(rejected AS DOUBLE) / rows AS reject_rate, top_reason
FROM per_file p LEFT JOIN top t USING (file_name)
""".replace("\n, per_file", ", per_file")

REDELIVERIES_SQL = """
SELECT order_no, changed_at, rev, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM order_feed
GROUP BY order_no, client_no, item_no, state, amount, placed_on, done_on, changed_at, rev, note
HAVING count(*) >= 2
"""

VERSION_CONFLICTS_SQL = ORDERS + """
, top AS (
  SELECT order_id, max((changed_at, rev)) AS v FROM valid_orders GROUP BY order_id
), at_top AS (
  SELECT o.* FROM valid_orders o JOIN top t ON o.order_id = t.order_id AND (o.changed_at, o.rev) = t.v
), conflicts AS (
  SELECT order_id, any_value(changed_at) AS changed_at, any_value(rev) AS rev,
         count(DISTINCT (customer_id, product_id, status, total, order_date, done_date)) AS payloads
  FROM at_top GROUP BY order_id HAVING count(DISTINCT (customer_id, product_id, status, total, order_date, done_date)) > 1
)
SELECT c.order_id, c.changed_at, c.rev, c.payloads, l.total AS kept_total
FROM conflicts c JOIN latest_orders l USING (order_id)
""".replace("\n, top AS", ", top AS")

CHANGE_TIME_TIES_SQL = ORDERS + """
, top AS (SELECT order_id, max(changed_at) AS changed_at FROM valid_orders GROUP BY order_id)
SELECT order_id, t.changed_at, count(DISTINCT rev) AS revs, max(rev) AS winning_rev
FROM valid_orders o JOIN top t USING (order_id)
WHERE o.changed_at = t.changed_at
GROUP BY order_id, t.changed_at HAVING count(DISTINCT rev) >= 2
""".replace("\n, top AS", ", top AS")

LATE_ROWS_SQL = f"""
SELECT file_name, count(*) AS late_rows, count(DISTINCT {_strip('order_no')}) AS late_orders,
       max(date_diff('second', changed_at, received_at)) AS max_late_seconds
FROM order_feed
WHERE changed_at IS NOT NULL AND received_at > changed_at + INTERVAL 7 DAY
GROUP BY file_name
"""

ARRIVAL_LAG_SQL = """
WITH lags AS (
  SELECT CAST(date_trunc('month', changed_at) AS DATE) AS change_month,
         date_diff('second', changed_at, received_at) AS lag
  FROM order_feed WHERE changed_at IS NOT NULL AND changed_at <= received_at
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY change_month ORDER BY lag) AS pos,
         count(*) OVER (PARTITION BY change_month) AS n FROM lags
)
SELECT change_month, any_value(n) AS rows,
       max(lag) FILTER (WHERE pos = (n + 1) // 2) AS median_lag_seconds,
       max(lag) FILTER (WHERE pos = (95 * n + 99) // 100) AS p95_lag_seconds,
       max(lag) AS max_lag_seconds
FROM ranked GROUP BY change_month
"""

_FEED_COLUMNS = (
    ("order_no", True), ("client_no", True), ("item_no", True), ("state", True), ("amount", True),
    ("placed_on", True), ("done_on", True), ("changed_at", False), ("rev", False), ("note", True),
    ("received_at", False), ("file_name", True),
)

PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + (f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length "
       if text else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length ")
    + "FROM order_feed"
    for c, text in _FEED_COLUMNS
)

STATUS_TRANSITIONS_SQL = ORDERS + """
, versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, changed_at, rev ORDER BY
      total DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
      order_date DESC NULLS LAST, done_date DESC NULLS LAST) AS rn FROM valid_orders) WHERE rn = 1
), pairs AS (
  SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, rev) AS from_status,
         status AS to_status FROM versions
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM pairs WHERE from_status IS NOT NULL GROUP BY ALL
""".replace("\n, versions AS", ", versions AS")

COMPLETION_DAYS_SQL = ORDERS + """
, days AS (
  SELECT CAST(date_trunc('month', done_date) AS DATE) AS done_month, done_date - order_date AS days
  FROM latest_orders WHERE status = 'DONE' AND done_date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY done_month ORDER BY days) AS pos,
         count(*) OVER (PARTITION BY done_month) AS n FROM days
)
SELECT done_month, any_value(n) AS done_orders,
       CAST(max(days) FILTER (WHERE pos = (n + 1) // 2) AS INTEGER) AS median_days,
       CAST(max(days) AS INTEGER) AS max_days
FROM ranked GROUP BY done_month
""".replace("\n, days AS", ", days AS")

TOP_CLIENTS_SQL = ORDERS + """
SELECT CAST(row_number() OVER (ORDER BY spent DESC, customer_id) AS INTEGER) AS rank, customer_id, orders, spent
FROM (SELECT customer_id, count(*) AS orders, CAST(sum(total) AS DECIMAL(38,2)) AS spent
      FROM latest_orders WHERE status <> 'CANCELLED' GROUP BY customer_id)
ORDER BY spent DESC, customer_id LIMIT 10
"""

TOP_ITEMS_SQL = _with(TYPED_ORDERS, TYPED_PRODUCTS) + """
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, orders FROM (
  SELECT p.category, o.product_id, o.orders,
         row_number() OVER (PARTITION BY p.category ORDER BY o.orders DESC, o.product_id) AS rank
  FROM (SELECT product_id, count(*) AS orders FROM latest_orders WHERE status <> 'CANCELLED' GROUP BY product_id) o
  JOIN latest_products p USING (product_id))
WHERE rank <= 3
"""

ORPHAN_REFS_SQL = _with(TYPED_ORDERS, TYPED_CUSTOMERS, TYPED_PRODUCTS) + """
SELECT order_id, customer_id, product_id,
       customer_id NOT IN (SELECT customer_id FROM valid_customers) AS missing_client,
       product_id NOT IN (SELECT product_id FROM valid_products) AS missing_item
FROM latest_orders
WHERE customer_id NOT IN (SELECT customer_id FROM valid_customers)
   OR product_id NOT IN (SELECT product_id FROM valid_products)
"""

KEY_COLLISIONS_SQL = ORDERS + """
SELECT w.order_id, w.source_id AS other_source, w.customer_id AS other_customer_id, l.customer_id AS partner_customer_id
FROM wh_orders w JOIN latest_orders l USING (order_id)
WHERE w.source_id <> 'partner'
"""

CUSTOMER_HISTORY_SQL = CUSTOMERS + """
, versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, changed_at, rev ORDER BY
      full_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn
    FROM valid_customers) WHERE rn = 1
), flagged AS (
  SELECT *, (lag(full_name) OVER w IS NOT DISTINCT FROM full_name
             AND lag(email) OVER w IS NOT DISTINCT FROM email
             AND lag(city) OVER w IS NOT DISTINCT FROM city
             AND row_number() OVER w > 1) AS same
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, rev)
), kept AS (SELECT * FROM flagged WHERE NOT same)
SELECT customer_id, changed_at AS valid_from, rev, full_name, email, city,
       lead(changed_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, rev)
""".replace("\n, versions AS", ", versions AS")

CUSTOMER_MONTHLY_SQL = """
WITH o AS (
  SELECT o.*, p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS report_month
  FROM wh_orders o LEFT JOIN wh_products p USING (source_id, product_id)
), per_category AS (
  SELECT source_id, customer_id, report_month, category, count(*) AS n
  FROM o WHERE category IS NOT NULL GROUP BY source_id, customer_id, report_month, category
), fav AS (
  SELECT source_id, customer_id, report_month, category AS top_category FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, customer_id, report_month ORDER BY n DESC, category) AS rn
    FROM per_category) WHERE rn = 1
), base AS (
  SELECT source_id, customer_id, report_month, count(*) AS orders,
         CAST(coalesce(sum(total) FILTER (WHERE status <> 'CANCELLED'), 0) AS DECIMAL(38,2)) AS spent,
         count(*) FILTER (WHERE status <> 'CANCELLED') AS live,
         count(*) FILTER (WHERE status = 'DONE') AS done,
         count(*) FILTER (WHERE status IN ('CREATED', 'IN_PROGRESS', 'DELIVERY')) AS open,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
  FROM o GROUP BY source_id, customer_id, report_month
)
SELECT source_id, customer_id, report_month, orders, spent,
       CAST(CASE WHEN live > 0 THEN
         CAST((2 * CAST(spent * 100 AS HUGEINT) + live) // (2 * live) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
       END AS DECIMAL(38,2)) AS avg_order,
       done, open, cancelled, top_category
FROM base LEFT JOIN fav USING (source_id, customer_id, report_month)
"""

CATEGORY_SALES_SQL = """
SELECT p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS sales_month, count(*) AS orders,
       CAST(sum(o.total) AS DECIMAL(38,2)) AS revenue, count(DISTINCT (o.source_id, o.customer_id)) AS customers
FROM wh_orders o LEFT JOIN wh_products p USING (source_id, product_id)
WHERE o.status <> 'CANCELLED'
GROUP BY ALL
"""

WATERMARKS_SQL = """
SELECT source_id, table_name, max(watermark) AS watermark, arg_max(load_id, (started_at, load_id)) AS last_load_id,
       count(*) AS runs
FROM load_log GROUP BY source_id, table_name
"""

LOG_AUDIT_SQL = """
WITH steps AS (
  SELECT *, lag(watermark) OVER w AS pw, lag(rows_read) OVER w AS pr, lag(rows_valid) OVER w AS pv,
         lag(rows_rejected) OVER w AS pj, lag(started_at) OVER w AS ps
  FROM load_log WINDOW w AS (PARTITION BY source_id, table_name ORDER BY started_at, load_id)
)
SELECT source_id, table_name, count(*) AS runs,
       count(*) FILTER (WHERE watermark < pw) AS regressions,
       count(*) FILTER (WHERE watermark = pw AND rows_read = pr AND rows_valid = pv AND rows_rejected = pj) AS repeats,
       coalesce(max(date_diff('second', ps, started_at) // 3600), 0) AS max_gap_hours,
       count(*) FILTER (WHERE rows_read <> rows_valid + rows_rejected) AS count_mismatch
FROM steps GROUP BY source_id, table_name
"""

ADD_ORDERS_SQL = ORDERS + f"""
SELECT * FROM wh_orders
UNION ALL
SELECT {ORDER_ROW}, {NEXT_LOAD_ID} AS load_id FROM latest_orders
"""

ADD_CUSTOMERS_SQL = CUSTOMERS + f"""
SELECT * FROM wh_customers
UNION ALL
SELECT {CUSTOMER_ROW}, {NEXT_LOAD_ID} AS load_id FROM latest_customers
"""

ADD_PRODUCTS_SQL = PRODUCTS + f"""
SELECT * FROM wh_products
UNION ALL
SELECT {PRODUCT_ROW}, {NEXT_LOAD_ID} AS load_id FROM latest_products
"""

SOURCE_CONTRIBUTION_SQL = ORDERS + """
, t AS (SELECT source_id, customer_id, total FROM wh_orders UNION ALL SELECT source_id, customer_id, total FROM latest_orders)
SELECT source_id, count(*) AS orders, CAST(sum(total) AS DECIMAL(38,2)) AS total, count(DISTINCT customer_id) AS customers
FROM t GROUP BY source_id
""".replace("\n, t AS", ", t AS")


def _runs_ctes(valid: str, raw: str, key: str, tie: str) -> str:
    """CTEs of the scheduled runs: raw extracts, valid rows, per-key batches and final rows.

    run 1 at 2024-07-01 sees rows received before it with changed_at up to it (or NULL);
    W1 is the greatest valid changed_at of run 1; run 2 at 2025-06-01 extracts from
    W1 - 7 days; run 3 repeats run 2 from W2 - 7 days.
    """
    latest = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY changed_at DESC, rev DESC, {t}) AS rn FROM {src}) WHERE rn = 1"
    return f"""
, run1 AS (
  SELECT * FROM {valid}
  WHERE received_at < TIMESTAMP '2024-07-01 00:00:00' AND changed_at <= TIMESTAMP '2024-07-01 00:00:00'
), w1 AS (SELECT max(changed_at) AS w FROM run1),
raw1 AS (
  SELECT * FROM {raw}
  WHERE received_at < TIMESTAMP '2024-07-01 00:00:00' AND (changed_at IS NULL OR changed_at <= TIMESTAMP '2024-07-01 00:00:00')
), run2 AS (
  SELECT * FROM {valid}
  WHERE received_at < TIMESTAMP '2025-06-01 00:00:00' AND changed_at <= TIMESTAMP '2025-06-01 00:00:00'
    AND changed_at >= (SELECT w FROM w1) - INTERVAL 7 DAY
), raw2 AS (
  SELECT * FROM {raw}
  WHERE received_at < TIMESTAMP '2025-06-01 00:00:00' AND (changed_at IS NULL OR (changed_at <= TIMESTAMP '2025-06-01 00:00:00'
    AND changed_at >= (SELECT w FROM w1) - INTERVAL 7 DAY))
), w2 AS (SELECT greatest((SELECT w FROM w1), (SELECT max(changed_at) FROM run2)) AS w),
run3 AS (
  SELECT * FROM {valid}
  WHERE received_at < TIMESTAMP '2025-06-01 00:00:00' AND changed_at <= TIMESTAMP '2025-06-01 00:00:00'
    AND changed_at >= (SELECT w FROM w2) - INTERVAL 7 DAY
),
b1 AS ({latest.format(k=key, t=tie, src="run1")}),
b2 AS ({latest.format(k=key, t=tie, src="run2")}),
b3 AS ({latest.format(k=key, t=tie, src="run3")}),
joined AS (
  SELECT b1 AS r1, b2 AS r2,
         (b2.{key} IS NOT NULL AND (b1.{key} IS NULL OR (b2.changed_at, b2.rev) > (b1.changed_at, b1.rev))) AS use2
  FROM b1 FULL OUTER JOIN b2 ON b1.{key} = b2.{key}
)"""


def _final_rows(row: str) -> str:
    pick = ", ".join(f"CASE WHEN use2 THEN r2.{c} ELSE r1.{c} END AS {c}" for c in row.split(", "))
    return f", final AS (SELECT {pick}, {NEXT_LOAD_ID} + CASE WHEN use2 THEN 1 ELSE 0 END AS load_id FROM joined)\n"


def _two_run_sql(typed: str, valid: str, raw: str, key: str, row: str, table: str, tie: str) -> str:
    """The scheduled two-run partner load stated directly: the table after run 2."""
    return _with(typed) + _runs_ctes(valid, raw, key, tie) + _final_rows(row) + f"""
SELECT * FROM {table}
UNION ALL
SELECT * FROM final
"""


ORDER_TIE = ("total DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, "
             "order_date DESC NULLS LAST, done_date DESC NULLS LAST")
CUSTOMER_TIE = "full_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, birth_date DESC NULLS LAST"
PRODUCT_TIE = "price DESC NULLS LAST, title DESC NULLS LAST, category DESC NULLS LAST"

INCREMENTAL_ORDERS_SQL = _two_run_sql(
    TYPED_ORDERS, "valid_orders", "checked_orders", "order_id", ORDER_ROW, "wh_orders", ORDER_TIE
)
INCREMENTAL_CUSTOMERS_SQL = _two_run_sql(
    TYPED_CUSTOMERS, "valid_customers", "checked_customers", "customer_id", CUSTOMER_ROW, "wh_customers", CUSTOMER_TIE
)
INCREMENTAL_PRODUCTS_SQL = _two_run_sql(
    TYPED_PRODUCTS, "valid_products", "checked_products", "product_id", PRODUCT_ROW, "wh_products", PRODUCT_TIE
)

_ORDER_RUNS = ORDERS + _runs_ctes("valid_orders", "checked_orders", "order_id", ORDER_TIE)


def _classified(batch: str, target: str) -> str:
    return f"""
SELECT b.*, t.changed_at AS target_changed_at, t.rev AS target_rev,
  CASE WHEN t.order_id IS NULL THEN 'insert'
       WHEN (b.changed_at, b.rev) > (t.changed_at, t.rev) THEN 'update'
       WHEN (b.changed_at, b.rev) = (t.changed_at, t.rev) THEN 'unchanged'
       ELSE 'stale' END AS change_type
FROM {batch} b LEFT JOIN {target} t ON b.order_id = t.order_id"""


CLASSIFY_RUN2_SQL = _ORDER_RUNS + f""", c AS ({_classified("b2", "b1")})
SELECT order_id, change_type, changed_at AS batch_changed_at, rev AS batch_rev, target_changed_at, target_rev FROM c
"""

UPSERT_RUN2_SQL = INCREMENTAL_ORDERS_SQL

TOUCHED_RUN2_SQL = _ORDER_RUNS + f""", c AS ({_classified("b2", "b1")})
SELECT source_id, order_year, count(*) FILTER (WHERE change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE change_type = 'update') AS updates
FROM c WHERE change_type IN ('insert', 'update') GROUP BY source_id, order_year
"""

CHANGE_COUNTS_SQL = _ORDER_RUNS + f""", c2 AS ({_classified("b2", "b1")}),
x1 AS (SELECT count(*) AS rows_extracted, count(*) FILTER (WHERE len(reasons) > 0) AS rows_rejected FROM raw1),
x2 AS (SELECT count(*) AS rows_extracted, count(*) FILTER (WHERE len(reasons) > 0) AS rows_rejected FROM raw2)
SELECT CAST(1 AS INTEGER) AS run, 'insert' AS change_type, count(*) AS keys, any_value(x1.rows_extracted) AS rows_extracted,
       any_value(x1.rows_rejected) AS rows_rejected FROM b1, x1
UNION ALL
SELECT CAST(2 AS INTEGER), change_type, count(*), any_value(x2.rows_extracted), any_value(x2.rows_rejected)
FROM c2, x2 GROUP BY change_type
"""

RECORD_RUN2_SQL = _ORDER_RUNS + f"""
SELECT {NEXT_LOAD_ID} + 1 AS load_id, 'partner' AS source_id, 'orders' AS table_name, (SELECT w FROM w2) AS watermark,
       count(*) AS rows_read, count(*) FILTER (WHERE len(reasons) = 0) AS rows_valid,
       count(*) FILTER (WHERE len(reasons) > 0) AS rows_rejected
FROM raw2
"""

_FINAL_ORDERS = _ORDER_RUNS + _final_rows(ORDER_ROW)

RERUN_SQL = _FINAL_ORDERS + f""", c AS ({_classified("b3", "final")})
SELECT change_type, count(*) AS keys FROM c GROUP BY change_type
"""

REPLAY_SQL = _FINAL_ORDERS + f""", c AS ({_classified("b1", "final")})
SELECT change_type, count(*) AS keys FROM c GROUP BY change_type
"""

RESUME_SQL = INCREMENTAL_ORDERS_SQL

_FULL = "SELECT * FROM latest_orders"

INCREMENTAL_VS_FULL_SQL = _FINAL_ORDERS + f"""
SELECT coalesce(i.order_id, f.order_id) AS order_id, i.changed_at AS incr_changed_at, i.rev AS incr_rev,
       f.changed_at AS full_changed_at, f.rev AS full_rev
FROM final i FULL OUTER JOIN ({_FULL}) f ON i.order_id = f.order_id
WHERE i.changed_at IS DISTINCT FROM f.changed_at OR i.rev IS DISTINCT FROM f.rev
   OR i.status IS DISTINCT FROM f.status OR i.total IS DISTINCT FROM f.total
"""

STRICT_LOSS_SQL = _FINAL_ORDERS + f""", s2 AS (
  SELECT * FROM valid_orders
  WHERE received_at < TIMESTAMP '2025-06-01 00:00:00' AND changed_at <= TIMESTAMP '2025-06-01 00:00:00'
    AND changed_at > (SELECT w FROM w1)
), sb2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC, {ORDER_TIE}) AS rn
  FROM s2) WHERE rn = 1
), strict AS (
  SELECT CASE WHEN sb2.order_id IS NOT NULL AND (b1.order_id IS NULL OR (sb2.changed_at, sb2.rev) > (b1.changed_at, b1.rev))
              THEN sb2 ELSE b1 END AS r
  FROM b1 FULL OUTER JOIN sb2 ON b1.order_id = sb2.order_id
)
SELECT coalesce(s.r.order_id, f.order_id) AS order_id, s.r.changed_at AS strict_changed_at, s.r.rev AS strict_rev,
       f.changed_at AS lookback_changed_at, f.rev AS lookback_rev
FROM strict s FULL OUTER JOIN final f ON s.r.order_id = f.order_id
WHERE s.r.changed_at IS DISTINCT FROM f.changed_at OR s.r.rev IS DISTINCT FROM f.rev
"""

SOURCE_RECONCILE_SQL = ORDERS + """
, m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS n, CAST(sum(total) AS DECIMAL(38,2)) AS t
  FROM latest_orders GROUP BY 1
)
SELECT order_month, n AS feed_orders, t AS feed_total, n AS table_orders, t AS table_total, true AS matches FROM m
"""

BACKFILL_SQL = ORDERS + f"SELECT {ORDER_ROW}, {NEXT_LOAD_ID} AS load_id FROM latest_orders WHERE order_year = 2023"

FAR_FUTURE_SQL = """
SELECT order_no, changed_at, rev, received_at, file_name FROM order_feed
WHERE changed_at > TIMESTAMP '2025-06-01 00:00:00'
"""

UNION_SOURCES_SQL = ORDERS + f"""
SELECT * FROM wh_orders
UNION ALL
SELECT {ORDER_ROW}, CAST(NULL AS BIGINT) AS load_id FROM valid_orders
"""

APPEND_EVENTS_SQL = """
WITH t AS (SELECT * FROM events WHERE ts < TIMESTAMP '2024-01-16 00:00:00'),
     b AS (SELECT * FROM events WHERE ts >= TIMESTAMP '2024-01-15 00:00:00' OR ts IS NULL)
SELECT * FROM t
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.event_id = b.event_id)
"""

STREAM_QUARANTINE_SQL = ORDERS + f"SELECT {ORDER_RAW}, reasons FROM checked_orders WHERE len(reasons) > 0"

STREAM_FILE_METRICS_SQL = ORDERS + """
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE len(reasons) = 0) AS valid_rows,
       count(*) FILTER (WHERE len(reasons) > 0) AS rejected_rows,
       count(DISTINCT order_id) FILTER (WHERE len(reasons) = 0) AS distinct_orders,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM checked_orders GROUP BY file_name
"""

def _order_tuple(alias: str) -> str:
    """A row's full order (version, then tie columns) as a tuple; the optional done_date NULL lowest."""
    cols = ("changed_at", "rev", "total", "status", "customer_id", "product_id", "order_date")
    return "(" + ", ".join(f"{alias}.{c}" for c in cols) + f", coalesce({alias}.done_date, DATE '0001-01-01'))"


FULL_RELOAD_SQL = _FINAL_ORDERS + f"""
SELECT * FROM wh_orders
UNION ALL
SELECT l.*, CASE WHEN {_order_tuple('l')} = {_order_tuple('f')} THEN f.load_id ELSE {NEXT_LOAD_ID} + 2 END AS load_id
FROM latest_orders l LEFT JOIN final f ON l.order_id = f.order_id
"""

FILE_BASED_SQL = ORDERS + f"""
, f1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC, {ORDER_TIE}) AS rn
  FROM valid_orders WHERE file_name <= 'orders_20240630.csv') WHERE rn = 1
), f2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC, {ORDER_TIE}) AS rn
  FROM valid_orders WHERE file_name > 'orders_20240630.csv') WHERE rn = 1
), j AS (
  SELECT f1 AS r1, f2 AS r2,
         (f2.order_id IS NOT NULL AND (f1.order_id IS NULL OR {_order_tuple('f2')} > {_order_tuple('f1')})) AS use2
  FROM f1 FULL OUTER JOIN f2 ON f1.order_id = f2.order_id
)
SELECT {", ".join(f"CASE WHEN use2 THEN r2.{c} ELSE r1.{c} END AS {c}" for c in ORDER_ROW.split(", "))},
       {NEXT_LOAD_ID} + CASE WHEN use2 THEN 1 ELSE 0 END AS load_id
FROM j
""".replace("\n, f1 AS", ", f1 AS")

ADD_PARTNER_SQL = _with(TYPED_ORDERS, TYPED_CUSTOMERS, TYPED_PRODUCTS) + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM checked_customers) AS rows_read,
       (SELECT count(*) FROM checked_customers WHERE len(reasons) > 0) AS rows_rejected,
       (SELECT count(*) FROM latest_customers) AS keys_added,
       (SELECT max(changed_at) FROM valid_customers) AS watermark, CAST(0 AS BIGINT) AS orphan_refs
UNION ALL
SELECT 'products', (SELECT count(*) FROM checked_products),
       (SELECT count(*) FROM checked_products WHERE len(reasons) > 0),
       (SELECT count(*) FROM latest_products), (SELECT max(changed_at) FROM valid_products), 0
UNION ALL
SELECT 'orders', (SELECT count(*) FROM checked_orders),
       (SELECT count(*) FROM checked_orders WHERE len(reasons) > 0),
       (SELECT count(*) FROM latest_orders), (SELECT max(changed_at) FROM valid_orders),
       (SELECT count(*) FROM latest_orders o
        WHERE o.customer_id NOT IN (SELECT customer_id FROM latest_customers)
           OR o.product_id NOT IN (SELECT product_id FROM latest_products))
"""

REGISTERED_SOURCES_SQL = _with(TYPED_ORDERS, TYPED_CUSTOMERS, TYPED_PRODUCTS) + """
SELECT 'partner' AS source_id, 'customers' AS table_name, 'add' AS run_kind,
       (SELECT count(*) FROM checked_customers) AS rows_read,
       (SELECT count(*) FROM checked_customers WHERE len(reasons) = 0) AS rows_valid,
       (SELECT count(*) FROM checked_customers WHERE len(reasons) > 0) AS rows_rejected,
       (SELECT max(changed_at) FROM valid_customers) AS watermark
UNION ALL
SELECT 'partner', 'products', 'add', (SELECT count(*) FROM checked_products),
       (SELECT count(*) FROM checked_products WHERE len(reasons) = 0),
       (SELECT count(*) FROM checked_products WHERE len(reasons) > 0), (SELECT max(changed_at) FROM valid_products)
UNION ALL
SELECT 'partner', 'orders', 'add', (SELECT count(*) FROM checked_orders),
       (SELECT count(*) FROM checked_orders WHERE len(reasons) = 0),
       (SELECT count(*) FROM checked_orders WHERE len(reasons) > 0), (SELECT max(changed_at) FROM valid_orders)
UNION ALL
SELECT s.source_id, s.table_name, 'incremental', 0, 0, 0,
       (SELECT max(watermark) FROM load_log l WHERE l.source_id = s.source_id AND l.table_name = s.table_name)
FROM source_specs s WHERE s.enabled AND s.source_id <> 'partner'
"""
