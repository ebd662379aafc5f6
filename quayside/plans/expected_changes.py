"""Reference SQL (DuckDB dialect) of the loads that delete, correct, derive or append rows, and of what builds on them."""

from __future__ import annotations

from quayside.plans.expected import (
    ADD_ORDERS_SQL,
    CUSTOMER_ROW,
    CUSTOMER_TIE,
    NEXT_LOAD_ID,
    ORDER_ROW,
    ORDER_TIE,
    PRODUCT_TIE,
    TYPED_CUSTOMERS,
    TYPED_ORDERS,
    TYPED_PRODUCTS,
    _bigint,
    _blank,
    _dmy,
    _money,
    _strip,
    _with,
)

CORE_CHANGES = f"""
core_valid AS (
  SELECT order_id, changed_at, rev, op = 'D' AS deleted, received_at >= TIMESTAMP '2025-02-01' AS second,
    CASE WHEN op <> 'D' THEN customer_id END AS customer_id, CASE WHEN op <> 'D' THEN product_id END AS product_id,
    CASE WHEN op <> 'D' THEN upper({_strip('status')}) END AS status, CASE WHEN op <> 'D' THEN total END AS total,
    CASE WHEN op <> 'D' THEN order_date END AS order_date, CASE WHEN op <> 'D' THEN done_date END AS done_date
  FROM core_order_changes
  WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND rev IS NOT NULL AND (op = 'D' OR (op IN ('I', 'U')
    AND customer_id IS NOT NULL AND product_id IS NOT NULL AND NOT {_blank('status')} AND total IS NOT NULL AND order_date IS NOT NULL))
),
core_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC, deleted DESC, {ORDER_TIE}, load_id) AS rn
    FROM (
      SELECT order_id, customer_id, product_id, status, total, order_date, done_date, changed_at, rev, deleted,
             {NEXT_LOAD_ID} + CASE WHEN second THEN 1 ELSE 0 END AS load_id
      FROM core_valid
      UNION ALL
      SELECT order_id, customer_id, product_id, status, total, order_date, done_date, changed_at, rev, false, load_id
      FROM wh_orders WHERE source_id = 'core'
    )
  ) WHERE rn = 1 AND NOT deleted
)
"""

DELETE_PROPAGATION_SQL = _with(CORE_CHANGES) + """
SELECT 'core' AS source_id, order_id, customer_id, product_id, status, total, order_date, done_date,
       CAST(year(order_date) AS INTEGER) AS order_year, changed_at, rev, load_id FROM core_orders
UNION ALL SELECT * FROM wh_orders WHERE source_id <> 'core'
"""

_FIXED = ("order_no", "client_no", "item_no", "state", "amount", "placed_on", "done_on", "changed_at")

# Partner orders as if the feed had been sent with its refused rows corrected.
CORRECTED_ORDERS = f"""
fixes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, order_no, changed_at, rev ORDER BY sent_at DESC, fix_id DESC) AS rn FROM order_fixes) WHERE rn = 1
),
repaired AS (
  SELECT {', '.join(f'coalesce(f.set_{c}, c.{c}) AS {c}' for c in _FIXED)}, c.rev
  FROM checked_orders c JOIN fixes f ON c.file_name IS NOT DISTINCT FROM f.file_name AND c.order_no IS NOT DISTINCT FROM f.order_no
    AND c.changed_at IS NOT DISTINCT FROM f.changed_at AND c.rev IS NOT DISTINCT FROM f.rev
  WHERE len(c.reasons) > 0
),
repaired_typed AS (
  SELECT 'partner' AS source_id, {_bigint('order_no')} AS order_id, {_bigint('client_no')} AS customer_id, {_bigint('item_no')} AS product_id,
    upper({_strip('state')}) AS status, {_money('amount')} AS total, {_dmy('placed_on')} AS order_date, {_dmy('done_on')} AS done_date,
    done_on, changed_at, rev
  FROM repaired
),
competing AS (
  SELECT {ORDER_ROW}, 0 AS later FROM latest_orders
  UNION ALL
  SELECT source_id, order_id, customer_id, product_id, status, total, order_date, done_date, year(order_date), changed_at, rev, 1
  FROM repaired_typed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND length(status) > 0 AND total IS NOT NULL
    AND order_date IS NOT NULL AND changed_at IS NOT NULL AND rev IS NOT NULL AND (done_on IS NULL OR done_date IS NOT NULL)
),
corrected_orders AS (
  SELECT {ORDER_ROW}, {NEXT_LOAD_ID} + later AS load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC, {ORDER_TIE}, later) AS rn FROM competing
  ) WHERE rn = 1
)
"""

QUARANTINE_REPROCESSING_SQL = _with(TYPED_ORDERS, CORRECTED_ORDERS) + "SELECT * FROM corrected_orders"

LOADED_PAYMENTS = """
loaded_payments AS (
  SELECT payment_id, source_id, order_id, kind, amount, paid_on, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at, source_id NULLS FIRST, order_id NULLS FIRST,
      kind NULLS FIRST, amount NULLS FIRST, paid_on NULLS FIRST) AS rn
    FROM payments
    WHERE payment_id IS NOT NULL AND source_id IS NOT NULL AND order_id IS NOT NULL AND amount IS NOT NULL AND kind IN ('charge', 'refund')
  ) WHERE rn = 1
)
"""

APPEND_PAYMENTS_SQL = _with(LOADED_PAYMENTS) + "SELECT * FROM loaded_payments"

RECONCILE_PAYMENTS_SQL = _with(LOADED_PAYMENTS) + """,
paid AS (
  SELECT source_id, order_id, sum(CASE WHEN kind = 'charge' THEN amount ELSE 0 END) AS charged, sum(CASE WHEN kind = 'refund' THEN amount ELSE 0 END) AS refunded
  FROM loaded_payments GROUP BY ALL
),
compared AS (
  SELECT coalesce(o.source_id, p.source_id) AS source_id, coalesce(o.order_id, p.order_id) AS order_id,
    CASE WHEN o.status = 'CANCELLED' THEN 0 ELSE o.total END AS due, coalesce(charged, 0) AS charged, coalesce(refunded, 0) AS refunded
  FROM wh_orders o FULL JOIN paid p ON o.source_id = p.source_id AND o.order_id = p.order_id
)
SELECT *, due - charged + refunded AS balance,
  CASE WHEN due IS NULL THEN 'unknown' WHEN due - charged + refunded = 0 THEN 'settled' WHEN due - charged + refunded > 0 THEN 'open' ELSE 'overpaid' END AS verdict
FROM compared
"""

_SALES_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("changed_at", "rev", "sale_no", "buyer_email", "buyer_name", "buyer_city", "buyer_birth", "product", "category", "price", "quantity", "state", "sold_on", "closed_on", "received_at")
)

BAZAAR_SALES = f"""
sales AS (
  SELECT *, lower({_strip('buyer_email')}) AS mail, lower({_strip('product')}) AS item, lower({_strip('category')}) AS class
  FROM bazaar_sales
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ('sale_no', 'price', 'quantity', 'sold_on', 'changed_at', 'rev'))}
    AND {' AND '.join(f'NOT {_blank(c)}' for c in ('buyer_email', 'buyer_name', 'product', 'category', 'state'))}
),
sale AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_no ORDER BY {_SALES_ORDER}) AS rn FROM sales) WHERE rn = 1),
buyer AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mail ORDER BY {_SALES_ORDER}) AS rn FROM sales) WHERE rn = 1),
goods AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item, class ORDER BY {_SALES_ORDER}) AS rn FROM sales) WHERE rn = 1)
"""

# Ids are free to choose, so the reference leaves them out.
BAZAAR_ORDERS_SQL = _with(BAZAAR_SALES) + f"""
SELECT s.sale_no AS order_id, s.mail AS email, {_strip('b.buyer_name')} AS full_name, b.buyer_city AS city, s.item AS title, s.class AS category,
  g.price AS list_price, upper({_strip('s.state')}) AS status, CAST(s.price * s.quantity AS DECIMAL(18,2)) AS total, s.sold_on AS order_date,
  s.closed_on AS done_date, s.changed_at, s.rev
FROM sale s JOIN buyer b ON s.mail = b.mail JOIN goods g ON s.item = g.item AND s.class = g.class
"""

ALL_CUSTOMERS = f"""
all_customers AS (
  SELECT {CUSTOMER_ROW} FROM wh_customers WHERE source_id <> 'partner' UNION ALL SELECT {CUSTOMER_ROW} FROM latest_customers
)
"""


def _at_purchase(rows: str, key: str, tie: str) -> str:
    return f"""SELECT * FROM (
    SELECT o.order_id AS at_order, v.*, row_number() OVER (PARTITION BY o.order_id ORDER BY v.changed_at DESC, v.rev DESC, {tie}) AS rn
    FROM placed o JOIN {rows} v ON v.{key} = o.{key} AND v.changed_at <= o.placed_at) WHERE rn = 1"""


PURCHASE_ATTRIBUTES_SQL = _with(TYPED_ORDERS, TYPED_CUSTOMERS, TYPED_PRODUCTS) + f""",
placed AS (
  SELECT l.*, f.placed_at FROM latest_orders l JOIN (SELECT order_id, min(changed_at) AS placed_at FROM valid_orders GROUP BY 1) f ON l.order_id = f.order_id
),
client AS ({_at_purchase('valid_customers', 'customer_id', CUSTOMER_TIE)}),
item AS ({_at_purchase('valid_products', 'product_id', PRODUCT_TIE)})
SELECT p.order_id, p.placed_at, p.customer_id, c.full_name, c.city, p.product_id, i.category, i.price AS list_price, p.total, p.total - i.price AS price_gap
FROM placed p LEFT JOIN client c ON c.at_order = p.order_id LEFT JOIN item i ON i.at_order = p.order_id
"""


def _newest(column: str) -> str:
    best = f"arg_max(struct_pack(v := {column}, m := member), place) FILTER ({column} IS NOT NULL)"
    return f"{best}.v AS {column}, {best}.m AS {column}_from"


PERSONS_SQL = (
    _with(TYPED_CUSTOMERS, ALL_CUSTOMERS).replace("WITH ", "WITH RECURSIVE ", 1)
    + f""",
people AS (
  SELECT *, source_id || ':' || customer_id AS member FROM all_customers
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY changed_at, rev, member DESC) AS place FROM people
),
held AS (
  SELECT DISTINCT kind, value, member FROM (
    SELECT kind, source_id || ':' || customer_id AS member,
      CASE kind WHEN 'email' THEN lower({_strip('value')}) WHEN 'phone' THEN regexp_replace(value, '[^0-9]', '', 'g') END AS value
    FROM contacts)
  WHERE length(value) > 0 AND member IN (SELECT member FROM people)
),
few AS (SELECT kind, value, min(member) AS first FROM held GROUP BY 1, 2 HAVING count(*) BETWEEN 2 AND 20),
linked AS (SELECT DISTINCT first AS a, member AS b FROM held JOIN few USING (kind, value) WHERE member <> first),
ways AS (SELECT a, b FROM linked UNION SELECT b, a FROM linked),
reach AS (SELECT member AS a, member AS b FROM people UNION SELECT r.a, w.b FROM reach r JOIN ways w ON r.b = w.a),
person AS (SELECT a AS member, min(b) AS person FROM reach GROUP BY 1)
SELECT person, list(member ORDER BY member) AS members, {', '.join(_newest(c) for c in ('full_name', 'email', 'city', 'birth_date'))}
FROM person JOIN ranked USING (member) GROUP BY person
"""
)

# The rows without load_id, which tells the adding run from the withdrawing one.
WITHDRAWN_DELIVERIES_SQL = _with(TYPED_ORDERS) + f"""
SELECT {ORDER_ROW} FROM wh_orders
UNION ALL
SELECT {ORDER_ROW} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, rev DESC, {ORDER_TIE}) AS rn
  FROM valid_orders WHERE file_name NOT BETWEEN 'orders_20240301.csv' AND 'orders_20240331.csv') WHERE rn = 1
"""

SALES_RESTATEMENTS_SQL = _with(TYPED_ORDERS) + f""",
dates AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS report_date),
known AS (
  SELECT * FROM (
    SELECT report_date, o.*, row_number() OVER (PARTITION BY report_date, order_id ORDER BY changed_at DESC, rev DESC, {ORDER_TIE}) AS rn
    FROM dates JOIN valid_orders o ON o.received_at < report_date) WHERE rn = 1
),
sums AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, report_date, count(*) FILTER (status <> 'CANCELLED') AS orders,
    coalesce(sum(total) FILTER (status <> 'CANCELLED'), 0) AS revenue
  FROM known GROUP BY ALL
),
grid AS (SELECT sales_month, report_date FROM (SELECT sales_month, min(report_date) AS start FROM sums GROUP BY 1) JOIN dates ON report_date >= start),
filled AS (
  SELECT sales_month, report_date, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue FROM grid LEFT JOIN sums USING (sales_month, report_date)
)
SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY sales_month ORDER BY report_date), 0) AS revision FROM filled
"""

_PERSON_ORDERS = f"""
WITH persons AS ({PERSONS_SQL}),
stored AS ({ADD_ORDERS_SQL}),
member AS (SELECT person, unnest(members) AS member FROM persons),
theirs AS (SELECT person, o.* FROM member JOIN stored o ON member = o.source_id || ':' || o.customer_id)
"""

CUSTOMER_360_SQL = _PERSON_ORDERS + f""",
balances AS ({RECONCILE_PAYMENTS_SQL}),
owed AS (SELECT t.*, b.balance FROM theirs t LEFT JOIN balances b ON b.source_id = t.source_id AND b.order_id = t.order_id AND t.source_id <> 'partner'),
origin AS (SELECT person, list(DISTINCT split_part(member, ':', 1) ORDER BY split_part(member, ':', 1)) AS sources FROM member GROUP BY 1)
SELECT p.person, any_value(p.full_name) AS full_name, any_value(sources) AS sources, count(o.order_id) AS orders,
  coalesce(sum(total) FILTER (status <> 'CANCELLED'), 0) AS spent, min(order_date) AS first_order, max(order_date) AS last_order,
  substr(min(CAST(order_date AS VARCHAR) || o.source_id), 11) AS first_source, coalesce(sum(balance), 0) AS balance
FROM persons p JOIN origin USING (person) LEFT JOIN owed o ON o.person = p.person GROUP BY p.person
"""

COHORT_RETENTION_SQL = _PERSON_ORDERS + """,
sold AS (SELECT * FROM theirs WHERE status <> 'CANCELLED'),
cohort AS (SELECT person, date_trunc('month', min(order_date)) AS cohort_month, substr(min(CAST(order_date AS VARCHAR) || source_id), 11) AS first_source FROM sold GROUP BY 1),
size AS (SELECT cohort_month, first_source, count(*) AS persons FROM cohort GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, first_source, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_later,
  any_value(persons) AS persons, count(DISTINCT person) AS active, count(DISTINCT person) FILTER (source_id <> first_source) AS moved, sum(total) AS spent
FROM sold JOIN cohort USING (person) JOIN size USING (cohort_month, first_source) GROUP BY ALL
"""
