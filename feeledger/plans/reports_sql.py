"""DuckDB reference queries for the expected output of the exact (non-approximate) reports."""

from feeledger.plans.shared_sql import CUSTOMER_KNOWN, FEE_ALLOWED, WORK_ORDERS

ORDER_REGISTER = f"""
WITH {WORK_ORDERS}
SELECT work_order_id, ledger_seq AS first_ledger_seq, ts, customer, reference_number, carrier_type,
       coalesce(file_link, '') <> '' AS has_document, line_count, receiving_lines, shipping_lines,
       crossdock_lines
FROM work_orders
"""

FEE_STATEMENTS = f"""
SELECT customer, date_trunc('month', ts)::DATE AS month_start, department, fee_type,
       count(*) AS line_count, count(DISTINCT work_order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity
FROM ledger WHERE ts IS NOT NULL AND {CUSTOMER_KNOWN} AND {FEE_ALLOWED} AND quantity >= 1
GROUP BY ALL
"""

SUBTOTALS = """
SELECT grouping(month_start, department, carrier_type) AS rolled_up, month_start, department,
       carrier_type, count(*) AS line_count, count(DISTINCT work_order_id) AS order_count,
       count(DISTINCT customer) AS customer_count
FROM (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM ledger)
GROUP BY CUBE (month_start, department, carrier_type)
"""

TOP_FEES = """
SELECT customer,
       row_number() OVER (
           PARTITION BY customer ORDER BY count(*) DESC, department, fee_type) AS fee_rank,
       department, fee_type, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY customer) AS line_share
FROM ledger WHERE customer IS NOT NULL AND department IS NOT NULL AND fee_type IS NOT NULL
GROUP BY customer, department, fee_type QUALIFY fee_rank <= 5
"""

DAILY_WORKLOAD = """
WITH used AS (
    SELECT *, ts::DATE AS work_date FROM ledger
    WHERE ts IS NOT NULL AND department IN ('Receiving', 'Shipping', 'Crossdock')),
days AS (
    SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE
        AS work_date
    FROM used),
calendar AS (SELECT *, unnest(['Receiving', 'Shipping', 'Crossdock']) AS department FROM days)
SELECT work_date, department, count(ledger_seq) AS line_count,
       count(DISTINCT work_order_id) AS order_count,
       avg(count(ledger_seq)) OVER (
           PARTITION BY department ORDER BY work_date ROWS 6 PRECEDING) AS avg_lines_7d
FROM calendar LEFT JOIN used USING (work_date, department) GROUP BY work_date, department
"""

MONTHLY_CHANGES = f"""
WITH {WORK_ORDERS},
used AS (
    SELECT work_order_id, customer, date_trunc('month', ts)::DATE AS month_start
    FROM work_orders WHERE customer IS NOT NULL AND ts IS NOT NULL),
months AS (
    SELECT customer, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM used), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM used GROUP BY customer)
SELECT customer, month_start, count(work_order_id) AS order_count,
       lag(order_count) OVER (PARTITION BY customer ORDER BY month_start) AS previous_count,
       (order_count - previous_count) / nullif(previous_count, 0) AS growth
FROM months LEFT JOIN used USING (customer, month_start) GROUP BY customer, month_start
"""

CATALOG_USAGE = """
SELECT department, fee_type,
       CASE WHEN count(listed) = 0 THEN 'unlisted' WHEN count(ledger_seq) = 0 THEN 'unused'
            ELSE 'used' END AS usage_status,
       count(ledger_seq) AS line_count, count(DISTINCT customer) AS customer_count,
       max(ts) AS last_used_at
FROM ledger FULL JOIN (SELECT DISTINCT department, fee_type, true AS listed FROM fee_catalog)
USING (department, fee_type)
WHERE department IS NOT NULL AND fee_type IS NOT NULL GROUP BY department, fee_type
"""

WAITING_TIMES = f"""
WITH {WORK_ORDERS}
SELECT shipment.work_order_id AS shipment_id, receipt.work_order_id AS receipt_id, customer,
       reference_number, date_diff('second', receipt.ts, shipment.ts) AS wait_seconds
FROM work_orders shipment JOIN work_orders receipt USING (customer, reference_number)
WHERE shipment.shipping_lines > 0 AND receipt.receiving_lines > 0 AND receipt.ts < shipment.ts
QUALIFY row_number() OVER (
    PARTITION BY shipment_id ORDER BY receipt.ts DESC, receipt.ledger_seq DESC) = 1
"""

ORDER_GROUPS = f"""
WITH RECURSIVE {WORK_ORDERS},
ties AS (
    SELECT ledger_seq AS one,
           min(ledger_seq) OVER (PARTITION BY customer, reference_number) AS other
    FROM work_orders WHERE customer IS NOT NULL AND reference_number <> ''
    UNION
    SELECT ledger_seq, min(ledger_seq) OVER (PARTITION BY customer, file_link)
    FROM work_orders WHERE customer IS NOT NULL AND file_link <> ''),
edges AS (SELECT one, other FROM ties UNION SELECT other, one FROM ties),
reached(origin, member) AS (
    SELECT ledger_seq, ledger_seq FROM work_orders
    UNION
    SELECT origin, other FROM reached JOIN edges ON member = one WHERE other > origin),
roots AS (SELECT member, min(origin) AS root FROM reached GROUP BY member)
SELECT own.work_order_id, head.work_order_id AS group_id,
       count(*) OVER (PARTITION BY root) AS group_size
FROM roots JOIN work_orders own ON own.ledger_seq = member
JOIN work_orders head ON head.ledger_seq = root
"""

FEE_BUNDLES = """
WITH RECURSIVE
held AS (SELECT DISTINCT work_order_id, fee_type FROM ledger WHERE work_order_id IS NOT NULL),
bundles(work_order_id, fees, all_orders) AS (
    SELECT work_order_id, [fee_type], (SELECT count(DISTINCT work_order_id) FROM held)
    FROM held WHERE fee_type IS NOT NULL
    UNION ALL
    SELECT work_order_id, list_append(fees, fee_type) AS larger, all_orders
    FROM bundles JOIN held USING (work_order_id) WHERE fee_type > fees[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) * 100 >= greatest(all_orders, 500))
SELECT array_to_string(fees, '|') AS bundle, len(fees) AS fee_count, count(*) AS order_count,
       count(*) / all_orders AS support
FROM bundles WHERE len(fees) > 1 GROUP BY fees, all_orders
"""
