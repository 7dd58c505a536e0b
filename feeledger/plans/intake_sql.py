"""DuckDB reference queries for the expected output of the intake jobs."""

from feeledger.plans.shared_sql import (
    CARRIER_OK,
    CUSTOMER_KNOWN,
    DEPARTMENT_RANK,
    EDIT_DISTANCE,
    FEE_ALLOWED,
    HAS_REFERENCE,
    LAST_NUMBER,
    LAST_SEQ,
    LATEST_UPLOADS,
    QUANTITY_OK,
    VALIDATION_CTES,
    VALIDATION_CTES_FROM_LINES,
)

SUBMITTED_ROWS_WITH_SOURCE = f"""
WITH {VALIDATION_CTES}, {LATEST_UPLOADS}
SELECT {LAST_SEQ} + row_number() OVER (
           ORDER BY submitted_at, submission_id, {DEPARTMENT_RANK}, add_seq) AS ledger_seq,
       date_trunc('second', submitted_at) AS ts,
       printf('WO-%06d', {LAST_NUMBER} + dense_rank() OVER (ORDER BY submitted_at, submission_id))
           AS work_order_id,
       reference_number, department, customer, carrier_type, fee_type, quantity,
       coalesce(notes, '') AS notes, coalesce(file_link, '') AS file_link, submission_id
FROM verdicts JOIN lines USING (submission_id) LEFT JOIN latest_uploads USING (submission_id)
WHERE status = 'ok'
"""

SUBMITTED_ROWS = f"SELECT * EXCLUDE (submission_id) FROM ({SUBMITTED_ROWS_WITH_SOURCE})"

NESTED_BASKET_ROWS_WITH_SOURCE = f"""
WITH headers AS (SELECT DISTINCT * FROM basket_orders),
lists AS (
    SELECT submission_id, 'Receiving' AS department, receiving_fees AS fees FROM headers
    UNION ALL SELECT submission_id, 'Shipping', shipping_fees FROM headers
    UNION ALL SELECT submission_id, 'Crossdock', crossdock_fees FROM headers),
lines AS (
    SELECT submission_id, department, place, fee.fee_type, fee.quantity
    FROM (SELECT *, unnest(fees) AS fee, generate_subscripts(fees, 1) AS place FROM lists)),
sound AS (
    SELECT submission_id FROM lines GROUP BY submission_id
    HAVING bool_and({FEE_ALLOWED} AND {QUANTITY_OK}))
SELECT row_number() OVER (
           ORDER BY submitted_at, submission_id, {DEPARTMENT_RANK}, place) AS ledger_seq,
       date_trunc('second', submitted_at) AS ts,
       printf('WO-%06d', dense_rank() OVER (ORDER BY submitted_at, submission_id)) AS work_order_id,
       reference_number, department, customer, carrier_type, fee_type, quantity,
       coalesce(notes, '') AS notes, coalesce(file_link, '') AS file_link, submission_id
FROM headers JOIN sound USING (submission_id) JOIN lines USING (submission_id)
WHERE {HAS_REFERENCE} AND {CUSTOMER_KNOWN} AND {CARRIER_OK}
"""

NESTED_BASKET_ROWS = (
    f"SELECT * EXCLUDE (submission_id) FROM ({NESTED_BASKET_ROWS_WITH_SOURCE})"
)

MONTHLY_BATCH_ORDERS = f"""
WITH {VALIDATION_CTES},
accepted AS (
    SELECT *, year(arrived_at) * 100 + month(arrived_at) AS batch_id
    FROM verdicts WHERE status = 'ok')
SELECT submission_id, batch_id, printf('WO-%06d', row_number() OVER in_turn) AS work_order_id,
       (sum(line_count) OVER in_turn - line_count + 1)::BIGINT AS first_ledger_seq, line_count
FROM accepted WINDOW in_turn AS (ORDER BY batch_id, submitted_at, submission_id)
"""

SUBMISSION_STATUSES = f"""
WITH {VALIDATION_CTES} SELECT submission_id, customer, reference_number, line_count, status FROM verdicts
"""

CHECK_FLAGS = f"""
WITH {VALIDATION_CTES}
SELECT submission_id, has_reference, has_fees, customer_known, carrier_ok, disallowed_lines,
       bad_quantity_lines
FROM checks
"""

PICK_LISTS = """
WITH all_fees AS (
    SELECT fee_type, count(DISTINCT department) AS department_count FROM fee_catalog GROUP BY ALL)
SELECT department AS list_name, fee_type AS entry,
       row_number() OVER (PARTITION BY department ORDER BY min(list_pos)) AS list_rank,
       department_count
FROM fee_catalog JOIN all_fees USING (fee_type) GROUP BY department, fee_type, department_count
UNION ALL
SELECT 'customers', customer, row_number() OVER (ORDER BY min(list_pos)), NULL
FROM customer_catalog GROUP BY customer
UNION ALL
SELECT 'all_fees', fee_type, NULL, department_count FROM all_fees
"""

LINE_CHECKS = f"""
SELECT submission_id, add_seq,
       row_number() OVER (
           PARTITION BY submission_id ORDER BY {DEPARTMENT_RANK}, add_seq) AS line_no,
       CASE WHEN {FEE_ALLOWED} THEN 'allowed'
            WHEN fee_type IN (SELECT fee_type FROM fee_catalog) THEN 'wrong_department'
            ELSE 'unknown_fee' END AS fee_status,
       {QUANTITY_OK} AS quantity_ok
FROM (SELECT DISTINCT * FROM fee_lines)
"""

BASKET_CONTENTS = """
SELECT submission_id, department, count(*) AS line_count,
       string_agg(concat(fee_type, '|', quantity), chr(10) ORDER BY add_seq) AS basket
FROM (SELECT DISTINCT * FROM fee_lines) GROUP BY submission_id, department
"""

LABEL_REPAIRS = f"""
WITH unlisted AS (
    SELECT department, fee_type, count(*) AS line_count FROM (SELECT DISTINCT * FROM fee_lines)
    WHERE department IS NOT NULL AND fee_type IS NOT NULL AND NOT {FEE_ALLOWED} GROUP BY ALL),
pairs AS (
    SELECT unlisted.*, listed.fee_type AS suggestion,
           lower(unlisted.fee_type) AS one, lower(listed.fee_type) AS other
    FROM unlisted JOIN fee_catalog listed USING (department)),
nearest AS (
    SELECT *, {EDIT_DISTANCE} AS distance FROM pairs WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY department, fee_type ORDER BY distance, suggestion) = 1)
SELECT unlisted.*, suggestion, distance FROM unlisted LEFT JOIN nearest USING (department, fee_type)
"""

STATUSES_AFTER_REPAIR = f"""
WITH lines AS (
    SELECT DISTINCT fee_lines.* REPLACE (coalesce(suggestion, fee_lines.fee_type) AS fee_type),
           suggestion
    FROM fee_lines LEFT JOIN ({LABEL_REPAIRS}) USING (department, fee_type)),
{VALIDATION_CTES_FROM_LINES}
SELECT submission_id, line_count, count(*) AS repaired_lines, status
FROM verdicts JOIN lines USING (submission_id) WHERE suggestion IS NOT NULL GROUP BY ALL
"""

DAILY_REJECT_RATES = f"""
WITH {VALIDATION_CTES}
SELECT submitted_at::DATE AS work_date, status, count(*) AS submission_count,
       sum(line_count)::BIGINT AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY work_date) AS day_share
FROM verdicts GROUP BY work_date, status
"""

RECOVERED_REJECTS = f"""
WITH {VALIDATION_CTES}
SELECT failed.submission_id, failed.status, failed.reference_number,
       retry.submission_id AS recovered_by,
       (epoch_us(retry.submitted_at) - epoch_us(failed.submitted_at)) // 1000000 AS wait_seconds
FROM verdicts failed LEFT JOIN (SELECT * FROM verdicts WHERE status = 'ok') retry
  ON retry.reference_number = failed.reference_number
 AND (retry.submitted_at, retry.submission_id) > (failed.submitted_at, failed.submission_id)
WHERE failed.status NOT IN ('ok', 'missing_reference')
QUALIFY row_number() OVER (
    PARTITION BY failed.submission_id ORDER BY retry.submitted_at, retry.submission_id) = 1
"""
