"""DuckDB reference queries for the expected output of the workflows."""

from feeledger.plans.intake_sql import (
    LABEL_REPAIRS,
    NESTED_BASKET_ROWS_WITH_SOURCE,
    SUBMITTED_ROWS_WITH_SOURCE,
)
from feeledger.plans.sessions_sql import SESSIONS
from feeledger.plans.shared_sql import (
    CUSTOMER_KNOWN,
    DEPARTMENT_RANK,
    FEE_ALLOWED,
    LAST_NUMBER,
    LAST_SEQ,
    LATEST_UPLOADS,
    VALIDATION_CTES_FROM_LINES,
)

_VALUE_COLUMNS = "reference_number, department, customer, carrier_type, fee_type, quantity, notes, file_link"

STATEMENTS_AFTER_POSTING = f"""
SELECT customer, date_trunc('month', ts)::DATE AS month_start, department, fee_type,
       count(*) AS line_count, count(DISTINCT work_order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity, count(submission_id) AS posted_lines
FROM (FROM ledger UNION ALL BY NAME FROM ({SUBMITTED_ROWS_WITH_SOURCE}))
WHERE ts IS NOT NULL AND {CUSTOMER_KNOWN} AND {FEE_ALLOWED} AND quantity >= 1
GROUP BY ALL
"""

REPAIRED_ROWS = f"""
WITH posted AS ({SUBMITTED_ROWS_WITH_SOURCE}),
lines AS (
    SELECT DISTINCT fee_lines.* REPLACE (coalesce(suggestion, fee_lines.fee_type) AS fee_type),
           fee_lines.fee_type AS typed_fee_type
    FROM fee_lines LEFT JOIN ({LABEL_REPAIRS}) USING (department, fee_type)),
{VALIDATION_CTES_FROM_LINES}, {LATEST_UPLOADS}
SELECT {LAST_SEQ} + (SELECT count(*) FROM posted) + row_number() OVER (
           ORDER BY submitted_at, submission_id, {DEPARTMENT_RANK}, add_seq) AS ledger_seq,
       date_trunc('second', submitted_at) AS ts,
       printf('WO-%06d', {LAST_NUMBER} + (SELECT count(DISTINCT submission_id) FROM posted)
           + dense_rank() OVER (ORDER BY submitted_at, submission_id)) AS work_order_id,
       reference_number, department, customer, carrier_type, fee_type, quantity,
       coalesce(notes, '') AS notes, coalesce(file_link, '') AS file_link, submission_id,
       typed_fee_type
FROM verdicts JOIN lines USING (submission_id) LEFT JOIN latest_uploads USING (submission_id)
WHERE status = 'ok' AND submission_id NOT IN (SELECT submission_id FROM posted)
"""

ALL_FEED_ROWS = f"""
WITH {SESSIONS},
offered AS (
    SELECT submitted_at, 'submissions' AS feed, submission_id AS source_id, ledger_seq, {_VALUE_COLUMNS}
    FROM ({SUBMITTED_ROWS_WITH_SOURCE})
    JOIN (SELECT DISTINCT submission_id, submitted_at FROM submissions) USING (submission_id)
    UNION ALL
    SELECT submitted_at, 'basket_orders', submission_id, ledger_seq, {_VALUE_COLUMNS}
    FROM ({NESTED_BASKET_ROWS_WITH_SOURCE})
    JOIN (SELECT DISTINCT submission_id, submitted_at FROM basket_orders) USING (submission_id)
    UNION ALL
    SELECT event_ts, 'form_events', event_seq,
           row_number() OVER (ORDER BY department_rank, add_seq), {_VALUE_COLUMNS}
    FROM submits JOIN added USING (session_id, basket_no) WHERE status = 'ok')
SELECT {LAST_SEQ} + row_number() OVER (
           ORDER BY submitted_at, feed, source_id, offered.ledger_seq) AS ledger_seq,
       date_trunc('second', submitted_at) AS ts,
       printf('WO-%06d', {LAST_NUMBER} + dense_rank() OVER (ORDER BY submitted_at, feed, source_id))
           AS work_order_id,
       {_VALUE_COLUMNS}, feed, source_id
FROM offered
"""

# Archive and member names are omitted because they are implementation-defined.
PACKED_DOCUMENTS = f"""
WITH {LATEST_UPLOADS}
SELECT DISTINCT work_order_id, customer, date_trunc('month', ts)::DATE AS month_start,
       reference_number, file_link, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM ({SUBMITTED_ROWS_WITH_SOURCE}) JOIN latest_uploads USING (submission_id, file_link)
"""
