"""DuckDB reference queries for the streaming jobs' expected output after processing all input."""

from feeledger.plans.sessions_sql import SESSIONS
from feeledger.plans.shared_sql import (
    DEPARTMENT_RANK,
    FEE_ALLOWED,
    HAS_REFERENCE,
    LATEST_UPLOADS,
    VALIDATION_CTES,
)

LEDGER_FROM_EVENTS = f"""
WITH {SESSIONS}
SELECT row_no AS ledger_seq, ts, printf('WO-%06d', order_no) AS work_order_id,
       * EXCLUDE (row_no, order_no, ts)
FROM session_rows
"""

SESSION_SNAPSHOT = f"""
WITH {SESSIONS},
baskets AS (
    SELECT session_id, count(*) AS lines, sum(quantity)::BIGINT AS pieces
    FROM added ANTI JOIN (SELECT session_id, basket_no FROM submits WHERE status = 'ok')
    USING (session_id, basket_no) GROUP BY session_id)
SELECT session_id, event_seq AS last_event_seq, customer, reference_number, carrier_type, notes,
       file_link, count(*) FILTER (status = 'ok') OVER own AS order_count,
       coalesce(lines, 0) AS open_lines, coalesce(pieces, 0) AS open_quantity
FROM judged LEFT JOIN baskets USING (session_id)
WINDOW own AS (PARTITION BY session_id) QUALIFY event_seq = max(event_seq) OVER own
"""

LATE_EVENTS = f"""
WITH {SESSIONS}
SELECT event_seq, session_id, action,
       max(event_seq) OVER (
           PARTITION BY session_id ORDER BY arrived_at, event_seq) AS last_applied_seq
FROM kept QUALIFY last_applied_seq > event_seq
"""

HOURLY_FEE_ACTIVITY = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, department, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT session_id) AS session_count
FROM (SELECT DISTINCT * FROM form_events)
WHERE action = 'add_fee' AND quantity >= 1 AND {FEE_ALLOWED} GROUP BY ALL
"""

ACTIVITY_WINDOWS = """
WITH paused AS (
    SELECT *, event_ts > INTERVAL 30 MINUTES + lag(event_ts) OVER (
        PARTITION BY session_id ORDER BY event_ts) AS after_pause
    FROM (SELECT DISTINCT * FROM form_events)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY session_id ORDER BY event_ts) AS burst
    FROM paused)
SELECT session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (action = 'submit') AS submit_count
FROM numbered GROUP BY session_id, burst
"""

LEDGER_FROM_ARRIVALS = f"""
WITH {VALIDATION_CTES}, {LATEST_UPLOADS}
SELECT row_number() OVER (
           ORDER BY arrived_at, submission_id, {DEPARTMENT_RANK}, add_seq) AS ledger_seq,
       date_trunc('second', submitted_at) AS ts,
       printf('WO-%06d', dense_rank() OVER (ORDER BY arrived_at, submission_id)) AS work_order_id,
       reference_number, department, customer, carrier_type, fee_type, quantity,
       coalesce(notes, '') AS notes, coalesce(file_link, '') AS file_link
FROM verdicts JOIN lines USING (submission_id) LEFT JOIN latest_uploads USING (submission_id)
WHERE status = 'ok'
"""

REUSED_REFERENCES = f"""
SELECT submission_id, customer, reference_number,
       first_value(submission_id) OVER uses AS first_submission_id,
       row_number() OVER uses AS use_number
FROM (SELECT DISTINCT * FROM submissions) WHERE customer IS NOT NULL AND {HAS_REFERENCE}
WINDOW uses AS (PARTITION BY customer, reference_number ORDER BY arrived_at, submission_id)
QUALIFY use_number > 1
"""

SUBMISSION_LINKS = f"""
WITH {LATEST_UPLOADS}
SELECT submission_id, coalesce(copies, 0) AS upload_count, upload_id,
       coalesce(file_link, '') AS file_link
FROM (SELECT DISTINCT submission_id FROM submissions) LEFT JOIN latest_uploads USING (submission_id)
"""
