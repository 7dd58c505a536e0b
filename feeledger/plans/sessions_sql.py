"""DuckDB reference queries for the expected output of the form event log jobs."""

from feeledger.plans.shared_sql import (
    CARRIER_OK,
    CUSTOMER_KNOWN,
    DEPARTMENT_RANK,
    FEE_ALLOWED,
    HAS_REFERENCE,
    LAST_NUMBER,
    LAST_SEQ,
    QUANTITY_OK,
)

# Within each session, basket_no is the count of preceding submits that had a reference, and
# stretch_no is the count of preceding accepted orders.
SESSIONS = f"""
screened AS (
    SELECT *, CASE
        WHEN coalesce(action, '') NOT IN ('set_header', 'add_fee', 'submit') THEN 'unknown_action'
        WHEN action = 'set_header' AND customer IS NOT NULL AND NOT {CUSTOMER_KNOWN}
            THEN 'unknown_customer'
        WHEN action = 'set_header' AND carrier_type IS NOT NULL AND NOT {CARRIER_OK}
            THEN 'bad_carrier'
        WHEN action = 'add_fee' AND NOT {FEE_ALLOWED} THEN 'fee_not_allowed'
        WHEN action = 'add_fee' AND NOT {QUANTITY_OK} THEN 'bad_quantity' END AS problem
    FROM (SELECT DISTINCT * FROM form_events)),
kept AS (
    SELECT *, if(action = 'set_header',
                 struct_pack(customer, reference_number, carrier_type, notes, file_link),
                 NULL) AS typed
    FROM screened WHERE problem IS NULL),
headed AS (
    SELECT event_seq, session_id, event_ts, action, department, fee_type, quantity, typed,
           coalesce(last_value(typed.customer IGNORE NULLS) OVER so_far,
                    (SELECT arg_min(customer, list_pos) FROM customer_catalog)) AS customer,
           coalesce(last_value(typed.reference_number IGNORE NULLS) OVER so_far, '')
               AS reference_number,
           coalesce(last_value(typed.carrier_type IGNORE NULLS) OVER so_far, 'SPD') AS carrier_type,
           coalesce(last_value(typed.notes IGNORE NULLS) OVER so_far, '') AS notes,
           coalesce(last_value(typed.file_link IGNORE NULLS) OVER so_far, '') AS file_link
    FROM kept WINDOW so_far AS (PARTITION BY session_id ORDER BY event_seq)),
in_baskets AS (
    SELECT *, count(*) FILTER (action = 'submit' AND {HAS_REFERENCE}) OVER (
        PARTITION BY session_id ORDER BY event_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS basket_no
    FROM headed),
judged AS (
    SELECT *, count(*) FILTER (action = 'add_fee') OVER (
                  PARTITION BY session_id, basket_no ORDER BY event_seq) AS line_count,
           CASE WHEN action <> 'submit' THEN NULL
                WHEN NOT {HAS_REFERENCE} THEN 'missing_reference'
                WHEN line_count = 0 THEN 'no_fees' ELSE 'ok' END AS status
    FROM in_baskets),
in_stretches AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER (
        PARTITION BY session_id ORDER BY event_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch_no
    FROM judged),
added AS (
    SELECT session_id, basket_no, event_seq AS add_seq, department, fee_type, quantity,
           {DEPARTMENT_RANK} AS department_rank
    FROM judged WHERE action = 'add_fee'),
submits AS (
    SELECT * EXCLUDE (department, fee_type, quantity) FROM in_stretches WHERE action = 'submit'),
session_rows AS (
    SELECT row_number() OVER (ORDER BY event_seq, department_rank, add_seq) AS row_no,
           dense_rank() OVER (ORDER BY event_seq) AS order_no, date_trunc('second', event_ts) AS ts,
           reference_number, department, customer, carrier_type, fee_type, quantity, notes,
           file_link
    FROM submits JOIN added USING (session_id, basket_no) WHERE status = 'ok')"""

BACKFILLED_ROWS = f"""
WITH {SESSIONS}
SELECT {LAST_SEQ} + row_no AS ledger_seq, ts,
       printf('WO-%06d', {LAST_NUMBER} + order_no) AS work_order_id,
       * EXCLUDE (row_no, order_no, ts)
FROM session_rows
"""

REJECTED_EVENTS = f"""
WITH {SESSIONS}
SELECT event_seq, session_id, action, problem AS status FROM screened WHERE problem IS NOT NULL
"""

HEADERS_AT_SUBMITS = f"""
WITH {SESSIONS}
SELECT event_seq, session_id, customer, reference_number, carrier_type, notes, file_link
FROM submits
"""

BASKETS_AT_SUBMITS = f"""
WITH {SESSIONS}
SELECT event_seq, submits.session_id, status, line_count,
       coalesce(string_agg(department || '|' || fee_type || '|' || quantity, chr(10)
                           ORDER BY department_rank, add_seq), '') AS basket
FROM submits LEFT JOIN added
  ON added.session_id = submits.session_id AND added.basket_no = submits.basket_no
 AND add_seq < event_seq
GROUP BY ALL
"""

ABANDONED_LINES = f"""
WITH {SESSIONS},
endings AS (
    SELECT session_id, arg_max(reference_number, event_seq) AS reference_number
    FROM headed GROUP BY session_id)
SELECT add_seq AS event_seq, session_id, department, fee_type, quantity, reference_number,
       (SELECT count(*) FROM submits
        WHERE submits.session_id = added.session_id AND submits.event_seq > add_seq)
           AS refused_submits
FROM added JOIN endings USING (session_id)
ANTI JOIN (SELECT session_id, basket_no FROM submits WHERE status = 'ok')
USING (session_id, basket_no)
"""

INHERITED_HEADERS = f"""
WITH {SESSIONS},
successions AS (
    SELECT *, lag(event_seq) OVER in_turn AS previous_seq,
           lag(customer) OVER in_turn AS previous_customer
    FROM submits WHERE status = 'ok'
    WINDOW in_turn AS (PARTITION BY session_id ORDER BY event_seq)),
fields AS (
    SELECT *, unnest(['reference_number', 'notes', 'file_link']) AS field_name,
           unnest([reference_number, notes, file_link]) AS field_value
    FROM successions WHERE customer <> previous_customer),
retyped AS (
    SELECT session_id, stretch_no, unnest(['reference_number', 'notes', 'file_link']) AS field_name,
           unnest([typed.reference_number, typed.notes, typed.file_link]) AS new_value
    FROM in_stretches)
SELECT event_seq, field_name, session_id, customer, previous_seq, previous_customer, field_value
FROM fields ANTI JOIN (SELECT * FROM retyped WHERE new_value IS NOT NULL)
USING (session_id, stretch_no, field_name)
WHERE field_value <> ''
"""

ENTRY_TIMES = f"""
WITH {SESSIONS}
SELECT max(event_seq) AS event_seq, session_id,
       count(*) FILTER (action = 'set_header') AS header_edits,
       count(*) FILTER (action = 'add_fee') AS line_count,
       count(*) FILTER (action = 'submit') - 1 AS refused_submits,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000 AS entry_millis
FROM in_stretches GROUP BY session_id, stretch_no HAVING bool_or(status = 'ok')
"""
