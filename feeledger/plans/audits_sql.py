"""DuckDB SQL reference queries for the audit jobs."""

from feeledger.plans.shared_sql import (
    CARRIER_OK,
    CUSTOMER_KNOWN,
    EDIT_DISTANCE,
    FEE_ALLOWED,
    HAS_REFERENCE,
    ID_NUMBER,
    QUANTITY_OK,
    WORK_ORDERS,
)

NEXT_ID = f"""
WITH numbered AS (SELECT *, {ID_NUMBER} AS number FROM ledger),
ending AS (
    SELECT count(*) AS row_count, arg_max_null(work_order_id, ledger_seq) AS last_id,
           arg_max_null(number, ledger_seq) AS last_number, max(number) AS highest_number,
           if(row_count = 0, 1, last_number::HUGEINT + 1) AS next_number
    FROM numbered)
SELECT row_count, last_id, last_number, printf('WO-%06d', next_number) AS next_id, highest_number,
       EXISTS (SELECT 1 FROM numbered WHERE number = next_number) AS already_used
FROM ending
"""

PARSED_IDS = f"""
SELECT work_order_id, {ID_NUMBER} AS id_number, printf('WO-%06d', id_number) AS standard_id,
       work_order_id IS NOT DISTINCT FROM standard_id AS is_standard, count(*) AS row_count
FROM ledger WHERE work_order_id IS NOT NULL GROUP BY work_order_id
"""

ID_GAPS = f"""
SELECT previous + 1 AS gap_start, number - 1 AS gap_end, number - previous - 1 AS missing_count
FROM (SELECT {ID_NUMBER} AS number, lag(number) OVER (ORDER BY number) AS previous FROM ledger)
WHERE number - previous > 1
"""

ID_COLLISIONS = """
SELECT work_order_id,
       row_number() OVER (PARTITION BY work_order_id ORDER BY min(ledger_seq)) AS claim_rank,
       customer, reference_number, carrier_type, min(ledger_seq) AS first_ledger_seq,
       count(*) AS line_count
FROM ledger WHERE work_order_id IS NOT NULL
GROUP BY work_order_id, customer, reference_number, carrier_type
QUALIFY count(*) OVER (PARTITION BY work_order_id) > 1
"""

ID_CORRECTIONS = f"""
SELECT *, printf('WO-%06d', (SELECT coalesce(max({ID_NUMBER}), 0)::HUGEINT FROM ledger)
                            + row_number() OVER (ORDER BY first_ledger_seq)) AS new_work_order_id
FROM ({ID_COLLISIONS}) WHERE claim_rank > 1
"""

NUMBERING_BREAKS = f"""
SELECT ledger_seq, id_number, lag(ledger_seq) OVER in_turn AS previous_seq,
       lag(id_number) OVER in_turn AS previous_number,
       if(id_number < previous_number, 'back', 'skip') AS break_kind
FROM (SELECT ledger_seq, {ID_NUMBER} AS id_number FROM ledger) WHERE id_number IS NOT NULL
WINDOW in_turn AS (ORDER BY ledger_seq) QUALIFY id_number - previous_number NOT IN (0, 1)
"""

ROW_PROBLEMS = f"""
WITH checked AS (
    SELECT ledger_seq, work_order_id, ts IS NULL AS missing_timestamp,
           NOT regexp_full_match(coalesce(work_order_id, ''), 'WO-[0-9]{{6,}}') AS bad_id,
           NOT {HAS_REFERENCE} AS missing_reference, NOT {CUSTOMER_KNOWN} AS unknown_customer,
           NOT {CARRIER_OK} AS bad_carrier, NOT {FEE_ALLOWED} AS fee_not_allowed,
           NOT {QUANTITY_OK} AS bad_quantity
    FROM ledger)
SELECT ledger_seq, problem, work_order_id
FROM (UNPIVOT checked ON * EXCLUDE (ledger_seq, work_order_id) INTO NAME problem VALUE present)
WHERE present
"""

DUPLICATE_ORDERS = f"""
WITH {WORK_ORDERS},
contents AS (
    SELECT work_order_id, list_sort(list(struct_pack(department, fee_type, quantity))) AS lines
    FROM ledger GROUP BY work_order_id)
SELECT work_order_id, first_value(work_order_id) OVER doubles AS original_id, customer,
       reference_number, line_count,
       date_diff('second', first_value(ts) OVER doubles, ts) AS seconds_apart
FROM work_orders JOIN contents USING (work_order_id)
WHERE customer IS NOT NULL AND reference_number IS NOT NULL
WINDOW doubles AS (PARTITION BY customer, reference_number, lines ORDER BY ledger_seq)
QUALIFY row_number() OVER doubles > 1
"""

SIMILAR_REFERENCES = f"""
WITH {WORK_ORDERS},
usable AS (SELECT * FROM work_orders WHERE length(reference_number) >= 6),
pairs AS MATERIALIZED (
    SELECT a.work_order_id AS first_id, b.work_order_id AS second_id, a.customer,
           a.reference_number AS one, b.reference_number AS other
    FROM usable a JOIN usable b
      ON a.customer = b.customer AND a.ledger_seq < b.ledger_seq
     AND b.ts BETWEEN a.ts - INTERVAL 24 HOURS AND a.ts + INTERVAL 24 HOURS
    WHERE levenshtein(one, other) BETWEEN 1 AND 4)
SELECT first_id, second_id, customer, one AS first_reference, other AS second_reference
FROM pairs WHERE {EDIT_DISTANCE} = 1
"""

QUANTITY_OUTLIERS = """
SELECT ledger_seq, work_order_id, department, fee_type, quantity, median_quantity
FROM ledger JOIN (
    SELECT department, fee_type, list_sort(list(quantity))[(count(*) + 1) // 2] AS median_quantity
    FROM ledger WHERE quantity >= 1 GROUP BY ALL) USING (department, fee_type)
WHERE quantity >= 20 * median_quantity::HUGEINT
"""

MISSING_ASSOCIATED_FEES = """
WITH held AS (
    SELECT DISTINCT work_order_id, fee_type FROM ledger
    WHERE work_order_id IS NOT NULL AND fee_type IS NOT NULL),
fees AS (SELECT fee_type, count(*) AS holders FROM held GROUP BY fee_type HAVING holders >= 20),
rules AS (
    SELECT a.fee_type AS because_of, b.fee_type AS missing_fee, count(*) / holders AS confidence
    FROM held a JOIN fees USING (fee_type) JOIN held b USING (work_order_id)
    GROUP BY a.fee_type, b.fee_type, holders HAVING count(*) * 10 >= holders * 9)
SELECT work_order_id, missing_fee, because_of, confidence
FROM held JOIN rules ON fee_type = because_of
WHERE NOT EXISTS (
    SELECT 1 FROM held own
    WHERE own.work_order_id = held.work_order_id AND own.fee_type = missing_fee)
QUALIFY row_number() OVER (
    PARTITION BY work_order_id, missing_fee ORDER BY confidence DESC, because_of) = 1
"""
