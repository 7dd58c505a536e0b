"""DuckDB reference queries for the expected output of each step of the submit job."""

from feeledger.plans.intake_sql import SUBMITTED_ROWS_WITH_SOURCE
from feeledger.plans.shared_sql import (
    DEPARTMENT_RANK,
    FEE_ALLOWED,
    ID_NUMBER,
    LATEST_UPLOADS,
    QUANTITY_OK,
    UPLOAD_LINK,
    VALIDATION_CTES,
)

REFERENCE_CHECKS = f"""
WITH {VALIDATION_CTES} SELECT submission_id, reference_number, has_reference FROM checks
"""

CARRIER_CHECKS = (
    f"WITH {VALIDATION_CTES} SELECT submission_id, carrier_type, carrier_ok FROM checks"
)

CUSTOMER_CHECKS = (
    f"WITH {VALIDATION_CTES} SELECT submission_id, customer, customer_known FROM checks"
)

LINE_COUNTS = (
    f"WITH {VALIDATION_CTES} SELECT submission_id, line_count, has_fees FROM checks"
)

QUANTITY_CHECKS = f"""
SELECT DISTINCT submission_id, add_seq, quantity, {QUANTITY_OK} AS quantity_ok FROM fee_lines
"""

FEE_CHECKS = f"""
SELECT DISTINCT submission_id, add_seq, department, fee_type, {FEE_ALLOWED} AS fee_allowed
FROM fee_lines
"""

LINE_NUMBERS = f"""
SELECT submission_id, add_seq, department,
       row_number() OVER (PARTITION BY submission_id ORDER BY {DEPARTMENT_RANK}, add_seq) AS line_no
FROM (SELECT DISTINCT * FROM fee_lines)
"""

FLATTENED_BASKETS = """
WITH lists AS (
    SELECT submission_id, unnest(['Receiving', 'Shipping', 'Crossdock']) AS department,
           unnest([receiving_fees, shipping_fees, crossdock_fees]) AS fees
    FROM (SELECT DISTINCT * FROM basket_orders))
SELECT submission_id, add_seq, fee.fee_type, fee.quantity, department
FROM (SELECT *, unnest(fees) AS fee, generate_subscripts(fees, 1) AS add_seq FROM lists)
"""

TAGGED_LINES = f"""
SELECT department, fee_type, count(*) AS line_count FROM ({FLATTENED_BASKETS}) GROUP BY ALL
"""

UPLOAD_LINKS = f"SELECT upload_id, {UPLOAD_LINK} AS file_link FROM uploads"

LINKED_SUBMISSIONS = f"""
WITH {LATEST_UPLOADS}
SELECT DISTINCT submission_id, coalesce(file_link, '') AS file_link
FROM submissions LEFT JOIN latest_uploads USING (submission_id)
"""

TIMESTAMP_TEXTS = """
SELECT DISTINCT submission_id, strftime(submitted_at, '%Y-%m-%d %H:%M:%S') AS timestamp_text
FROM submissions
"""

ROW_NUMBERS = f"SELECT ledger_seq, work_order_id, {ID_NUMBER} AS id_number FROM ledger"

STANDARD_IDS = f"""
SELECT ledger_seq, work_order_id, printf('WO-%06d', {ID_NUMBER}) AS standard_id FROM ledger
"""

ROW_POSITIONS = """
SELECT stored_seq, work_order_id, row_number() OVER (ORDER BY stored_seq) AS ledger_seq
FROM (SELECT ledger_seq AS stored_seq, work_order_id FROM ledger)
"""

LAST_ROW = """
SELECT count(*) AS row_count, max(ledger_seq) AS last_seq,
       arg_max_null(work_order_id, ledger_seq) AS last_id
FROM ledger
"""

ASSIGNED_IDS = f"""
SELECT submission_id, work_order_id, min(ledger_seq) AS first_ledger_seq
FROM ({SUBMITTED_ROWS_WITH_SOURCE}) GROUP BY ALL
"""

EXPANDED_LINES = (
    "SELECT DISTINCT * FROM fee_lines JOIN submissions USING (submission_id)"
)

EXTENDED_LEDGER = (
    f"SELECT * FROM ledger UNION ALL BY NAME ({SUBMITTED_ROWS_WITH_SOURCE})"
)
