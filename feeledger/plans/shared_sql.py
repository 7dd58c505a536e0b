"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output in simple DuckDB SQL that is independent of the
Spark code and not designed to scale. The tests compare each job against its reference query.
"""

HAS_REFERENCE = r"regexp_matches(coalesce(reference_number, ''), '[^\x09-\x0D\x1C-\x1F\x{85}\p{Z}]')"

CUSTOMER_KNOWN = "coalesce(customer IN (SELECT customer FROM customer_catalog), false)"

CARRIER_OK = "coalesce(carrier_type IN ('SPD', 'LTL'), false)"

FEE_ALLOWED = """EXISTS (
    SELECT 1 FROM fee_catalog listed(listed_department, listed_fee)
    WHERE listed_department = department AND listed_fee = fee_type)"""

QUANTITY_OK = "coalesce(quantity >= 1, false)"

DEPARTMENT_RANK = (
    "CASE department WHEN 'Receiving' THEN 1 WHEN 'Shipping' THEN 2 WHEN 'Crossdock' THEN 3 "
    "ELSE 4 END"
)

UPLOAD_LINK = "'uploads/' || strftime(uploaded_at, '%Y%m%d_%H%M%S') || '_' || file_name"

ID_NUMBER = "try_cast(regexp_extract(work_order_id, '^[^-]*- *[+]?([0-9]+) *(-|$)', 1) AS BIGINT)"

LAST_NUMBER = (
    f"coalesce((SELECT {ID_NUMBER} FROM ledger ORDER BY ledger_seq DESC LIMIT 1), 0)"
)

LAST_SEQ = "(SELECT coalesce(max(ledger_seq), 0) FROM ledger)"

# Levenshtein distance between the columns `one` and `other`. DuckDB counts bytes, so each
# character is first mapped to a single byte.
_ALPHABET = "list_sort(list_distinct(string_split(one || other, '')))"
_TO_SINGLE_BYTE = (
    f"lambda letter: chr(list_position({_ALPHABET}, letter))[:length(letter)]"
)
EDIT_DISTANCE = f"""levenshtein(
    array_to_string(list_transform(string_split(one, ''), {_TO_SINGLE_BYTE}), ''),
    array_to_string(list_transform(string_split(other, ''), {_TO_SINGLE_BYTE}), ''))"""

# Validates submissions. Requires a preceding `lines` CTE of deduplicated fee lines.
VALIDATION_CTES_FROM_LINES = f"""
line_counts AS (
    SELECT submission_id, count(*) AS all_lines,
           count(*) FILTER (NOT {FEE_ALLOWED}) AS disallowed,
           count(*) FILTER (NOT {QUANTITY_OK}) AS bad_quantities
    FROM lines GROUP BY submission_id),
checks AS (
    SELECT headers.*, coalesce(all_lines, 0) AS line_count, {HAS_REFERENCE} AS has_reference,
           all_lines IS NOT NULL AS has_fees, {CUSTOMER_KNOWN} AS customer_known,
           {CARRIER_OK} AS carrier_ok, coalesce(disallowed, 0) AS disallowed_lines,
           coalesce(bad_quantities, 0) AS bad_quantity_lines
    FROM (SELECT DISTINCT * FROM submissions) headers LEFT JOIN line_counts USING (submission_id)),
verdicts AS (
    SELECT *, CASE WHEN NOT has_reference THEN 'missing_reference'
                   WHEN NOT has_fees THEN 'no_fees'
                   WHEN NOT customer_known THEN 'unknown_customer'
                   WHEN NOT carrier_ok THEN 'bad_carrier'
                   WHEN disallowed_lines > 0 THEN 'fee_not_allowed'
                   WHEN bad_quantity_lines > 0 THEN 'bad_quantity'
                   ELSE 'ok' END AS status
    FROM checks)"""

VALIDATION_CTES = (
    f"lines AS (SELECT DISTINCT * FROM fee_lines), {VALIDATION_CTES_FROM_LINES}"
)

LATEST_UPLOADS = f"""
latest_uploads AS (
    SELECT *, {UPLOAD_LINK} AS file_link, count(*) OVER (PARTITION BY submission_id) AS copies
    FROM uploads WHERE submission_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY submission_id ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""

WORK_ORDERS = """
work_orders AS (
    SELECT *, count(*) OVER own AS line_count,
           count(*) FILTER (department = 'Receiving') OVER own AS receiving_lines,
           count(*) FILTER (department = 'Shipping') OVER own AS shipping_lines,
           count(*) FILTER (department = 'Crossdock') OVER own AS crossdock_lines
    FROM ledger WHERE work_order_id IS NOT NULL
    WINDOW own AS (PARTITION BY work_order_id)
    QUALIFY ledger_seq = min(ledger_seq) OVER own)"""
