"""Schema definitions for the input, output and state tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Input tables

CUSTOMER_CATALOG = build_schema(customer=STRING, list_pos=LONG)

FEE_CATALOG = build_schema(department=STRING, fee_type=STRING, list_pos=LONG)

_SUBMIT_ATTEMPT = build_schema(
    submission_id=LONG,
    submitted_at=TIMESTAMP_NTZ,
    customer=STRING,
    reference_number=STRING,
    carrier_type=STRING,
    notes=STRING,
)

SUBMISSIONS = build_schema(*_SUBMIT_ATTEMPT, arrived_at=TIMESTAMP_NTZ)

FEE_LINES = build_schema(
    submission_id=LONG, add_seq=LONG, department=STRING, fee_type=STRING, quantity=LONG
)

UPLOADS = build_schema(
    upload_id=LONG,
    submission_id=LONG,
    uploaded_at=TIMESTAMP_NTZ,
    file_name=STRING,
    content=BINARY,
)

_BASKET = ArrayType(build_schema(fee_type=STRING, quantity=LONG))

BASKET_ORDERS = build_schema(
    *_SUBMIT_ATTEMPT,
    file_link=STRING,
    receiving_fees=_BASKET,
    shipping_fees=_BASKET,
    crossdock_fees=_BASKET,
)

FORM_EVENTS = build_schema(
    event_seq=LONG,
    session_id=LONG,
    event_ts=TIMESTAMP_NTZ,
    action=STRING,
    customer=STRING,
    reference_number=STRING,
    carrier_type=STRING,
    notes=STRING,
    file_link=STRING,
    department=STRING,
    fee_type=STRING,
    quantity=LONG,
    arrived_at=TIMESTAMP_NTZ,
)

SITE_FILES = build_schema(source_file=STRING, site_id=LONG, saved_at=TIMESTAMP_NTZ)

WORKBOOK_FILES = build_schema(*SITE_FILES, content=BINARY)

LEDGER_VALUES = build_schema(
    ts=TIMESTAMP_NTZ,
    work_order_id=STRING,
    reference_number=STRING,
    department=STRING,
    customer=STRING,
    carrier_type=STRING,
    fee_type=STRING,
    quantity=LONG,
    notes=STRING,
    file_link=STRING,
)

# Tables are unordered, so ledger_seq records row order. batch_id identifies a row's append batch.
LEDGER = build_schema(StructField("ledger_seq", LONG), *LEDGER_VALUES, batch_id=LONG)

# Adds lineage: the source submission for posted rows, and the file and row for workbook imports.
STORED_LEDGER = build_schema(
    *LEDGER, feed=STRING, submission_id=LONG, source_file=STRING, sheet_row=LONG
)

# Maps each ledger column to its workbook heading, in sheet order.
SHEET_HEADINGS = {
    "ts": "Timestamp",
    "work_order_id": "Work Order ID",
    "reference_number": "Reference Number",
    "department": "Department",
    "customer": "Customer",
    "carrier_type": "SPD/LTL",
    "fee_type": "Fee Type",
    "quantity": "Quantity",
    "notes": "Notes",
    "file_link": "File Link",
}

# Rejects and totals

REJECTED_SUBMISSIONS = build_schema(
    *SUBMISSIONS, line_count=LONG, status=STRING, file_link=STRING
)

REJECTED_BASKET_ORDERS = build_schema(*BASKET_ORDERS, line_count=LONG, status=STRING)

VALIDATED_EVENTS = build_schema(*FORM_EVENTS, status=STRING)

FEE_TOTALS = build_schema(
    work_date=DATE,
    department=STRING,
    fee_type=STRING,
    line_count=LONG,
    total_quantity=LONG,
    last_batch_id=LONG,
)

# Documents

ATTACHMENTS = build_schema(*UPLOADS, file_link=STRING)

IMPORTED_ATTACHMENTS = build_schema(
    file_link=STRING, uploaded_at=TIMESTAMP_NTZ, file_name=STRING, content=BINARY
)

CONTENTS = build_schema(sha256=STRING, size_bytes=LONG, content=BINARY)

# Workbooks

SHEET_RECORD = build_schema(
    status=STRING,
    problem=STRING,
    headings=ArrayType(STRING),
    sheet_row=LONG,
    row_pos=LONG,
    cells=MapType(STRING, STRING),
)

SKIPPED_FILES = build_schema(source_file=STRING, status=STRING, problem=STRING)

SITE_SHEETS = build_schema(*SITE_FILES, *SHEET_RECORD)

SITE_ROWS = build_schema(*SITE_FILES, StructField("sheet_row", LONG), *LEDGER_VALUES)

MERGED_SITE_ROWS = build_schema(*SITE_ROWS, copy_count=LONG)

# batch_id identifies the migration run; ledger_batch_id keeps an existing row's original batch ID.
MIGRATED_LEDGER = build_schema(
    *LEDGER, ledger_batch_id=LONG, site_id=LONG, source_file=STRING, sheet_row=LONG
)

# Streaming state and outputs

SESSION_SNAPSHOT = build_schema(
    session_id=LONG,
    last_event_seq=LONG,
    customer=STRING,
    reference_number=STRING,
    carrier_type=STRING,
    notes=STRING,
    file_link=STRING,
    order_count=LONG,
    open_lines=LONG,
    open_quantity=LONG,
)

# opened_in is the ID of the micro-batch containing the oldest line in the open basket.
SESSION_STATE = build_schema(*SESSION_SNAPSHOT, closed_lines=LONG, opened_in=LONG)

SESSION_JOURNAL = build_schema(
    event_seq=LONG,
    session_id=LONG,
    lines_ordered=LONG,
    lines_added=LONG,
    department=STRING,
    fee_type=STRING,
    quantity=LONG,
)

SESSION_POSITIONS = build_schema(session_id=LONG, event_seq=LONG)

ARRIVED_EVENTS = build_schema(*VALIDATED_EVENTS, last_applied_seq=LONG)

SUBMITS = build_schema(
    event_seq=LONG,
    session_id=LONG,
    event_ts=TIMESTAMP_NTZ,
    customer=STRING,
    reference_number=STRING,
    carrier_type=STRING,
    notes=STRING,
    file_link=STRING,
    status=STRING,
    line_count=LONG,
    lines=ArrayType(build_schema(department=STRING, fee_type=STRING, quantity=LONG)),
)

HOURLY_ACTIVITY = build_schema(
    hour_start=TIMESTAMP_NTZ,
    department=STRING,
    line_count=LONG,
    total_quantity=LONG,
    session_count=LONG,
)

ACTIVITY_WINDOWS = build_schema(
    session_id=LONG,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    event_count=LONG,
    submit_count=LONG,
)

REUSE_WARNINGS = build_schema(
    submission_id=LONG,
    customer=STRING,
    reference_number=STRING,
    first_submission_id=LONG,
    use_number=LONG,
)

SUBMISSION_LINKS = build_schema(
    submission_id=LONG, upload_count=LONG, upload_id=LONG, file_link=STRING
)
