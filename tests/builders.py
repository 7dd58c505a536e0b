"""Builders for small test tables. All data is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feeledger import schemas

SCHEMAS = {
    "customer_catalog": schemas.CUSTOMER_CATALOG,
    "fee_catalog": schemas.FEE_CATALOG,
    "submissions": schemas.SUBMISSIONS,
    "fee_lines": schemas.FEE_LINES,
    "uploads": schemas.UPLOADS,
    "basket_orders": schemas.BASKET_ORDERS,
    "form_events": schemas.FORM_EVENTS,
    "ledger": schemas.LEDGER,
    "dictated_ledger": schemas.LEDGER,
    "workbook_files": schemas.WORKBOOK_FILES,
}

# The default customer is not first alphabetically, and each list contains one duplicate.
CUSTOMERS = ["MID200", "ACE100", "ZED300", "ACE100"]
FEES = [
    ("Receiving", "Unload"),
    ("Receiving", "Forklift"),
    ("Shipping", "Carton"),
    ("Shipping", "CARTON"),
    ("Shipping", "Étiquette"),
    ("Shipping", "Forklift"),
    ("Crossdock", "Transfer"),
    ("Crossdock", "Forklift"),
    ("Receiving", "Unload"),
]

BASE_TIME = datetime(2024, 5, 1, 9)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def write_parquet(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables. Catalogs default to the lists above; other tables default to empty."""
    default_catalogs = {
        "customer_catalog": [
            {"customer": code, "list_pos": position}
            for position, code in enumerate(CUSTOMERS, 3)
        ],
        "fee_catalog": [
            {"department": department, "fee_type": fee_type, "list_pos": position}
            for position, (department, fee_type) in enumerate(FEES, 1)
        ],
    }
    for name, schema in SCHEMAS.items():
        write_parquet(
            folder / f"{name}.parquet",
            schema,
            (default_catalogs | tables).get(name, []),
        )
    return str(folder)


def submission(submission_id: int, **changes) -> dict:
    return {
        "submission_id": submission_id,
        "submitted_at": timestamp_at(submission_id),
        "customer": "ACE100",
        "reference_number": f"PO-{submission_id}",
        "carrier_type": "SPD",
        "notes": "",
        "arrived_at": timestamp_at(submission_id + 1),
    } | changes


def line(submission_id: int, add_seq: int = 1, **changes) -> dict:
    defaults = {"department": "Shipping", "fee_type": "Carton", "quantity": 1}
    return {"submission_id": submission_id, "add_seq": add_seq} | defaults | changes


def upload(upload_id: int, submission_id: int | None, **changes) -> dict:
    defaults = {
        "uploaded_at": timestamp_at(upload_id),
        "file_name": "scan.pdf",
        "content": b"page",
    }
    return {"upload_id": upload_id, "submission_id": submission_id} | defaults | changes


def event(event_seq: int, action: str, **changes) -> dict:
    timestamps = {
        "event_ts": timestamp_at(event_seq),
        "arrived_at": timestamp_at(event_seq),
    }
    return (
        {"event_seq": event_seq, "session_id": 1, "action": action}
        | timestamps
        | changes
    )


def ledger_row(ledger_seq: int, work_order_id: str | None, **changes) -> dict:
    return {
        "ledger_seq": ledger_seq,
        "ts": timestamp_at(ledger_seq),
        "work_order_id": work_order_id,
        "reference_number": "PO-0",
        "department": "Shipping",
        "customer": "ACE100",
        "carrier_type": "SPD",
        "fee_type": "Carton",
        "quantity": 1,
        "notes": "",
        "file_link": "",
        "batch_id": 1,
    } | changes
