"""Test batch and streaming session replay against a sequential reference model of the form."""

from collections import defaultdict
from dataclasses import dataclass, field

import pytest

from feeledger import schemas
from feeledger.functions.fees import DEPARTMENTS
from feeledger.plans import sessions, streams
from feeledger.plans.feeds import create_order_feed
from feeledger.sources.tables import Tables
from feeledger.streaming.runner import read_parquet_stream
from feeledger.streaming.sessions import stream_to_ledger
from tests.builders import (
    CUSTOMERS,
    FEES,
    event,
    ledger_row,
    write_parquet,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.odd_tables import generate_edge_case_tables


@dataclass
class ReferenceForm:
    customer: str = CUSTOMERS[0]
    reference_number: str = ""
    carrier_type: str = "SPD"
    notes: str = ""
    file_link: str = ""
    basket: list[dict] = field(default_factory=list)

    def refusal(self, record: dict) -> str | None:
        match record["action"]:
            case "set_header" if record["customer"] not in [None, *CUSTOMERS]:
                return "unknown_customer"
            case "set_header" if record["carrier_type"] not in [None, "SPD", "LTL"]:
                return "bad_carrier"
            case "add_fee" if (record["department"], record["fee_type"]) not in FEES:
                return "fee_not_allowed"
            case "add_fee" if (record["quantity"] or 0) < 1:
                return "bad_quantity"
            case "submit" if not self.reference_number.strip():
                return "missing_reference"
            case "submit" if not self.basket:
                return "no_fees"
            case "set_header" | "add_fee" | "submit":
                return None
        return "unknown_action"


def replay_events(events: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected ledger rows and the (event_seq, status) of each rejected event."""
    forms = defaultdict(ReferenceForm)
    rows = []
    rejects = []
    order_count = 0
    for event_seq, record in sorted(
        {record["event_seq"]: record for record in events}.items()
    ):
        form = forms[record["session_id"]]
        if status := form.refusal(record):
            rejects.append((event_seq, status))
        elif record["action"] == "set_header":
            vars(form).update(
                {k: record[k] for k in vars(form) if record.get(k) is not None}
            )
        elif record["action"] == "add_fee":
            form.basket.append(record)
        else:
            order_count += 1
            ts = record["event_ts"].replace(microsecond=0)
            for fee in sorted(
                form.basket, key=lambda fee: DEPARTMENTS.index(fee["department"])
            ):
                values = (
                    fee
                    | vars(form)
                    | {"ts": ts, "work_order_id": f"WO-{order_count:06}"}
                )
                rows.append(
                    (len(rows) + 1, *map(values.get, schemas.LEDGER_VALUES.names))
                )
            form.basket = []
    return rows, rejects


@pytest.mark.parametrize(
    "job", [sessions.replay_sessions_to_ledger, streams.stream_to_ledger]
)
def test_ledger_and_rejects_match_reference_form(spark, tmp_path, tiny_slices, job):
    events = generate_edge_case_tables(seed=2)["form_events"]
    expected_rows, expected_rejects = replay_events(events)
    input_dir = write_tables(tmp_path / "in", form_events=events)
    for _ in range(2):
        assert_same_rows(job(spark, input_dir, f"{tmp_path}/out"), expected_rows)
    rejects = spark.read.parquet(f"{tmp_path}/out/rejected_form_events")
    assert_same_rows(rejects.select("event_seq", "status"), expected_rejects)


def test_incremental_replay_appends_only_new_orders(spark, tmp_path):
    events = generate_edge_case_tables(seed=3)["form_events"]
    initial_events = [record for record in events if record["event_seq"] < 2500]
    for name, log in {"early": initial_events, "whole": events}.items():
        input_dir = write_tables(tmp_path / name, form_events=log)
        appended = sessions.replay_sessions_to_ledger(
            spark, input_dir, f"{tmp_path}/out"
        )
    assert_same_rows(
        appended, replay_events(events)[0][len(replay_events(initial_events)[0]) :]
    )
    rejects = spark.read.parquet(f"{tmp_path}/out/rejected_form_events")
    assert_same_rows(rejects.select("event_seq", "status"), replay_events(events)[1])


def test_follow_form_events_posts_orders_from_available_files(
    spark, empty_dir, tmp_path
):
    events = generate_edge_case_tables(seed=4)["form_events"]
    write_parquet(
        tmp_path / "events" / "today" / "all.parquet", schemas.FORM_EVENTS, events
    )
    ledger = streams.follow_form_events(
        spark, f"{tmp_path}/events", empty_dir, f"{tmp_path}/out", f"{tmp_path}/restart"
    )
    assert_same_rows(ledger.drop("batch_id"), replay_events(events)[0])


def test_stream_appends_to_existing_ledger_with_duplicate_and_late_events(
    spark, tmp_path
):
    def add_fee(event_seq: int, department: str, fee_type: str) -> dict:
        return event(
            event_seq, "add_fee", department=department, fee_type=fee_type, quantity=1
        )

    carton = add_fee(20, "Shipping", "Carton")
    micro_batches = [
        [event(10, "set_header", notes="fragile"), carton, event(30, "submit")],
        [
            event(40, "set_header", reference_number="PO-1"),
            add_fee(50, "Receiving", "Unload"),
        ],
        [carton, add_fee(45, "Shipping", "Forklift"), event(60, "submit")],
        [
            event(70, "submit"),
            add_fee(80, "Crossdock", "Transfer"),
            event(90, "submit"),
        ],
    ]
    tables = Tables(
        spark, write_tables(tmp_path / "in", ledger=[ledger_row(7, "WO-999999")])
    )
    feed = create_order_feed(spark, str(tmp_path), "form_events")
    ledger = feed.ledger.adopt(tables.ledger)
    rejects = feed.rejects
    (tmp_path / "inbox").mkdir()
    events = read_parquet_stream(spark, f"{tmp_path}/inbox", schemas.FORM_EVENTS)
    query = stream_to_ledger(
        events, tables.catalogs, feed, f"{tmp_path}/checkpoint", "100 milliseconds"
    )
    try:
        for batch_id, batch in enumerate(micro_batches):
            write_parquet(tmp_path / "next.parquet", schemas.FORM_EVENTS, batch)
            (tmp_path / "next.parquet").rename(
                tmp_path / "inbox" / f"{batch_id}.parquet"
            )
            while not (tmp_path / "checkpoint" / "commits" / str(batch_id)).exists():
                query.processAllAvailable()
    finally:
        query.stop()

    columns = [
        "ledger_seq",
        "work_order_id",
        "customer",
        "reference_number",
        "notes",
        "fee_type",
    ]
    assert_same_rows(
        ledger.scan().filter("ledger_seq > 7").select(*columns),
        [
            (8, "WO-1000000", "MID200", "PO-1", "fragile", "Unload"),
            (9, "WO-1000000", "MID200", "PO-1", "fragile", "Carton"),
            (10, "WO-1000001", "MID200", "PO-1", "fragile", "Transfer"),
        ],
    )
    assert_same_rows(
        rejects.read().select("event_seq", "status"),
        [(30, "missing_reference"), (45, "late_event"), (70, "no_fees")],
    )
