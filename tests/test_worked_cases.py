"""Tests with hand-computed results for jobs otherwise only checked against their reference SQL."""

import pytest

from feeledger.plans import audits, intake, reports, sessions, streams
from tests.builders import (
    timestamp_at,
    event,
    ledger_row,
    line,
    submission,
    write_tables,
)
from tests.compare import assert_same_rows

CARTON = {"department": "Shipping", "fee_type": "Carton", "quantity": 2}


@pytest.fixture(scope="module")
def session_dir(tmp_path_factory) -> str:
    """Write two orders that differ only in customer and reference, then an unsubmitted fee line."""
    events = [
        event(10, "add_fee", **CARTON),
        event(11, "submit"),
        event(12, "set_header", reference_number="PO-1", notes="fragile"),
        event(14, "submit"),
        event(20, "set_header", customer="ZED300", reference_number="PO-2"),
        event(21, "add_fee", **CARTON, arrived_at=timestamp_at(23)),
        event(22, "submit"),
        event(30, "set_header", reference_number=" "),
        event(31, "add_fee", **CARTON),
        event(32, "submit"),
    ]
    return write_tables(tmp_path_factory.mktemp("session"), form_events=events * 2)


def test_abandoned_baskets(spark, session_dir):
    abandoned = sessions.abandoned_baskets(spark, session_dir)
    assert_same_rows(abandoned, [(31, 1, "Shipping", "Carton", 2, " ", 1)])


def test_carried_over_headers(spark, session_dir):
    inherited = sessions.carried_over_headers(spark, session_dir)
    assert_same_rows(inherited, [(22, "notes", 1, "ZED300", 14, "MID200", "fragile")])


def test_order_entry_times(spark, session_dir):
    entry_times = sessions.order_entry_times(spark, session_dir)
    assert_same_rows(entry_times, [(14, 1, 1, 1, 1, 4000), (22, 1, 1, 1, 0, 2000)])


def test_late_events(spark, session_dir):
    late_events = streams.stream_late_events(spark, session_dir, deliveries=1)
    assert_same_rows(late_events, [(21, 1, "add_fee", 22)])


def test_reference_reuse(spark, tmp_path):
    submissions = [submission(n, reference_number="PO-1") for n in (1, 2, 2, 4)]
    other_customer = submission(3, reference_number="PO-1", customer="ZED300")
    input_dir = write_tables(tmp_path, submissions=[*submissions, other_customer])
    warnings = streams.stream_reference_reuse(spark, input_dir, deliveries=1)
    assert_same_rows(
        warnings, [(2, "ACE100", "PO-1", 1, 2), (4, "ACE100", "PO-1", 1, 3)]
    )


def test_fee_label_repair(spark, tmp_path):
    raw_labels = ["Carton", "forklfit", "forklfit", "Unload"]
    lines = [
        line(1, position, fee_type=label) for position, label in enumerate(raw_labels)
    ]
    repairs = intake.fee_label_repair(spark, write_tables(tmp_path, fee_lines=lines))
    expected = [
        ("Shipping", "forklfit", 2, "Forklift", 2),
        ("Shipping", "Unload", 1, None, None),
    ]
    assert_same_rows(repairs, expected)


def test_rejected_order_recovery(spark, tmp_path):
    attempts = [
        *(submission(n, reference_number="PO-1") for n in (1, 2, 3, 4)),
        submission(5),
    ]
    input_dir = write_tables(
        tmp_path, submissions=attempts, fee_lines=[line(1), line(3), line(4)]
    )
    recovery = intake.rejected_order_recovery(spark, input_dir)
    assert_same_rows(
        recovery.select("submission_id", "recovered_by"), [(2, 3), (5, None)]
    )


def test_receipt_to_shipment_time(spark, tmp_path):
    events = {0: "Receiving", 60: "Receiving", 600: "Shipping", 900: "Receiving"}
    rows = [
        ledger_row(second, f"WO-{second}", department=name)
        for second, name in events.items()
    ]
    wait_times = reports.receipt_to_shipment_time(
        spark, write_tables(tmp_path, ledger=rows)
    )
    assert_same_rows(wait_times.select("receipt_id", "wait_seconds"), [("WO-60", 540)])


def test_work_order_id_gaps(spark, tmp_path):
    ids = ["WO-000009", "WO-000002", "X-3", None, "WO-000007", "WO-000002", "WO-?"]
    input_dir = write_tables(
        tmp_path, ledger=[ledger_row(n, order) for n, order in enumerate(ids)]
    )
    assert_same_rows(
        audits.work_order_id_gaps(spark, input_dir), [(4, 6, 3), (8, 8, 1)]
    )
