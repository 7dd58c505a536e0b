"""Test stream recovery from micro-batch failures and handling of late or duplicate input."""

from datetime import timedelta

import pytest

from feeledger import schemas
from feeledger.plans import streams
from tests.builders import (
    timestamp_at,
    event,
    line,
    submission,
    upload,
    write_parquet,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import stopped_before_commit
from tests.spreadsheets import build_workbook
from tests.statements import SQL_BY_JOB

# One case per stream type: table-backed state, stateless, and Spark state store.
FAILURE_POINTS = [
    (streams.stream_to_ledger, "sessions/changes/batch_id=1"),
    (streams.stream_submissions_to_ledger, "rejected_submissions/batch_id=2"),
    (streams.stream_hourly_fee_activity, "hours/changes/batch_id=1"),
]
EXTRA_FAILURE_POINTS = [
    (streams.stream_to_ledger, "journal/batch_id=0"),
    (streams.stream_basket_state, "submits/batch_id=1"),
    (streams.stream_late_events, "late_events/batch_id=1"),
    (streams.stream_session_bursts, "bursts/changes/batch_id=1"),
    (streams.stream_reference_reuse, "warnings/batch_id=1"),
    (streams.stream_link_attachments, "links/changes/batch_id=1"),
]


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        *FAILURE_POINTS,
        *(pytest.param(*case, marks=pytest.mark.slow) for case in EXTRA_FAILURE_POINTS),
    ],
    ids=lambda value: getattr(value, "__name__", "stop"),
)
def test_failed_micro_batch_retry_is_idempotent(spark, odd_dir, tmp_path, job, folder):
    with stopped_before_commit(folder):
        job(spark, odd_dir, str(tmp_path), deliveries=2)
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), SQL_BY_JOB[job], odd_dir)


def test_basket_state_is_written_incrementally(spark, tmp_path):
    fee = {"department": "Shipping", "fee_type": "Carton", "quantity": 2}
    input_dir = write_tables(
        tmp_path / "in", form_events=[event(n, "add_fee", **fee) for n in range(90)]
    )
    streams.stream_session_snapshot(spark, input_dir, f"{tmp_path}/out", deliveries=3)
    for table, rows_per_batch in {"sessions/changes": 1, "journal": 30}.items():
        batch_counts = (
            spark.read.parquet(f"{tmp_path}/out/checkpoint/{table}")
            .groupBy("batch_id")
            .count()
        )
        assert_same_rows(
            batch_counts, [(batch_id, rows_per_batch) for batch_id in range(3)]
        )
    snapshot_df = spark.read.parquet(f"{tmp_path}/out/sessions/changes/batch_id=2")
    assert_same_rows(snapshot_df, [(1, 89, "MID200", "", "SPD", "", "", 0, 90, 180)])


def resume_with_late_input(
    spark, tmp_path, job, inbox: str, schema, late_rows: list[dict], **tables
):
    """Run a streaming job on the tables, write late rows to its source directory, and resume it."""
    input_dir = write_tables(tmp_path / "in", **tables)
    job(spark, input_dir, f"{tmp_path}/out", deliveries=1)
    write_parquet(tmp_path / "out" / inbox / "late.parquet", schema, late_rows)
    return job(spark, input_dir, f"{tmp_path}/out")


def test_late_event_merges_two_activity_windows(spark, tmp_path):
    initial_events = [event(0, "submit"), event(3600, "undo"), event(5401, "submit")]
    late_events = [event(1800, None), initial_events[0]]
    windows = resume_with_late_input(
        spark,
        tmp_path,
        streams.stream_session_bursts,
        "inbox",
        schemas.FORM_EVENTS,
        late_events,
        form_events=initial_events,
    )
    assert_same_rows(
        windows,
        [
            (1, timestamp_at(0), timestamp_at(3600), 3, 1),
            (1, timestamp_at(5401), timestamp_at(5401), 1, 1),
        ],
    )


def test_submissions_are_deduplicated_across_restarts(spark, tmp_path):
    ledger = resume_with_late_input(
        spark,
        tmp_path,
        streams.stream_submissions_to_ledger,
        "inbox",
        schemas.SUBMISSIONS,
        [submission(5), submission(1, arrived_at=timestamp_at(9000))],
        submissions=[submission(5)],
        fee_lines=[line(1), line(5)],
    )
    assert_same_rows(
        ledger.select("work_order_id", "reference_number"),
        [("WO-000001", "PO-5"), ("WO-000002", "PO-1")],
    )


def test_upload_is_linked_to_late_arriving_submission(spark, tmp_path):
    links = resume_with_late_input(
        spark,
        tmp_path,
        streams.stream_link_attachments,
        "inbox/submissions",
        schemas.SUBMISSIONS,
        [submission(1)],
        uploads=[upload(7, 1), upload(3, 1), upload(9, 2)],
    )
    assert_same_rows(links, [(1, 2, 7, "uploads/20240501_090007_scan.pdf")])


def test_only_newer_workbook_replaces_site_rows(spark, tmp_path):
    def make_file(site_id: int, day: int, *order_ids: str) -> dict:
        content = build_workbook(
            [["Work Order ID"], *([order_id] for order_id in order_ids)]
        )
        file_fields = {
            "saved_at": timestamp_at(0) + timedelta(days=day),
            "content": content,
        }
        return {
            "source_file": f"{site_id}/{day}.xlsx",
            "site_id": site_id,
        } | file_fields

    sites = resume_with_late_input(
        spark,
        tmp_path,
        streams.stream_workbook_import,
        "inbox",
        schemas.WORKBOOK_FILES,
        [
            make_file(1, 4, "old"),
            make_file(2, 6),
            make_file(3, 5, "same"),
            make_file(4, 1, "new"),
            make_file(4, 1, "new"),
        ],
        workbook_files=[
            make_file(1, 5, "a", "b"),
            make_file(2, 5, "gone"),
            make_file(3, 5, "same"),
        ],
    )
    assert_same_rows(
        sites.select("source_file", "row_count", "last_work_order_id"),
        [
            ("1/5.xlsx", 2, "b"),
            ("2/6.xlsx", 0, None),
            ("3/5.xlsx", 1, "same"),
            ("4/1.xlsx", 1, "new"),
        ],
    )
