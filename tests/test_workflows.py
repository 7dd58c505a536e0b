"""End-to-end tests for submission-to-billing workflows: persisted output and rerun behavior."""

import zipfile
from pathlib import Path

import pytest

from feeledger.operators.numbering import UnnumberedLedgerError
from feeledger.plans import audits, intake, reports, workbooks, workflows, workflows_sql
from feeledger.sources import xlsx
from feeledger.sources.stores import get_latest_run
from tests.builders import (
    timestamp_at,
    ledger_row,
    line,
    submission,
    upload,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.spreadsheets import build_workbook, read_grid

ONE_ORDER = {"submissions": [submission(1)], "fee_lines": [line(1, quantity=7)]}


def workbook(site_id: int, day: int, *order_ids: str | None) -> dict:
    content = build_workbook(
        [["Work Order ID"], *([order_id] for order_id in order_ids)]
    )
    file_fields = {"saved_at": timestamp_at(day * 86_400), "content": content}
    return {"source_file": f"{site_id}/{day}.xlsx", "site_id": site_id} | file_fields


SITE_WORKBOOKS = [
    workbook(1, 1, *["WO-000001"] * 9),
    workbook(1, 2, "WO-000001"),
    workbook(2, 1, *["WO-000001"] * 5, "scribble"),
    workbook(3, 1, "WO-000090", None, "WO-000012"),
    workbook(3, 2) | {"content": b"not a workbook"},
    workbook(4, 1, "WO-000001", "WO-000002"),
]


def test_reports_and_exports_read_posted_ledger(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", ledger=[ledger_row(1, "WO-000004")], **ONE_ORDER
    )
    intake.submit_work_orders(spark, input_dir, f"{tmp_path}/books")
    ledger_dir = f"{tmp_path}/books/ledger"
    statement = reports.customer_fee_statement(spark, input_dir, ledger_dir=ledger_dir)
    assert_same_rows(statement.select("order_count", "total_quantity"), [(2, 8)])
    [manifest_entry] = workbooks.workbook_export(
        spark, input_dir, f"{tmp_path}/x", ledger_dir=ledger_dir
    ).collect()
    assert read_grid(Path(manifest_entry.path).read_bytes())[3][1] == "WO-000005"
    with pytest.raises(FileNotFoundError):
        audits.next_work_order_id(spark, input_dir, f"{tmp_path}/mistyped")


def test_billing_is_idempotent(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", ledger=[ledger_row(1, "WO-000004")], **ONE_ORDER
    )
    for _ in range(2):
        billed = workflows.submit_and_bill(
            spark, input_dir, f"{tmp_path}/out", f"{tmp_path}/books"
        )
        assert_same_rows(
            billed.select("line_count", "total_quantity", "posted_lines"), [(2, 8, 1)]
        )
    [path] = tmp_path.rglob("*.xlsx")
    assert len(read_grid(path.read_bytes())) == 3


def test_billing_writes_workbook_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feeledger.sources.workbooks._ROWS_PER_WRITE", 3)
    monkeypatch.setattr(xlsx, "_HELD_BYTES", 100)
    monkeypatch.setattr(xlsx, "_PLAIN_ZIP_BYTES", 5_000)
    ids = [f"WO-{number:06}" for number in range(1, 22)]
    history = [
        ledger_row(seq, order_id) for seq, order_id in enumerate(ids[:-1], start=1)
    ]
    input_dir = write_tables(tmp_path / "in", ledger=history, **ONE_ORDER)
    workflows.submit_and_bill(spark, input_dir, f"{tmp_path}/out")
    [path] = tmp_path.rglob("*.xlsx")
    assert [row[1] for row in read_grid(path.read_bytes()).values()] == [
        "Work Order ID",
        *ids,
    ]


def test_repairs_post_idempotently_and_invalid_submissions_stay_rejected(
    spark, tmp_path
):
    misspelled = {"department": "Receiving", "fee_type": "Unlod"}
    input_dir = write_tables(
        tmp_path / "in",
        submissions=[submission(n) for n in (1, 2, 3)],
        fee_lines=[
            line(1),
            line(1, 2, **misspelled),
            line(2),
            line(3, **misspelled, quantity=0),
        ],
    )
    paths_per_run = []
    for _ in range(2):
        posted = workflows.post_repaired_submissions(
            spark, input_dir, f"{tmp_path}/out"
        )
        assert_same_rows(
            posted.select("ledger_seq", "work_order_id", "fee_type", "typed_fee_type"),
            [(2, "WO-000002", "Unload", "Unlod"), (3, "WO-000002", "Carton", "Carton")],
        )
        paths_per_run.append(set(tmp_path.rglob("*")))
    assert paths_per_run[0] == paths_per_run[1]
    rejected = spark.read.parquet(
        get_latest_run(spark, f"{tmp_path}/out/still_refused")
    )
    assert_same_rows(rejected.select("submission_id", "status"), [(3, "bad_quantity")])


def test_adoption_uses_longest_current_workbook_and_continues_numbering(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", workbook_files=SITE_WORKBOOKS, **ONE_ORDER
    )
    for name in (None, "4/1.xlsx"):
        ledger = workflows.adopt_site_workbook(
            spark, input_dir, f"{tmp_path}/out", source_file=name
        )
        assert_same_rows(
            ledger.select("ledger_seq", "work_order_id", "source_file", "sheet_row"),
            [
                (1, "WO-000090", "3/1.xlsx", 2),
                (2, "WO-000012", "3/1.xlsx", 4),
                (3, "WO-000013", None, None),
            ],
        )


def test_numbering_starts_at_one_without_workbook(spark, tmp_path):
    ledger = workflows.adopt_site_workbook(spark, write_tables(tmp_path, **ONE_ORDER))
    assert_same_rows(ledger.select("ledger_seq", "work_order_id"), [(1, "WO-000001")])


@pytest.mark.parametrize(
    ("name", "error"), [("2/1.xlsx", UnnumberedLedgerError), ("3/2.xlsx", ValueError)]
)
def test_adoption_raises_on_invalid_workbook_before_writing(
    spark, tmp_path, name, error
):
    input_dir = write_tables(
        tmp_path / "in", workbook_files=SITE_WORKBOOKS, **ONE_ORDER
    )
    with pytest.raises(error):
        workflows.adopt_site_workbook(
            spark, input_dir, f"{tmp_path}/out", source_file=name
        )
    assert not (tmp_path / "out").exists()


def test_adoption_raises_when_ledger_already_has_posted_orders(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", workbook_files=SITE_WORKBOOKS[:1], **ONE_ORDER
    )
    intake.submit_in_batches(spark, input_dir, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="rows of its own"):
        workflows.adopt_site_workbook(spark, input_dir, f"{tmp_path}/out")


def test_packed_documents_match_reference_sql(spark, tables_dir):
    index = workflows.billing_document_packs(spark, tables_dir).drop(
        "archive_path", "member_name"
    )
    assert_matches_sql(index, workflows_sql.PACKED_DOCUMENTS, tables_dir)


def test_packing_sanitizes_member_names_and_cleans_up_stale_archives(spark, tmp_path):
    # These synthetic file names attempt path traversal out of the archive directory.
    documents = {
        1: ("../../a.pdf", b"one"),
        2: ("..\\A.PDF", b""),
        3: ("/é/..", b"one"),
    }
    input_dir = write_tables(
        tmp_path / "in",
        submissions=[submission(n) for n in (1, 2, 3, 4)],
        fee_lines=[line(n) for n in (1, 2, 3, 4)],
        uploads=[
            upload(n, n, file_name=name, content=data)
            for n, (name, data) in documents.items()
        ],
    )
    for archive_bytes, archive_count in ((1000, 3), (10_000, 1)):
        packed = workflows.billing_document_packs(
            spark, input_dir, f"{tmp_path}/out", archive_bytes=archive_bytes
        )
        index = packed.orderBy("work_order_id").collect()
        paths = {Path(row.archive_path) for row in index}
        assert paths == set(tmp_path.rglob("*.zip")) and len(paths) == archive_count
        for row, (_, data) in zip(index, documents.values(), strict=True):
            assert zipfile.ZipFile(row.archive_path).read(row.member_name) == data
            assert not any(part in row.member_name for part in ("/", "\\", ".."))


def test_renumbering_starts_after_max_id_and_is_idempotent(spark, tmp_path):
    orders = [
        ("WO-000090", "A"),
        ("WO-000007", "B"),
        ("WO-000007", None),
        ("WO-000090", "D"),
    ]
    rows = [
        ledger_row(n, order_id, customer=name)
        for n, (order_id, name) in enumerate(orders * 2)
    ]
    input_dir = write_tables(
        tmp_path / "in", ledger=[*rows, ledger_row(99, "WO-000008")]
    )
    for _ in range(2):
        corrections = audits.work_order_renumbering(spark, input_dir, f"{tmp_path}/out")
    expected = [(None, 2, "WO-000091"), ("D", 2, "WO-000092")]
    assert_same_rows(
        corrections.select("customer", "line_count", "new_work_order_id"), expected
    )
    assert spark.read.parquet(f"{tmp_path}/out/id_corrections").count() == 2
