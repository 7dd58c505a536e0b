"""Tests for workbook export, verified with an independent XLSX reader."""

import tracemalloc
from collections import defaultdict
from itertools import batched
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feeledger.functions.cells import build_header_xml
from feeledger.plans import workbooks
from feeledger.schemas import SHEET_HEADINGS
from feeledger.sources import workbooks as workbook_files
from feeledger.sources import xlsx
from feeledger.sources.tables import Tables
from tests.builders import ledger_row, write_tables
from tests.compare import assert_same_rows
from tests.spreadsheets import read_grid


def chunks(tables_dir: str, key_fn, chunk_size: int) -> dict[tuple, tuple[dict, ...]]:
    groups = defaultdict(list)
    for row in (
        pq.read_table(f"{tables_dir}/ledger.parquet").sort_by("ledger_seq").to_pylist()
    ):
        groups[key_fn(row)].append(row)
    return {
        (group_key, chunk_number): chunk
        for group_key, rows in groups.items()
        for chunk_number, chunk in enumerate(batched(rows, chunk_size), start=1)
    }


def to_grid(rows) -> dict[int, dict]:
    grid = {1: dict(enumerate(SHEET_HEADINGS.values()))}
    for row_num, row in enumerate(rows, start=2):
        values = [row[name] for name in SHEET_HEADINGS]
        values[0] = row["ts"] and str(row["ts"])
        grid[row_num] = {
            col: value for col, value in enumerate(values) if value not in (None, "")
        }
    return grid


@pytest.mark.parametrize(
    ("tables", "size"), [("small_dir", 1_048_575), ("odd_dir", 40)]
)
def test_export_writes_rows_per_customer_in_ledger_order(
    spark, request, tiny_slices, tmp_path, tables, size
):
    tables_dir = request.getfixturevalue(tables)
    expected = chunks(tables_dir, lambda row: row["customer"], size)
    ledger = Tables(spark, tables_dir).ledger
    manifest = workbook_files.export_workbooks(
        ledger, str(tmp_path), ["customer"], size
    ).collect()
    assert (
        len({entry.path.lower() for entry in manifest})
        == len(manifest)
        == len(expected)
    )
    for entry in manifest:
        rows = expected[entry.customer, entry.chunk]
        assert read_grid(Path(entry.path).read_bytes()) == to_grid(rows)
        assert entry.row_count == len(rows)
        assert entry.first_ledger_seq == rows[0]["ledger_seq"]
        assert entry.last_ledger_seq == rows[-1]["ledger_seq"]
        assert entry.total_quantity == sum(row["quantity"] or 0 for row in rows)


def test_export_rerun_overwrites_output_and_preserves_unrelated_files(spark, tmp_path):
    out = tmp_path / "out"
    (out / "workbooks").mkdir(parents=True)
    (out / "workbooks" / "mine.txt").write_text("keep")
    for quantity in (1, 2):
        rows = [ledger_row(1, "WO-000001", quantity=quantity)]
        input_dir = write_tables(tmp_path / str(quantity), ledger=rows)
        manifest = workbooks.workbook_export(
            spark, input_dir, str(out), ["department", "customer"]
        )
    [entry] = manifest.collect()
    assert (entry.department, entry.customer) == ("Shipping", "ACE100")
    assert read_grid(Path(entry.path).read_bytes()) == to_grid(rows)
    assert set((out / "workbooks").iterdir()) == {
        out / "workbooks" / "mine.txt",
        Path(entry.path),
    }
    assert {path.name for path in out.iterdir()} == {"workbooks", "manifest"}


def test_export_rerun_renames_stale_group_and_chunk_workbooks(spark, tmp_path):
    unrelated_file = tmp_path / "out" / "workbooks" / "ledger_mine.xlsx"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    for run, customers in enumerate(
        (["ACE100", "ACE100", "Typo"], ["ACE100", "ZED300"])
    ):
        rows = [
            ledger_row(n, "WO-000001", customer=name)
            for n, name in enumerate(customers)
        ]
        ledger = Tables(spark, write_tables(tmp_path / str(run), ledger=rows)).ledger
        manifest = workbook_files.export_workbooks(
            ledger, f"{tmp_path}/out", ["customer"], 1
        )
    assert set(tmp_path.rglob("*.xlsx")) == {
        unrelated_file,
        *(Path(row.path) for row in manifest.collect()),
    }
    assert len(list(tmp_path.rglob("*.xlsx.old"))) == 2


@pytest.mark.parametrize(
    ("tables", "size"),
    [("medium_dir", 1_048_575), ("odd_dir", 100), ("empty_dir", 100)],
)
def test_archive_round_trips_all_values(spark, request, tables, size):
    tables_dir = request.getfixturevalue(tables)

    def normalize_blank(name: str, value):
        if name in ("notes", "file_link"):
            return value or ""
        return None if value == "" else value

    months = chunks(
        tables_dir, lambda row: f"{row['ts']:%Y-%m}" if row["ts"] else "undated", size
    )
    assert_same_rows(
        workbooks.workbook_monthly_archive(spark, tables_dir, rows_per_sheet=size),
        [
            (
                *chunk_key,
                row_num,
                *(normalize_blank(name, row[name]) for name in SHEET_HEADINGS),
            )
            for chunk_key, rows in months.items()
            for row_num, row in enumerate(rows, start=2)
        ],
    )


def test_archive_preserves_special_characters_and_empty_rows(spark, tmp_path):
    text = (
        "".join(map(chr, [*range(0x300), 0x2028, 0xFFFE, 0xFFFF, 0x1F4E6]))
        + "__x005F_x0041_"
    )
    rows = [ledger_row(1, "WO-000001", notes=text, quantity=-(2**63))]
    input_dir = write_tables(tmp_path, ledger=[*rows, {"ledger_seq": 2, "batch_id": 1}])
    archived = workbooks.workbook_monthly_archive(spark, input_dir)
    assert_same_rows(
        archived.select("period", "sheet_row", "notes", "quantity"),
        [("2024-05", 2, text, -(2**63)), ("undated", 2, "", None)],
    )


def test_archive_raises_on_missing_file(spark, odd_dir, monkeypatch):
    read_exported = workbook_files.read_exported
    monkeypatch.setattr(
        workbook_files,
        "read_exported",
        lambda *args: read_exported(*args).filter("period <> 'undated'"),
    )
    with pytest.raises(ValueError, match="does not match"):
        workbooks.workbook_monthly_archive(spark, odd_dir)


def test_sheet_above_zip64_threshold_round_trips(monkeypatch):
    monkeypatch.setattr(xlsx, "_PLAIN_ZIP_BYTES", 500)
    rows = (
        f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>'.encode() for n in range(1, 100)
    )
    assert read_grid(xlsx.write_workbook(rows)) == {n: {0: n} for n in range(1, 100)}


def long_rows(row_nums: range) -> list[bytes]:
    template = (
        '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{0:01000}</t></is></c></row>'
    )
    return [template.format(row_num).encode() for row_num in row_nums]


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_sheet_write_streams_batches_with_bounded_memory(tmp_path):
    mock_df, consumed = Mock(), []
    workbook_files._save_files(mock_df, lambda name: open(tmp_path / name, "wb"))
    write_udf = mock_df.mapInArrow.call_args.args[0]

    def iter_batches():
        for start_row in range(2, 30_002, 500):
            consumed.append(start_row)
            row_nums = range(start_row, start_row + 500)
            file_names = ["long.xlsx" if row_num == 2 else None for row_num in row_nums]
            yield pa.record_batch(
                {
                    "file_name": file_names,
                    "markup": long_rows(row_nums),
                    "sheet_row": row_nums,
                }
            )

    progress, peak_bytes = measure_peak_memory(
        lambda: [(len(consumed), len(batch)) for batch in write_udf(iter_batches())]
    )
    assert peak_bytes < 10 << 20
    assert progress == [(count, 500) for count in range(1, 61)]
    assert list(read_grid((tmp_path / "long.xlsx").read_bytes())) == list(
        range(1, 30_002)
    )


def test_large_sheet_read_uses_bounded_memory(spark, monkeypatch):
    header_xml = build_header_xml([workbook_files.ID_HEADING]).encode()
    content = xlsx.write_workbook([header_xml, *long_rows(range(2, 40_002))])
    mock_spread = Mock()
    monkeypatch.setattr(workbook_files, "spread", mock_spread)
    workbook_files.read_sheets(
        spark.createDataFrame([], "source_file string, content binary")
    )
    read_udf = mock_spread.return_value.mapInArrow.call_args.args[0]
    batch = pa.record_batch({"source_file": ["long.xlsx"], "content": [content]})
    record_count, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, read_udf([batch])))
    )
    assert record_count == 40_001 and peak_bytes < 25 << 20


def test_read_first_sheet_sorts_and_deduplicates_rows():
    unsorted_rows = enumerate([3, 1, 3, 2])
    rows = (
        f'<row r="{n}"><c><v>{value}</v></c></row>'.encode()
        for value, n in unsorted_rows
    )
    actual = xlsx.read_first_sheet(xlsx.write_workbook(rows))
    assert list(actual.items()) == [(1, {1: "1"}), (2, {1: "3"}), (3, {1: "2"})]
