"""Tests for the workbook jobs against a file-by-file reference implementation in plain Python."""

import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise, zip_longest

import pyarrow.parquet as pq
import pytest

from feeledger.operators import sheets
from feeledger.plans import streams, workbooks
from feeledger.schemas import SHEET_HEADINGS
from feeledger.sources import xlsx
from feeledger.sources.stores import get_latest_run
from tests.builders import ledger_row, write_tables
from tests.compare import assert_same_rows, query
from tests.spreadsheets import build_workbook, pack_workbook, read_grid


@dataclass
class ParsedWorkbook:
    name: str
    site: int
    saved_at: datetime
    status: str
    headings: set[str]
    cells: dict[int, dict[str, str]]

    @property
    def rows(self) -> dict[int, dict]:
        return {
            row_num: parse_row(cells) for row_num, cells in sorted(self.cells.items())
        }


def as_text(value: str | float) -> str:
    return str(int(value) if isinstance(value, float) and value.is_integer() else value)


def parse_row(cells: dict[str, str]) -> dict:
    row = {name: cells.get(heading) for name, heading in SHEET_HEADINGS.items()}
    try:
        ts = datetime.fromisoformat(row["ts"] or "")
    except ValueError:
        ts = None
    match = re.fullmatch(r"-?[0-9]+", row["quantity"] or "")
    return row | {
        "ts": ts if ts and str(ts) == row["ts"] else None,
        "quantity": (
            int(match[0]) if match and -(2**63) <= int(match[0]) < 2**63 else None
        ),
        "notes": row["notes"] or "",
        "file_link": row["file_link"] or "",
    }


def parse_workbook(file: dict) -> ParsedWorkbook:
    metadata = file["source_file"], file["site_id"], file["saved_at"]
    try:
        grid = read_grid(file["content"])
    except zipfile.BadZipFile:
        return ParsedWorkbook(*metadata, "unreadable", set(), {})
    header_cells = sorted(grid.pop(1, {}).items(), reverse=True)
    columns = {as_text(heading): col for col, heading in header_cells}
    if "Work Order ID" not in columns:
        return ParsedWorkbook(*metadata, "not_a_ledger", set(), {})
    cells = {
        row_num: {
            heading: as_text(row[col]) for heading, col in columns.items() if col in row
        }
        for row_num, row in grid.items()
    }
    return ParsedWorkbook(*metadata, "ok", set(columns), cells)


def read_workbook_files(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/workbook_files.parquet").to_pylist()


def load_workbooks(tables_dir: str) -> list[ParsedWorkbook]:
    return [parse_workbook(file) for file in read_workbook_files(tables_dir)]


def group_workbooks_by_site(tables_dir: str) -> list[list[ParsedWorkbook]]:
    books_by_site = defaultdict(list)
    for book in sorted(
        load_workbooks(tables_dir), key=lambda book: (book.saved_at, book.name)
    ):
        if book.status == "ok":
            books_by_site[book.site].append(book)
    return list(books_by_site.values())


def sum_quantities(rows) -> int:
    return sum(row["quantity"] or 0 for row in rows)


def expected_merged_orders(tables_dir: str) -> list[tuple]:
    merged = {}
    for copies in group_workbooks_by_site(tables_dir):
        copy_counts = Counter()
        for book in copies:
            rows = book.rows.values()
            for order_id in {row["work_order_id"] for row in rows} - {None}:
                lines = [row for row in rows if row["work_order_id"] == order_id]
                copy_counts[order_id] += 1
                stats = (
                    len(lines),
                    sum_quantities(lines),
                    copy_counts[order_id],
                    book is not copies[-1],
                )
                merged[book.site, order_id] = (book.site, order_id, book.name, *stats)
    return list(merged.values())


def test_import_reads_all_rows_and_reports_skipped_files(spark, tables_dir, tmp_path):
    books = load_workbooks(tables_dir)
    assert_same_rows(
        workbooks.workbook_import(spark, tables_dir, str(tmp_path)),
        [
            (book.name, row_num, *row.values())
            for book in books
            for row_num, row in book.rows.items()
        ],
    )
    assert_same_rows(
        spark.read.parquet(get_latest_run(spark, f"{tmp_path}/skipped_files")).drop(
            "problem"
        ),
        [(book.name, book.status) for book in books if book.status != "ok"],
    )


def test_intake_report(spark, tables_dir):
    expected = []
    standard_headings = set(SHEET_HEADINGS.values())
    for book in load_workbooks(tables_dir):
        if book.status != "ok":
            expected.append((book.name, book.status, None, None, None, None, None))
            continue
        ids = [row["work_order_id"] for row in book.rows.values()]
        last_id = ids[-1] if ids else None
        id_part = [*(last_id or "").split("-"), ""][1] if ids else "0"
        next_id = (
            f"WO-{int(id_part) + 1:06d}"
            if re.fullmatch(r" *\+?[0-9]+ *", id_part)
            else None
        )
        drift = len(standard_headings - book.headings), len(
            book.headings - standard_headings
        )
        expected.append((book.name, "ok", len(ids), *drift, last_id, next_id))
    assert_same_rows(workbooks.workbook_intake_report(spark, tables_dir), expected)


def test_migration_appends_latest_copies_idempotently(spark, tables_dir, tmp_path):
    latest = sorted(
        (copies[-1] for copies in group_workbooks_by_site(tables_dir)),
        key=lambda b: b.name,
    )
    rows = [
        (book.name, row_num, *row.values())
        for book in latest
        for row_num, row in book.rows.items()
    ]
    [(existing_count, max_seq)] = query(
        tables_dir, "SELECT count(*), coalesce(max(ledger_seq), 0) FROM ledger"
    )
    expected = [
        (ledger_seq, *row) for ledger_seq, row in enumerate(rows, start=max_seq + 1)
    ]
    for _ in range(2):
        assert_same_rows(
            workbooks.workbook_migration(spark, tables_dir, str(tmp_path)), expected
        )
    history = spark.read.parquet(f"{tmp_path}/history")
    assert (
        history.filter("source_file IS NULL AND sheet_row IS NULL").count()
        == existing_count
    )


def test_migration_appends_new_sites_incrementally(spark, odd_dir, tmp_path):
    files = read_workbook_files(odd_dir)
    ledger = [ledger_row(5, "WO-000009")]
    initial_files = [file for file in files if file["site_id"] > 4]
    for name, input_files in {"early": initial_files, "all": files}.items():
        input_dir = write_tables(
            tmp_path / name, workbook_files=input_files, ledger=ledger
        )
        migrated = workbooks.workbook_migration(spark, input_dir, f"{tmp_path}/out")
    row_count = sum(
        len(copies[-1].cells) for copies in group_workbooks_by_site(odd_dir)
    )
    assert sorted(row.ledger_seq for row in migrated.collect()) == list(
        range(6, 6 + row_count)
    )


def test_copy_merge(spark, tables_dir):
    assert_same_rows(
        workbooks.workbook_copy_merge(spark, tables_dir),
        expected_merged_orders(tables_dir),
    )


def test_copy_merge_is_idempotent_and_independent_of_file_order(
    spark, odd_dir, tmp_path
):
    files = read_workbook_files(odd_dir)
    for run, input_files in enumerate([files[::3], files[1::3], files, files]):
        input_dir = write_tables(tmp_path / f"run{run}", workbook_files=input_files)
        merged = workbooks.workbook_copy_merge(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(merged, expected_merged_orders(odd_dir))
    rows = [row for book in load_workbooks(odd_dir) for row in book.rows.values()]
    quarantined = spark.read.parquet(f"{tmp_path}/out/rows_without_id")
    assert quarantined.count() == sum(row["work_order_id"] is None for row in rows) > 0


def test_copy_changes(spark, tables_dir):
    expected = []
    for copies in group_workbooks_by_site(tables_dir):
        for older, newer in pairwise(copies):
            row_pairs = zip_longest(older.rows.values(), newer.rows.values())
            for position, (old, new) in enumerate(row_pairs, start=1):
                change_key = newer.name, position, newer.site, older.name
                if old is None or new is None:
                    expected.append((*change_key, "added" if new else "removed", ""))
                elif old != new:
                    changed_columns = ",".join(
                        name for name in old if old[name] != new[name]
                    )
                    expected.append((*change_key, "changed", changed_columns))
    assert_same_rows(workbooks.workbook_copy_changes(spark, tables_dir), expected)


def test_union_by_heading_preserves_all_cells(spark, tables_dir, tmp_path):
    books = load_workbooks(tables_dir)
    rows = {
        (book.name, row_num): cells
        for book in books
        for row_num, cells in book.cells.items()
    }
    file_counts = Counter(heading for book in books for heading in book.headings)
    standard_headings = SHEET_HEADINGS.values()
    non_null = Counter(heading for cells in rows.values() for heading in cells)
    assert_same_rows(
        workbooks.workbook_union_by_heading(spark, tables_dir, str(tmp_path)),
        [
            (
                name,
                name in standard_headings,
                count,
                non_null[name],
                len(rows) - non_null[name],
            )
            for name, count in file_counts.items()
        ],
    )
    combined = spark.read.parquet(get_latest_run(spark, f"{tmp_path}/combined_rows"))
    headings = [field.metadata["heading"] for field in combined.schema.fields[2:]]
    assert sorted(headings) == sorted(file_counts)
    assert_same_rows(
        combined, [(*key, *map(cells.get, headings)) for key, cells in rows.items()]
    )


def test_union_by_heading_creates_one_column_per_heading(spark):
    count = 16_385
    headings_expr = f"transform(sequence(1, {count}), n -> 'Heading ' || n)"
    sheet_rows = spark.sql(
        f"SELECT 'a' AS source_file, 2L AS sheet_row, {headings_expr} AS headings, "
        f"map('Heading {count}', 'kept') AS cells"
    )
    combined = sheets.union_by_heading(
        sheet_rows, sheets.compute_heading_usage(sheet_rows)
    )
    assert sorted(combined.columns[2:]) == sorted(
        f"Heading {n + 1}" for n in range(count)
    )


def expected_site_summaries(tables_dir: str) -> list[tuple]:
    summaries = []
    for *_, book in group_workbooks_by_site(tables_dir):
        ids = [row["work_order_id"] for row in book.rows.values()]
        stats = len(ids), len(set(ids) - {None}), sum_quantities(book.rows.values())
        summaries.append(
            (book.site, book.name, book.saved_at, *stats, ids[-1] if ids else None)
        )
    return summaries


def test_stream_import_keeps_latest_copy_per_site(spark, tables_dir):
    assert_same_rows(
        streams.stream_workbook_import(spark, tables_dir),
        expected_site_summaries(tables_dir),
    )


def test_folder_import_discovers_hidden_nested_and_empty_files(spark, tmp_path):
    book = build_workbook([["Work Order ID"], ["WO-000007"]])
    folder = tmp_path / "50% of sites"
    for name, content in {
        "_a.xlsx": book,
        "año/.b #1.xlsx": book,
        "empty.xlsx": b"",
    }.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    imported = workbooks.workbook_import(
        spark, "", f"{tmp_path}/out", folder=str(folder)
    )
    assert_same_rows(
        imported.select("source_file", "work_order_id"),
        [("_a.xlsx", "WO-000007"), ("año/.b #1.xlsx", "WO-000007")],
    )
    skipped = spark.read.parquet(get_latest_run(spark, f"{tmp_path}/out/skipped_files"))
    assert_same_rows(skipped.drop("problem"), [("empty.xlsx", "unreadable")])


def test_read_first_sheet_parses_cells_from_third_party_writers():
    strings = "<si><r><t>bold </t></r><r><t>plain</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows = """
        <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>1.50</v></c><c><v>1E-7</v></c></row>
        <row r="5"><c r="AB5"><v>9007199254740993</v></c><c><v>0.10000000000000001</v></c></row>
        <row><c t="str"><f>A1</f><v>_xD83D__xDCE6_</v></c><c><v>1.2E+3</v></c><c/></row>"""
    assert xlsx.read_first_sheet(pack_workbook(rows, strings)) == {
        1: {1: "bold plain", 3: "1.5", 4: "0.0000001"},
        5: {28: "9007199254740993", 29: "0.1"},
        6: {1: "📦", 2: "1200"},
    }


# Each sheet is intentionally malformed for this test.
@pytest.mark.parametrize(
    "rows",
    [
        "<row><c><v>1</v></c></row><row>",
        '<row><c t="s"><v>3</v></c></row>',
        "<row><c><v>many</v></c></row>",
        "<row><c><v>1E+999999999</v></c></row>",
        '<row r="99999999999999999999"><c><v>1</v></c></row>',
    ],
)
def test_malformed_sheets_raise_read_errors(rows):
    with pytest.raises(xlsx.READ_ERRORS):
        xlsx.read_first_sheet(pack_workbook(rows))
