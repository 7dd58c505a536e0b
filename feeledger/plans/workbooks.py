"""Jobs that import, export and reconcile spreadsheet ledgers.

A ledger workbook is a readable XLSX file whose first sheet has the heading "Work Order ID" in its
first row. Any other file is reported by name and skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.cells import normalize_text_columns
from feeledger.functions.times import month_label
from feeledger.operators import sheets
from feeledger.operators.checksums import checksum, row_hash, rows_digest
from feeledger.operators.numbering import assign_ledger_seq
from feeledger.operators.orders import union_ledgers
from feeledger.sources import workbooks
from feeledger.sources.scratch import materialize
from feeledger.sources.stores import (
    BatchTable,
    GroupUpsertTable,
    resolve_output_folder,
    publish,
)
from feeledger.sources.tables import Tables

IMPORTED_ROW = ("source_file", "sheet_row", *schemas.LEDGER_VALUES.names)


def workbook_import(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load ledger workbooks into one typed table, recording each row's source file and position.

    Reads the files under ``folder`` if given, otherwise the ``workbook_files`` table. Publishes
    ``out_dir/imported_rows`` and ``out_dir/skipped_files``.
    """
    tables = Tables(spark, tables_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    sheet_records = _materialize_sheets(
        workbooks.read_workbook_folder(spark, folder)
        if folder
        else tables.workbook_files
    )
    publish(sheets.get_skipped_files(sheet_records), f"{out_dir}/skipped_files")
    return publish(
        sheets.parse_ledger_rows(sheet_records).select(*IMPORTED_ROW),
        f"{out_dir}/imported_rows",
    )


def workbook_export(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    by: Sequence[str] = ("customer",),
    ledger_dir: str | None = None,
) -> DataFrame:
    """Export each customer's ledger rows to workbooks and return the file manifest.

    ``by`` overrides the grouping columns. A group too large for one sheet is split across files.
    """
    ledger = Tables(spark, tables_dir, ledger_dir).ledger
    return workbooks.export_workbooks(ledger, resolve_output_folder(spark, out_dir), by)


def workbook_monthly_archive(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    rows_per_sheet: int = workbooks.ROWS_PER_SHEET,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Archive the ledger as monthly workbooks and verify the archive by reading every cell back.

    Returns the rows read from the files. Raises ``ValueError`` if they differ from the ledger.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    period = F.coalesce(month_label(F.col("ts")), F.lit("undated"))
    values_hash = row_hash(schemas.LEDGER_VALUES.names).alias("values")
    ledger = Tables(spark, tables_dir, ledger_dir).ledger.withColumns(
        normalize_text_columns()
    )
    ledger_with_period = ledger.select("*", period.alias("period"), values_hash)
    numbered_rows = workbooks.assign_sheet_rows(
        ledger_with_period, ["period"], rows_per_sheet
    )
    digest = rows_digest(["sheet_row", "values"]).alias("digest")
    manifest = workbooks.write_workbooks(numbered_rows, out_dir, ["period"], digest)

    files = workbooks.read_exported(
        spark, out_dir, manifest.select("period", "chunk", "path")
    )
    parsed_rows = sheets.parse_ledger_rows(
        workbooks.read_sheets(files, keep_empty_rows=True)
    )
    position_cols = ["period", "chunk", "sheet_row"]
    archived_rows = materialize(
        parsed_rows.select(*position_cols, *schemas.LEDGER_VALUES.names)
    )
    actual_digests = (
        archived_rows.select(*position_cols, values_hash)
        .groupBy("period", "chunk")
        .agg(digest)
    )
    if checksum(actual_digests) != checksum(manifest.select(*actual_digests.columns)):
        raise ValueError(f"the archive in {out_dir} does not match the ledger")
    return archived_rows


def workbook_migration(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each site's latest workbook to the ledger history, with file and row lineage.

    ``out_dir/history`` holds the existing and migrated rows; only migrated rows are returned. Each
    site is migrated once, so reruns add only new sites. Sites number their orders independently,
    so the history is for reference only and should not be used to assign new IDs.
    """
    tables = Tables(spark, tables_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    history_table = BatchTable(spark, f"{out_dir}/history", schemas.MIGRATED_LEDGER)
    sheet_records = _materialize_sheets(tables.workbook_files)
    publish(sheets.get_skipped_files(sheet_records), f"{out_dir}/skipped_files")

    files_to_migrate = history_table.unseen(
        sheets.get_latest_copies(sheets.get_ledger_files(sheet_records)), "site_id"
    )
    site_rows = sheets.parse_ledger_rows(sheet_records).join(
        files_to_migrate.select("source_file"), "source_file", "left_semi"
    )
    site_rows = materialize(site_rows.select("site_id", *IMPORTED_ROW))
    is_first_run = not history_table.batch_ids()
    existing_rows = tables.ledger if is_first_run else history_table.read()
    last_seq = existing_rows.selectExpr("coalesce(max(ledger_seq), 0)").first()[0]
    rows_to_append = assign_ledger_seq(
        site_rows, last_seq, ["source_file", "sheet_row"]
    )
    if is_first_run:
        rows_to_append = union_ledgers(
            existing_rows.withColumnRenamed("batch_id", "ledger_batch_id"),
            rows_to_append,
        )
    history_table.append(rows_to_append, history_table.next_batch_id())
    return (
        history_table.read()
        .filter("source_file IS NOT NULL")
        .select("ledger_seq", *IMPORTED_ROW)
    )


def workbook_copy_merge(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each site's workbook copies, keeping the latest edits and restoring missing orders.

    Each run reads only unprocessed files and upserts each order's rows as a group into
    ``out_dir/merged_rows``. Rows without an ID are quarantined in ``out_dir/rows_without_id``.
    Returns one row per merged order.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    staging_table = BatchTable(spark, f"{out_dir}/opened_files", schemas.SITE_SHEETS)
    quarantine_table = BatchTable(
        spark, f"{out_dir}/rows_without_id", schemas.SITE_ROWS
    )
    merged_table = GroupUpsertTable(
        spark, f"{out_dir}/merged_rows", schemas.MERGED_SITE_ROWS, sheets.SITE_ORDER_KEY
    )
    new_files = staging_table.unseen(
        Tables(spark, tables_dir).workbook_files, "source_file"
    )
    staging_table.append(
        workbooks.read_sheets(new_files), staging_table.next_batch_id()
    )

    # More than one batch is pending only if an earlier run was interrupted.
    for batch_id in sorted(
        set(staging_table.batch_ids()) - set(merged_table.batch_ids())
    ):
        site_rows = sheets.parse_ledger_rows(staging_table.read([batch_id])).select(
            *schemas.SITE_ROWS.names
        )
        quarantine_table.append(site_rows.filter("work_order_id IS NULL"), batch_id)
        rows_with_id = site_rows.filter("work_order_id IS NOT NULL")
        merged_table.upsert(
            sheets.merge_copies(merged_table.read(keys_of=rows_with_id), rows_with_id),
            batch_id,
        )
    return sheets.summarize_merge(
        merged_table.read(), sheets.get_ledger_files(staging_table.read())
    )


def workbook_copy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff successive copies of each site's workbook to find added, removed and modified rows."""
    return sheets.diff_copies(
        _materialize_sheets(Tables(spark, tables_dir).workbook_files)
    )


def workbook_intake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each file is a usable ledger, along with its next work order ID."""
    return sheets.build_intake_report(
        workbooks.read_sheets(Tables(spark, tables_dir).workbook_files)
    )


def workbook_union_by_heading(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union workbooks by heading to handle schema drift, preserving site-specific columns.

    Publishes ``out_dir/combined_rows`` with all cells as strings. Returns usage stats per heading.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sheet_records = _materialize_sheets(Tables(spark, tables_dir).workbook_files)
    heading_usage = publish(
        sheets.compute_heading_usage(sheet_records), f"{out_dir}/heading_usage"
    )
    publish(
        sheets.union_by_heading(sheet_records, heading_usage),
        f"{out_dir}/combined_rows",
    )
    return heading_usage


def _materialize_sheets(files: DataFrame) -> DataFrame:
    return materialize(workbooks.read_sheets(files))
