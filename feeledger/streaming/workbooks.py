"""Streaming ingestion of site workbooks, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger import schemas
from feeledger.functions.fees import total_quantity
from feeledger.operators import sheets
from feeledger.session import run_concurrently
from feeledger.sources.scratch import materialize
from feeledger.sources.stores import BatchTable, GroupUpsertTable, UpsertTable
from feeledger.sources.workbooks import read_sheets
from feeledger.streaming.runner import start_foreach_batch


def stream_workbook_import(
    files_df: DataFrame,
    site_rows_table: GroupUpsertTable,
    skipped_table: BatchTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Replace a site's rows in ``site_rows_table`` whenever a newer ledger workbook arrives for it.

    Each site also has a marker row with a null ``sheet_row`` that represents the file itself, so an
    empty workbook still replaces the previous rows.
    """
    version_key = list(sheets.COPY_ORDER)
    current_files_table = UpsertTable(
        files_df.sparkSession,
        f"{checkpoint_dir}/current_files",
        schemas.SITE_FILES,
        ["site_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = sheets.get_ledger_files(batch_df)
        latest_df = sheets.get_latest_copies(
            current_files_table.read(before=batch_id, keys_of=incoming_df).unionByName(
                incoming_df
            )
        )
        updated_files_df = materialize(
            latest_df.join(incoming_df, version_key, "left_semi")
        )
        rows_df = sheets.parse_ledger_rows(batch_df).join(
            updated_files_df, version_key, "left_semi"
        )
        run_concurrently(
            files_df.sparkSession,
            lambda: site_rows_table.upsert(
                rows_df.unionByName(updated_files_df, allowMissingColumns=True),
                batch_id,
            ),
            lambda: current_files_table.upsert(updated_files_df, batch_id),
            lambda: skipped_table.append(sheets.get_skipped_files(batch_df), batch_id),
        )

    sheet_records_df = read_sheets(files_df.dropDuplicates(version_key))
    return start_foreach_batch(
        sheet_records_df, process_batch, checkpoint_dir, trigger_interval
    )


def summarize_sites(site_rows_df: DataFrame) -> DataFrame:
    """Summarize each site's current file: row and order counts, quantity and last work order ID."""
    return site_rows_df.groupBy("site_id", "source_file", "saved_at").agg(
        F.count("sheet_row").alias("row_count"),
        F.count_distinct("work_order_id").alias("order_count"),
        total_quantity().alias("total_quantity"),
        F.max_by("work_order_id", "sheet_row").alias("last_work_order_id"),
    )
