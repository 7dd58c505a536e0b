"""Jobs that maintain the stored ledger and its derived tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.fees import total_quantity
from feeledger.functions.times import month_start
from feeledger.operators import reports
from feeledger.sources.ledger import Ledger
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.stores import UpsertTable, resolve_output_folder, publish_copy
from feeledger.sources.tables import Tables


def ledger_init(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an empty ledger at ``out_dir/ledger`` if it does not already exist.

    Returns a summary of each batch in the ``ledger`` table, with its source and stored row counts.
    """
    ledger = Ledger(spark, f"{resolve_output_folder(spark, out_dir)}/ledger").create()
    stored_counts = (
        ledger.scan().groupBy("batch_id").agg(F.count("*").alias("stored_rows"))
    )
    source_batches = _summarize_batches(Tables(spark, tables_dir).ledger)
    return source_batches.join(stored_counts, "batch_id", "left").fillna(
        0, ["stored_rows"]
    )


def ledger_append(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new batches from the ``ledger`` table to ``out_dir/ledger`` without modifying them.

    Returns a summary of each appended batch.
    """
    ledger = Ledger(spark, f"{resolve_output_folder(spark, out_dir)}/ledger").create()
    existing_batch_ids = set(ledger.batch_ids())
    ledger.append_batches(Tables(spark, tables_dir).ledger)
    return _summarize_batches(
        ledger.scan(sorted(set(ledger.batch_ids()) - existing_batch_ids))
    )


def ledger_scan(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Read the full ledger at ``ledger_dir`` using its declared schema.

    If ``ledger_dir`` is omitted, first writes the ``ledger`` table and then reads it back.
    """
    ledger = Ledger(spark, resolve_output_folder(spark, ledger_dir))
    if ledger_dir is None:
        ledger.append_batches(Tables(spark, tables_dir).ledger)
    return ledger.scan()


def ledger_append_and_scan(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Load the ``ledger`` table into ``out_dir/ledger`` and read back the full ledger.

    The load is split into ``runs`` of complete batches, so a failure loses at most one run.
    The last append and ledger creation are repeated to simulate a retry; both must be idempotent.
    """
    source = Tables(spark, tables_dir).ledger
    ledger = Ledger(spark, f"{resolve_output_folder(spark, out_dir)}/ledger").create()
    batch_ranges = split_batch_ranges(source, runs)
    for first, last in batch_ranges + batch_ranges[-1:]:
        ledger.append_batches(source.filter(_in_batch_range(first, last)))
    return ledger.create().scan()


def ledger_compaction(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Compact small ledger batches into monthly partitions, so billing scans only one month.

    The copy in ``out_dir/monthly_ledger`` is published only if its rows match the source, which
    is never modified. The rewrite is skipped if the ledger is unchanged. Returns a monthly summary.
    """
    ledger_with_month = Tables(spark, tables_dir, ledger_dir).ledger.withColumn(
        "month_start", month_start(F.col("ts"))
    )
    path = f"{resolve_output_folder(spark, out_dir)}/monthly_ledger"
    monthly_ledger = publish_copy(ledger_with_month, path, "month_start")
    return monthly_ledger.groupBy("month_start").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.min("ledger_seq").alias("first_ledger_seq"),
        F.max("ledger_seq").alias("last_ledger_seq"),
        total_quantity().alias("total_quantity"),
    )


def fee_totals_upsert(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    runs: int = 3,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Incrementally upsert daily quantities per fee into ``out_dir/fee_totals``.

    Only batches after the last merged batch are read. They are merged in several ``runs``, each
    committed before the next begins, so an interrupted job resumes from its last commit.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/fee_totals"
    totals_table = UpsertTable(spark, path, schemas.FEE_TOTALS, reports.FEE_DAY_KEY)
    pending_rows = Tables(spark, tables_dir, ledger_dir).ledger
    if merged_batch_ids := totals_table.batch_ids():
        pending_rows = pending_rows.filter(F.col("batch_id") > merged_batch_ids[-1])
    for first, last in split_batch_ranges(pending_rows, runs):
        with scratch_scope(spark):
            new_totals = materialize(
                reports.compute_daily_fee_totals(
                    pending_rows.filter(_in_batch_range(first, last))
                )
            )
            totals_table.upsert(
                reports.merge_fee_totals(
                    totals_table.read(keys_of=new_totals), new_totals
                ),
                last,
            )
    return totals_table.read()


def split_batch_ranges(ledger: DataFrame, runs: int) -> list[tuple[int, int]]:
    """Split the batch IDs evenly into at most ``runs`` inclusive ``(first, last)`` ranges."""
    batch_ids = sorted(
        row.batch_id for row in ledger.select("batch_id").distinct().collect()
    )
    offsets = sorted({len(batch_ids) * run // runs for run in range(runs + 1)})
    return [
        (batch_ids[start], batch_ids[end - 1])
        for start, end in zip(offsets, offsets[1:])
    ]


def _summarize_batches(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.min("ledger_seq").alias("first_ledger_seq"),
        F.max("ledger_seq").alias("last_ledger_seq"),
    )


def _in_batch_range(first: int, last: int) -> Column:
    return F.col("batch_id").between(first, last)
