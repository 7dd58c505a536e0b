"""Work order intake jobs: validation, ID assignment and posting to the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.times import month_number
from feeledger.operators import (
    baskets,
    catalogs,
    orders,
    submission_reviews,
    validation,
)
from feeledger.operators.joins import lookup
from feeledger.plans.feeds import create_order_feed, post_submissions
from feeledger.sources.ledger import OrderFeed
from feeledger.sources.scratch import scratch_scope
from feeledger.sources.stores import resolve_output_folder, publish
from feeledger.sources.tables import Tables


def submit_work_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate a batch of submissions and append the accepted orders to the ledger.

    Orders are numbered by submission time, continuing from the ledger's last row. Each produces one
    row per fee line, linked to its latest upload. The first run copies the ``ledger`` table to
    ``out_dir/ledger``. Each run then appends the accepted orders not yet posted, including
    corrected ones, as one batch, and writes new rejects to ``out_dir/rejected_submissions``.
    Returns the new batch or, if nothing was added, the latest batch containing any of these orders.
    """
    feed = create_order_feed(
        spark, resolve_output_folder(spark, out_dir), "submissions"
    )
    return post_submissions(Tables(spark, tables_dir), feed).select(*orders.LEDGER_ROW)


def submit_nested_baskets(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Submit orders that arrive with their three department baskets nested.

    Appends to ``out_dir/ledger``, which is created if absent, and to
    ``out_dir/rejected_basket_orders``. Returns the new ledger rows.
    """
    tables = Tables(spark, tables_dir)
    feed = create_order_feed(
        spark, resolve_output_folder(spark, out_dir), "basket_orders"
    )
    feed.ledger.create()
    with scratch_scope(spark):
        batch = feed.post(
            orders.prepare_basket_orders(tables.basket_orders, tables.catalogs)
        )
    return feed.ledger.read(batch).select(*orders.LEDGER_ROW)


def submit_in_batches(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Submit orders in monthly batches by arrival time, keeping IDs contiguous.

    Each month is a separate run that relies only on persisted state, so the job can be resumed
    after any month. The last month runs twice to simulate a retry after a late failure.
    Returns one row per stored order with its batch, ID and ledger position.
    """
    tables = Tables(spark, tables_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    arrival_months = tables.submissions.select(
        month_number(F.col("arrived_at"))
    ).distinct()
    months = sorted(month for (month,) in arrival_months.collect())
    ledger = create_order_feed(spark, out_dir, "submissions").ledger.create()
    for month in months + months[-1:]:
        submit_month(tables, month, create_order_feed(spark, out_dir, "submissions"))
    return (
        ledger.read()
        .filter("feed = 'submissions'")
        .groupBy("submission_id", "batch_id", "work_order_id")
        .agg(
            F.min("ledger_seq").alias("first_ledger_seq"),
            F.count("*").alias("line_count"),
        )
    )


def submit_month(tables: Tables, month: int, feed: OrderFeed) -> None:
    """Post the submissions that arrived in ``month`` (YYYYMM), using it as the batch ID."""
    start = f"make_timestamp_ntz({month // 100}, {month % 100}, 1, 0, 0, 0)"
    submissions = tables.submissions.filter(
        f"arrived_at >= {start} AND arrived_at < {start} + INTERVAL 1 MONTH"
    )
    with scratch_scope(tables.spark):
        validated = orders.prepare_selected_submissions(
            submissions, tables.fee_lines, tables.uploads, tables.catalogs
        )
        feed.post(validated, batch_id=month)


def validate_submissions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each submission a status (ok or its first failure) without modifying the ledger.

    Publishes ``out_dir/verdicts``, partitioned by outcome (accepted or rejected).
    """
    outcome = F.when(F.col("status") == validation.OK, "accepted").otherwise("rejected")
    validated = get_validated_submissions(Tables(spark, tables_dir)).withColumn(
        "outcome", outcome
    )
    stored = publish(
        validated, f"{resolve_output_folder(spark, out_dir)}/verdicts", ["outcome"]
    )
    return stored.select(
        "submission_id", "customer", "reference_number", "line_count", "status"
    )


def get_validated_submissions(tables: Tables) -> DataFrame:
    """Return all submissions with their line count and validation status."""
    return validation.validate_submissions(
        tables.submissions, tables.fee_lines, tables.catalogs
    )


def catalog_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated pick lists: customers, each department's fees and all fees.

    Each list is one partition of ``out_dir/pick_lists``.
    """
    lists = catalogs.pick_lists(Tables(spark, tables_dir).catalogs)
    stored = publish(
        lists, f"{resolve_output_folder(spark, out_dir)}/pick_lists", ["list_name"]
    )
    return stored.select(*lists.columns)


def submission_check_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every validation check result for each submission, not just the first failure."""
    tables = Tables(spark, tables_dir)
    checked = validation.check_submissions(
        tables.submissions, tables.fee_lines, tables.catalogs
    )
    return checked.select("submission_id", *validation.CHECK_FLAGS)


def fee_line_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each order's fee lines in ledger order and flag those that fail validation."""
    tables = Tables(spark, tables_dir)
    return submission_reviews.check_fee_lines(tables.fee_lines, tables.fee_catalog)


def basket_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each order's fee lines per department as the clerk saw them before submitting."""
    return baskets.basket_contents(Tables(spark, tables_dir).fee_lines)


def fee_label_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the closest catalog label for each misspelled fee, for correcting rejects in bulk."""
    tables = Tables(spark, tables_dir)
    return submission_reviews.suggest_fee_label_repairs(
        tables.fee_lines, tables.fee_catalog
    )


def repaired_submissions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the suggested fee labels and revalidate the affected submissions.

    Publishes the corrected lines as ``out_dir/repaired_fee_lines`` for review. Nothing is posted.
    """
    tables = Tables(spark, tables_dir)
    repaired = submission_reviews.repair_lines(tables.fee_lines, tables.fee_catalog)
    lines = publish(
        repaired, f"{resolve_output_folder(spark, out_dir)}/repaired_fee_lines"
    )
    repair_counts = lines.groupBy("submission_id").agg(
        F.count("typed_fee").alias("repaired_lines")
    )
    affected = lookup(tables.submissions, repair_counts, ["submission_id"])
    validated = validation.validate_submissions(affected, lines, tables.catalogs)
    return validated.select("submission_id", "line_count", "repaired_lines", "status")


def daily_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily submission and fee line counts by status to monitor intake quality."""
    return submission_reviews.compute_daily_reject_rates(
        get_validated_submissions(Tables(spark, tables_dir))
    )


def rejected_order_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which rejects were later accepted under the same reference and which stay unbilled."""
    return submission_reviews.find_recovered_rejects(
        get_validated_submissions(Tables(spark, tables_dir))
    )
