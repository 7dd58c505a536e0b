"""Streaming jobs for submissions, which are deduplicated however late a duplicate arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger.functions.text import has_text
from feeledger.operators.attachments import with_link
from feeledger.operators.numbering import ARRIVAL_ORDER
from feeledger.operators.orders import ValidatedOrders
from feeledger.operators.scans import row_count, scan
from feeledger.sources.ledger import OrderFeed
from feeledger.sources.stores import BatchTable, UpsertTable
from feeledger.streaming.runner import start_foreach_batch

REFERENCE_KEY = ("customer", "reference_number")


def stream_submissions_to_ledger(
    submissions_df: DataFrame,
    prepare_orders: Callable[[DataFrame], ValidatedOrders],
    feed: OrderFeed,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate, number and append submissions to the ledger in arrival order.

    ``prepare_orders`` looks up a micro-batch's lines, as ``orders.prepare_selected_submissions``
    does, so they must exist by the time their submission arrives. The stream is stateless: the
    ledger handles deduplication.
    """
    feed.ledger.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        feed.post(prepare_orders(batch_df), ARRIVAL_ORDER)

    return start_foreach_batch(
        submissions_df, process_batch, checkpoint_dir, trigger_interval
    )


def stream_reference_reuse(
    submissions_df: DataFrame,
    warnings_table: BatchTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a row to ``warnings_table`` whenever a customer's reference number is reused.

    A streaming aggregation tracks each reference's first use and running count. Each micro-batch
    contains the new submissions and their updated totals; ``use_number`` is the total minus the
    number of later uses in the batch.
    """
    uses_df = (
        submissions_df.filter(
            F.col("customer").isNotNull() & has_text("reference_number")
        )
        .select(*ARRIVAL_ORDER, *REFERENCE_KEY)
        .dropDuplicates(["submission_id"])
    )
    usage_stats = F.struct(
        F.count("*").alias("uses"), F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
    )
    totals_df = (
        uses_df.groupBy(*REFERENCE_KEY)
        .agg(usage_stats.alias("so_far"))
        .filter("so_far.uses > 1")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reused_df = (
            scan(
                batch_df.filter("so_far IS NULL").drop("so_far"),
                ARRIVAL_ORDER,
                by=REFERENCE_KEY,
            )
            .after(later_uses=row_count())
            .join(
                batch_df.filter("so_far IS NOT NULL").select(*REFERENCE_KEY, "so_far")
            )
            .selectExpr(
                "submission_id",
                *REFERENCE_KEY,
                "so_far.first.submission_id AS first_submission_id",
                "so_far.uses - later_uses AS use_number",
            )
        )
        warnings_table.append(reused_df.filter("use_number > 1"), batch_id)

    combined_df = uses_df.unionByName(totals_df, allowMissingColumns=True)
    return start_foreach_batch(
        combined_df,
        process_batch,
        checkpoint_dir,
        trigger_interval,
        output_mode="update",
    )


def stream_link_attachments(
    submissions_df: DataFrame,
    uploads_df: DataFrame,
    links_table: UpsertTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each submission's latest upload into ``links_table``, whichever arrives first.

    A stream-stream join would keep every upload in state. Aggregating the union instead keeps one
    entry per submission, which also buffers an upload that arrives early. File content is never
    read.
    """
    upload_metadata_df = (
        uploads_df.filter("submission_id IS NOT NULL")
        .select("submission_id", "upload_id", "uploaded_at", "file_name")
        .dropDuplicates(["upload_id"])
        .selectExpr(
            "submission_id", "struct(uploaded_at, upload_id, file_name) AS upload"
        )
    )
    matched_df = (
        submissions_df.selectExpr("submission_id", "true AS submitted")
        .unionByName(upload_metadata_df, allowMissingColumns=True)
        .groupBy("submission_id")
        .agg(
            F.expr("bool_or(submitted) AS submitted"),
            F.expr("count(upload) AS upload_count"),
            F.expr("max(upload) AS latest"),
        )
        .filter("submitted")
        .select("submission_id", "upload_count", "latest.*")
    )
    return start_foreach_batch(
        with_link(matched_df),
        links_table.upsert,
        checkpoint_dir,
        trigger_interval,
        "update",
    )
