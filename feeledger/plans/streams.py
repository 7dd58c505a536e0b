"""Streaming jobs, backfilled from the stored tables.

Each job writes its input table to ``out_dir/inbox`` in several ``deliveries``, one per micro-batch,
and restarts the stream between them. After the backfill, the same stream can run live using that
inbox and ``out_dir/checkpoint``; see ``feeledger.streaming``. Every job needs its own ``out_dir``.
Jobs that post orders can share a ledger with other jobs via ``ledger_dir``, but not concurrently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feeledger import schemas
from feeledger.operators.numbering import ARRIVAL_ORDER
from feeledger.operators.orders import (
    LEDGER_ROW,
    ValidatedOrders,
    prepare_selected_submissions,
)
from feeledger.operators.sessions import describe_submits
from feeledger.operators.sheets import COPY_ORDER
from feeledger.plans.feeds import create_order_feed
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.stores import (
    BatchTable,
    GroupUpsertTable,
    UpsertTable,
    resolve_output_folder,
)
from feeledger.sources.tables import Tables
from feeledger.streaming import monitors, sessions, submissions, workbooks
from feeledger.streaming.backfill import BackfillSource, backfill
from feeledger.streaming.monitors import EVENT_ARRIVAL_ORDER
from feeledger.streaming.runner import read_parquet_stream

NUM_DELIVERIES = 3


def follow_form_events(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    batch_bytes: int = 0,
) -> DataFrame:
    """Stream form events from Parquet files under ``source_dir`` and post the resulting orders.

    Only the catalogs are read from ``tables_dir``. The stream writes to ``out_dir/ledger`` and
    resumes from ``checkpoint_dir``. With a trigger ``interval`` such as "1 minute" it runs until
    stopped; otherwise it processes the available data and returns the ledger. ``batch_bytes`` caps
    the micro-batch size and requires that the files were written in event order.
    """
    events = read_parquet_stream(spark, source_dir, schemas.FORM_EVENTS, batch_bytes)
    catalogs = Tables(spark, tables_dir).catalogs
    feed = create_order_feed(spark, out_dir, "form_events")
    sessions.stream_to_ledger(
        events, catalogs, feed, checkpoint_dir, interval
    ).awaitTermination()
    return feed.ledger.scan()


def stream_to_ledger(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Convert form events from all sessions into numbered rows in ``out_dir/ledger``.

    Invalid events and rejected submits go to ``out_dir/rejected_form_events``. Returns the ledger.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    catalogs = tables.catalogs
    feed = create_order_feed(spark, out_dir, "form_events", ledger_dir)

    def start_query(events: DataFrame) -> StreamingQuery:
        return sessions.stream_to_ledger(
            events, catalogs, feed, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.form_events, ["event_seq"], _inbox_path(out_dir))],
        deliveries,
    )
    return feed.ledger.read().select(*LEDGER_ROW)


def stream_basket_state(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Track each session's basket and report every submit with its validation status and lines.

    Submits are written to ``out_dir/submits`` with their headers and nested lines.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    catalogs = tables.catalogs
    submits_table = BatchTable(spark, f"{out_dir}/submits", schemas.SUBMITS)

    def start_query(events: DataFrame) -> StreamingQuery:
        return sessions.stream_submits(
            events, catalogs, submits_table, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.form_events, ["event_seq"], _inbox_path(out_dir))],
        deliveries,
    )
    return describe_submits(submits_table.read())


def stream_session_snapshot(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain a snapshot of each session's current header, order count and open basket.

    Each micro-batch upserts the sessions it changes into ``out_dir/sessions``.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    catalogs = tables.catalogs
    snapshots_table = UpsertTable(
        spark, f"{out_dir}/sessions", schemas.SESSION_SNAPSHOT, ["session_id"]
    )

    def start_query(events: DataFrame) -> StreamingQuery:
        return sessions.stream_snapshots(
            events, catalogs, snapshots_table, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.form_events, ["event_seq"], _inbox_path(out_dir))],
        deliveries,
    )
    return snapshots_table.read()


def stream_late_events(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Detect form events that arrive after a later event in the same session has been applied.

    Late events go to ``out_dir/late_events`` and are returned; the rest go to
    ``out_dir/applied_events``.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    catalogs = tables.catalogs
    applied_table = BatchTable(
        spark, f"{out_dir}/applied_events", schemas.ARRIVED_EVENTS
    )
    late_table = BatchTable(spark, f"{out_dir}/late_events", schemas.ARRIVED_EVENTS)

    def start_query(events: DataFrame) -> StreamingQuery:
        return monitors.stream_late_events(
            events, catalogs, applied_table, late_table, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.form_events, EVENT_ARRIVAL_ORDER, _inbox_path(out_dir))],
        deliveries,
    )
    return late_table.read().select(
        "event_seq", "session_id", "action", "last_applied_seq"
    )


def stream_hourly_fee_activity(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Aggregate entered fee lines by hour and department, and upsert into ``out_dir/hours``."""
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    fee_catalog = tables.fee_catalog
    key_cols = ["hour_start", "department"]
    activity_table = UpsertTable(
        spark, f"{out_dir}/hours", schemas.HOURLY_ACTIVITY, key_cols
    )

    def start_query(events: DataFrame) -> StreamingQuery:
        return monitors.stream_hourly_fee_activity(
            events, fee_catalog, activity_table, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.form_events, EVENT_ARRIVAL_ORDER, _inbox_path(out_dir))],
        deliveries,
    )
    return activity_table.read()


def stream_session_bursts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain session activity windows in ``out_dir/bursts``, split on gaps over 30 minutes."""
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    windows_table = GroupUpsertTable(
        spark, f"{out_dir}/bursts", schemas.ACTIVITY_WINDOWS, ["session_id"]
    )

    def start_query(events: DataFrame) -> StreamingQuery:
        return monitors.stream_activity_windows(
            events, windows_table, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.form_events, EVENT_ARRIVAL_ORDER, _inbox_path(out_dir))],
        deliveries,
    )
    return windows_table.read()


def stream_submissions_to_ledger(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Assign IDs to incoming submissions and append each to ``out_dir/ledger`` exactly once.

    A late submission gets the next ID on arrival. Rejects go to ``out_dir/rejected_submissions``.
    Returns the ledger.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    feed = create_order_feed(spark, out_dir, "submissions", ledger_dir)
    with scratch_scope(spark):
        # Sort by submission ID so each micro-batch can use data skipping when reading these copies.
        fee_lines = materialize(tables.fee_lines.orderBy("submission_id"))
        uploads = materialize(tables.uploads.drop("content").orderBy("submission_id"))

        def validate_batch(batch: DataFrame) -> ValidatedOrders:
            return prepare_selected_submissions(
                batch, fee_lines, uploads, tables.catalogs
            )

        def start_query(submission_stream: DataFrame) -> StreamingQuery:
            checkpoint_dir = _checkpoint_path(out_dir)
            return submissions.stream_submissions_to_ledger(
                submission_stream, validate_batch, feed, checkpoint_dir
            )

        backfill(
            start_query,
            [BackfillSource(tables.submissions, ARRIVAL_ORDER, _inbox_path(out_dir))],
            deliveries,
        )
    return feed.ledger.read().select(*LEDGER_ROW)


def stream_reference_reuse(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Flag submissions that reuse a customer's reference number, which risks double billing.

    Warnings are appended to ``out_dir/warnings``.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    warnings_table = BatchTable(spark, f"{out_dir}/warnings", schemas.REUSE_WARNINGS)

    def start_query(submission_stream: DataFrame) -> StreamingQuery:
        return submissions.stream_reference_reuse(
            submission_stream, warnings_table, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.submissions, ARRIVAL_ORDER, _inbox_path(out_dir))],
        deliveries,
    )
    return warnings_table.read().drop("batch_id")


def stream_link_attachments(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Join submissions to uploads, in either arrival order, and upsert into ``out_dir/links``."""
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    links_table = UpsertTable(
        spark, f"{out_dir}/links", schemas.SUBMISSION_LINKS, ["submission_id"]
    )

    def start_query(
        submission_stream: DataFrame, upload_stream: DataFrame
    ) -> StreamingQuery:
        return submissions.stream_link_attachments(
            submission_stream, upload_stream, links_table, _checkpoint_path(out_dir)
        )

    inbox_dir = _inbox_path(out_dir)
    uploads = tables.uploads.drop("content")
    backfill_sources = [
        BackfillSource(tables.submissions, ARRIVAL_ORDER, f"{inbox_dir}/submissions"),
        BackfillSource(uploads, ["uploaded_at", "upload_id"], f"{inbox_dir}/uploads"),
    ]
    backfill(start_query, backfill_sources, deliveries)
    return links_table.read()


def stream_workbook_import(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Sync ``out_dir/site_rows`` with each site's latest workbook as new copies arrive.

    Non-ledger files are recorded in ``out_dir/skipped_files``. Returns a summary per site.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    site_rows_table = GroupUpsertTable(
        spark, f"{out_dir}/site_rows", schemas.SITE_ROWS, ["site_id"]
    )
    skipped_table = BatchTable(spark, f"{out_dir}/skipped_files", schemas.SKIPPED_FILES)

    def start_query(files: DataFrame) -> StreamingQuery:
        return workbooks.stream_workbook_import(
            files, site_rows_table, skipped_table, _checkpoint_path(out_dir)
        )

    backfill(
        start_query,
        [BackfillSource(tables.workbook_files, COPY_ORDER, _inbox_path(out_dir))],
        deliveries,
    )
    return workbooks.summarize_sites(site_rows_table.read())


def _inbox_path(out_dir: str) -> str:
    return f"{out_dir}/inbox"


def _checkpoint_path(out_dir: str) -> str:
    return f"{out_dir}/checkpoint"
