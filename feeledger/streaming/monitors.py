"""Streaming monitors for form events that handle late and duplicate events.

These jobs use no watermark, because events must be processed however late they arrive. As a result,
state holds one small entry per event, evenly distributed by ``event_seq``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger import schemas
from feeledger.functions.fees import FEE_KEY, is_valid_quantity
from feeledger.functions.times import elapsed_seconds, hour_start
from feeledger.operators.catalogs import Catalogs
from feeledger.operators.scans import highest, scan
from feeledger.operators.sessions import IS_LINE, IS_SUBMIT, validate_events
from feeledger.operators.validation import OK, filter_accepted, filter_rejected
from feeledger.session import run_concurrently
from feeledger.sources.scratch import materialize
from feeledger.sources.stores import BatchTable, GroupUpsertTable, UpsertTable
from feeledger.streaming.runner import start_foreach_batch
from feeledger.streaming.sessions import LATE

EVENT_ARRIVAL_ORDER = ("arrived_at", "event_seq")

INACTIVITY_GAP_SECONDS = 30 * 60


def stream_late_events(
    events_df: DataFrame,
    catalogs: Catalogs,
    applied_table: BatchTable,
    late_table: BatchTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Route valid events to ``applied_table``, or ``late_table`` if out of order in a session."""
    positions_table = UpsertTable(
        events_df.sparkSession,
        f"{checkpoint_dir}/positions",
        schemas.SESSION_POSITIONS,
        ["session_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stored position has a null arrived_at, so it sorts before the session's new events.
        positions_df = positions_table.read(before=batch_id, keys_of=batch_df)
        combined_df = batch_df.unionByName(positions_df, allowMissingColumns=True)
        classified_df = materialize(
            scan(combined_df, EVENT_ARRIVAL_ORDER, by=["session_id"], like=batch_df)
            .before(last_applied_seq=highest(F.col("event_seq")))
            .rows.filter("arrived_at IS NOT NULL")
            .withColumn(
                "status", F.expr(f"if(last_applied_seq > event_seq, '{LATE}', '{OK}')")
            )
        )
        max_event_seq = F.max(F.greatest("event_seq", "last_applied_seq")).alias(
            "event_seq"
        )
        run_concurrently(
            events_df.sparkSession,
            lambda: applied_table.append(filter_accepted(classified_df), batch_id),
            lambda: late_table.append(filter_rejected(classified_df), batch_id),
            lambda: positions_table.upsert(
                classified_df.groupBy("session_id").agg(max_event_seq), batch_id
            ),
        )

    valid_df = filter_accepted(validate_events(events_df, catalogs)).dropDuplicates(
        ["event_seq"]
    )
    return start_foreach_batch(
        valid_df, process_batch, checkpoint_dir, trigger_interval
    )


def stream_hourly_fee_activity(
    events_df: DataFrame,
    fee_catalog_df: DataFrame,
    hourly_table: UpsertTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the valid line count, total quantity and session count per hour and department.

    Streaming aggregations don't support distinct counts, and a set of sessions per hour would grow
    without bound. Instead, each event is unpivoted into a line fact and a session fact, which are
    deduplicated and then counted.
    """
    lines_df = (
        events_df.filter(F.expr(IS_LINE) & is_valid_quantity(F.col("quantity")))
        .join(fee_catalog_df, FEE_KEY, "left_semi")
        .withColumn("hour_start", hour_start(F.col("event_ts")))
    )
    facts_df = lines_df.selectExpr(
        "hour_start",
        "department",
        "stack(2, true, event_seq, quantity, false, session_id, 0L) AS (is_line, id, quantity)",
    ).dropDuplicates(["hour_start", "department", "is_line", "id"])
    activity_df = facts_df.groupBy("hour_start", "department").agg(
        F.expr("count_if(is_line) AS line_count"),
        F.expr("sum(quantity) AS total_quantity"),
        F.expr("count_if(NOT is_line) AS session_count"),
    )
    return start_foreach_batch(
        activity_df,
        hourly_table.upsert,
        checkpoint_dir,
        trigger_interval,
        output_mode="update",
    )


def stream_activity_windows(
    events_df: DataFrame,
    windows_table: GroupUpsertTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each session's windows of continuous activity into ``windows_table``.

    New events are merged with their session's stored windows, so a late event can bridge two.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = windows_table.read(before=batch_id, keys_of=batch_df)
        windows_table.upsert(
            merge_activity_windows(
                existing_df.unionByName(preaggregate_activity_windows(batch_df))
            ),
            batch_id,
        )

    projected_df = events_df.select("event_seq", "session_id", "event_ts", "action")
    return start_foreach_batch(
        projected_df.dropDuplicates(["event_seq"]),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def preaggregate_activity_windows(events_df: DataFrame) -> DataFrame:
    """Aggregate each session's events into 30-minute tumbling windows.

    No gap within 30 minutes is long enough to end an activity window. This bounds a session's row
    count by its time span, regardless of how many events it has.
    """
    epoch_seconds = elapsed_seconds(
        F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col("event_ts")
    )
    time_buckets = events_df.groupBy(
        "session_id", F.floor(epoch_seconds / INACTIVITY_GAP_SECONDS).alias("cell")
    )
    return time_buckets.agg(
        F.expr("min(event_ts) AS started_at"),
        F.expr("max(event_ts) AS ended_at"),
        F.expr("count(*) AS event_count"),
        F.expr(f"count_if({IS_SUBMIT}) AS submit_count"),
    ).drop("cell")


def merge_activity_windows(windows_df: DataFrame) -> DataFrame:
    """Merge a session's windows that overlap or are at most ``INACTIVITY_GAP_SECONDS`` apart."""
    window_spec = Window.partitionBy("session_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_window = (
        elapsed_seconds(prev_max_end, F.col("started_at")) > INACTIVITY_GAP_SECONDS
    )
    return (
        windows_df.withColumn("after_pause", starts_new_window)
        .withColumn("burst", F.count_if("after_pause").over(window_spec))
        .groupBy("session_id", "burst")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("sum(submit_count) AS submit_count"),
        )
        .drop("burst")
    )
