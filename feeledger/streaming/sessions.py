"""Stateful stream processing of form sessions: headers, baskets and the resulting orders.

Session state between micro-batches is one small row: the header and the counts of lines added and
ordered. Each batch prepends that row to its new events and runs the same replay as the batch jobs,
so a single hot session cannot stall the stream. Lines are written to a journal once and read back
only if their basket is submitted in a later batch.

Events must arrive in ``event_seq`` order within each session. Out-of-order events are looked up in
the journal: duplicates are ignored, and the rest are rejected as ``late_event``. Session state
never expires, since that would discard unsubmitted fees.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger import schemas
from feeledger.operators import sessions
from feeledger.operators.catalogs import Catalogs
from feeledger.operators.joins import lookup
from feeledger.operators.selection import KeySet
from feeledger.operators.validation import OK, filter_accepted, filter_rejected
from feeledger.session import run_concurrently
from feeledger.sources.ledger import OrderFeed
from feeledger.sources.scratch import materialize
from feeledger.sources.stores import BatchTable, UpsertTable
from feeledger.streaming.runner import start_foreach_batch

LATE = "late_event"

_LINE_COLUMNS = [name for name in schemas.SESSION_JOURNAL.names if name != "event_seq"]


class SessionBatch(NamedTuple):
    """The result of processing one micro-batch.

    ``invalid`` holds the invalid and late events, and ``replayed`` all others. ``lines`` holds the
    fee lines its submit events can reference, and ``states`` the updated session states.
    """

    batch_id: int
    invalid: DataFrame
    replayed: DataFrame
    lines: DataFrame
    states: DataFrame


def track_sessions(
    events_df: DataFrame,
    catalogs: Catalogs,
    checkpoint_dir: str,
    trigger_interval: str | None,
    sink: Callable[[SessionBatch], None],
) -> StreamingQuery:
    """Maintain session state under ``checkpoint_dir`` and pass each processed batch to ``sink``."""
    spark = events_df.sparkSession
    default_customer = catalogs.default_customer
    state_table = UpsertTable(
        spark, f"{checkpoint_dir}/sessions", schemas.SESSION_STATE, ["session_id"]
    )
    journal = BatchTable(spark, f"{checkpoint_dir}/journal", schemas.SESSION_JOURNAL)

    def prepare_events(batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate and validate events, then add session states as edits with no timestamp."""
        states_df = state_table.read(before=batch_id, keys_of=batch_df)
        last_seq_df = states_df.select("session_id", "last_event_seq")
        status = F.expr(
            f"if(status = '{OK}' AND event_seq <= last_event_seq, '{LATE}', status)"
        )
        validated_df = sessions.validate_events(
            sessions.deduplicate_events(batch_df), catalogs
        )
        classified_df = lookup(
            validated_df, last_seq_df, ["session_id"], "left"
        ).withColumn("status", status)
        return classified_df.drop("last_event_seq").unionByName(
            sessions.states_to_edit_events(states_df), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = materialize(prepare_events(batch_df, batch_id))
        stats = prepared_df.selectExpr(
            f"count_if(status = '{OK}') AS kept",
            f"count_if(status = '{LATE}') AS overtaken",
            "min(nvl2(event_ts, event_seq, NULL)) AS low",
            "max(event_seq) AS high",
        ).first()
        replayed_df = materialize(
            sessions.replay_events(
                filter_accepted(prepared_df), default_customer, stats.kept
            )
        )

        invalid_df = filter_rejected(prepared_df).select(
            *schemas.VALIDATED_EVENTS.names
        )
        if stats.overtaken:
            invalid_df = _drop_already_applied(invalid_df, journal, batch_id)
        new_states_df = sessions.get_final_states(
            replayed_df, default_customer, batch_id
        )
        result = SessionBatch(
            batch_id,
            invalid_df,
            replayed_df,
            _load_basket_lines(replayed_df, journal, batch_id),
            new_states_df,
        )
        key_ranges = {"events": (stats.low, stats.high)} if stats.kept else {}
        run_concurrently(
            spark,
            lambda: sink(result),
            lambda: state_table.upsert(new_states_df, batch_id),
            lambda: journal.append(
                _build_journal_entries(replayed_df), batch_id, key_ranges
            ),
        )

    return start_foreach_batch(
        events_df, process_batch, checkpoint_dir, trigger_interval
    )


def stream_to_ledger(
    events_df: DataFrame,
    catalogs: Catalogs,
    feed: OrderFeed,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Number orders and post them to the feed's ledger as they are submitted."""
    feed.ledger.create()

    def post_orders(batch: SessionBatch) -> None:
        validated_orders = sessions.prepare_session_orders(
            batch.invalid, batch.replayed, batch.lines
        )
        feed.post(validated_orders, sessions.SUBMIT_EVENT_ORDER)

    return track_sessions(
        events_df, catalogs, checkpoint_dir, trigger_interval, post_orders
    )


def stream_submits(
    events_df: DataFrame,
    catalogs: Catalogs,
    submits_table: BatchTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each submit to ``submits_table`` with its validation status and nested basket lines."""

    def append_submits(batch: SessionBatch) -> None:
        submits_table.append(
            sessions.attach_basket_lines(batch.replayed, batch.lines), batch.batch_id
        )

    return track_sessions(
        events_df, catalogs, checkpoint_dir, trigger_interval, append_submits
    )


def stream_snapshots(
    events_df: DataFrame,
    catalogs: Catalogs,
    snapshots_table: UpsertTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each session's header, order count and open basket into ``snapshots_table``."""

    def upsert_snapshots(batch: SessionBatch) -> None:
        snapshots_table.upsert(batch.states, batch.batch_id)

    return track_sessions(
        events_df, catalogs, checkpoint_dir, trigger_interval, upsert_snapshots
    )


def _build_journal_entries(replayed_df: DataFrame) -> DataFrame:
    """Return each applied event's ``event_seq``, with line columns set only for line events."""
    applied_df = replayed_df.filter("event_ts IS NOT NULL")
    line_exprs = (
        f"if({sessions.IS_LINE}, {name}, NULL) AS {name}" for name in _LINE_COLUMNS
    )
    return applied_df.selectExpr("event_seq", *line_exprs)


def _drop_already_applied(
    invalid_df: DataFrame, journal: BatchTable, batch_id: int
) -> DataFrame:
    late_keys = KeySet(invalid_df.filter(F.col("status") == LATE), "event_seq")
    prior_batches = [
        batch
        for batch in journal.batches_meeting("events", late_keys)
        if batch < batch_id
    ]
    return invalid_df.join(
        late_keys.narrow(journal.read(prior_batches)), "event_seq", "left_anti"
    )


def _load_basket_lines(
    replayed_df: DataFrame, journal: BatchTable, batch_id: int
) -> DataFrame:
    """Return this batch's lines plus the previously journaled lines of the baskets it submits."""
    batch_lines_df = replayed_df.filter(sessions.IS_LINE).select(
        *schemas.SESSION_JOURNAL.names
    )
    if batch_id == 0:
        return batch_lines_df
    resumed_baskets_df = (
        replayed_df.groupBy(
            "session_id", F.expr("nvl(closed_lines, lines_ordered) AS lines_ordered")
        )
        .agg(
            F.expr("min(opened_in) AS opened_in"),
            F.expr(f"any({sessions.IS_SUBMIT}) AS is_due"),
        )
        .filter("is_due AND opened_in IS NOT NULL")
    )
    min_batch_id = resumed_baskets_df.agg(F.min("opened_in")).first()[0]
    if min_batch_id is None:
        return batch_lines_df
    prior_lines_df = (
        journal.read(range(min_batch_id, batch_id))
        .filter("session_id IS NOT NULL")
        .drop("batch_id")
    )
    return batch_lines_df.union(
        lookup(prior_lines_df, resumed_baskets_df, sessions.BASKET_KEY, "left_semi")
    )
