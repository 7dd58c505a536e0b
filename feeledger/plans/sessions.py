"""Batch jobs that process a stored log of form events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators import session_reviews, sessions
from feeledger.operators.orders import LEDGER_ROW
from feeledger.operators.validation import OK
from feeledger.plans.feeds import create_order_feed, post_after_history
from feeledger.sources.scratch import materialize
from feeledger.sources.stores import resolve_output_folder, publish
from feeledger.sources.tables import Tables


def replay_sessions_to_ledger(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the ledger from a log of form events in one batch.

    The first run copies the ``ledger`` table to ``out_dir/ledger``. Orders from the log are
    appended in submit order, and invalid events and rejected submits are written to
    ``out_dir/rejected_form_events``. Returns the new rows. Rerunning the same log is idempotent;
    if the log has grown, only its new orders are appended.
    """
    tables = Tables(spark, tables_dir)
    feed = create_order_feed(
        spark, resolve_output_folder(spark, out_dir), "form_events"
    )
    validate_log = partial(sessions.judge_log, tables.form_events, tables.catalogs)
    posted = post_after_history(
        feed, tables.ledger, validate_log, sessions.SUBMIT_EVENT_ORDER
    )
    return posted.select(*LEDGER_ROW)


def screen_form_events(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid events that the form's controls could not have produced.

    Publishes deduplicated events to ``out_dir/screened_events``, partitioned by ``outcome``
    (``kept`` or ``rejected``).
    """
    tables = Tables(spark, tables_dir)
    validated = sessions.validate_events(
        sessions.deduplicate_events(tables.form_events), tables.catalogs
    )
    outcome = F.when(F.col("status") == OK, "kept").otherwise("rejected")
    path = f"{resolve_output_folder(spark, out_dir)}/screened_events"
    published = publish(validated.withColumn("outcome", outcome), path, ["outcome"])
    return published.filter("outcome = 'rejected'").select(
        "event_seq", "session_id", "action", "status"
    )


def sticky_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the forward-filled header at each submit, since field values persist until changed."""
    tables = Tables(spark, tables_dir)
    return sessions.forward_fill_headers(tables.form_events, tables.customer_catalog)


def basket_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each submit event with its validation status and basket lines."""
    tables = Tables(spark, tables_dir)
    replayed = materialize(sessions.replay_log(tables.form_events, tables.catalogs))
    lines = replayed.filter(sessions.IS_LINE)
    return sessions.describe_submits(sessions.attach_basket_lines(replayed, lines))


def abandoned_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find unbilled work: fee lines that were added but never submitted successfully."""
    tables = Tables(spark, tables_dir)
    return session_reviews.find_abandoned_baskets(tables.form_events, tables.catalogs)


def carried_over_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orders that inherited another customer's reference, notes or document.

    A submit clears only the fees, so this happens whenever a clerk changes just the customer.
    """
    tables = Tables(spark, tables_dir)
    return session_reviews.find_inherited_headers(tables.form_events, tables.catalogs)


def order_entry_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the entry duration, edit count and rejected submit count for each order."""
    tables = Tables(spark, tables_dir)
    return session_reviews.compute_order_entry_times(
        tables.form_events, tables.catalogs
    )
