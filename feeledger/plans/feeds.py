"""Output layout and helpers for posting orders. Feeds under the same ``out_dir`` share a ledger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feeledger import schemas
from feeledger.operators.numbering import SUBMIT_ORDER
from feeledger.operators.orders import ValidatedOrders, prepare_submissions
from feeledger.session import run_concurrently
from feeledger.sources.ledger import Ledger, OrderFeed
from feeledger.sources.scratch import scratch_scope
from feeledger.sources.stores import BatchTable
from feeledger.sources.tables import Tables

# Schema and ID column of the rejects table for each input table.
_REJECTS = {
    "submissions": (schemas.REJECTED_SUBMISSIONS, "submission_id"),
    "basket_orders": (schemas.REJECTED_BASKET_ORDERS, "submission_id"),
    "form_events": (schemas.VALIDATED_EVENTS, "event_seq"),
}


def create_order_feed(
    spark: SparkSession, out_dir: str, table: str, ledger_dir: str | None = None
) -> OrderFeed:
    """Create a feed from an input table to a ledger, with rejects in ``out_dir/rejected_<table>``.

    ``ledger_dir`` defaults to ``out_dir/ledger``.
    """
    schema, id_column = _REJECTS[table]
    rejects = BatchTable(spark, f"{out_dir}/rejected_{table}", schema)
    return OrderFeed(
        table, Ledger(spark, ledger_dir or f"{out_dir}/ledger"), rejects, id_column
    )


def post_after_history(
    feed: OrderFeed,
    history: DataFrame,
    validate: Callable[[], ValidatedOrders],
    order_by: Sequence[str] = SUBMIT_ORDER,
) -> DataFrame:
    """Import ``history`` if needed, post the orders ``validate`` accepts, and return the batch."""
    ledger = feed.ledger
    with scratch_scope(ledger.spark):
        _, validated = run_concurrently(
            ledger.spark, lambda: ledger.adopt(history), validate
        )
        return ledger.read(feed.post(validated, order_by))


def prepare_all_submissions(tables: Tables) -> ValidatedOrders:
    """Validate the entire ``submissions`` table and prepare it for posting."""
    return prepare_submissions(
        tables.submissions, tables.fee_lines, tables.uploads, tables.catalogs
    )


def post_submissions(tables: Tables, feed: OrderFeed) -> DataFrame:
    """Post the ``submissions`` table with the ``ledger`` table as history, and return the batch."""
    return post_after_history(
        feed, tables.ledger, lambda: prepare_all_submissions(tables)
    )
