"""The stored ledger: an append-only Parquet table written in atomic batches.

All jobs post orders through ``post_orders``, which is idempotent. Orders are deduplicated on the
feed and submission ID stored on their rows, so each is posted exactly once, regardless of which
job submits it, how often, or which other orders are in the same batch.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.numbering import (
    EMPTY_LEDGER,
    SUBMIT_ORDER,
    LedgerPosition,
    assign_work_order_ids,
    get_ledger_position,
)
from feeledger.operators.orders import ValidatedOrders
from feeledger.operators.selection import KeySet
from feeledger.schemas import LEDGER, STORED_LEDGER
from feeledger.session import run_concurrently
from feeledger.sources import folders
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.stores import BatchTable

log = logging.getLogger(__name__)

# Batch metadata key for the last work order number and ledger sequence number after that batch.
_POSITION = "position"


class Ledger(BatchTable):
    """The ledger table at ``path``. Assumes a single writer, which assigns all work order IDs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_LEDGER)

    def create(self) -> "Ledger":
        """Create an empty ledger with its schema if one does not already exist."""
        if not folders.exists(self.spark, f"{self.path}/_columns"):
            with folders.committed(self.spark, self.path, "_columns") as staging_dir:
                self.read([]).write.parquet(staging_dir)
        return self

    def scan(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the ``LEDGER`` columns from the given batches, or from all batches by default."""
        if not folders.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no ledger at {self.path}")
        return self.read(batch_ids).select(*LEDGER.names)

    def has_history(self) -> bool:
        """Return whether a historical ledger has been fully imported."""
        return folders.exists(self.spark, f"{self.path}/_adopted")

    def adopt(self, history: DataFrame) -> "Ledger":
        """Bootstrap the table from a historical ledger. This is a no-op once the import completes.

        Raises before writing anything if numbering cannot resume from the history, or if the
        ledger already contains other rows.
        """
        if self.has_history():
            return self
        if self.batch_ids():
            history_batches = history.select("batch_id").distinct()
            if (
                any(self.notes().values())
                or self.read().join(history_batches, "batch_id", "anti").head()
            ):
                raise ValueError(
                    f"{self.path} has rows of its own, so no history can precede it"
                )
        position = get_ledger_position(history)
        self.create().append_batches(history)
        folders.make_marker(self.spark, f"{self.path}/_adopted")
        if metadata := self.notes():
            metadata[max(metadata)][_POSITION] = (
                position.last_number,
                position.last_seq,
            )
        return self

    def position(self) -> LedgerPosition:
        """Return the last assigned work order number and ledger sequence number.

        Uses the latest batch's metadata when available. Only imported history needs a table scan,
        because its last row can be in any batch.
        """
        if not (metadata := self.notes()):
            return EMPTY_LEDGER
        last_position = next(reversed(metadata.values())).get(_POSITION)
        return (
            LedgerPosition(*last_position)
            if last_position
            else get_ledger_position(self.read())
        )


@dataclass(frozen=True)
class OrderFeed:
    """A source of ledger orders, with its own ID namespace and rejects table.

    ``id_column`` is the rejects column that corresponds to ``submission_id`` on accepted orders.
    """

    name: str
    ledger: Ledger
    rejects: BatchTable
    id_column: str = "submission_id"

    def post(
        self,
        validated: ValidatedOrders,
        order: Sequence[str] = SUBMIT_ORDER,
        batch_id: int | None = None,
    ) -> list[int]:
        """Call ``post_orders`` for this feed only."""
        return post_orders(self.ledger, {self: validated}, order, batch_id)

    def sift(self, validated: ValidatedOrders) -> ValidatedOrders:
        """Tag already posted orders with their batch (``posted_in``) and keep only new rejects.

        A reject is dropped if it was already posted or is stored with the same status. Only batches
        whose ID range overlaps the incoming IDs are read.
        """
        rejects = validated.rejects.withColumnRenamed(self.id_column, "submission_id")
        ids = validated.orders.select("submission_id").union(
            rejects.select("submission_id")
        )
        incoming_keys = KeySet(ids, "submission_id")
        orders = validated.orders.withColumn("posted_in", F.lit(None).cast("long"))
        if batches := self.ledger.batches_meeting(self.name, incoming_keys):
            posted = self._posted(
                incoming_keys.within_ranges(self.ledger.read(batches))
            )
            orders = validated.orders.join(posted, "submission_id", "left")
            rejects = rejects.join(posted, "submission_id", "left_anti")
        if batches := self.rejects.batches_meeting(self.name, incoming_keys):
            stored = self.rejects.read(batches).withColumnRenamed(
                self.id_column, "submission_id"
            )
            rejects = rejects.join(
                incoming_keys.within_ranges(stored), ["submission_id", "status"], "anti"
            )
        rejects = rejects.withColumnRenamed("submission_id", self.id_column)
        return ValidatedOrders(
            orders.withColumn("feed", F.lit(self.name)), rejects, validated.expand
        )

    def still_refused(self) -> DataFrame:
        """Return the latest reject record for each ID that has not since been posted."""
        latest = F.max_by(F.struct("*"), "batch_id").alias("latest")
        rejects = (
            self.rejects.read().groupBy(self.id_column).agg(latest).select("latest.*")
        )
        posted = self._posted(self.ledger.read()).withColumnRenamed(
            "submission_id", self.id_column
        )
        return rejects.join(posted, self.id_column, "left_anti").drop("batch_id")

    def _posted(self, rows: DataFrame) -> DataFrame:
        feed_rows = rows.filter(F.col("feed") == self.name)
        return feed_rows.groupBy("submission_id").agg(
            F.max("batch_id").alias("posted_in")
        )


def post_orders(
    ledger: Ledger,
    offers: Mapping[OrderFeed, ValidatedOrders],
    order: Sequence[str],
    batch_id: int | None = None,
) -> list[int]:
    """Append the orders that are not yet posted as one batch, and store the new rejects.

    Returns the latest batch containing any of the incoming orders, as a list of at most one ID. An
    explicit ``batch_id`` must be greater than all stored IDs, unless there is nothing new to write.
    """
    with scratch_scope(ledger.spark):
        offers = {feed: feed.sift(validated) for feed, validated in offers.items()}
        feed_totals = _compute_feed_totals(offers)
        new_totals = [row for row in feed_totals if row.outcome == "new"]
        reject_totals = {
            row.feed: row for row in feed_totals if row.outcome == "refused"
        }
        feeds_with_rejects = [feed for feed in offers if feed.name in reject_totals]
        for table in [ledger] * bool(new_totals) + [
            feed.rejects for feed in feeds_with_rejects
        ]:
            if batch_id is not None and batch_id < table.next_batch_id():
                raise ValueError(
                    f"batch {batch_id} holds input that was never posted, but {table.path} is "
                    f"already closed through batch {table.next_batch_id() - 1}"
                )

        batches = sorted(
            row.posted_in for row in feed_totals if row.outcome == "known"
        )[-1:]
        writes = []
        if new_totals:
            batches = [batch_id or ledger.next_batch_id()]
            writes.append(
                partial(_append_orders, ledger, offers, new_totals, order, batches[0])
            )
        for feed in feeds_with_rejects:
            reject_batch_id = max(batch_id or 0, feed.rejects.next_batch_id(), *batches)
            metadata = {
                feed.name: (reject_totals[feed.name].low, reject_totals[feed.name].high)
            }
            writes.append(
                partial(
                    feed.rejects.append, offers[feed].rejects, reject_batch_id, metadata
                )
            )
        run_concurrently(ledger.spark, *writes)
    return batches


def _compute_feed_totals(offers: Mapping[OrderFeed, ValidatedOrders]) -> list[Row]:
    """Collect per-feed totals for new orders, already posted orders and new rejects."""
    dfs = []
    for feed, validated in offers.items():
        outcome = "nvl2(posted_in, 'known', 'new') AS outcome"
        dfs += [
            validated.orders.selectExpr(
                "feed", outcome, "submission_id", "line_count", "posted_in"
            ),
            validated.rejects.selectExpr(
                f"'{feed.name}'", "'refused'", feed.id_column, "0", "NULL"
            ),
        ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("feed", "outcome")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(line_count) AS lines"),
            F.expr("min(submission_id) AS low"),
            F.expr("max(submission_id) AS high"),
            F.expr("max(posted_in) AS posted_in"),
        )
        .collect()
    )


def _append_orders(
    ledger: Ledger,
    offers: Mapping[OrderFeed, ValidatedOrders],
    new: list[Row],
    order: Sequence[str],
    batch_id: int,
) -> None:
    """Assign IDs to new orders across all feeds, expand them per feed and append the rows."""
    position = ledger.position()
    order_count = sum(row.orders for row in new)
    metadata = {row.feed: (row.low, row.high) for row in new}
    offers = {
        feed: validated for feed, validated in offers.items() if feed.name in metadata
    }
    metadata[_POSITION] = (
        position.last_number + order_count,
        position.last_seq + sum(row.lines for row in new),
    )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    orders = reduce(union_by_name, (validated.orders for validated in offers.values()))
    numbered = assign_work_order_ids(
        orders.filter("posted_in IS NULL"), position, order, order_count
    )
    if len(offers) > 1:
        numbered = materialize(numbered)
    feed_dfs = (
        validated.expand(numbered.filter(F.col("feed") == feed.name)).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed, validated in offers.items()
    )
    ledger.append(reduce(union_by_name, feed_dfs), batch_id, metadata)
    log.info("posted %d orders as batch %d of %s", order_count, batch_id, ledger.path)
