"""Gap-free sequence numbers for orders, order lines and ledger rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import department_rank
from feeledger.functions.ids import format_id, parse_id
from feeledger.operators.scans import Scan, row_number, scan, total

SUBMIT_ORDER = ("submitted_at", "submission_id")
ARRIVAL_ORDER = ("arrived_at", "submission_id")


@dataclass(frozen=True)
class LedgerPosition:
    """The order number and the ``ledger_seq`` of a ledger's last row."""

    last_number: int
    last_seq: int


EMPTY_LEDGER = LedgerPosition(last_number=0, last_seq=0)


class UnnumberedLedgerError(ValueError):
    """Raised when the ledger's last row has no order number to continue from."""


def last_work_order_id(ledger: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and the last ledger row's ``last_seq`` and ``last_id``."""
    return ledger.selectExpr(
        "count(*) AS row_count",
        "max(ledger_seq) AS last_seq",
        "max_by(work_order_id, ledger_seq) AS last_id",
    )


def get_ledger_position(ledger: DataFrame) -> LedgerPosition:
    """Return the position to resume numbering from: the last row, not necessarily the highest ID.

    Raises ``UnnumberedLedgerError`` on an unparseable last ID, as restarting at 1 would reuse IDs.
    """
    last = (
        last_work_order_id(ledger)
        .withColumn("last_number", parse_id("last_id"))
        .first()
    )
    if last.row_count == 0:
        return EMPTY_LEDGER
    if last.last_number is None:
        raise UnnumberedLedgerError(
            f"the last ledger row ({last.last_seq}) has the ID {last.last_id!r}, without a number"
        )
    return LedgerPosition(last.last_number, last.last_seq)


def assign_work_order_ids(
    orders: DataFrame,
    position: LedgerPosition,
    order_by: Sequence[str] = SUBMIT_ORDER,
    order_count: int | None = None,
) -> DataFrame:
    """Assign consecutive IDs and ``ledger_seq`` ranges to accepted orders, after ``position``.

    Adds ``work_order_id`` and ``first_ledger_seq``. Both come from one prefix scan of the orders
    and their ``line_count``, which avoids a global sort of the much larger lines table.
    ``order_count`` is the number of orders, if known.
    """
    order_scan = scan(orders, order_by, size=order_count)
    cumulative = order_scan.before(
        _orders=row_number(), _lines=total(F.col("line_count"))
    )
    id_number = F.col("_orders").cast("decimal(20,0)") + position.last_number
    return cumulative.rows.withColumns(
        {
            "work_order_id": format_id(id_number),
            "first_ledger_seq": F.col("_lines") + (position.last_seq + 1),
        }
    ).drop("_orders", "_lines")


def assign_line_numbers(
    lines: DataFrame,
    key_cols: Sequence[str] = ("submission_id",),
    like: DataFrame | None = None,
) -> Scan:
    """Add a 1-based ``line_no`` within each order, sorted by department and then ``add_seq``.

    ``like`` is an optional superset of the lines that is cheaper to read.
    """
    rank = department_rank(F.col("department"))
    sample = None if like is None else like.withColumn("department_rank", rank)
    ranked = lines.withColumn("department_rank", rank)
    line_scan = scan(
        ranked, ["department_rank", "add_seq"], key_cols, sample, large_only=True
    )
    return line_scan.before(line_no=row_number())


def assign_ledger_seq(
    df: DataFrame, last_seq: int, order_by: Sequence[str]
) -> DataFrame:
    """Add ``ledger_seq``, continuing from ``last_seq`` in the given sort order without gaps."""
    return scan(df, order_by).before(ledger_seq=row_number(last_seq + 1)).rows
