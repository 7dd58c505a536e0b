"""Transform submissions into ledger rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import or_empty
from feeledger.functions.times import whole_seconds
from feeledger.operators.attachments import link_attachment
from feeledger.operators.baskets import BASKET_COLUMNS, unnest_baskets
from feeledger.operators.catalogs import Catalogs
from feeledger.operators.numbering import (
    EMPTY_LEDGER,
    SUBMIT_ORDER,
    LedgerPosition,
    assign_work_order_ids,
    assign_line_numbers,
)
from feeledger.operators.selection import KeySet
from feeledger.operators.validation import (
    filter_accepted,
    deduplicate_lines,
    filter_rejected,
    validate_submissions,
)
from feeledger.schemas import LEDGER_VALUES
from feeledger.sources.scratch import materialize

LEDGER_ROW = ("ledger_seq", *LEDGER_VALUES.names)


class PostingResult(NamedTuple):
    """The output of one batch: new ledger rows and rejected submissions with their ``status``."""

    rows: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class ValidatedOrders:
    """Submissions that have been validated but not yet assigned IDs.

    ``orders`` holds the accepted ones, with ``submission_id``, ``submitted_at`` and ``line_count``.
    ``expand`` converts any subset of them into ledger rows once IDs are assigned.
    """

    orders: DataFrame
    rejects: DataFrame
    expand: Callable[[DataFrame], DataFrame]


def submit_work_orders(
    submissions: DataFrame,
    fee_lines: DataFrame,
    uploads: DataFrame,
    catalogs: Catalogs,
    position: LedgerPosition = EMPTY_LEDGER,
    order_by: Sequence[str] = SUBMIT_ORDER,
) -> PostingResult:
    """Build ledger rows and rejects as if submissions were posted sequentially by ``order_by``."""
    validated = prepare_submissions(submissions, fee_lines, uploads, catalogs)
    numbered = assign_work_order_ids(validated.orders, position, order_by)
    return PostingResult(validated.expand(numbered), validated.rejects)


def prepare_submissions(
    submissions: DataFrame, fee_lines: DataFrame, uploads: DataFrame, catalogs: Catalogs
) -> ValidatedOrders:
    """Validate submissions against their lines and link their attachments."""
    # Headers, line counts and links are all joined under the same partitioning by submission.
    validated = materialize(
        link_attachment(validate_submissions(submissions, fee_lines, catalogs), uploads)
    )

    def expand(orders: DataFrame) -> DataFrame:
        lines = KeySet(filter_accepted(validated), "submission_id").narrow(fee_lines)
        return project_ledger_rows(
            expand_lines(orders, materialize(deduplicate_lines(lines)))
        )

    return ValidatedOrders(
        filter_accepted(validated), filter_rejected(validated), expand
    )


def prepare_selected_submissions(
    selected: DataFrame, fee_lines: DataFrame, uploads: DataFrame, catalogs: Catalogs
) -> ValidatedOrders:
    """Run ``prepare_submissions`` on a small subset, prefiltering lines and uploads to its keys."""
    keys = KeySet(selected, "submission_id")
    return prepare_submissions(
        selected, keys.narrow(fee_lines), keys.narrow(uploads), catalogs
    )


def prepare_basket_orders(
    basket_orders: DataFrame, catalogs: Catalogs
) -> ValidatedOrders:
    """Validate orders with nested baskets and an attachment link, like ``prepare_submissions``.

    The nested arrays are already in ledger order, so expanding them needs no join or sort.
    """
    lines = unnest_baskets(
        basket_orders.select("submission_id", *BASKET_COLUMNS.values())
    )
    fee_lines = lines.withColumnRenamed("line_no", "add_seq")
    validated = materialize(validate_submissions(basket_orders, fee_lines, catalogs))

    def expand(orders: DataFrame) -> DataFrame:
        return project_ledger_rows(unnest_baskets(orders))

    return ValidatedOrders(
        filter_accepted(validated), filter_rejected(validated), expand
    )


def expand_lines(
    orders: DataFrame,
    lines: DataFrame,
    key_cols: Sequence[str] = ("submission_id",),
    like: DataFrame | None = None,
) -> DataFrame:
    """Number each order's lines and join them to its header, shuffling the lines only once."""
    return assign_line_numbers(lines, key_cols, like).join(orders)


def project_ledger_rows(numbered_lines: DataFrame) -> DataFrame:
    """Project numbered lines onto the ledger schema, followed by their source ``submission_id``."""
    return numbered_lines.withColumns(
        {
            "ledger_seq": F.expr("first_ledger_seq + line_no - 1"),
            "ts": whole_seconds(F.col("submitted_at")),
            "notes": or_empty("notes"),
            "file_link": or_empty("file_link"),
        }
    ).select(*LEDGER_ROW, "submission_id")


def union_ledgers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two ledgers by column name, keeping all rows.

    Columns missing from one side are filled with nulls. A column that is a string on only one side
    is cast to string, so that no value is lost.
    """
    old_types = dict(old.dtypes)
    new_types = dict(new.dtypes)
    casts = {
        name: F.col(name).cast("string")
        for name in old_types.keys() & new_types.keys()
        if "string" in (old_types[name], new_types[name])
    }
    return old.withColumns(casts).unionByName(
        new.withColumns(casts), allowMissingColumns=True
    )
