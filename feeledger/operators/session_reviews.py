"""Analyze form event logs for abandoned baskets, stale headers and order entry effort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import has_text
from feeledger.functions.times import millis_between
from feeledger.operators.catalogs import Catalogs
from feeledger.operators.scans import highest, nearest, scan, total
from feeledger.operators.sessions import (
    BASKET_KEY,
    IS_EDIT,
    IS_LINE,
    IS_SUBMIT,
    LINE_FIELDS,
    get_valid_events,
    replay_log,
)
from feeledger.operators.validation import OK
from feeledger.sources.scratch import materialize

INHERITABLE_FIELDS = ("reference_number", "notes", "file_link")

_IS_ORDER = f"status = '{OK}'"


def find_abandoned_baskets(events: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return lines never included in an accepted submit, with the session's final reference."""
    edited_reference = F.expr(f"if({IS_EDIT}, reference_number, NULL)")
    is_submit = F.expr(IS_SUBMIT)
    session_scan = (
        scan(get_valid_events(events, catalogs), ["event_seq"], by=["session_id"])
        .before(reference=nearest(edited_reference))
        .after(
            emptied=total(is_submit & has_text("reference")),
            refused_submits=total(is_submit),
            retyped=highest(
                F.when(
                    edited_reference.isNotNull(),
                    F.struct("event_seq", "reference_number"),
                )
            ),
        )
    )
    return session_scan.rows.filter(f"{IS_LINE} AND emptied = 0").selectExpr(
        "event_seq",
        "session_id",
        *LINE_FIELDS,
        "coalesce(retyped.reference_number, reference, '') AS reference_number",
        "refused_submits",
    )


def compute_order_entry_times(events: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Compute each order's entry time and counts of header edits, lines and rejected submits.

    The metrics cover the events since the session's previous order.
    """
    return (
        replay_log(events, catalogs)
        .groupBy(*BASKET_KEY)
        .agg(
            F.expr(f"max(if({_IS_ORDER}, event_seq, NULL)) AS event_seq"),
            F.expr(f"count_if({IS_EDIT}) AS header_edits"),
            F.expr(f"count_if({IS_LINE}) AS line_count"),
            F.expr(f"count_if(NOT {_IS_ORDER}) AS refused_submits"),
            millis_between(F.min("event_ts"), F.max("event_ts")).alias("entry_millis"),
        )
        .filter("event_seq IS NOT NULL")
        .select(
            "event_seq",
            "session_id",
            "header_edits",
            "line_count",
            "refused_submits",
            "entry_millis",
        )
    )


def find_inherited_headers(events: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Find header values that an order inherited, unedited, from another customer's order."""
    order_fields_sql = ", ".join(
        ["event_seq", "customer", "lines_added", *INHERITABLE_FIELDS]
    )
    inherited_fields_sql = ", ".join(
        f"'{field}', if({field}_edits = 0, submit.{field}, '')"
        for field in INHERITABLE_FIELDS
    )
    orders = materialize(
        replay_log(events, catalogs)
        .filter(f"{IS_EDIT} OR {_IS_ORDER}")
        .groupBy(*BASKET_KEY)
        .agg(
            F.expr(
                f"any_value(if({_IS_ORDER}, struct({order_fields_sql}), NULL), true) AS submit"
            ),
            *(
                F.expr(f"count_if({IS_EDIT} AND {field} IS NOT NULL) AS {field}_edits")
                for field in INHERITABLE_FIELDS
            ),
        )
        .filter("submit IS NOT NULL")
        .selectExpr(
            *BASKET_KEY,
            "submit.event_seq",
            "submit.customer",
            "submit.lines_added",
            f"map({inherited_fields_sql}) AS inherited",
        )
    )
    # Join on the line offset: each basket starts where the previous order's basket ended.
    previous_orders = orders.selectExpr(
        "session_id",
        "lines_added AS lines_ordered",
        "event_seq AS previous_seq",
        "customer AS previous_customer",
    )
    return (
        orders.join(previous_orders, list(BASKET_KEY))
        .filter("customer <> previous_customer")
        .select("*", F.explode("inherited").alias("field_name", "field_value"))
        .filter("field_value <> ''")
        .select(
            "event_seq",
            "field_name",
            "session_id",
            "customer",
            "previous_seq",
            "previous_customer",
            "field_value",
        )
    )
