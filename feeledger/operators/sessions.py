"""Reconstruct form session state by replaying events.

A session has a header, whose values persist until edited, and a basket, which is cleared only by
an accepted submit. Replay needs no sequential loop over each session: after any submit with a
reference the basket is empty, because it was either accepted or already empty. Two running
aggregates therefore give the state at every event, and even a session that never closes can be
distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import PARCEL, department_rank
from feeledger.functions.text import has_text
from feeledger.operators.baskets import serialize_basket
from feeledger.operators.catalogs import Catalogs, default_customer
from feeledger.operators.orders import (
    ValidatedOrders,
    expand_lines,
    project_ledger_rows,
)
from feeledger.operators.scans import RunningAggregate, highest, nearest, scan, total
from feeledger.operators.validation import (
    OK,
    filter_accepted,
    check_carrier,
    check_customer,
    check_fee_allowed,
    check_quantity,
    first_failure,
    filter_rejected,
)
from feeledger.sources.scratch import materialize

HEADER_FIELDS = ("customer", "reference_number", "carrier_type", "notes", "file_link")
LINE_FIELDS = ("department", "fee_type", "quantity")

# A basket is identified by its session and the number of lines in the session's earlier orders.
BASKET_KEY = ("session_id", "lines_ordered")

# A submit's event_seq is its order's submission_id.
SUBMIT_EVENT_ORDER = ("submission_id",)

IS_EDIT = "action = 'set_header'"
IS_LINE = "action = 'add_fee'"
IS_SUBMIT = "action = 'submit'"

# Rules that reject events the form UI could not have produced, in order of reporting priority.
_EDIT_FAILURE_CONDITIONS = {
    "unknown_customer": f"{IS_EDIT} AND customer IS NOT NULL AND NOT customer_known",
    "bad_carrier": f"{IS_EDIT} AND carrier_type IS NOT NULL AND NOT carrier_ok",
}
_EVENT_FAILURE_CONDITIONS = {
    "unknown_action": f"({IS_EDIT} OR {IS_LINE} OR {IS_SUBMIT}) IS NOT TRUE",
    **_EDIT_FAILURE_CONDITIONS,
    "fee_not_allowed": f"{IS_LINE} AND NOT fee_allowed",
    "bad_quantity": f"{IS_LINE} AND NOT quantity_ok",
}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Remove exact duplicates caused by repeated delivery."""
    return events.distinct()


def validate_events(events: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Add a ``status`` column with ``ok`` or the first validation rule that the event fails."""
    checked = check_fee_allowed(
        check_customer(events, catalogs.customers), catalogs.fees
    )
    status = first_failure(_EVENT_FAILURE_CONDITIONS).alias("status")
    return check_quantity(check_carrier(checked)).select(*events.columns, status)


def validate_event_log(events: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Deduplicate, validate and materialize events so that the raw log is read only once."""
    return materialize(validate_events(deduplicate_events(events), catalogs))


def get_valid_events(events: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return the deduplicated events that pass validation."""
    return filter_accepted(validate_event_log(events, catalogs)).drop("status")


def forward_fill_headers(events: DataFrame, customer_catalog: DataFrame) -> DataFrame:
    """Forward-fill header values to every submit, whether accepted or rejected."""
    edits_and_submits = events.filter(f"{IS_EDIT} OR {IS_SUBMIT}").select(
        "event_seq", "session_id", "action", *HEADER_FIELDS
    )
    checked = check_carrier(
        check_customer(deduplicate_events(edits_and_submits), customer_catalog)
    )
    valid_events = materialize(
        checked.filter(first_failure(_EDIT_FAILURE_CONDITIONS) == OK).select(
            *edits_and_submits.columns
        )
    )
    session_scan = scan(valid_events, ["event_seq"], by=["session_id"])
    submits = session_scan.before(**_header_aggregates()).rows.filter(IS_SUBMIT)
    filled = _with_default_header(submits, default_customer(customer_catalog))
    return filled.select("event_seq", "session_id", *HEADER_FIELDS)


def replay_events(
    valid_events: DataFrame, initial_customer: str | None, size: int | None = None
) -> DataFrame:
    """Annotate each valid event with the session state immediately before it.

    For submits, the header columns hold the effective header and ``status`` holds the validation
    result; for other events ``status`` is null. ``lines_added`` counts the session's lines so far,
    ``lines_ordered`` those in accepted orders, and ``line_count`` those in the basket. To resume
    a session, include its row from ``states_to_edit_events`` in the input.
    """
    is_submit = F.expr(IS_SUBMIT)
    has_reference = has_text("_reference_number")
    line_increment = F.expr(f"bigint({IS_LINE})")
    ordered_count = F.when(is_submit & has_reference, F.col("lines_added"))
    if "closed_lines" in valid_events.columns:
        line_increment = F.coalesce(
            F.col("closed_lines") + F.col("open_lines"), line_increment
        )
        ordered_count = F.coalesce("closed_lines", ordered_count)
    header_aggs = {f"_{field}": agg for field, agg in _header_aggregates().items()}
    states = (
        scan(valid_events, ["event_seq"], by=["session_id"], size=size, large_only=True)
        .before(**header_aggs, lines_added=total(line_increment))
        .before(lines_ordered=highest(ordered_count))
        .rows.fillna(0, ["lines_ordered"])
        .withColumn("line_count", F.expr("lines_added - lines_ordered"))
    )
    submit_status = (
        F.when(~has_reference, "missing_reference")
        .when(F.expr("line_count = 0"), "no_fees")
        .otherwise(OK)
    )
    header_cols = {
        field: F.when(is_submit, F.coalesce(f"_{field}", F.lit(value))).otherwise(
            F.col(field)
        )
        for field, value in _default_header(initial_customer).items()
    }
    return states.withColumns(
        {**header_cols, "status": F.when(is_submit, submit_status)}
    ).drop(*header_aggs)


def replay_log(events: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Run ``replay_events`` on a raw log after dropping duplicate and invalid events."""
    return replay_events(get_valid_events(events, catalogs), catalogs.default_customer)


def get_accepted_orders(replayed: DataFrame) -> DataFrame:
    """Return accepted submits as orders, using ``event_seq`` as the ``submission_id``."""
    return filter_accepted(replayed).selectExpr(
        *BASKET_KEY,
        *HEADER_FIELDS,
        "line_count",
        "event_seq AS submission_id",
        "event_ts AS submitted_at",
    )


def judge_log(events: DataFrame, catalogs: Catalogs) -> ValidatedOrders:
    """Validate and replay a raw log, returning its accepted orders and rejected events."""
    validated_events = validate_event_log(events, catalogs)
    replayed = materialize(
        replay_events(
            filter_accepted(validated_events), catalogs.default_customer
        ).filter(f"NOT {IS_EDIT}")
    )
    return prepare_session_orders(
        filter_rejected(validated_events), replayed, replayed.filter(IS_LINE)
    )


def prepare_session_orders(
    invalid_events: DataFrame, replayed: DataFrame, lines: DataFrame
) -> ValidatedOrders:
    """Return accepted orders, with invalid events and rejected submits combined as rejects."""
    fee_lines = lines.selectExpr(*BASKET_KEY, *LINE_FIELDS, "event_seq AS add_seq")

    def expand_to_ledger_rows(orders: DataFrame) -> DataFrame:
        return project_ledger_rows(expand_lines(orders, fee_lines, BASKET_KEY))

    rejected_submits = filter_rejected(replayed).select(*invalid_events.columns)
    return ValidatedOrders(
        get_accepted_orders(replayed),
        invalid_events.unionByName(rejected_submits),
        expand_to_ledger_rows,
    )


def attach_basket_lines(replayed: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each submit with its status, header and the basket's ``lines`` at submit time.

    A rejected submit does not clear the basket, so a line can belong to many submits. An equi-join
    on session and line number produces only the required rows, with no extra fan-out.
    """
    submits = replayed.filter(IS_SUBMIT)
    line_keys = submits.filter("line_count > 0").selectExpr(
        "event_seq",
        "session_id",
        "explode(sequence(lines_ordered, lines_added - 1)) AS number",
    )
    line_struct = F.struct(
        department_rank(F.col("department")),
        "event_seq",
        F.struct(*LINE_FIELDS).alias("fee"),
    )
    numbered_lines = lines.select(
        "session_id", F.col("lines_added").alias("number"), line_struct.alias("line")
    )
    baskets = (
        line_keys.join(numbered_lines, ["session_id", "number"])
        .groupBy("event_seq")
        .agg(F.sort_array(F.collect_list("line"))["fee"].alias("lines"))
    )
    return submits.join(baskets, "event_seq", "left").selectExpr(
        "event_seq",
        "session_id",
        "event_ts",
        *HEADER_FIELDS,
        "status",
        "line_count",
        "coalesce(lines, array()) AS lines",
    )


def describe_submits(submits: DataFrame) -> DataFrame:
    """Return each submit's status, with its nested lines serialized as ``basket``."""
    basket = serialize_basket("lines", *LINE_FIELDS).alias("basket")
    return submits.select("event_seq", "session_id", "status", "line_count", basket)


def states_to_edit_events(states: DataFrame) -> DataFrame:
    """Convert each ``get_final_states`` row to a validated event that restores the full header."""
    edit_cols = {"action": F.lit("set_header"), "status": F.lit(OK)}
    return states.withColumnRenamed("last_event_seq", "event_seq").withColumns(
        edit_cols
    )


def get_final_states(
    replayed: DataFrame, initial_customer: str | None, batch_id: int
) -> DataFrame:
    """Return one row per session of a resumed replay, with the state needed to resume it again."""
    latest_header_cols = (
        F.expr(
            f"max_by({field}, if({IS_EDIT} AND {field} IS NOT NULL, event_seq, NULL)) AS {field}"
        )
        for field in HEADER_FIELDS
    )
    closed_lines_sql = f"if(status = '{OK}', lines_added, closed_lines)"
    progress = replayed.groupBy("session_id").agg(
        F.max("event_seq").alias("last_event_seq"),
        *latest_header_cols,
        F.expr(f"count_if(status = '{OK}') + nvl(sum(order_count), 0) AS order_count"),
        F.expr(f"nvl(max({closed_lines_sql}), 0) AS closed_lines"),
    )
    baskets = (
        replayed.filter(f"{IS_LINE} OR open_lines > 0")
        .groupBy(
            "session_id", F.expr("nvl(closed_lines, lines_ordered) AS closed_lines")
        )
        .agg(
            F.expr("sum(nvl(open_lines, 1)) AS open_lines"),
            F.expr("try_sum(nvl(open_quantity, quantity)) AS open_quantity"),
            F.expr(f"nvl(min(opened_in), {batch_id}) AS opened_in"),
        )
    )
    states = progress.join(baskets, ["session_id", "closed_lines"], "left")
    return _with_default_header(states, initial_customer).fillna(
        0, ["open_lines", "open_quantity"]
    )


def _header_aggregates() -> dict[str, RunningAggregate]:
    return {
        field: nearest(F.expr(f"if({IS_EDIT}, {field}, NULL)"))
        for field in HEADER_FIELDS
    }


def _default_header(initial_customer: str | None) -> dict[str, str | None]:
    return {
        **dict.fromkeys(HEADER_FIELDS, ""),
        "customer": initial_customer,
        "carrier_type": PARCEL,
    }


def _with_default_header(headers: DataFrame, initial_customer: str | None) -> DataFrame:
    defaults = _default_header(initial_customer).items()
    return headers.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults}
    )
