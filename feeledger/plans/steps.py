"""Individual steps of the submit job, run over full tables to trace row lineage.

None of these steps writes to a ledger.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import ids, times
from feeledger.functions.fees import DEPARTMENTS
from feeledger.operators import attachments, baskets, numbering, orders, validation
from feeledger.plans.intake import get_validated_submissions
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import Tables

LINE_KEY = ("submission_id", "add_seq")


def require_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each submission has a non-blank reference number."""
    checked = validation.require_reference(
        _get_distinct_submissions(Tables(spark, tables_dir))
    )
    return checked.select("submission_id", "reference_number", "has_reference")


def check_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each submission has a valid carrier type (SPD or LTL)."""
    checked = validation.check_carrier(
        _get_distinct_submissions(Tables(spark, tables_dir))
    )
    return checked.select("submission_id", "carrier_type", "carrier_ok")


def check_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each submission's customer is in the catalog."""
    tables = Tables(spark, tables_dir)
    checked = validation.check_customer(
        _get_distinct_submissions(tables), tables.customer_catalog
    )
    return checked.select("submission_id", "customer", "customer_known")


def require_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each submission has a fee line in any department."""
    tables = Tables(spark, tables_dir)
    checked = validation.with_line_checks(
        _get_distinct_submissions(tables), tables.fee_lines, tables.fee_catalog
    )
    return checked.select("submission_id", "line_count", "has_fees")


def check_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each fee line has a quantity of at least 1."""
    checked = validation.check_quantity(_lines(Tables(spark, tables_dir)))
    return checked.select(*LINE_KEY, "quantity", "quantity_ok")


def check_fee_allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each line's fee is in the catalog for its department."""
    tables = Tables(spark, tables_dir)
    checked = validation.check_fee_allowed(_lines(tables), tables.fee_catalog)
    return checked.select(*LINE_KEY, "department", "fee_type", "fee_allowed")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign line numbers within each order, sorted by department and then entry sequence."""
    tables = Tables(spark, tables_dir)
    numbered = numbering.assign_line_numbers(_lines(tables), like=tables.fee_lines).rows
    return numbered.select(*LINE_KEY, "department", "line_no")


def tag_department(
    spark: SparkSession, tables_dir: str, departments: Sequence[str] = DEPARTMENTS
) -> DataFrame:
    """Explode nested fee lines, tag their department, and count them by department and fee."""
    nested_orders = validation.deduplicate_submissions(
        Tables(spark, tables_dir).basket_orders
    )
    department_dfs = (
        baskets.tag_department(
            baskets.explode_department_lines(nested_orders, dept), dept
        )
        for dept in departments
    )
    tagged = reduce(DataFrame.union, department_dfs)
    return tagged.groupBy("department", "fee_type").agg(
        F.count("*").alias("line_count")
    )


def union_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten nested baskets into one table with the ``fee_lines`` schema, tagged by department."""
    nested_orders = validation.deduplicate_submissions(
        Tables(spark, tables_dir).basket_orders
    )
    return baskets.union_baskets(
        *(baskets.explode_department_lines(nested_orders, dept) for dept in DEPARTMENTS)
    )


def attachment_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the storage link for each upload."""
    return attachments.with_link(Tables(spark, tables_dir).uploads).select(
        "upload_id", "file_link"
    )


def link_attachment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the link to each submission's latest upload, or an empty string if it has none."""
    tables = Tables(spark, tables_dir)
    return attachments.link_attachment(
        _get_distinct_submissions(tables).select("submission_id"), tables.uploads
    )


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each submission's timestamp as it is displayed in a workbook."""
    timestamp_text = times.format_timestamp(F.col("submitted_at")).alias(
        "timestamp_text"
    )
    return _get_distinct_submissions(Tables(spark, tables_dir)).select(
        "submission_id", timestamp_text
    )


def parse_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the order number from each ledger row's work order ID."""
    id_number = ids.parse_id("work_order_id").alias("id_number")
    return Tables(spark, tables_dir).ledger.select(
        "ledger_seq", "work_order_id", id_number
    )


def format_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize each ledger row's work order ID to the standard format."""
    standard_id = ids.format_id(ids.parse_id("work_order_id")).alias("standard_id")
    return Tables(spark, tables_dir).ledger.select(
        "ledger_seq", "work_order_id", standard_id
    )


def sequence_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renumber ledger rows consecutively from 1, preserving their stored order."""
    ledger = Tables(spark, tables_dir).ledger.selectExpr(
        "ledger_seq AS stored_seq", "work_order_id"
    )
    return numbering.assign_ledger_seq(ledger, 0, ["stored_seq"])


def last_work_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the last ledger row's sequence number and ID, from which numbering continues."""
    return numbering.last_work_order_id(Tables(spark, tables_dir).ledger)


def assign_work_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the work order ID and first ledger sequence number for each accepted submission."""
    tables = Tables(spark, tables_dir)
    accepted = validation.filter_accepted(get_validated_submissions(tables)).select(
        *numbering.SUBMIT_ORDER, "line_count"
    )
    position = numbering.get_ledger_position(tables.ledger)
    numbered = numbering.assign_work_order_ids(materialize(accepted), position)
    return numbered.select("submission_id", "work_order_id", "first_ledger_seq")


def expand_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each submission's header to its fee lines, regardless of validity."""
    tables = Tables(spark, tables_dir)
    expanded = orders.expand_lines(
        _get_distinct_submissions(tables), _lines(tables), like=tables.fee_lines
    )
    return expanded.drop("department_rank", "line_no")


def project_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the rows that the submit job would append, each with its submission ID."""
    tables = Tables(spark, tables_dir)
    position = numbering.get_ledger_position(tables.ledger)
    return orders.submit_work_orders(
        tables.submissions, tables.fee_lines, tables.uploads, tables.catalogs, position
    ).rows


def union_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the full ledger after the submit job; the new rows have no batch ID yet."""
    new_rows = project_ledger_rows(spark, tables_dir)
    return orders.union_ledgers(Tables(spark, tables_dir).ledger, new_rows)


def _get_distinct_submissions(tables: Tables) -> DataFrame:
    return validation.deduplicate_submissions(tables.submissions)


def _lines(tables: Tables) -> DataFrame:
    return validation.deduplicate_lines(tables.fee_lines)
