"""Ledger audit jobs, for review before billing.

Each job reads the ``ledger`` table, or the stored ledger at ``ledger_dir`` if provided.
"""

from pyspark.sql import DataFrame, SparkSession

from feeledger.operators import duplicates, fee_patterns, ledger_audits
from feeledger.sources.scratch import materialize
from feeledger.sources.stores import resolve_output_folder, publish_copy
from feeledger.sources.tables import Tables


def next_work_order_id(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Compute the next work order ID and flag whether it is already in use.

    Numbering continues from the last row, not the highest ID, so a re-sorted sheet can reuse IDs.
    """
    return ledger_audits.next_work_order_id(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def parse_work_order_ids(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Parse each stored ID into its number and canonical form to detect manual edits."""
    return ledger_audits.parse_work_order_ids(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def work_order_id_gaps(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List the ranges of missing order numbers, which indicate lost or deleted orders."""
    return ledger_audits.work_order_id_gaps(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def work_order_id_collisions(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find IDs assigned to multiple orders, as happens when two clerks submit concurrently."""
    return ledger_audits.work_order_id_collisions(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def work_order_renumbering(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Assign new IDs to orders that share an earlier order's ID, without modifying the ledger.

    Publishes ``out_dir/id_corrections``, unless it already contains the same corrections.
    """
    corrections = ledger_audits.work_order_renumbering(
        Tables(spark, tables_dir, ledger_dir).ledger
    )
    return publish_copy(
        materialize(corrections),
        f"{resolve_output_folder(spark, out_dir)}/id_corrections",
    )


def ledger_numbering_breaks(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find the rows, in ledger order, where the ID sequence skips ahead or goes backward."""
    return ledger_audits.ledger_numbering_breaks(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def ledger_row_audit(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Validate every ledger row against the form's rules and the current catalogs."""
    tables = Tables(spark, tables_dir, ledger_dir)
    return ledger_audits.ledger_row_audit(tables.ledger, tables.catalogs)


def double_entered_orders(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find duplicate orders that were re-entered under a new ID and would be billed twice."""
    return duplicates.find_duplicate_orders(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def mistyped_references(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find same-customer order pairs within 24 hours whose references have edit distance 1."""
    return duplicates.find_mistyped_references(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def quantity_outliers(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Flag quantities of at least 20 times their fee's median, since the form sets no maximum."""
    return fee_patterns.quantity_outliers(Tables(spark, tables_dir, ledger_dir).ledger)


def missing_companion_fees(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find likely unbilled work: orders missing a fee that usually co-occurs with one they have."""
    return fee_patterns.missing_companion_fees(
        Tables(spark, tables_dir, ledger_dir).ledger
    )
