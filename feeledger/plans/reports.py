"""Ledger reports for billing, staffing and catalog maintenance.

Each report reads the ``ledger`` table, or the stored ledger at ``ledger_dir`` if provided.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from feeledger.operators import (
    estimates,
    fee_patterns,
    register,
    related_orders,
    reports,
)
from feeledger.operators.catalogs import Catalogs
from feeledger.operators.validation import filter_accepted, filter_rejected
from feeledger.sources.stores import gathered, resolve_output_folder, publish
from feeledger.sources.tables import Tables


def work_order_register(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Aggregate the ledger to one row per order, with its header and line counts per department."""
    return register.build_work_order_register(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def customer_fee_statement(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Compute each customer's monthly quantities per fee for billing.

    Publishes ``out_dir/statements``, partitioned by month. Unbillable rows are written to
    ``out_dir/unbillable_rows`` with a rejection reason, so that none is dropped silently.
    """
    tables = Tables(spark, tables_dir, ledger_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    return publish_statements(tables.ledger, tables.catalogs, out_dir)


def publish_statements(
    ledger: DataFrame, catalogs: Catalogs, out_dir: str, *extra_aggs: Column
) -> DataFrame:
    """Publish a ledger's statements, including any ``extra_aggs``, and its unbillable rows."""
    validated = reports.with_billing_status(ledger, catalogs)
    publish(filter_rejected(validated), f"{out_dir}/unbillable_rows")
    statements = reports.build_customer_fee_statement(
        filter_accepted(validated), *extra_aggs
    )
    published = publish(
        gathered(statements, "month_start"), f"{out_dir}/statements", ["month_start"]
    )
    return published.select(*statements.columns)


def department_carrier_subtotals(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count lines, orders and customers by month, department and carrier, with all subtotals."""
    return reports.compute_department_carrier_subtotals(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def top_fees_per_customer(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the five most frequent fees for each customer."""
    return reports.get_top_fees_per_customer(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def daily_department_workload(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count daily lines and orders per department, with a 7-day rolling average, for staffing."""
    return reports.compute_daily_department_workload(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def customer_monthly_change(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Compute each customer's month-over-month change in orders to detect growth or inactivity."""
    return reports.compute_customer_monthly_change(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def catalog_usage(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find unused catalog fees and ledger fees that are missing from the catalog."""
    tables = Tables(spark, tables_dir, ledger_dir)
    return reports.compute_catalog_usage(tables.ledger, tables.fee_catalog)


def receipt_to_shipment_time(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Compute the dwell time of goods between their receiving order and their shipping order."""
    return related_orders.compute_receipt_to_shipment_time(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def linked_order_groups(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Group related orders into connected components by shared references and documents."""
    return related_orders.find_linked_order_groups(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def frequent_fee_bundles(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find frequent fee itemsets that occur in at least 1% of orders, as template candidates."""
    return fee_patterns.frequent_fee_bundles(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def approx_distinct_references(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Estimate each customer's distinct reference count per month and overall.

    Publishes ``out_dir/reference_sketches``, so that counts for any range of months can be
    estimated later without rescanning the ledger.
    """
    sketches = estimates.build_reference_sketches(
        Tables(spark, tables_dir, ledger_dir).ledger
    )
    published = publish(
        sketches, f"{resolve_output_folder(spark, out_dir)}/reference_sketches"
    )
    return estimates.monthly_and_overall_references(published)


def approx_quantity_percentiles(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Estimate quantity percentiles for each fee, as a basis for input limits."""
    return estimates.quantity_percentiles(Tables(spark, tables_dir, ledger_dir).ledger)


def approx_frequent_references(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find frequent references to detect placeholders entered to bypass the required field."""
    return estimates.frequent_references(Tables(spark, tables_dir, ledger_dir).ledger)
