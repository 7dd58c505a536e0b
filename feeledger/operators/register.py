"""Aggregate ledger rows into orders.

An order consists of the rows that share a non-null ``work_order_id``. Manual edits can make their
headers inconsistent, so the order's header and ``position`` are taken from its first row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import DEPARTMENTS


def filter_order_rows(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that belong to an order."""
    return ledger.filter("work_order_id IS NOT NULL")


def aggregate_orders(
    ledger: DataFrame, header_cols: Sequence[str], *measures: Column
) -> DataFrame:
    """Return one row per order with its ID, ``position``, ``header_cols`` and ``measures``."""
    first_row = F.min_by(
        F.struct(F.col("ledger_seq").alias("position"), *header_cols), "ledger_seq"
    )
    orders = (
        filter_order_rows(ledger)
        .groupBy("work_order_id")
        .agg(first_row.alias("first"), *measures)
    )
    return orders.select("work_order_id", "first.*", *orders.columns[2:])


def build_work_order_register(ledger: DataFrame) -> DataFrame:
    """Return each order with its header and its total and per-department line counts."""
    header_cols = ["ts", "customer", "reference_number", "carrier_type", "has_document"]
    dept_counts = (
        F.count_if(F.col("department") == name).alias(f"{name.lower()}_lines")
        for name in DEPARTMENTS
    )
    flagged = ledger.withColumn("has_document", F.expr("coalesce(file_link, '') <> ''"))
    orders = aggregate_orders(
        flagged, header_cols, F.count("*").alias("line_count"), *dept_counts
    )
    return orders.withColumnRenamed("position", "first_ledger_seq")
