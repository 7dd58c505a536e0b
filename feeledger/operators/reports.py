"""Ledger reports for billing and staffing. Duplicate rows are always counted separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.fees import DEPARTMENTS, FEE_KEY
from feeledger.functions.times import month_start
from feeledger.operators import validation
from feeledger.operators.catalogs import Catalogs, distinct_valid_fees
from feeledger.operators.fee_patterns import filter_valid_lines
from feeledger.operators.ledger_audits import ROW_VIOLATION_RULES
from feeledger.operators.register import aggregate_orders
from feeledger.sources.scratch import materialize

FEE_DAY_KEY = ("work_date", *FEE_KEY)

UNBILLABLE_STATUSES = (
    "missing_timestamp",
    "unknown_customer",
    "fee_not_allowed",
    "bad_quantity",
)


def with_billing_status(ledger: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Add a ``status`` column with ``ok`` or the first billing rule that the row violates."""
    status = validation.first_failure(
        {name: ROW_VIOLATION_RULES[name] for name in UNBILLABLE_STATUSES}
    )
    return (
        ledger.transform(validation.check_customer, catalogs.customers)
        .transform(validation.check_fee_allowed, catalogs.fees)
        .transform(validation.check_quantity)
        .select(*ledger.columns, status.alias("status"))
    )


def build_customer_fee_statement(
    billable_lines: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate lines, orders, quantity and any extra ``measures`` by customer, month and fee."""
    month = month_start(F.col("ts")).alias("month_start")
    return billable_lines.groupBy("customer", month, *FEE_KEY).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("work_order_id").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        *measures,
    )


def compute_daily_fee_totals(ledger: DataFrame) -> DataFrame:
    """Compute the line count, total quantity and latest batch ID per day and fee."""
    return (
        filter_valid_lines(ledger)
        .filter("ts IS NOT NULL")
        .groupBy(F.col("ts").cast("date").alias("work_date"), *FEE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


def merge_fee_totals(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge ``compute_daily_fee_totals`` results from different batches."""
    return (
        existing_totals.unionByName(new_totals)
        .groupBy(*FEE_DAY_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_quantity").alias("total_quantity"),
            F.max("last_batch_id").alias("last_batch_id"),
        )
    )


def compute_department_carrier_subtotals(ledger: DataFrame) -> DataFrame:
    """Count lines, orders and customers over a cube of month, department and carrier type.

    ``rolled_up`` is a bitmask of the omitted dimensions. Two distinct counts in one cube would
    expand every row 24 times. Instead, orders and customers are unpivoted into one column and
    deduplicated at the finest grain first, and only that result is expanded 8 times.
    """
    dimensions = ["month_start", "department", "carrier_type"]
    members = (
        ledger.withColumn("month_start", month_start(F.col("ts")))
        .selectExpr(
            *dimensions,
            "stack(2, true, work_order_id, false, customer) AS (is_order, member)",
        )
        .groupBy(*dimensions, "is_order", "member")
        .agg(F.count("*").alias("lines"))
    )
    grouping_sets = [
        [name for bit, name in zip((4, 2, 1), dimensions) if not rolled_up & bit]
        for rolled_up in range(8)
    ]
    subtotals = members.groupingSets(
        [["is_order", *group_cols] for group_cols in grouping_sets],
        "is_order",
        *dimensions,
    ).agg(
        F.grouping_id().alias("rolled_up"),
        F.sum("lines").alias("lines"),
        F.count_distinct("member").alias("members"),
    )
    grand_total = ledger.sparkSession.sql("SELECT 7L AS rolled_up")
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.expr("sum(if(is_order, lines, 0)) AS line_count"),
            F.expr("sum(if(is_order, members, 0)) AS order_count"),
            F.expr("sum(if(NOT is_order, members, 0)) AS customer_count"),
        )
    )


def get_top_fees_per_customer(ledger: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each customer's most frequent fees, with their share of the customer's lines."""
    fee_counts = (
        ledger.filter(
            "customer IS NOT NULL AND department IS NOT NULL AND fee_type IS NOT NULL"
        )
        .groupBy("customer", *FEE_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    customer_totals = fee_counts.groupBy("customer").agg(
        F.sum("line_count").alias("all_lines")
    )
    # Spark applies the rank filter before the shuffle, so each task shuffles few rows per customer.
    rank_window = Window.partitionBy("customer").orderBy(F.desc("line_count"), *FEE_KEY)
    return (
        fee_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(customer_totals, "customer")
        .selectExpr(
            "customer",
            "bigint(place) AS fee_rank",
            *FEE_KEY,
            "line_count",
            "line_count / all_lines AS line_share",
        )
    )


def build_department_calendar(ledger: DataFrame) -> DataFrame:
    """Count lines and orders per department and day, zero-filling gaps in the date range."""
    daily_counts = materialize(
        ledger.filter(F.col("ts").isNotNull() & F.col("department").isin(*DEPARTMENTS))
        .groupBy(F.col("ts").cast("date").alias("work_date"), "department")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("work_order_id").alias("order_count"),
        )
    )
    date_spine = daily_counts.selectExpr(
        "explode(sequence(min(work_date), max(work_date))) AS work_date"
    )
    calendar = date_spine.withColumn("department", F.explode(F.lit(list(DEPARTMENTS))))
    return calendar.join(daily_counts, ["work_date", "department"], "left").fillna(0)


def compute_daily_department_workload(ledger: DataFrame) -> DataFrame:
    """Add a seven-day moving average of line counts to the ``build_department_calendar`` result."""
    window_7d = Window.partitionBy("department").orderBy("work_date").rowsBetween(-6, 0)
    return build_department_calendar(ledger).withColumn(
        "avg_lines_7d", F.avg("line_count").over(window_7d)
    )


def compute_customer_monthly_change(ledger: DataFrame) -> DataFrame:
    """Compute order counts and month-over-month growth from each customer's first month onward."""
    monthly_counts = materialize(
        aggregate_orders(ledger, ["customer", "ts"])
        .dropna(subset=["customer", "ts"])
        .groupBy("customer", month_start(F.col("ts")).alias("month_start"))
        .agg(F.count("*").alias("order_count"))
    )
    last_month = monthly_counts.select(F.max("month_start")).scalar()
    month_spine = (
        monthly_counts.groupBy("customer")
        .agg(F.min("month_start").alias("first"))
        .withColumn("last", last_month)
        .selectExpr(
            "customer",
            "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month_start",
        )
    )
    customer_window = Window.partitionBy("customer").orderBy("month_start")
    return (
        month_spine.join(monthly_counts, ["customer", "month_start"], "left")
        .fillna(0)
        .withColumn("previous_count", F.lag("order_count").over(customer_window))
        .withColumn(
            "growth", F.expr("try_divide(order_count - previous_count, previous_count)")
        )
    )


def compute_catalog_usage(ledger: DataFrame, fee_catalog: DataFrame) -> DataFrame:
    """Classify each catalog or ledger fee as used, unused or unlisted, with usage statistics."""
    fee_usage = (
        ledger.filter("department IS NOT NULL AND fee_type IS NOT NULL")
        .groupBy(*FEE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer").alias("customer_count"),
            F.max("ts").alias("last_used_at"),
        )
    )
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("line_count"), "unused")
        .otherwise("used")
    )
    return (
        fee_usage.join(
            distinct_valid_fees(fee_catalog).withColumn("listed", F.lit(True)),
            FEE_KEY,
            "full",
        )
        .select(
            *FEE_KEY,
            status.alias("usage_status"),
            "line_count",
            "customer_count",
            "last_used_at",
        )
        .fillna(0)
    )
