"""Quantity outliers, association rules and frequent itemsets for fees."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.operators.joins import lookup
from feeledger.operators.register import filter_order_rows
from feeledger.operators.scans import scan, total
from feeledger.sources.scratch import materialize


def filter_valid_lines(ledger: DataFrame) -> DataFrame:
    """Return rows that have a department, a fee type and a quantity of at least 1."""
    return ledger.filter(
        "department IS NOT NULL AND fee_type IS NOT NULL AND quantity >= 1"
    )


def median_quantities(lines: DataFrame) -> DataFrame:
    """Compute each fee's exact lower median quantity from a histogram."""
    histogram = materialize(
        lines.groupBy(*FEE_KEY, "quantity").agg(F.count("*").alias("lines"))
    )
    median_ranks = histogram.groupBy(*FEE_KEY).agg(
        F.expr("(sum(lines) + 1) DIV 2 AS middle")
    )
    cumulative = (
        scan(histogram, ["quantity"], by=FEE_KEY)
        .before(below=total(F.col("lines")))
        .rows
    )
    return (
        lookup(cumulative, median_ranks, FEE_KEY)
        .filter("middle > below AND middle <= below + lines")
        .selectExpr(*FEE_KEY, "quantity AS median_quantity")
    )


def quantity_outliers(ledger: DataFrame, factor: int = 20) -> DataFrame:
    """Find rows whose quantity is at least ``factor`` times the median for their fee."""
    lines = filter_valid_lines(ledger)
    # A median is at least 1, so quantities below the factor can be filtered out in the scan.
    candidates = lines.filter(F.col("quantity") >= factor)
    return (
        lookup(candidates, median_quantities(lines), FEE_KEY)
        .filter(f"quantity DIV {factor} >= median_quantity")
        .select("ledger_seq", "work_order_id", *FEE_KEY, "quantity", "median_quantity")
    )


def distinct_order_fees(ledger: DataFrame) -> DataFrame:
    """Return the distinct (work_order_id, fee_type) pairs, including null fee types."""
    return filter_order_rows(ledger).select("work_order_id", "fee_type").distinct()


def missing_companion_fees(
    ledger: DataFrame, min_orders: int = 20, min_confidence_pct: int = 90
) -> DataFrame:
    """Find orders that are missing a fee implied by an association rule.

    A fee implies another if at least ``min_orders`` orders contain it and at least
    ``min_confidence_pct`` percent of them also contain the other. The violations of each candidate
    rule are computed exactly, and their count gives the rule's confidence.
    """
    order_fees = materialize(distinct_order_fees(ledger).filter("fee_type IS NOT NULL"))
    consequents = order_fees.withColumnRenamed("fee_type", "missing_fee")
    violations = materialize(
        lookup(
            order_fees,
            _find_candidate_rules(order_fees, min_orders, min_confidence_pct),
            ["fee_type"],
        ).join(consequents, ["work_order_id", "missing_fee"], "left_anti")
    )
    rules = (
        violations.groupBy("fee_type", "missing_fee", "orders")
        .agg(F.expr("orders - count(*) AS together"))
        .filter(f"together * 100 >= orders * {min_confidence_pct}")
        .selectExpr("fee_type", "missing_fee", "together / orders AS confidence")
    )
    return (
        lookup(violations, rules, ["fee_type", "missing_fee"])
        .groupBy("work_order_id", "missing_fee")
        .agg(
            F.expr("min(struct(-confidence, fee_type)).fee_type AS because_of"),
            F.max("confidence").alias("confidence"),
        )
    )


def _find_candidate_rules(
    order_fees: DataFrame, min_orders: int, min_confidence_pct: int
) -> DataFrame:
    """Find a small superset of the association rules without pairing the fees of every order.

    A rule allows only a few violations, so it must hold for most of any sufficiently large sample
    of its antecedent's orders. Consequents are therefore searched for only in each fee's smallest
    orders, sampling slightly more than twice the allowed violation rate. This skips large orders,
    whose fee pairs would dominate the join.
    """
    fraction = min(1.0, 2 * (100 - min_confidence_pct) / 100 + 0.05)
    order_sizes = order_fees.groupBy("work_order_id").agg(F.count("*").alias("length"))
    fees_with_size = lookup(order_fees, order_sizes, ["work_order_id"])
    antecedents = (
        fees_with_size.groupBy("fee_type")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("length", fraction).alias("short"),
        )
        .filter(F.col("orders") >= min_orders)
    )
    sample = materialize(
        lookup(fees_with_size, antecedents, ["fee_type"])
        .filter("length <= short")
        .select("work_order_id", "fee_type", "orders")
    )
    sample_sizes = sample.groupBy("fee_type").agg(F.count("*").alias("probed"))
    # Pair a fee only in orders where it is frequent enough to be a sampled fee's consequent.
    min_support_counts = sample.groupBy("work_order_id").agg(
        F.min("orders").alias("rarest")
    )
    consequents = (
        lookup(order_fees, order_fees.groupBy("fee_type").count(), ["fee_type"])
        .transform(lookup, min_support_counts, ["work_order_id"])
        .filter(f"count * 100 >= rarest * {min_confidence_pct}")
        .selectExpr("work_order_id", "fee_type AS missing_fee")
    )
    pair_counts = (
        sample.join(consequents, "work_order_id")
        .filter("fee_type <> missing_fee")
        .groupBy("fee_type", "missing_fee", "orders")
        .agg(F.count("*").alias("found"))
    )
    return materialize(
        lookup(pair_counts, sample_sizes, ["fee_type"])
        .filter(f"(probed - found) * 100 <= orders * {100 - min_confidence_pct}")
        .select("fee_type", "missing_fee", "orders")
    )


def frequent_fee_bundles(
    ledger: DataFrame, min_support: Fraction = Fraction(1, 100), min_orders: int = 5
) -> DataFrame:
    """Find itemsets of two or more fees that meet both ``min_support`` and ``min_orders``.

    Infrequent fees are pruned before baskets are built. This bounds basket size by the number of
    frequent fees, which is at most the mean basket size divided by ``min_support``.
    """
    order_fees = materialize(distinct_order_fees(ledger))
    total_orders = order_fees.select("work_order_id").distinct().count()
    min_count = max(min_orders, ceil(total_orders * min_support))
    frequent_fees = materialize(
        order_fees.groupBy("fee_type").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        order_fees.join(frequent_fees, "fee_type", "left_semi")
        .groupBy("work_order_id")
        .agg(F.collect_list("fee_type").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    # FPGrowth rounds the support count up, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(baskets.count(), min_count))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"size(items) > 1 AND freq >= {min_count}")
        .select(
            F.array_join(F.sort_array("items"), "|").alias("bundle"),
            F.size("items").cast("long").alias("fee_count"),
            F.col("freq").alias("order_count"),
            F.try_divide("freq", F.lit(total_orders)).alias("support"),
        )
    )
