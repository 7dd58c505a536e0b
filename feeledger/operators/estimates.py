"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.functions.times import month_label
from feeledger.operators.fee_patterns import filter_valid_lines
from feeledger.sources.scratch import materialize

# 2^13 registers give a standard error of about 1.2%.
SKETCH_BITS = 13

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A percentile's rank error is at most the line count divided by this value.
PERCENTILE_ACCURACY = 2_000

_LARGEST_EXACT_DOUBLE = 2**53


def build_reference_sketches(ledger: DataFrame) -> DataFrame:
    """Count lines and build a HyperLogLog sketch of their references per customer and month."""
    # Hash the reference first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("reference_number"), SKETCH_BITS)
    return (
        ledger.filter(
            "customer IS NOT NULL AND ts IS NOT NULL AND reference_number IS NOT NULL"
        )
        .groupBy("customer", month_label(F.col("ts")).alias("period"))
        .agg(F.count("*").alias("line_count"), sketch.alias("sketch"))
    )


def estimate_references(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """The lines and distinct references of any selection of ``reference_sketches``, per group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reference_estimate"),
    )


def monthly_and_overall_references(sketches: DataFrame) -> DataFrame:
    """Estimate each customer's distinct references per month and overall (period ``all``)."""
    exploded = sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    return estimate_references(exploded, "customer", "period")


def quantity_percentiles(ledger: DataFrame) -> DataFrame:
    """Compute each fee's line count and approximate quantity percentiles, as observed values."""
    lines = filter_valid_lines(ledger)
    percentiles = F.percentile_approx(
        "quantity", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    estimates = lines.groupBy(*FEE_KEY).agg(
        F.count("*").alias("line_count"), percentiles.alias("levels")
    )
    # The sketch stores doubles, so huge quantities lose precision. Map them to an observed value.
    observed_quantities = (
        lines.filter(F.col("quantity") >= _LARGEST_EXACT_DOUBLE)
        .groupBy(*FEE_KEY, F.col("quantity").cast("double").alias("rounded"))
        .agg(F.min("quantity").alias("recorded"))
    )
    return (
        estimates.selectExpr(
            *FEE_KEY, "line_count", "posexplode(levels) AS (level, estimate)"
        )
        .withColumn("rounded", F.col("estimate").cast("double"))
        .join(observed_quantities, [*FEE_KEY, "rounded"], "left")
        .groupBy(*FEE_KEY, "line_count")
        .agg(
            *(
                F.expr(
                    f"max(if(level = {index}, coalesce(recorded, estimate), NULL)) AS {name}"
                )
                for index, name in enumerate(PERCENTILES)
            )
        )
    )


def frequent_references(ledger: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return row counts for references that make up at least ``min_support`` of non-null values.

    The first pass finds candidates with a fixed number of counters and no false negatives. The
    second counts only those candidates, so the long tail of rare references is never shuffled.
    """
    references = ledger.select("reference_number").filter(
        "reference_number IS NOT NULL"
    )
    candidates = materialize(
        references.stat.freqItems(["reference_number"], min_support / 2).selectExpr(
            "explode(reference_number_freqItems) AS candidate"
        )
    )
    counts = materialize(
        references.join(candidates, F.expr("reference_number = candidate"), "left")
        .groupBy(F.col("candidate").alias("reference_number"))
        .agg(F.count("*").alias("line_estimate"))
    )
    support = F.col("line_estimate") / counts.select(F.sum("line_estimate")).scalar()
    return counts.filter(
        F.col("reference_number").isNotNull() & (support >= min_support)
    )
