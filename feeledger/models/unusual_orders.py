"""Rank orders by how anomalous they are relative to their customer's baseline.

Each score component is a surprisal (negative log probability) in nats, so the components can be
summed. Baselines for customers with few orders are shrunk toward the global baseline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.operators.joins import lookup
from feeledger.operators.register import aggregate_orders, filter_order_rows
from feeledger.operators.scans import row_number, scan
from feeledger.sources.scratch import materialize

# Weight of the global prior, as a number of pseudo-observations per customer.
PRIOR_WEIGHT = 10

# Floor on the standard deviation of log quantities, so that a quantity of 2 on a fee that is
# always 1 is not an extreme outlier.
MIN_SPREAD = 0.25

# Bucket timestamps into three-hour slots, with separate slots for weekdays and weekends.
_TIME_SLOT = "hour(ts) DIV 3 + if(weekday(ts) >= 5, 8, 0)"


def unusual_order_scores(ledger: DataFrame) -> DataFrame:
    """Return each order's surprisals, total score, largest component (``main_reason``) and rank.

    ``fee_surprise`` scores the order's rarest fee and ``quantity_surprise`` its most anomalous
    quantity. The corresponding fee types are included in the output.
    """
    lines = filter_order_rows(ledger).withColumn(
        "size", F.expr("if(quantity >= 1, ln(quantity), NULL)")
    )
    scored_lines = lookup(
        lines, _compute_fee_baselines(lines), ["customer", *FEE_KEY]
    ).withColumn("oddness", F.expr("nvl(pow((size - usual_size) / spread, 2) / 2, 0)"))
    orders = materialize(
        aggregate_orders(
            scored_lines,
            ["customer", "ts"],
            F.expr("max(struct(round(surprise, 6) AS surprise, fee_type)) AS rarest"),
            F.expr("max(struct(round(oddness, 6) AS surprise, fee_type)) AS oddest"),
        ).withColumn("slot", F.expr(_TIME_SLOT))
    )
    slot_counts = materialize(
        orders.groupBy("customer", "slot").agg(F.count("*").alias("seen"))
    )
    with_timing = lookup(
        orders, _with_surprisal(slot_counts, ["slot"]), ["customer", "slot"]
    )
    scored_orders = with_timing.selectExpr(
        "work_order_id",
        "customer",
        "ts",
        "rarest.fee_type AS rarest_fee",
        "rarest.surprise AS fee_surprise",
        "oddest.fee_type AS oddest_quantity_fee",
        "oddest.surprise AS quantity_surprise",
        "round(surprise, 6) AS timing_surprise",
    )
    return _rank_by_score(scored_orders)


def _compute_fee_baselines(lines: DataFrame) -> DataFrame:
    """Compute the surprisal and smoothed mean log quantity per customer and fee.

    ``spread`` is the standard deviation of the fee's log quantity across all customers, floored at
    ``MIN_SPREAD``.
    """
    customer_stats = materialize(
        lines.groupBy("customer", *FEE_KEY).agg(
            F.count("*").alias("seen"),
            F.count("size").alias("sized"),
            F.sum("size").alias("size_sum"),
            F.expr("sum(size * size) AS square_sum"),
        )
    )
    global_stats = customer_stats.groupBy(*FEE_KEY).agg(
        F.expr("try_divide(sum(size_sum), sum(sized)) AS mean"),
        F.expr("try_divide(sum(square_sum), sum(sized)) AS mean_square"),
    )
    return materialize(
        lookup(
            _with_surprisal(customer_stats, FEE_KEY), global_stats, FEE_KEY
        ).selectExpr(
            "customer",
            *FEE_KEY,
            "surprise",
            f"(size_sum + {PRIOR_WEIGHT} * mean) / (sized + {PRIOR_WEIGHT}) AS usual_size",
            f"sqrt(greatest(mean_square - mean * mean, {MIN_SPREAD**2})) AS spread",
        )
    )


def _with_surprisal(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``surprise``, the leave-one-out surprisal of each key for its customer."""
    total_count = counts.select(F.sum("seen")).scalar()
    key_totals = counts.groupBy(*key_cols).agg(F.sum("seen").alias("by_all"))
    customer_totals = counts.groupBy("customer").agg(F.sum("seen").alias("by_customer"))
    likelihood = (
        f"(seen - 1 + {PRIOR_WEIGHT} * share) / (by_customer - 1 + {PRIOR_WEIGHT})"
    )
    return (
        lookup(lookup(counts, key_totals, key_cols), customer_totals, ["customer"])
        .withColumn("share", F.col("by_all") / total_count)
        .withColumn("surprise", F.expr(f"-ln({likelihood})"))
    )


def _rank_by_score(scored_orders: DataFrame) -> DataFrame:
    components = ("fee", "quantity", "timing")
    structs = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS part)" for name in components
    )
    with_total = materialize(
        scored_orders.selectExpr(
            "*",
            f"{' + '.join(f'{name}_surprise' for name in components)} AS score",
            f"greatest({structs}).part AS main_reason",
        )
    )
    return (
        scan(with_total, ["score", "work_order_id"])
        .after(review_rank=row_number())
        .rows
    )
