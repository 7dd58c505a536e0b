"""Predict fees from free-text order notes using a decision list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.models.inputs import hold_out_latest, index_fees
from feeledger.operators.joins import lookup
from feeledger.operators.register import aggregate_orders
from feeledger.sources.scratch import materialize

# Added to each term's order count so that a term seen once does not outweigh a frequent one.
TERM_SMOOTHING = 3


def words(text: Column) -> Column:
    """Tokenize text in any script into lowercase words, dropping digits and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def fees_from_notes(ledger: DataFrame, fee_catalog: DataFrame) -> DataFrame:
    """Train on earlier orders' notes and predict a fee from each held-out order's notes."""
    fees = index_fees(fee_catalog)
    labelled = ledger.join(fees, FEE_KEY, "left")
    orders = aggregate_orders(
        labelled, ["notes"], F.collect_set("fee_no").alias("fees")
    )
    train, test = hold_out_latest(materialize(orders.filter("notes <> ''")))
    predictions = classify_notes(
        test.select("work_order_id", "notes"), fit_decision_list(train, fees)
    )
    return (
        predictions.join(test.select("work_order_id", "fees"), "work_order_id")
        .join(fees, "fee_no")
        .selectExpr(
            "work_order_id", *FEE_KEY, "array_contains(fees, fee_no) AS recorded"
        )
    )


def fit_decision_list(orders: DataFrame, fees: DataFrame) -> DataFrame:
    """Fit one rule per term: its most frequent fee, with smoothed confidence as ``strength``."""
    # Append a null fee to each order to count the orders per term in the same pass.
    counts = (
        _explode_terms(orders)
        .selectExpr("term", "explode(array_append(fees, NULL)) AS fee_no")
        .groupBy("term", "fee_no")
        .count()
    )
    fallback_counts = fees.selectExpr("'' AS term", "fee_no", "0L AS count")
    return materialize(
        counts.unionByName(fallback_counts)
        .groupBy("term")
        .agg(
            F.expr("max(if(fee_no IS NULL, NULL, struct(count, fee_no))) AS best"),
            F.expr("max(count) AS orders"),
        )
        .selectExpr(
            "term",
            "best.fee_no",
            f"best.count / (orders + {TERM_SMOOTHING}) AS strength",
        )
    )


def classify_notes(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Predict each order's ``fee_no`` using the strongest rule that matches its notes."""
    return (
        lookup(_explode_terms(orders), rules, ["term"])
        .groupBy("work_order_id")
        .agg(F.expr("max(struct(strength, fee_no)).fee_no AS fee_no"))
    )


def _explode_terms(orders: DataFrame) -> DataFrame:
    """Explode notes into distinct unigrams and bigrams, plus an empty term matching every note."""
    bigrams = (
        "transform(words, (word, place) -> concat_ws(' ', word, get(words, place + 1)))"
    )
    return (
        orders.withColumn("words", words(F.col("notes")))
        .withColumn(
            "term",
            F.expr(f"explode(array_distinct(concat(array(''), words, {bigrams})))"),
        )
        .drop("notes", "words")
    )
