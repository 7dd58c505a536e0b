"""Suggest the next fee for a basket using naive Bayes on its existing fees and customer."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.models.inputs import hold_out_latest, index_fees
from feeledger.operators.register import aggregate_orders
from feeledger.sources.scratch import materialize

# Number of hash buckets. Feature hashing bounds the model size regardless of the customer count.
NUM_FEATURES = 1 << 12
SMOOTHING = 0.2

_FEATURE_TERMS_EXPR = "array_append(CAST(basket AS ARRAY<STRING>), concat_ws(' ', 'for', customer)) AS clues"


def fee_suggestions(ledger: DataFrame, fee_catalog: DataFrame, k: int = 3) -> DataFrame:
    """Train on earlier orders and suggest ``k`` fees per held-out order, masking its last fee."""
    fees = index_fees(fee_catalog)
    orders = aggregate_orders(
        ledger.join(fees, FEE_KEY, "left"),
        ["customer"],
        F.collect_set("fee_no").alias("fees"),
        F.expr("max_by(fee_no, if(fee_no IS NULL, NULL, ledger_seq)) AS last_fee"),
    )
    baskets = materialize(
        orders.selectExpr("*", "array_remove(fees, last_fee) AS basket")
    )
    train, test = (split.filter("size(fees) > 1") for split in hold_out_latest(baskets))
    test_baskets = test.select("work_order_id", "customer", "basket")
    return suggest_fees(fit_suggester(train, fees), test_baskets, fees, k)


def fit_suggester(baskets: DataFrame, fees: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``last_fee`` from the customer and ``basket``.

    Both ``last_fee`` and ``basket`` hold fee indices from ``index_fees``.
    """
    examples = baskets.selectExpr("last_fee AS label", _FEATURE_TERMS_EXPR)
    # Add one featureless example per fee so that every fee gets a probability at index fee_no.
    all_labels = baskets.sparkSession.range(max(fees.count(), 1))
    stages = [
        HashingTF(inputCol="clues", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(
        examples.union(all_labels.selectExpr("id", "array()"))
    )


def suggest_fees(
    model: PipelineModel, baskets: DataFrame, fees: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most likely fees for each order, excluding those in its ``basket``."""
    ranked = "sort_array(transform(chances, (chance, fee_no) -> struct(-chance, fee_no))).fee_no"
    top_k = f"slice(array_except({ranked}, basket), 1, {k})"
    return (
        model.transform(
            baskets.selectExpr("work_order_id", "basket", _FEATURE_TERMS_EXPR)
        )
        .withColumn("chances", vector_to_array("rawPrediction"))
        .selectExpr("work_order_id", f"posexplode({top_k}) AS (place, fee_no)")
        .join(fees, "fee_no")
        .selectExpr("work_order_id", "place + 1L AS suggestion_rank", *FEE_KEY)
    )
