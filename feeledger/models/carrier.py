"""Classify orders as parcel or freight from their fees using logistic regression."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FREIGHT, PARCEL
from feeledger.operators.register import aggregate_orders

# Number of hash buckets. Hashing before aggregation bounds the size of each order's feature set
# and handles null and unseen values.
NUM_FEATURES = 1 << 14


def build_order_features(ledger: DataFrame) -> DataFrame:
    """Build each order's hashed features (``traits``): customer, fees and log-binned quantities."""
    quantity_bin = "floor(log2(quantity) / 2)"
    orders = aggregate_orders(
        ledger,
        ["customer", "carrier_type"],
        F.expr(
            f"collect_set({_feature_hash_expr('fee', 'department, fee_type')}) AS fees"
        ),
        F.expr(
            f"collect_set({_feature_hash_expr('size', f'fee_type, {quantity_bin}')}) AS sizes"
        ),
    )
    features_expr = f"concat(fees, sizes, array({_feature_hash_expr('customer', 'customer')})) AS traits"
    return orders.selectExpr("work_order_id", "position", "carrier_type", features_expr)


def _feature_hash_expr(namespace: str, value_exprs: str) -> str:
    return f"pmod(xxhash64('{namespace}', {value_exprs}), {NUM_FEATURES})"


def fit_carrier_model(orders: DataFrame) -> PipelineModel:
    """Fit the classifier on ``build_order_features`` rows, which must have a known carrier type."""
    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4),
    ]
    labelled = orders.withColumn(
        "label", (F.col("carrier_type") == FREIGHT).cast("double")
    )
    return Pipeline(stages=stages).fit(labelled)


def predict_carrier(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Score ``build_order_features`` rows. With no model, predict parcel, the form's default."""
    if model is None:
        scored = orders.withColumn("ltl_probability", F.lit(0.0))
    else:
        freight_probability = vector_to_array("probability")[1]
        scored = model.transform(orders).withColumn(
            "ltl_probability", freight_probability
        )
    return scored.selectExpr(
        "work_order_id",
        "carrier_type",
        "ltl_probability",
        f"if(ltl_probability >= 0.5, '{FREIGHT}', '{PARCEL}') AS predicted",
    )
