"""Segment customers by fee mix using k-means clustering."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.models.inputs import index_fees
from feeledger.operators.catalogs import Catalogs
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize

# k-means converges to a local optimum, so keep the best of several initializations.
MIN_INITS = 3
MAX_INITS = 20


class Segmentation(NamedTuple):
    """Each customer's segment and distance to its centroid, and each segment's mean fee shares."""

    customers: DataFrame
    mean_mixes: DataFrame


def segment_customers(
    ledger: DataFrame, catalogs: Catalogs, num_segments: int = 6
) -> Segmentation:
    """Cluster catalog customers by the distribution of their ledger lines across catalog fees."""
    fees = index_fees(catalogs.fees)
    fee_shares = materialize(
        _compute_fee_shares(
            ledger.join(catalogs.customers, "customer", "left_semi"), fees
        )
    )
    assignments = _assign_segments(_with_features(fee_shares), num_segments)
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    centroids = materialize(assignments.groupBy("segment").agg(centroid))
    squared_diffs = "zip_with(mix, mean, (own, usual) -> pow(own - usual, 2))"
    customers = lookup(assignments, centroids, ["segment"]).selectExpr(
        "customer",
        "line_count",
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
    mean_shares = centroids.selectExpr(
        "segment", "posexplode(mean) AS (fee_no, mean_share)"
    )
    return Segmentation(
        customers,
        mean_shares.join(fees, "fee_no").select("segment", *FEE_KEY, "mean_share"),
    )


def _compute_fee_shares(ledger: DataFrame, fees: DataFrame) -> DataFrame:
    share_lambda = "(_, fee_no) -> nvl(lines[fee_no], 0) / line_count"
    shares_expr = f"transform(array_repeat(0, {fees.count()}), {share_lambda})"
    return (
        ledger.join(fees, FEE_KEY)
        .groupBy("customer", "fee_no")
        .count()
        .groupBy("customer")
        .agg(
            F.sum("count").alias("line_count"),
            F.map_from_entries(F.collect_list(F.struct("fee_no", "count"))).alias(
                "lines"
            ),
        )
        .selectExpr("customer", "line_count", f"{shares_expr} AS mix")
    )


def _with_features(fee_shares: DataFrame) -> DataFrame:
    return fee_shares.withColumn("features", array_to_vector("mix"))


def _assign_segments(fee_shares: DataFrame, num_segments: int) -> DataFrame:
    # Deduplicate identical fee mixes into weighted points so that initial centroids are distinct.
    points = materialize(fee_shares.groupBy("mix").count())
    k = min(num_segments, points.count())
    if k < 2:
        return fee_shares.withColumn("segment", F.lit(0).cast("long"))
    assignments = _fit_best_kmeans(_with_features(points), k).transform(fee_shares)
    return assignments.withColumn("segment", F.col("prediction").cast("long"))


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Return the model with the fewest empty clusters, breaking ties by lowest training cost.

    Runs ``MIN_INITS`` fits, then retries up to ``MAX_INITS`` while every fit has an empty cluster.
    """
    candidates = []
    for seed in range(MAX_INITS):
        init_mode = "k-means||" if seed < MIN_INITS else "random"
        kmeans = KMeans(
            k=k, seed=seed, initMode=init_mode, weightCol="count", maxIter=100, tol=0
        )
        model = kmeans.fit(points)
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append((num_empty, model.summary.trainingCost, seed, model))
        if len(candidates) >= MIN_INITS and min(candidates)[0] == 0:
            break
    return min(candidates)[-1]
