"""Shared model input helpers: catalog fee indexing and a chronological train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.operators.catalogs import distinct_valid_fees
from feeledger.operators.scans import row_count, scan
from feeledger.sources.scratch import materialize

HOLDOUT_DIVISOR = 5


def index_fees(fee_catalog: DataFrame) -> DataFrame:
    """Assign a zero-based ``fee_no`` index to each distinct catalog fee."""
    indexed = scan(distinct_valid_fees(fee_catalog), FEE_KEY, like=fee_catalog).before(
        fee_no=row_count()
    )
    return materialize(indexed.rows.withColumn("fee_no", F.col("fee_no").cast("int")))


def hold_out_latest(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders by ``position`` into train and test sets, holding out the latest 20%.

    Evaluating on the latest orders estimates how a model will perform on future ones.
    """
    test_size = orders.count() // HOLDOUT_DIVISOR
    if test_size == 0:
        return orders, orders.limit(0)
    positions = (
        scan(orders.select("position"), ["position"]).after(later=row_count()).rows
    )
    cutoff = (
        positions.filter(F.col("later") == test_size).agg(F.max("position")).first()[0]
    )
    is_training = F.col("position") <= cutoff
    return orders.filter(is_training), orders.filter(~is_training)
