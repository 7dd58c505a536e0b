"""Helpers for reading file streams and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feeledger.session import SHUFFLE_PARTITIONS, changed_settings, get_parallelism
from feeledger.sources.scratch import materialize, scratch_scope


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_bytes_per_trigger: int = 0
) -> DataFrame:
    """Stream the Parquet files that arrive under a folder, oldest first.

    Each micro-batch reads whole files up to ``max_bytes_per_trigger``, or all available files if 0.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID.

    The query triggers every ``trigger_interval``; without one it processes the available input and
    stops. A failed batch is retried with the same ID, so ``process_batch`` must be idempotent.

    Each batch is materialized first. This runs the stream's stateful operators exactly once and
    moves the remaining work to the caller's Spark session: the stream's own session has adaptive
    query execution disabled and would not split skewed partitions.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark), batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    # The first run fixes the number of state store partitions for the lifetime of the checkpoint.
    with changed_settings(spark, {SHUFFLE_PARTITIONS: str(get_parallelism(spark))}):
        return writer.trigger(**trigger).foreachBatch(run_batch).start()
