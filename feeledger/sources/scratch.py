"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feeledger.session import is_local
from feeledger.sources import folders

# Config key that stores the fallback scratch root of a local session with no checkpoint folder.
_LOCAL_ROOT = "spark.feeledger.localScratchRoot"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not spark.conf.get(_LOCAL_ROOT, None):
        spark.conf.set(
            _LOCAL_ROOT, folders.make_temp_folder(spark, tempfile.gettempdir())
        )
    return spark.conf.get(_LOCAL_ROOT)


def make_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder path, deleted when its ``scratch_scope`` or the application ends."""
    scope_dir = _current_scope.get()
    if scope_dir:
        return f"{scope_dir}/{uuid4().hex}"
    return folders.make_temp_folder(spark, get_scratch_root(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs do not run out of space.

    DataFrames materialized inside the block cannot be used after it exits.
    """
    with folders.own_folder(spark, get_scratch_root(spark)) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back for reuse, truncating its lineage.

    Unlike a cache, the result survives executor loss and provides column pruning, predicate
    pushdown and accurate size statistics for join planning. It is read with ``spark`` if given.
    """
    spark = spark or df.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
