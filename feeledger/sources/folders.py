"""Folder operations on the cluster's configured Hadoop file system.

This module only deletes the randomly named temporary folders that come from ``own_folder`` and
``make_temp_folder``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM, since fetching them individually takes three Py4J calls each.
    jvm, count = spark._jvm, len(statuses)
    paths = spark.sparkContext._gateway.new_array(jvm.Object, count)
    jvm.System.arraycopy(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, count
    )
    return jvm.org.apache.commons.lang3.StringUtils.join(paths, "\0\0").split("\0\0")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising if the target already exists."""
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(f"{target} already exists; is another writer running?")
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder path that is hidden from readers of ``parent``, deleted on exit."""
    path = f"{parent}/_work-{uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder that is deleted when the Spark application ends."""
    path = f"{parent}/feeledger-{uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def committed(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path that is atomically renamed to ``parent/name`` on success."""
    with own_folder(spark, parent) as temp_dir:
        yield f"{temp_dir}/draft"
        rename(spark, f"{temp_dir}/draft", f"{parent}/{name}")
