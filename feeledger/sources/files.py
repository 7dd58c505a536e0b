"""Distributed reads and writes of whole files.

Spark's ``binaryFile`` source silently skips empty files and names that start with ``_`` or ``.``,
and it does not support writing. Reads and writes use Arrow's file systems instead.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.session import get_parallelism
from feeledger.sources import folders
from feeledger.sources.scratch import materialize

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20

FileOpener = Callable[[str], AbstractContextManager[pa.NativeFile]]


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI for ``pyarrow.fs.FileSystem.from_uri`` on any executor."""
    scheme, _, rest = folders.qualify_path(spark, path).partition(":")
    location = rest if rest.startswith("//") else f"//{rest}"
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"


def spread(files: DataFrame, name: str) -> DataFrame:
    """Hash-partition files across all tasks by the given name column.

    The partition count is explicit because the small row size understates the work per file.
    """
    return files.repartition(get_parallelism(files.sparkSession), name)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under a folder recursively, with each relative path as ``name``.

    Subfolders at each depth are listed in parallel. A single folder's listing cannot be split
    across tasks; on a mounted file system, the task streams the names as it reads them.
    """
    uri = to_arrow_uri(spark, folder)

    def iter_entries(parents: Iterator[str]) -> Iterator[dict]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for parent in parents:
            path = f"{root}/{parent}"
            if isinstance(filesystem, fs.LocalFileSystem):
                entries = (
                    (item.name, item.is_file(), item.is_dir())
                    for item in os.scandir(path)
                )
            else:
                infos = filesystem.get_file_info(fs.FileSelector(path))
                entries = (
                    (info.base_name, info.is_file, not info.is_file) for info in infos
                )
            for name, is_file, is_folder in entries:
                if is_file or is_folder:
                    yield {"name": parent + name + "/" * is_folder}

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = (name for batch in batches for name in batch["name"].to_pylist())
        return map(
            pa.RecordBatch.from_pylist,
            map(list, batched(iter_entries(parents), _NAMES_PER_BATCH)),
        )

    is_folder = F.col("name").endswith("/")
    levels = []
    parents = spark.sql("SELECT '' AS name")
    while True:
        levels.append(materialize(parents.mapInArrow(list_level, "name string")))
        if levels[-1].filter(is_folder).isEmpty():
            return reduce(DataFrame.union, levels).filter(~is_folder)
        parents = spread(levels[-1].filter(is_folder), "name")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a folder, returning its relative ``name`` and binary ``content``."""
    uri = to_arrow_uri(spark, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        buffer, buffer_bytes = [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                buffer.append({"name": name, "content": stream.read()})
            buffer_bytes += len(name) + len(buffer[-1]["content"])
            if buffer_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    names = spread(list_folder(spark, folder), "name")
    return names.mapInArrow(read_contents, "name string, content binary")


class ExportFolder:
    """Manages a job's export files, named ``out_dir/<name>/<prefix>_<group>_<digest><suffix>``."""

    def __init__(
        self, spark: SparkSession, out_dir: str, name: str, prefix: str, suffix: str
    ):
        self.spark = spark
        self.out_dir = out_dir
        self.path = f"{out_dir}/{name}"
        self._prefix, self._suffix = prefix, suffix
        self._is_new = not folders.exists(spark, self.path)

    def file_name(self, group_cols: Sequence[str]) -> Column:
        """Build a readable file name from the grouping columns.

        The digest prevents collisions between groups that differ only in case or punctuation.
        """
        label = F.concat_ws(
            "_",
            F.lit(self._prefix),
            *(F.col(name).cast("string") for name in group_cols),
        )
        slug = F.left(F.regexp_replace(label, "[^A-Za-z0-9-]+", "_"), F.lit(90))
        return F.concat(
            slug,
            F.lit("_"),
            F.md5(F.to_json(F.struct(*group_cols))),
            F.lit(self._suffix),
        )

    @contextmanager
    def writing(self) -> Iterator[FileOpener]:
        """Yield a function that tasks use to open an output file by name.

        Each file is written to a staging path and then moved over any existing version, so a
        failed or retried task leaves no partial file.
        """
        folders.make_folder(self.spark, self.path)
        with folders.own_folder(self.spark, self.out_dir) as staging_dir:
            folders.make_folder(self.spark, staging_dir)
            staging_uri = to_arrow_uri(self.spark, staging_dir)
            folder_uri = to_arrow_uri(self.spark, self.path)

            @contextmanager
            def open_file(name: str) -> Iterator[pa.NativeFile]:
                filesystem, staging_root = fs.FileSystem.from_uri(staging_uri)
                staging_path = f"{staging_root}/{uuid4().hex}"
                with filesystem.open_output_stream(
                    staging_path, buffer_size=1 << 16
                ) as stream:
                    yield stream
                filesystem.move(
                    staging_path, f"{fs.FileSystem.from_uri(folder_uri)[1]}/{name}"
                )

            yield open_file

    def retire_others(self, paths: DataFrame) -> None:
        """Move stale exports, those not listed in ``paths``, under ``out_dir/_superseded``.

        Each is renamed to ``<name>.old``. Files that do not match this export's naming pattern are
        left in place.
        """
        if self._is_new:
            return
        name_pattern = rf"^{self._prefix}[\w-]*_[0-9a-f]{{32}}\{self._suffix}\z"
        current = paths.select(
            F.substring_index(paths.columns[0], "/", -1).alias("name")
        )
        existing = list_folder(self.spark, self.path).filter(
            F.col("name").rlike(name_pattern)
        )
        folder_uri = to_arrow_uri(self.spark, self.path)
        backup_uri = to_arrow_uri(
            self.spark, f"{self.out_dir}/_superseded/{uuid4().hex}"
        )

        def move_to_backup(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (filesystem, folder), (_, backup_dir) = map(
                fs.FileSystem.from_uri, (folder_uri, backup_uri)
            )
            for batch in batches:
                filesystem.create_dir(backup_dir)
                for name in batch["name"].to_pylist():
                    if filesystem.get_file_info(f"{folder}/{name}").is_file:
                        filesystem.move(f"{folder}/{name}", f"{backup_dir}/{name}.old")
                yield batch

        stale = existing.join(current, "name", "left_anti")
        stale.mapInArrow(move_to_backup, "name string").write.format("noop").mode(
            "append"
        ).save()
