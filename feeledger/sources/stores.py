"""Parquet tables with atomic writes that are safe to retry after a failure.

Stored data is never overwritten or deleted. Each write is staged in a hidden folder and committed
with a single rename, so readers never see partial output. Like a streaming checkpoint, this
requires a file system with atomic rename and a single writer per table.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feeledger.operators.checksums import checksum
from feeledger.operators.joins import lookup
from feeledger.operators.selection import KeySet
from feeledger.schemas import LONG, build_schema
from feeledger.sources import folders
from feeledger.sources.scratch import make_scratch_folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or a scratch folder for a trial run."""
    return out_dir or make_scratch_folder(spark)


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a full snapshot to the next ``run=N`` folder under ``path`` and read it back."""
    spark = rows.sparkSession
    with stage_next_run(spark, path) as staging_dir:
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(get_latest_run(spark, path))


def publish_copy(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Like ``publish``, with checksum verification. ``rows`` should be cheap to read twice.

    The copy is committed only if its checksum matches the source. The write is skipped if the
    latest run already matches.
    """
    spark = rows.sparkSession
    expected_checksum = checksum(rows)
    read_parquet = spark.read.schema(rows.schema).parquet
    has_run = bool(_list_partition_values(spark, path, "run"))
    if (
        not has_run
        or checksum(read_parquet(get_latest_run(spark, path))) != expected_checksum
    ):
        with stage_next_run(spark, path) as staging_dir:
            gathered(rows, *partition_by).write.partitionBy(*partition_by).parquet(
                staging_dir
            )
            if checksum(read_parquet(staging_dir)) != expected_checksum:
                raise ValueError(f"{path} does not match its source")
    return read_parquet(get_latest_run(spark, path))


def gathered(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows for a partitioned write: one file per small partition, many per large one."""
    return rows.hint("rebalance", *columns)


def stage_next_run(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Provide a staging folder that is committed as the next run under ``path`` on success."""
    next_run = max(_list_partition_values(spark, path, "run"), default=0) + 1
    return folders.committed(spark, path, f"run={next_run}")


def get_latest_run(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest run published under ``path``."""
    runs = _list_partition_values(spark, path, "run")
    if not runs:
        raise FileNotFoundError(f"nothing has been published under {path}")
    return f"{path}/run={runs[-1]}"


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    partition_dirs = folders.glob_paths(spark, path, f"{column}=*")
    return sorted(
        int(partition_dir.rpartition("=")[2]) for partition_dir in partition_dirs
    )


class BatchTable:
    """An append-only table partitioned by ``batch_id``, in which each batch is written once.

    A batch can have metadata (``notes``): named integer pairs, such as its min and max ID.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = (
            schema
            if "batch_id" in schema.names
            else build_schema(*schema, batch_id=LONG)
        )
        self._notes: dict[int, dict[str, tuple[int, int]]] = {}

    def notes(self) -> dict[int, dict[str, tuple[int, int]]]:
        """Return the metadata of every stored batch, keyed by batch ID in ascending order.

        The listing is cached and refreshed only if another writer has committed the next batch.
        """
        if not self._notes or self.has(next(reversed(self._notes)) + 1):
            metadata = {
                batch: {}
                for batch in _list_partition_values(self.spark, self.path, "batch_id")
            }
            for path in folders.glob_paths(self.spark, self.path, "batch_id=*/_note@*"):
                batch, name, *pair = (
                    path.rpartition("=")[2].replace("/_note", "").split("@")
                )
                metadata.setdefault(int(batch), {})[name] = tuple(map(int, pair))
            self._notes = metadata
        return self._notes

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        return list(self.notes())

    def batches_meeting(self, name: str, keys: KeySet) -> list[int]:
        """Return the batches whose ID range, under metadata key ``name``, overlaps ``keys``."""
        id_ranges = (
            (batch, metadata[name])
            for batch, metadata in self.notes().items()
            if name in metadata
        )
        return [batch for batch, id_range in id_ranges if keys.overlaps(*id_range)]

    def next_batch_id(self) -> int:
        """Return the highest stored batch ID plus one, or 1 if there are no batches."""
        return next(reversed(self.notes()), 0) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch exists."""
        return folders.exists(self.spark, f"{self.path}/batch_id={batch_id}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all currently stored batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch_id={batch_id}" for batch_id in selected_ids)
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        notes: Mapping[str, tuple[int, int]] | None = None,
    ) -> None:
        """Append rows as one batch. This is a no-op if the batch already exists."""
        if self.has(batch_id):
            return
        notes = dict(notes or {})
        with folders.committed(
            self.spark, self.path, f"batch_id={batch_id}"
        ) as staging_dir:
            rows.drop("batch_id").write.parquet(staging_dir)
            for name, (first, second) in notes.items():
                folders.make_marker(
                    self.spark, f"{staging_dir}/_note@{name}@{first}@{second}"
                )
        if batch_id - 1 == next(reversed(self._notes), None):
            self._notes[batch_id] = notes
        else:
            self._notes = {}

    def append_batches(self, rows: DataFrame) -> None:
        """Append multiple batches in a single write, partitioned by the ``batch_id`` column.

        Existing batches are skipped if their checksum matches the incoming rows. On a mismatch,
        this raises before writing anything.
        """
        if stored_ids := set(self.batch_ids()):
            incoming_ids = (
                row.batch_id for row in rows.select("batch_id").distinct().collect()
            )
            if duplicate_ids := sorted(stored_ids.intersection(incoming_ids)):
                is_duplicate = F.expr(
                    f"batch_id IN ({', '.join(map(str, duplicate_ids))})"
                )
                stored_rows = self.read(duplicate_ids).select(*rows.columns)
                if checksum(rows.filter(is_duplicate)) != checksum(stored_rows):
                    raise ValueError(
                        f"{self.path} holds other rows under one of these batch IDs"
                    )
                rows = rows.filter(~is_duplicate)
        self._notes = {}
        with folders.own_folder(self.spark, self.path) as staging_dir:
            gathered(rows, "batch_id").write.partitionBy("batch_id").parquet(
                staging_dir
            )
            for batch_id in _list_partition_values(self.spark, staging_dir, "batch_id"):
                name = f"batch_id={batch_id}"
                folders.rename(
                    self.spark, f"{staging_dir}/{name}", f"{self.path}/{name}"
                )

    def unseen(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        return rows.join(self.read().select(key).distinct(), key, "left_anti")

    def append_unseen(self, rows: DataFrame, key: str) -> None:
        """Append the rows with new keys as the next batch."""
        self.append(self.unseen(rows, key), self.next_batch_id())


class UpsertTable:
    """A merge-on-read table with one row per non-null key, updated by numbered change batches.

    Each batch writes only its changed rows, and reads return the latest version of each key.
    Compaction is tiered: with ``merge_every=8``, every 8th batch also compacts the previous 7,
    every 64th the previous 63, and so on. This keeps both read and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        merge_every: int = 8,
    ):
        self.key = list(key)
        self.columns = schema.names
        self.merge_every = max(merge_every, 2)
        self._changes = BatchTable(spark, f"{path}/changes", schema)

    def batch_ids(self) -> list[int]:
        """Return the applied batch IDs in ascending order."""
        return self._changes.batch_ids()

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``keys_of``.

        ``before`` limits the read to earlier batches. A batch passes its own ID so that a retry
        computes the same result.
        """
        batches = self.batch_ids()
        batch_count = len(batches) if before is None else bisect_left(batches, before)
        active_ids = self._covering(batches, batch_count)
        versions = self._changes.read(active_ids)
        if keys_of is not None:
            if (
                batch_count >= self.merge_every
                and versions.schema[self.key[0]].dataType == LONG
            ):
                versions = KeySet(keys_of, self.key[0]).within_ranges(versions)
            versions = lookup(
                versions, keys_of.select(*self.key).distinct(), self.key, "left_semi"
            )
        return (self._latest(versions) if len(active_ids) > 1 else versions).select(
            *self.columns
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Replaying the latest batch is a no-op.

        Raises on an earlier batch ID, which would mean that a stream has lost its checkpoint and
        restarted its batch numbering.
        """
        batches = self.batch_ids()
        if batches and batch_id == batches[-1]:
            return
        if batches and batch_id < batches[-1]:
            raise ValueError(
                f"batch {batch_id} cannot be applied after batch {batches[-1]}"
            )
        updates = updates.select(*self.columns)
        batch_count = len(batches)
        if ids_to_compact := self._covering(
            batches, batch_count, batch_count + 1 - self._reach(batch_count + 1)
        ):
            current_batch = updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
            compacted = self._latest(
                current_batch.unionByName(self._changes.read(ids_to_compact))
            )
            updates = compacted.orderBy(*self.key)
        self._changes.append(updates, batch_id)

    def _reach(self, place: int) -> int:
        """Return how many batches the one at 1-based position ``place`` spans, including itself."""
        span = 1
        while place % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _covering(self, batches: list[int], last: int, after: int = 0) -> list[int]:
        """Return the fewest batch IDs that cover the 1-based positions in ``(after, last]``."""
        covering_ids = []
        while last > after:
            covering_ids.append(batches[last - 1])
            last -= self._reach(last)
        return covering_ids

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("*"), "batch_id").alias("latest")
        return versions.groupBy(*self.key).agg(latest).select("latest.*")


class GroupUpsertTable(UpsertTable):
    """An upsert table with any number of rows per key. Upserting a key replaces all of its rows."""

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = versions.groupBy(*self.key).agg(F.max("batch_id").alias("batch_id"))
        return lookup(versions, latest, [*self.key, "batch_id"], "left_semi")
