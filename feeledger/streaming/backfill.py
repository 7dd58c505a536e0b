"""Backfill a streaming job from a stored table before it goes live."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feeledger.operators.scans import assign_range_buckets
from feeledger.sources import folders
from feeledger.streaming.runner import read_parquet_stream


@dataclass(frozen=True)
class BackfillSource:
    """Historical rows, their replay order, and the stream's input folder."""

    rows: DataFrame
    order: Sequence[str]
    inbox: str

    def stream(self) -> DataFrame:
        """Read existing and newly added files in ``inbox`` as a stream.

        Files within a delivery are unordered, so they must all go into the same micro-batch.
        """
        return read_parquet_stream(self.rows.sparkSession, self.inbox, self.rows.schema)

    def pending(self, num_deliveries: int) -> list[str]:
        """List the undelivered partition folders in order, staging them on the first call."""
        spark = self.rows.sparkSession
        if not folders.exists(spark, f"{self.inbox}/_pending"):
            bucketed_df = assign_range_buckets(
                self.rows, self.order, num_deliveries, "delivery"
            )
            with folders.committed(spark, self.inbox, "_pending") as staging_path:
                bucketed_df.write.partitionBy("delivery").parquet(staging_path)
        pending_paths = folders.glob_paths(
            spark, f"{self.inbox}/_pending", "delivery=*"
        )
        return sorted(pending_paths, key=lambda path: int(path.rpartition("=")[2]))

    def deliver(self, folder: str) -> None:
        """Atomically make all files in a pending folder visible to the stream."""
        folders.rename(
            self.rows.sparkSession, folder, f"{self.inbox}/{folder.rpartition('=')[2]}"
        )


def backfill(
    start_query: Callable[..., StreamingQuery],
    sources: Sequence[BackfillSource],
    num_deliveries: int,
) -> None:
    """Replay ``sources`` through the job started by ``start_query``, one delivery at a time.

    The job stops after each delivery and resumes from its checkpoint for the next. The backfill
    itself is safe to interrupt and rerun.
    """
    steps = list(zip_longest(*(source.pending(num_deliveries) for source in sources)))
    streams = [source.stream() for source in sources]
    for step in steps or [()]:
        for source, folder in zip(sources, step):
            if folder:
                source.deliver(folder)
        start_query(*streams).awaitTermination()
