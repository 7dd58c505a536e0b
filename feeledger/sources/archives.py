"""ZIP archives of supporting documents: one task per archive, one document in memory at a time."""

from collections.abc import Iterator, Sequence
from hashlib import file_digest
from itertools import groupby
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.operators.scans import scan, total
from feeledger.sources.files import ExportFolder, to_arrow_uri, spread
from feeledger.sources.scratch import materialize

ARCHIVE_BYTES = 256 << 20

# Estimated bytes for a member's name and headers. Also caps the number of members per archive.
_MEMBER_OVERHEAD = 1024


def plan_archives(
    documents: DataFrame, folder: ExportFolder, by: Sequence[str], archive_bytes: int
) -> DataFrame:
    """Assign each order document an ``archive_path`` and a ``member_name``.

    Each group's documents are packed in ledger order into archives of about ``archive_bytes``,
    based on ``size_bytes``. A member name is the work order ID plus the end of the file name,
    sanitized to portable characters.
    """
    cumulative_bytes = total(F.col("size_bytes") + _MEMBER_OVERHEAD)
    with_offsets = (
        scan(documents, ["ledger_seq"], by=by).before(earlier=cumulative_bytes).rows
    )
    safe_name = F.right(
        F.regexp_replace("file_name", r"[^A-Za-z0-9.-]+|\.{2,}|\.\z", "_"), F.lit(80)
    )
    return (
        with_offsets.withColumn("part", F.expr(f"earlier DIV {archive_bytes} + 1"))
        .withColumn(
            "archive_path",
            F.concat(F.lit(f"{folder.path}/"), folder.file_name([*by, "part"])),
        )
        .withColumn("member_name", F.concat_ws("_", "work_order_id", safe_name))
        .drop("earlier", "part")
    )


def write_archives(members: DataFrame, folder: ExportFolder) -> DataFrame:
    """Write each member's ``content`` to its archive and return every ``archive_path``."""
    partitioned = spread(
        members.select("archive_path", "member_name", "content"), "archive_path"
    )
    with folder.writing() as open_file:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                [cell.as_py() for cell in row]
                for batch in batches
                for row in zip(*batch.columns)
            )
            for path, archive_rows in groupby(rows, itemgetter(0)):
                with open_file(path.rpartition("/")[2]) as stream, ZipFile(
                    stream, "w"
                ) as archive:
                    for _, name, content in archive_rows:
                        archive.writestr(
                            ZipInfo(name), content, ZIP_DEFLATED, compresslevel=1
                        )
                yield pa.record_batch({"archive_path": [path]})

        sorted_members = partitioned.sortWithinPartitions("archive_path", "member_name")
        return materialize(
            sorted_members.mapInArrow(write_partition, "archive_path string")
        )


def read_members(archives: DataFrame, folder: ExportFolder) -> DataFrame:
    """Return ``size_bytes`` and ``sha256`` for every member of the archives at ``archive_path``."""
    uri = to_arrow_uri(archives.sparkSession, folder.path)

    def hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for path in (
            path for batch in batches for path in batch["archive_path"].to_pylist()
        ):
            rows = []
            with filesystem.open_input_file(
                f"{root}/{path.rpartition('/')[2]}"
            ) as stream:
                archive = ZipFile(stream)
                for name in archive.namelist():
                    with archive.open(name) as member:
                        digest = file_digest(member, "sha256").hexdigest()
                        rows.append((path, name, member.tell(), digest))
            columns = ["archive_path", "member_name", "size_bytes", "sha256"]
            yield pa.record_batch(list(map(list, zip(*rows))), columns)

    return spread(archives, "archive_path").mapInArrow(
        hash_members,
        "archive_path string, member_name string, size_bytes long, sha256 string",
    )
