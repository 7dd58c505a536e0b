"""Bulk reading and writing of ledger workbooks, with one task per file."""

import io
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from feeledger.functions.cells import build_header_xml, build_row_xml
from feeledger.functions.fees import total_quantity
from feeledger.operators.scans import row_count, scan
from feeledger.schemas import LEDGER, SHEET_HEADINGS, SHEET_RECORD, build_schema
from feeledger.sources import xlsx
from feeledger.sources.files import (
    ExportFolder,
    FileOpener,
    to_arrow_uri,
    read_folder,
    spread,
)
from feeledger.sources.stores import publish

# Pickle the xlsx module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

# A sheet is limited to 1,048,576 rows, including the header row.
ROWS_PER_SHEET = 1_048_575
FIRST_DATA_ROW = 2

ID_HEADING = SHEET_HEADINGS["work_order_id"]

_RECORDS_PER_BATCH = 5_000
_ROWS_PER_WRITE = 2_000
_BYTES_PER_READ = 1 << 20


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder into a DataFrame with ``source_file`` and ``content``."""
    return read_folder(spark, folder).withColumnRenamed("name", "source_file")


def read_sheets(files_df: DataFrame, keep_empty_rows: bool = False) -> DataFrame:
    """Parse the workbooks given by ``source_file`` and ``content``, passing other columns through.

    Each file produces one record with its ``status`` (ok, not_a_ledger or unreadable) and, if ok,
    its distinct ``headings``. One record per non-empty row follows, with ``sheet_row``, its rank
    ``row_pos``, and its ``cells`` keyed by heading. A partially corrupt file produces no data rows.

    Instead of ``content``, the input may have ``folder_uri``, the ``to_arrow_uri`` result for each
    file's folder. Tasks then read the files incrementally from that location.
    """
    source_col = "content" if "content" in files_df.columns else "folder_uri"
    schema = build_schema(*files_df.drop(source_col).schema, *SHEET_RECORD)
    arrow_schema = to_arrow_schema(schema)

    def open_source(file: dict) -> BinaryIO:
        if source_col == "content":
            return io.BytesIO(file.pop(source_col))
        filesystem, folder = fs.FileSystem.from_uri(file.pop(source_col))
        input_file = filesystem.open_input_file(f"{folder}/{file['source_file']}")
        return io.BufferedReader(input_file, _BYTES_PER_READ)

    def iter_file_records(file: dict) -> Iterator[dict]:
        with ExitStack() as stack:
            try:
                rows = stack.enter_context(
                    xlsx.sheet_rows(stack.enter_context(open_source(file)))
                )
            except xlsx.READ_ERRORS as error:
                error_message = f"{type(error).__name__}: {error}"
                yield {**file, "status": "unreadable", "problem": error_message}
                return
            yield from iter_sheet_records(file, rows)

    def iter_sheet_records(
        file: dict, rows: Iterator[tuple[int, dict[int, str]]]
    ) -> Iterator[dict]:
        row_number, first_row = next(rows, (1, {}))
        columns = {}
        for column, heading in sorted(first_row.items() if row_number == 1 else ()):
            columns.setdefault(heading, column)
        if ID_HEADING not in columns:
            yield {
                **file,
                "status": "not_a_ledger",
                "problem": f"row 1 lacks {ID_HEADING!r}",
            }
            return
        yield {**file, "status": "ok", "headings": list(columns)}
        data_rows = (
            (row_number, row) for row_number, row in rows if row or keep_empty_rows
        )
        for row_pos, (row_number, row) in enumerate(data_rows, start=1):
            cells = [
                (heading, row[column])
                for heading, column in columns.items()
                if column in row
            ]
            yield {**file, "sheet_row": row_number, "row_pos": row_pos, "cells": cells}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file in batch.to_pylist()
            for record in iter_file_records(file)
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return spread(files_df, "source_file").mapInArrow(read_partition, schema)


def assign_sheet_rows(
    ledger: DataFrame, by: Sequence[str], rows_per_sheet: int = ROWS_PER_SHEET
) -> DataFrame:
    """Split each group into sheet-sized chunks, adding ``chunk`` and ``sheet_row`` columns."""
    numbered_df = scan(ledger, ["ledger_seq"], by=by).before(earlier=row_count()).rows
    return numbered_df.selectExpr(
        "* EXCEPT (earlier)",
        f"earlier DIV {rows_per_sheet} + 1 AS chunk",
        f"earlier % {rows_per_sheet} + {FIRST_DATA_ROW} AS sheet_row",
    )


def write_workbooks(
    sheet_rows_df: DataFrame, out_dir: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Write sheet rows to ``out_dir/workbooks``, then publish and return ``out_dir/manifest``.

    The manifest is aggregated from the rows as they are written; ``extra_aggs`` may aggregate
    non-ledger columns. Stale workbooks, whose groups no longer exist, are archived.
    """
    folder = ExportFolder(
        sheet_rows_df.sparkSession, out_dir, "workbooks", "ledger", ".xlsx"
    )
    file_name = folder.file_name([*by, "chunk"])
    with folder.writing() as open_file:
        written_df = _save_files(
            _build_sheet_xml(sheet_rows_df, by, file_name), open_file
        )
        file_stats_df = written_df.groupBy(*by, "chunk").agg(
            F.count("*").alias("row_count"),
            F.min("ledger_seq").alias("first_ledger_seq"),
            F.max("ledger_seq").alias("last_ledger_seq"),
            total_quantity().alias("total_quantity"),
            F.concat(F.lit(f"{folder.path}/"), file_name).alias("path"),
            *extra_aggs,
        )
        manifest = publish(file_stats_df, f"{out_dir}/manifest")
    folder.retire_others(manifest.select("path"))
    return manifest


def export_workbooks(
    ledger: DataFrame,
    out_dir: str,
    by: Sequence[str],
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Write one workbook per group and sheet-sized chunk, in ledger order. Return the manifest."""
    return write_workbooks(assign_sheet_rows(ledger, by, rows_per_sheet), out_dir, by)


def _build_sheet_xml(
    sheet_rows_df: DataFrame, by: Sequence[str], file_name: Column
) -> DataFrame:
    """Render rows as XML, partitioned and sorted per file, with ``file_name`` on each first row."""
    sheet_row = F.col("sheet_row")
    unused_cols = set(LEDGER.names) - {"ledger_seq", "quantity", *by}
    return (
        sheet_rows_df.repartition(*by, "chunk")
        .sortWithinPartitions(*by, "chunk", "sheet_row")
        .select(
            F.when(sheet_row == FIRST_DATA_ROW, file_name).alias("file_name"),
            build_row_xml(sheet_row).cast("binary").alias("markup"),
            *(name for name in sheet_rows_df.columns if name not in unused_cols),
        )
    )


def _save_files(markup: DataFrame, open_file: FileOpener) -> DataFrame:
    """Write the row XML to workbooks and pass the remaining columns through."""
    header_xml = build_header_xml(list(SHEET_HEADINGS.values())).encode()

    def slice_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        """Yield small batch slices, each paired with its target file name."""
        current_file = None
        for batch in batches:
            file_names = batch["file_name"].to_pylist()
            offsets = [
                i
                for i, name in enumerate(file_names)
                if name or i % _ROWS_PER_WRITE == 0
            ]
            for start, end in pairwise([*offsets, len(file_names)]):
                current_file = file_names[start] or current_file
                yield current_file, batch[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, slices in groupby(slice_batches(batches), itemgetter(0)):
            with open_file(file_name) as stream, xlsx.sheet_writer(stream) as write:
                write(header_xml)
                for _, rows in slices:
                    write(b"".join(rows["markup"].to_pylist()))
                    # Yield immediately: retaining a column keeps its whole Arrow batch in memory.
                    yield rows.drop_columns(["file_name", "markup"])

    return markup.mapInArrow(write_partition, markup.drop("file_name", "markup").schema)


def read_exported(spark: SparkSession, out_dir: str, manifest: DataFrame) -> DataFrame:
    """Return the manifest with ``source_file`` and ``folder_uri`` added for each listed file."""
    source_file = F.substring_index("path", "/", -1).alias("source_file")
    folder_uri = F.lit(to_arrow_uri(spark, f"{out_dir}/workbooks")).alias("folder_uri")
    return manifest.select(source_file, folder_uri, "*")
