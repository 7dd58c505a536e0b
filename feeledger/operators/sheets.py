"""Transformations on parsed workbook sheets, as returned by ``sources.workbooks.read_sheets``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feeledger.functions.cells import parse_ledger_cells
from feeledger.functions.fees import total_quantity
from feeledger.functions.ids import format_id, next_number
from feeledger.operators.joins import lookup
from feeledger.operators.scans import nearest, scan
from feeledger.operators.validation import OK, filter_accepted, filter_rejected
from feeledger.schemas import (
    LEDGER_VALUES,
    LONG,
    SHEET_HEADINGS,
    SHEET_RECORD,
    STRING,
    build_schema,
)

# Sort key that orders the copies of a site's workbook from oldest to newest.
COPY_ORDER = ("saved_at", "source_file")

SITE_ORDER_KEY = ("site_id", "work_order_id")


def _get_file_columns(sheets: DataFrame) -> list[str]:
    return [name for name in sheets.columns if name not in SHEET_RECORD.names]


def get_ledger_files(sheets: DataFrame) -> DataFrame:
    """Return one row per valid ledger workbook, including those with no data rows."""
    return filter_accepted(sheets).select(*_get_file_columns(sheets))


def get_skipped_files(sheets: DataFrame) -> DataFrame:
    """Return the name and skip reason of each file that is unreadable or not a ledger."""
    return filter_rejected(sheets).select("source_file", "status", "problem")


def parse_ledger_rows(sheets: DataFrame) -> DataFrame:
    """Parse each ledger workbook row into its ten typed columns, without validation."""
    return sheets.filter("sheet_row IS NOT NULL").select(
        *_get_file_columns(sheets),
        "sheet_row",
        "row_pos",
        *parse_ledger_cells(F.col("cells")),
    )


def get_latest_copies(files: DataFrame) -> DataFrame:
    """Return the ``saved_at`` and ``source_file`` of each site's latest file."""
    latest = F.max(F.struct(*COPY_ORDER)).alias("newest")
    return files.groupBy("site_id").agg(latest).select("site_id", "newest.*")


def build_intake_report(sheets: DataFrame) -> DataFrame:
    """Report each file's status, missing and extra heading counts, and next work order ID."""
    expected_headings = F.lit(list(SHEET_HEADINGS.values()))
    work_order_id = F.try_element_at("cells", F.lit(SHEET_HEADINGS["work_order_id"]))
    file_stats = sheets.groupBy("source_file").agg(
        F.max("status").alias("status"),
        F.count("sheet_row").alias("rows"),
        F.max(F.array_size(F.array_except(expected_headings, "headings"))).alias(
            "missing"
        ),
        F.max(F.array_size(F.array_except("headings", expected_headings))).alias(
            "extra"
        ),
        F.max_by(work_order_id, "sheet_row").alias("last_id"),
    )
    row_count = F.when(F.col("status") == OK, F.col("rows"))
    return file_stats.select(
        "source_file",
        "status",
        row_count.alias("row_count"),
        F.col("missing").cast("long").alias("missing_headings"),
        F.col("extra").cast("long").alias("extra_headings"),
        "last_id",
        format_id(next_number(F.col("last_id"), row_count)).alias("next_id"),
    )


def find_largest_current_ledger(sheets: DataFrame) -> str | None:
    """Return the file with the most rows among the sites' latest ledgers that have a next ID."""
    usable_files = build_intake_report(sheets).filter("next_id IS NOT NULL")
    candidates = get_latest_copies(get_ledger_files(sheets)).join(
        usable_files, "source_file"
    )
    largest = candidates.orderBy(F.desc("row_count"), "site_id").first()
    return largest.source_file if largest else None


def diff_copies(sheets: DataFrame) -> DataFrame:
    """Diff each copy of a site's workbook against the previous copy, by row position."""
    copies = scan(get_ledger_files(sheets), COPY_ORDER, by=["site_id"])
    file_pairs = (
        copies.before(previous_file=nearest(F.col("source_file")))
        .rows.filter("previous_file IS NOT NULL")
        .select("source_file", "site_id", "previous_file")
    )
    rows = parse_ledger_rows(sheets).select(
        F.col("source_file").alias("file"),
        "row_pos",
        F.struct(*LEDGER_VALUES.names).alias("row"),
    )
    pair_members = file_pairs.selectExpr(
        "*", "explode(array(source_file, previous_file)) AS file"
    )
    row_pairs = (
        lookup(rows, pair_members, ["file"])
        .groupBy("source_file", "row_pos", "site_id", "previous_file")
        .agg(
            F.expr("any_value(if(file = source_file, row, NULL), true) AS newer"),
            F.expr("any_value(if(file = previous_file, row, NULL), true) AS older"),
        )
    )
    diff_sql = ", ".join(
        f"if(newer.{name} <=> older.{name}, NULL, '{name}')"
        for name in LEDGER_VALUES.names
    )
    change_kind = (
        F.when(F.isnull("older"), "added")
        .when(F.isnull("newer"), "removed")
        .otherwise("changed")
    )
    return (
        row_pairs.filter("NOT newer <=> older")
        .withColumn("change_kind", change_kind)
        .selectExpr(
            "*",
            f"if(change_kind = 'changed', concat_ws(',', {diff_sql}), '') AS changed_columns",
        )
        .drop("newer", "older")
    )


def merge_copies(merged: DataFrame, new_rows: DataFrame) -> DataFrame:
    """For each site and order, keep all rows from the latest file that contains the order.

    ``merged`` is a previous result for the same orders, and ``new_rows`` must come from files not
    yet merged into it. ``copy_count`` is the number of files that contain the order.
    """
    candidates = merged.unionByName(
        new_rows.withColumn("copy_count", F.lit(1).cast("long")).select(*merged.columns)
    )
    latest_sources = (
        candidates.select(*SITE_ORDER_KEY, *COPY_ORDER, "copy_count")
        .distinct()
        .groupBy(*SITE_ORDER_KEY)
        .agg(
            F.max(F.struct(*COPY_ORDER))["source_file"].alias("source_file"),
            F.sum("copy_count").alias("copy_count"),
        )
    )
    return lookup(
        candidates.drop("copy_count"), latest_sources, [*SITE_ORDER_KEY, "source_file"]
    )


def summarize_merge(merged: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize each merged order, marking it ``recovered`` if its site's latest file lacks it."""
    orders = merged.groupBy(*SITE_ORDER_KEY, "source_file").agg(
        F.count("*").alias("line_count"),
        total_quantity().alias("total_quantity"),
        F.max("copy_count").alias("copy_count"),
    )
    latest_files = get_latest_copies(files).selectExpr(
        "site_id", "source_file AS newest_file"
    )
    return (
        lookup(orders, latest_files, ["site_id"])
        .withColumn("recovered", F.expr("source_file <> newest_file"))
        .drop("newest_file")
    )


def compute_heading_usage(sheets: DataFrame) -> DataFrame:
    """For each heading, count the files that have it and its filled and null rows in all files."""
    total_rows = sheets.select(F.count("sheet_row")).scalar()
    return (
        sheets.selectExpr(
            "sheet_row", "explode(coalesce(headings, map_keys(cells))) AS heading"
        )
        .groupBy("heading")
        .agg(
            F.col("heading").isin(*SHEET_HEADINGS.values()).alias("is_standard"),
            F.count_if(F.isnull("sheet_row")).alias("file_count"),
            F.count("sheet_row").alias("filled_rows"),
        )
        .withColumn("null_rows", total_rows - F.col("filled_rows"))
    )


def union_by_heading(sheets: DataFrame, heading_usage: DataFrame) -> DataFrame:
    """Union all rows with one string column per heading, most frequent heading first.

    ``heading_usage`` is the output of ``compute_heading_usage``.
    """
    ranked_headings = heading_usage.orderBy(F.desc("file_count"), "heading").select(
        "heading"
    )
    headings = [row.heading for row in ranked_headings.collect()]
    # Parsing one SQL expression is much faster than building thousands of columns individually.
    cell_exprs = (f"cells[string(X'{heading.encode().hex()}')]" for heading in headings)
    row_struct = F.expr(
        f"struct({', '.join(['source_file', 'sheet_row', *cell_exprs])})"
    )
    data_rows = sheets.filter("sheet_row IS NOT NULL")
    return data_rows.select(
        F.inline(F.array(row_struct.cast(_build_heading_schema(headings))))
    )


def _build_heading_schema(headings: Sequence[str]) -> StructType:
    """Build the union schema, storing each original heading in its field's metadata.

    Column names are case-insensitive, so colliding names get a numeric suffix.
    """
    fields = list(build_schema(source_file=STRING, sheet_row=LONG))
    used_names = {field.name for field in fields}
    for heading in headings:
        name, suffix = heading, 1
        while name.upper().lower() in used_names:
            suffix += 1
            name = f"{heading} ({suffix})"
        used_names.add(name.upper().lower())
        fields.append(StructField(name, STRING, metadata={"heading": heading}))
    return StructType(fields)
