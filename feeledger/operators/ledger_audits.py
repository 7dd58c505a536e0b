"""Data quality checks on the IDs, numbering and rows of a manually editable ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.ids import format_id, is_well_formed_id, next_number, parse_id
from feeledger.operators import validation
from feeledger.operators.catalogs import Catalogs
from feeledger.operators.joins import lookup
from feeledger.operators.register import filter_order_rows
from feeledger.operators.scans import highest, nearest, row_number, scan
from feeledger.sources.scratch import materialize

# Maps each row-level violation to the SQL predicate that detects it.
ROW_VIOLATION_RULES = {
    "missing_timestamp": "ts IS NULL",
    "bad_id": "NOT id_ok",
    "missing_reference": "NOT has_reference",
    "unknown_customer": "NOT customer_known",
    "bad_carrier": "NOT carrier_ok",
    "fee_not_allowed": "NOT fee_allowed",
    "bad_quantity": "NOT quantity_ok",
}


def extract_id_numbers(ledger: DataFrame) -> DataFrame:
    """Return ``ledger_seq`` and ``id_number`` for rows with a parseable ID."""
    id_numbers = ledger.select(
        "ledger_seq", parse_id("work_order_id").alias("id_number")
    )
    return id_numbers.filter("id_number IS NOT NULL")


def next_work_order_id(ledger: DataFrame) -> DataFrame:
    """Return one row with the ID that follows the ledger's last row and whether it is in use."""
    last_id = F.max_by("work_order_id", "ledger_seq")
    next_id_number = next_number(last_id, F.count("*"))
    id_number = parse_id("work_order_id")
    flagged = ledger.withColumn(
        "is_next", id_number == ledger.select(next_id_number).scalar()
    )
    return flagged.select(
        F.count("*").alias("row_count"),
        last_id.alias("last_id"),
        parse_id(last_id).alias("last_number"),
        format_id(next_id_number).alias("next_id"),
        F.max(id_number).alias("highest_number"),
        (F.count_if("is_next") > 0).alias("already_used"),
    )


def parse_work_order_ids(ledger: DataFrame) -> DataFrame:
    """Return each distinct ID with its parsed number, canonical form and row count."""
    standard_id = format_id(F.col("id_number"))
    return (
        filter_order_rows(ledger)
        .groupBy("work_order_id")
        .agg(
            parse_id("work_order_id").alias("id_number"),
            F.count("*").alias("row_count"),
        )
        .select(
            "work_order_id",
            "id_number",
            standard_id.alias("standard_id"),
            standard_id.eqNullSafe(F.col("work_order_id")).alias("is_standard"),
            "row_count",
        )
    )


def work_order_id_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of unused ID numbers between the minimum and maximum in the ledger."""
    id_numbers = materialize(extract_id_numbers(ledger).select("id_number").distinct())
    return (
        scan(id_numbers, ["id_number"])
        .before(previous=highest(F.col("id_number")))
        .rows.filter("id_number - previous > 1")
        .selectExpr(
            "previous + 1 AS gap_start",
            "id_number - 1 AS gap_end",
            "id_number - previous - 1 AS missing_count",
        )
    )


def ledger_numbering_breaks(ledger: DataFrame) -> DataFrame:
    """Find rows whose ID number is neither equal to nor one above the previous numbered row's."""
    return (
        scan(extract_id_numbers(ledger), ["ledger_seq"], like=ledger)
        .before(
            previous_seq=highest(F.col("ledger_seq")),
            previous_number=nearest(F.col("id_number")),
        )
        .rows.filter("id_number - previous_number NOT IN (0, 1)")
        .selectExpr(
            "*", "if(id_number < previous_number, 'back', 'skip') AS break_kind"
        )
    )


def work_order_id_collisions(ledger: DataFrame) -> DataFrame:
    """Return all headers of IDs with conflicting headers, ranked by first occurrence."""
    header_cols = ["customer", "reference_number", "carrier_type"]
    headers = (
        filter_order_rows(ledger)
        .groupBy("work_order_id", *header_cols)
        .agg(
            F.min("ledger_seq").alias("first_ledger_seq"),
            F.count("*").alias("line_count"),
        )
    )
    colliding_ids = headers.groupBy("work_order_id").count().filter("count > 1")
    collisions = materialize(
        lookup(headers, colliding_ids, ["work_order_id"], "left_semi")
    )
    return (
        scan(collisions, ["first_ledger_seq"], by=["work_order_id"])
        .before(claim_rank=row_number())
        .rows.select(
            "work_order_id",
            "claim_rank",
            *header_cols,
            "first_ledger_seq",
            "line_count",
        )
    )


def work_order_renumbering(ledger: DataFrame) -> DataFrame:
    """Assign a ``new_work_order_id`` above the current maximum to all but an ID's first header."""
    to_renumber = materialize(work_order_id_collisions(ledger).filter("claim_rank > 1"))
    max_id_number = ledger.agg(F.zeroifnull(F.max(parse_id("work_order_id")))).scalar()
    id_number = F.col("place").cast("decimal(20,0)") + max_id_number
    ranked = scan(to_renumber, ["first_ledger_seq"]).before(place=row_number()).rows
    return ranked.withColumn("new_work_order_id", format_id(id_number)).drop("place")


def ledger_row_audit(ledger: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Validate ledger rows against the form's rules and return one row per violation."""
    validated = (
        ledger.withColumn("id_ok", is_well_formed_id(F.col("work_order_id")))
        .transform(validation.require_reference)
        .transform(validation.check_customer, catalogs.customers)
        .transform(validation.check_carrier)
        .transform(validation.check_fee_allowed, catalogs.fees)
        .transform(validation.check_quantity)
    )
    violations = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in ROW_VIOLATION_RULES.items()
    )
    return (
        validated.filter(" OR ".join(ROW_VIOLATION_RULES.values()))
        .selectExpr(
            "ledger_seq", f"explode(array({violations})) AS problem", "work_order_id"
        )
        .filter("problem IS NOT NULL")
    )
