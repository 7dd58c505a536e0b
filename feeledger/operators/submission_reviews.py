"""Diagnostics and bulk repairs for rejected submissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY
from feeledger.functions.times import seconds_between
from feeledger.operators.catalogs import distinct_valid_fees
from feeledger.operators.joins import lookup
from feeledger.operators.numbering import SUBMIT_ORDER, assign_line_numbers
from feeledger.operators.scans import nearest, scan
from feeledger.operators.validation import (
    OK,
    check_fee_allowed,
    check_quantity,
    deduplicate_lines,
    with_lookup_flag,
    filter_rejected,
)
from feeledger.sources.scratch import materialize


def check_fee_lines(fee_lines: DataFrame, fee_catalog: DataFrame) -> DataFrame:
    """Return the line number, fee status and quantity check of each deduplicated fee line."""
    lines = assign_line_numbers(deduplicate_lines(fee_lines), like=fee_lines).rows
    labels = fee_catalog.select("fee_type").distinct()
    checked = with_lookup_flag(
        check_fee_allowed(lines, fee_catalog), labels, ["fee_type"], "fee_known"
    )
    fee_status = (
        F.when(F.col("fee_allowed"), "allowed")
        .when(F.col("fee_known"), "wrong_department")
        .otherwise("unknown_fee")
    )
    return check_quantity(checked).select(
        "submission_id",
        "add_seq",
        "line_no",
        fee_status.alias("fee_status"),
        "quantity_ok",
    )


def suggest_fee_label_repairs(
    fee_lines: DataFrame, fee_catalog: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest catalog label for each unmatched fee by case-insensitive edit distance.

    Each distinct misspelling is scored once, and only against its own department's pick list.
    """
    valid_fees = distinct_valid_fees(fee_catalog)
    unmatched_fees = (
        deduplicate_lines(
            fee_lines.dropna(subset=FEE_KEY).join(valid_fees, FEE_KEY, "left_anti")
        )
        .groupBy(*FEE_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    pick_lists = valid_fees.groupBy("department").agg(
        F.collect_list("fee_type").alias("labels")
    )
    scored_labels = F.transform(
        "labels",
        lambda label: F.struct(
            F.levenshtein(F.lower("fee_type"), F.lower(label), max_distance).alias(
                "distance"
            ),
            label.alias("label"),
        ),
    )
    best_match = F.array_min(
        F.filter(scored_labels, lambda match: match["distance"] >= 0)
    )
    return (
        unmatched_fees.join(pick_lists, "department", "left")
        .withColumn("best", best_match)
        .selectExpr(
            *FEE_KEY,
            "line_count",
            "best.label AS suggestion",
            "bigint(best.distance) AS distance"
        )
    )


def repair_lines(fee_lines: DataFrame, fee_catalog: DataFrame) -> DataFrame:
    """Apply the suggested fee labels and return all lines of the affected submissions.

    ``typed_fee`` holds the original label on repaired lines and is null otherwise.
    """
    suggestions = suggest_fee_label_repairs(fee_lines, fee_catalog).filter(
        "suggestion IS NOT NULL"
    )
    repairs = materialize(suggestions.select(*FEE_KEY, "suggestion"))
    affected = (
        fee_lines.join(repairs, FEE_KEY, "left_semi").select("submission_id").distinct()
    )
    affected_lines = deduplicate_lines(
        lookup(fee_lines, affected, ["submission_id"], "left_semi")
    )
    return affected_lines.join(repairs, FEE_KEY, "left").selectExpr(
        "submission_id",
        "add_seq",
        "department",
        "coalesce(suggestion, fee_type) AS fee_type",
        "quantity",
        "nvl2(suggestion, fee_type, NULL) AS typed_fee",
    )


def compute_daily_reject_rates(validated: DataFrame) -> DataFrame:
    """Count submissions and lines by day and status, with each status's daily submission share."""
    day_total = F.sum("submission_count").over(Window.partitionBy("work_date"))
    return (
        validated.groupBy(
            F.col("submitted_at").cast("date").alias("work_date"), "status"
        )
        .agg(
            F.count("*").alias("submission_count"),
            F.sum("line_count").alias("line_count"),
        )
        .withColumn("day_share", F.col("submission_count") / day_total)
    )


def find_recovered_rejects(validated: DataFrame) -> DataFrame:
    """Match each reject to the next accepted submission with the same reference, if any.

    Rejects without a reference number are excluded.
    """
    attempts = materialize(
        validated.filter("status <> 'missing_reference'").select(
            *SUBMIT_ORDER, "reference_number", "status"
        )
    )
    success = F.when(F.col("status") == OK, F.struct(*SUBMIT_ORDER))
    with_retry = scan(attempts, SUBMIT_ORDER, by=["reference_number"]).after(
        retry=nearest(success)
    )
    return filter_rejected(with_retry.rows).select(
        "submission_id",
        "status",
        "reference_number",
        F.col("retry.submission_id").alias("recovered_by"),
        seconds_between(F.col("submitted_at"), F.col("retry.submitted_at")).alias(
            "wait_seconds"
        ),
    )
