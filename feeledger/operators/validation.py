"""Work order validation rules. Null values fail every check, and flags are never null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.fees import FEE_KEY, is_valid_carrier, is_valid_quantity
from feeledger.functions.text import has_text
from feeledger.operators.catalogs import (
    Catalogs,
    distinct_valid_customers,
    distinct_valid_fees,
)

OK = "ok"

# Rejection reasons and their SQL conditions, in order of precedence.
FAILURE_CONDITIONS = {
    "missing_reference": "NOT has_reference",
    "no_fees": "NOT has_fees",
    "unknown_customer": "NOT customer_known",
    "bad_carrier": "NOT carrier_ok",
    "fee_not_allowed": "disallowed_lines > 0",
    "bad_quantity": "bad_quantity_lines > 0",
}

CHECK_FLAGS = (
    "has_reference",
    "has_fees",
    "customer_known",
    "carrier_ok",
    "disallowed_lines",
    "bad_quantity_lines",
)


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Deduplicate redelivered submissions by ``submission_id``."""
    return submissions.dropDuplicates(["submission_id"])


def deduplicate_lines(fee_lines: DataFrame) -> DataFrame:
    """Drop exact duplicate lines. A fee added twice keeps both lines, as ``add_seq`` differs."""
    return fee_lines.distinct()


def require_reference(headers: DataFrame) -> DataFrame:
    """Add ``has_reference``: the reference number is not blank."""
    return headers.withColumn("has_reference", has_text("reference_number"))


def check_carrier(headers: DataFrame) -> DataFrame:
    """Add ``carrier_ok``: the carrier type is SPD or LTL."""
    return headers.withColumn("carrier_ok", is_valid_carrier(F.col("carrier_type")))


def check_quantity(lines: DataFrame) -> DataFrame:
    """Add ``quantity_ok``: the quantity is at least 1."""
    return lines.withColumn("quantity_ok", is_valid_quantity(F.col("quantity")))


def check_customer(headers: DataFrame, customer_catalog: DataFrame) -> DataFrame:
    """Add ``customer_known``: the customer is in the catalog."""
    return with_lookup_flag(
        headers,
        distinct_valid_customers(customer_catalog),
        ["customer"],
        "customer_known",
    )


def check_fee_allowed(lines: DataFrame, fee_catalog: DataFrame) -> DataFrame:
    """Add ``fee_allowed``: the fee is in the catalog for the line's department."""
    return with_lookup_flag(
        lines, distinct_valid_fees(fee_catalog), FEE_KEY, "fee_allowed"
    )


def with_lookup_flag(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], flag: str
) -> DataFrame:
    """Flag the rows whose join key exists in ``lookup_df``, which must be unique on ``keys``."""
    return df.join(lookup_df.withColumn(flag, F.lit(True)), keys, "left").fillna(
        False, [flag]
    )


def with_line_checks(
    submissions: DataFrame, fee_lines: DataFrame, fee_catalog: DataFrame
) -> DataFrame:
    """Add ``line_count``, ``has_fees`` and a failure count for each line-level check.

    Lines may be delivered more than once. To avoid shuffling all lines to deduplicate them, each
    sets the bit for its ``add_seq`` in a 64-bit bitmap, so about one row per order is shuffled.
    """
    counts = (
        check_quantity(check_fee_allowed(fee_lines, fee_catalog))
        .selectExpr("*", "add_seq >> 6 AS block", "1L << int(add_seq & 63) AS bit")
        .groupBy("submission_id", "block")
        .agg(
            F.expr("bit_count(bit_or(bit)) AS lines"),
            F.expr("bit_count(bit_or(if(fee_allowed, 0, bit))) AS disallowed"),
            F.expr("bit_count(bit_or(if(quantity_ok, 0, bit))) AS bad_quantities"),
        )
        .groupBy("submission_id")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(disallowed) AS disallowed_lines"),
            F.expr("sum(bad_quantities) AS bad_quantity_lines"),
        )
    )
    return (
        submissions.join(counts, "submission_id", "left")
        .fillna(0, ["line_count", "disallowed_lines", "bad_quantity_lines"])
        .withColumn("has_fees", F.expr("line_count > 0"))
    )


def check_submissions(
    submissions: DataFrame, fee_lines: DataFrame, catalogs: Catalogs
) -> DataFrame:
    """Return one row per submission with its ``line_count`` and the result of every check."""
    with_counts = with_line_checks(
        deduplicate_submissions(submissions), fee_lines, catalogs.fees
    )
    return check_carrier(
        require_reference(check_customer(with_counts, catalogs.customers))
    )


def validate_submissions(
    submissions: DataFrame, fee_lines: DataFrame, catalogs: Catalogs
) -> DataFrame:
    """Return one row per submission with its ``line_count`` and ``status`` (ok or first failure).

    Each order is accepted or rejected as a whole, independently of other submissions.
    """
    checked = check_submissions(submissions, fee_lines, catalogs)
    return checked.withColumn("status", first_failure(FAILURE_CONDITIONS)).drop(
        *CHECK_FLAGS
    )


def first_failure(conditions: dict[str, str]) -> Column:
    """Return a column with the name of the first matching failure condition, or ``ok``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} ELSE '{OK}' END")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows whose status is ``ok``."""
    return df.filter(f"status = '{OK}'")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a failure status."""
    return df.filter(f"status <> '{OK}'")
