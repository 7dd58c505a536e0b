"""Detection of potential duplicate orders by exact and fuzzy matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.times import seconds_between
from feeledger.operators.checksums import rows_digest
from feeledger.operators.joins import lookup
from feeledger.operators.register import aggregate_orders
from feeledger.sources.scratch import materialize

# Shorter references produce too many false positives at edit distance 1.
MIN_REFERENCE_LENGTH = 6


def find_duplicate_orders(ledger: DataFrame) -> DataFrame:
    """Match each duplicate order to the earliest one with the same customer, reference and lines.

    Lines are compared by a digest that ignores row order, so they never need to be collected.
    """
    digest = rows_digest(["department", "fee_type", "quantity"]).alias("lines")
    key_cols = ["customer", "reference_number"]
    aggregated = aggregate_orders(
        ledger, [*key_cols, "ts"], digest, F.count("*").alias("line_count")
    )
    orders = materialize(aggregated.dropna(subset=key_cols))
    originals = (
        orders.groupBy(*key_cols, "lines")
        .agg(
            F.min(F.struct("position", "work_order_id", "ts")).alias("original"),
            F.count("*").alias("entries"),
        )
        .filter("entries > 1")
    )
    return (
        lookup(orders, originals, [*key_cols, "lines"])
        .filter("position > original.position")
        .select(
            "work_order_id",
            F.col("original.work_order_id").alias("original_id"),
            *key_cols,
            "line_count",
            seconds_between(F.col("original.ts"), F.col("ts")).alias("seconds_apart"),
        )
    )


def find_mistyped_references(ledger: DataFrame) -> DataFrame:
    """Find same-customer order pairs within 24 hours whose references have edit distance 1.

    To avoid comparing all pairs of orders, candidates are generated from the distinct references
    per customer and day, and only those candidates are joined back to the orders.
    """
    orders = materialize(
        aggregate_orders(ledger, ["customer", "ts", "reference_number"])
        .dropna(subset=["customer", "ts"])
        .filter(F.length("reference_number") >= MIN_REFERENCE_LENGTH)
        .selectExpr("*", "unix_date(date(ts)) AS day")
        .selectExpr("*", "xxhash64(customer, reference_number) AS spelling")
    )
    record = "struct(position, work_order_id, customer, reference_number, ts)"
    left = orders.selectExpr("spelling", "day", f"{record} AS one")
    right = orders.selectExpr(
        "spelling AS other_spelling", "day AS other_day", f"{record} AS other"
    )
    return (
        _find_single_edit_pairs(orders)
        .join(left, ["spelling", "day"])
        .join(right, ["other_spelling", "other_day"])
        .filter(
            "one.customer = other.customer AND abs(one.ts - other.ts) <= INTERVAL 24 HOURS"
        )
        .filter("levenshtein(one.reference_number, other.reference_number, 1) = 1")
        .selectExpr("least(one, other) AS earlier", "greatest(one, other) AS later")
        .selectExpr(
            "earlier.work_order_id AS first_id",
            "later.work_order_id AS second_id",
            "earlier.customer",
            "earlier.reference_number AS first_reference",
            "later.reference_number AS second_reference",
        )
    )


def _find_single_edit_pairs(orders: DataFrame) -> DataFrame:
    """Find same-customer reference pairs at edit distance 1 on the same or adjacent days.

    Such references share the prefix and suffix around one substitution, insertion or deletion.
    Each reference therefore emits a blocking key for every character and insertion point, built
    from running prefix and suffix hashes. This is linear in the reference length, and the
    references per key are bounded by the alphabet size, regardless of how many orders use them.
    """
    window = Window.partitionBy("spelling", "day")
    running = window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    characters = (
        orders.select("customer", "day", "reference_number", "spelling")
        .dropDuplicates(["spelling", "day"])
        .selectExpr(
            "*", "length(reference_number) AS size", "xxhash64(customer) AS owner"
        )
        .selectExpr(
            "*",
            "posexplode(array_append(split(reference_number, ''), '')) AS (place, mark)",
        )
        .selectExpr(
            "*",
            "xxhash64(mark, place) AS ahead",
            "xxhash64(mark, place - size - 1) AS behind",
        )
    )
    # This XOR mask replaces end-indexed hashes with start-indexed ones through the current character.
    prefix_mask = F.bit_xor(F.expr("ahead ^ behind")).over(running)
    blocking_keys = characters.withColumns(
        {"swapped": prefix_mask, "whole": F.bit_xor("behind").over(window)}
    ).selectExpr(
        "spelling",
        "day",
        "owner ^ whole ^ swapped ^ ahead AS around",
        "explode(if(place < size, array(0L, behind), array(behind))) AS kept",
    )
    blocking_keys = materialize(
        blocking_keys.selectExpr("spelling", "day", "around ^ kept AS variant")
    )
    right_keys = blocking_keys.selectExpr(
        "variant",
        "spelling AS other_spelling",
        "day AS other_day",
        "explode(array(day, day - 1)) AS day",
    )
    return (
        blocking_keys.join(right_keys, ["variant", "day"])
        .filter(
            "spelling <> other_spelling AND (day < other_day OR spelling < other_spelling)"
        )
        .select("spelling", "day", "other_spelling", "other_day")
        .distinct()
    )
