"""Extract themes from order notes and identify recurring work that no fee covers.

Dictated notes run several remarks together, so the unit of analysis is the phrase: a collocation of
two adjacent words, in either order. Phrases that predict a fee are assigned to that fee's theme.
The rest are grouped into connected components by shared words, so "mopped a spill", "cleaned a
spill" and "cleaned a leak" form one theme even though the first and last share no content word.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.models.notes import words
from feeledger.operators.components import connected_components
from feeledger.operators.fee_patterns import distinct_order_fees
from feeledger.operators.joins import lookup
from feeledger.operators.register import aggregate_orders
from feeledger.operators.scans import row_number, scan
from feeledger.sources.scratch import materialize

# Remarks end at punctuation in typed notes, and at connectives or after numbers in dictated notes.
_REMARK_DELIMITER = r"[.,;:!?\n\r。、，]+|\b(?:and then|and also|after that)\b|(?<=\d) "

# A word pair is a phrase if it occurs in this share of the rarer word's orders, beyond chance.
PHRASE_SHARE = 0.06

# Minimum confidence and lift of a phrase's association with a fee for it to count as billed.
BILLED_SHARE = 0.5
BILLED_LIFT = 1.5

# A phrase is incidental rather than work if at least this share of its occurrences are next to a
# number, or are a lead-in at the start of the note.
REMARK_SHARE = 0.8

_ENDS_IN_NUMBER = r"RLIKE r'\d\s*$'"
_PHRASE_KEY = ["one", "other"]


def notes_themes(ledger: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return themes found in at least ``min_orders`` orders, named by their most frequent wording.

    ``kind`` is unbilled_work, billed_work or remark (e.g. a door number or a dictated lead-in).
    ``rank`` sorts by kind in that order, then by descending order count. ``closest_fee`` is the fee
    whose share of the theme's orders most exceeds its share of all orders.
    """
    orders = materialize(aggregate_orders(ledger, ["customer", "notes"]))
    order_fees = materialize(distinct_order_fees(ledger).filter("fee_type IS NOT NULL"))
    num_orders = max(orders.count(), 1)
    occurrences = materialize(
        _find_phrase_occurrences(
            materialize(_extract_remarks(orders)), num_orders, min_orders
        )
    )
    mentions = materialize(
        lookup(
            occurrences,
            _assign_phrase_themes(occurrences, order_fees, num_orders),
            _PHRASE_KEY,
        )
        .groupBy("theme_key", "work_order_id", "position", "customer")
        .agg(
            F.min("wording").alias("wording"),
            F.bool_or("in_passing").alias("in_passing"),
        )
    )

    wording_counts = mentions.groupBy("theme_key", "wording").count()
    theme_names = wording_counts.groupBy("theme_key").agg(
        F.expr("min(struct(-count, wording)).wording AS theme"),
        F.count("*").alias("wording_count"),
    )
    theme_stats = mentions.groupBy("theme_key").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer").alias("customer_count"),
        F.min_by("work_order_id", "position").alias("example_order_id"),
        F.expr(f"avg(int(in_passing)) >= {REMARK_SHARE} AS is_remark"),
    )
    themes = materialize(
        theme_names.join(theme_stats, "theme_key")
        .join(
            _find_associated_fees(mentions, ["theme_key"], order_fees, num_orders),
            "theme_key",
            "left",
        )
        .withColumn("has_fee", F.col("theme_key").startswith("fee "))
        .withColumn("priority", F.expr("if(has_fee, 2, if(is_remark, 3, 1))"))
        .withColumn("most_first", -F.col("order_count"))
    )
    ranked = (
        scan(themes, ["priority", "most_first", "theme_key"])
        .before(rank=row_number())
        .rows
    )
    return ranked.selectExpr(
        "rank",
        "elt(priority, 'unbilled_work', 'billed_work', 'remark') AS kind",
        "theme",
        "order_count",
        "wording_count",
        "customer_count",
        "example_order_id",
        "fee.fee_type AS closest_fee",
        "fee.share AS fee_share",
        "fee.lift AS fee_lift",
        "has_fee",
    )


def _extract_remarks(orders: DataFrame) -> DataFrame:
    """Split notes into remarks, each with its ``wording`` and non-stop-word ``content`` tokens."""
    remarks = (
        orders.withColumn("pieces", F.split(F.lower("notes"), _REMARK_DELIMITER))
        .selectExpr("*", "posexplode(pieces) AS (remark_no, remark)")
        .withColumn("words", words(F.col("remark")))
    )
    remover = StopWordsRemover(
        inputCol="words", outputCol="content", caseSensitive=True
    )
    return remover.transform(remarks).selectExpr(
        "work_order_id",
        "position",
        "customer",
        "content",
        "array_join(words, ' ') AS wording",
        f"remark {_ENDS_IN_NUMBER} AS ends_in_number",
        f"nvl(get(pieces, remark_no - 1), '') {_ENDS_IN_NUMBER} AS follows_number",
        "remark_no = 0 AS opens_note",
    )


def _find_phrase_occurrences(
    remarks: DataFrame, num_orders: int, min_orders: int
) -> DataFrame:
    """Return all phrase occurrences, flagging incidental phrases as ``in_passing``."""
    tokens = remarks.selectExpr("*", "posexplode(content) AS (place, word)")
    bigrams = tokens.selectExpr(
        "* EXCEPT (content)",
        "least(word, get(content, place + 1)) AS one",
        "greatest(word, get(content, place + 1)) AS other",
        "ends_in_number AND place + 2 = size(content) OR follows_number AND place = 0 AS by_number",
        "opens_note AND place = 0 AND size(content) > 2 AS leads_in",
    ).filter("one <> other")
    order_count = F.count_distinct("work_order_id")
    word_counts = tokens.groupBy(F.col("word").alias("one")).agg(
        order_count.alias("of_one")
    )
    base_rate = f"greatest(of_one, of_other) / {num_orders}"
    phrases = (
        bigrams.groupBy(*_PHRASE_KEY)
        .agg(
            order_count.alias("together"),
            F.expr("greatest(avg(int(by_number)), avg(int(leads_in))) AS aside"),
        )
        .filter(F.col("together") >= min_orders)
        .transform(lookup, word_counts, ["one"])
        .transform(lookup, word_counts.toDF("other", "of_other"), ["other"])
        .filter(
            f"together / least(of_one, of_other) >= {base_rate} + {PHRASE_SHARE} * (1 - {base_rate})"
        )
        .selectExpr(*_PHRASE_KEY, f"aside >= {REMARK_SHARE} AS in_passing")
    )
    occurrences = bigrams.select(
        "work_order_id", "position", "customer", "wording", *_PHRASE_KEY
    )
    return lookup(occurrences, phrases, _PHRASE_KEY)


def _assign_phrase_themes(
    occurrences: DataFrame, order_fees: DataFrame, num_orders: int
) -> DataFrame:
    """Assign each phrase a ``theme_key``: its fee, or else its connected component's root word."""
    order_phrases = occurrences.select("work_order_id", *_PHRASE_KEY).distinct()
    billed = _find_associated_fees(
        order_phrases, _PHRASE_KEY, order_fees, num_orders
    ).filter(f"fee.share >= {BILLED_SHARE} AND fee.lift >= {BILLED_LIFT}")
    phrases = materialize(
        occurrences.select(*_PHRASE_KEY).distinct().join(billed, _PHRASE_KEY, "left")
    )
    roots = connected_components(phrases.filter("fee IS NULL").select(*_PHRASE_KEY))
    return lookup(
        phrases, roots.withColumnRenamed("node", "one"), ["one"], "left"
    ).selectExpr(
        *_PHRASE_KEY,
        "nvl('fee ' || fee.fee_type, 'word ' || nvl(root, one)) AS theme_key",
    )


def _find_associated_fees(
    mentions: DataFrame, key_cols: list[str], order_fees: DataFrame, num_orders: int
) -> DataFrame:
    """For each key, find the ``fee`` whose share of its orders most exceeds the fee's base rate."""
    base_rates = order_fees.groupBy("fee_type").agg(
        F.expr(f"count(*) / {num_orders} AS usual")
    )
    mention_counts = mentions.groupBy(*key_cols).agg(F.count("*").alias("mentions"))
    return (
        mentions.join(order_fees, "work_order_id")
        .groupBy(*key_cols, "fee_type")
        .count()
        .transform(lookup, mention_counts, key_cols)
        .transform(lookup, base_rates, ["fee_type"])
        .withColumn("share", F.expr("count / mentions"))
        .groupBy(*key_cols)
        .agg(
            F.expr(
                "max(struct(share - usual, fee_type, share, share / usual AS lift)) AS fee"
            )
        )
    )
