"""PII pseudonymization with realistic surrogates, using only built-in Spark functions.

Each distinct entity in the corpus maps to one surrogate derived from a secret key, so its mentions
stay consistent within and across documents. A surrogate preserves the entity's kind, format and
script, as well as gender for names. Surrogates that collide with a real entity or another surrogate
are regenerated, so distinct entities stay distinct. Only documents with a mention are shuffled.
"""

import hmac
import json
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.corpus import deduplicate_by_id, staged
from feeledger.llm.pii_entities import (
    CHARACTER_GROUPS,
    GENDERED_ENDING,
    GIVEN_NAMES,
    PATTERNS,
    PERSON_PATTERN,
    TITLES,
    WORD_END,
    WORD_START,
)
from feeledger.operators.joins import lookup

_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_STRUCTURED_PII_PATTERN = "|".join(PATTERNS.values())

# Phone numbers are keyed on their trailing digits so they match with or without a country code.
_PHONE_DIGITS = 9

# After this many collisions, the format is treated as exhausted and each retry adds one character.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def pseudonymize_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Detects ``PATTERNS`` matches and names that begin with a title or a listed given name. When a
    document contains such a name, standalone occurrences of its parts are also replaced. Texts
    without PII, including nulls, and other columns are unchanged; an existing ``n_replaced`` is
    overwritten. Input rows go through ``deduplicate_by_id``. If two entities generate the same
    surrogate, the one that sorts first keeps it. Empty input returns no rows.
    """
    rows = deduplicate_by_id(docs).select("doc_id", "text", F.struct("*").alias("row"))
    has_mention = F.coalesce(
        F.col("text").rlike(
            _add_word_boundaries(f"{_STRUCTURED_PII_PATTERN}|{PERSON_PATTERN}")
        ),
        F.lit(False),
    )
    split_docs = staged(_split_at_mentions(rows.filter(has_mention)))

    mentions = split_docs.select(
        "doc_id", F.posexplode("mentions").alias("place", "mention")
    )
    replacements = staged(
        _build_replacements(mentions.select("mention").distinct(), key)
    )
    replacements_by_doc = (
        lookup(mentions, replacements, ["mention"])
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list((place, replacement))).replacement AS chosen"
            )
        )
    )
    pseudonymized = split_docs.join(replacements_by_doc, "doc_id").select(
        "row",
        _interleave(F.col("gaps"), F.col("chosen")).alias("text"),
        F.size("chosen").alias("n"),
    )
    all_docs = pseudonymized.union(
        rows.filter(~has_mention).select("row", "text", F.lit(0))
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_replaced", F.col("n").cast("long"))
    )
    return all_docs.select(row.alias("row")).select("row.*")


def generate_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Generate a unique ``surrogate`` per ``kind`` and ``identity`` that matches no real entity."""
    reserved = entities.select("kind", F.col("identity").alias("surrogate"))
    pending, assigned = entities, []
    for attempt in count():
        candidates = (
            pending.withColumn("seed", _seed(key, attempt))
            .select("kind", "identity", _draw_surrogate(attempt).alias("surrogate"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
        )
        assigned.append(
            staged(
                candidates.groupBy("kind", "surrogate").agg(
                    F.min("identity").alias("identity")
                )
            )
        )
        pending = staged(pending.join(assigned[-1], ["kind", "identity"], "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].drop("identity"))


def given_name_surrogates(key: str) -> dict[str, str]:
    """Map each given name to the next in a keyed cycle of names with the same script and gender."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        successors |= zip(cycle, cycle[1:] + cycle[:1])
    return successors


def _add_word_boundaries(pattern: str) -> str:
    return f"{WORD_START}(?:{pattern}){WORD_END}"


def _split_at_mentions(rows: DataFrame) -> DataFrame:
    """Split each text into its PII ``mentions`` and the surrounding text segments (``gaps``)."""
    names = F.array_join(
        F.regexp_extract_all("text", F.lit(_add_word_boundaries(PERSON_PATTERN)), 0),
        " ",
    )
    name_parts = F.array_except(F.split(names, r"\.? "), F.lit(["", *TITLES]))
    name_pattern = F.array_join(
        F.sort_array(F.array_append(name_parts, "(?!)"), asc=False), "|"
    )
    prefix = rf"{WORD_START}(?:{_STRUCTURED_PII_PATTERN}|(?=\p{{Lu}})(?:"
    suffix = f")){WORD_END}"
    with_pattern = rows.withColumn(
        "pattern", F.concat(F.lit(prefix), name_pattern, F.lit(suffix))
    )
    return with_pattern.select(
        "doc_id",
        F.col("row").withField("text", F.lit("")).alias("row"),
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("mentions"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )


def _build_replacements(mentions: DataFrame, key: str) -> DataFrame:
    """Map each distinct ``mention`` to its ``replacement``, a surrogate in the same format."""
    mention = F.col("mention")
    kind = F.col("kind")
    surrogate = F.col("surrogate")
    given_name_surrogate = F.from_json(
        F.lit(json.dumps(given_name_surrogates(key))), "map<string, string>"
    )[mention]
    kind_cases = [
        F.when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in PATTERNS.items()
    ]
    digits = F.regexp_replace(mention, r"\D", "")
    identity = (
        F.when(kind == "phone", F.right(digits, F.lit(_PHONE_DIGITS)))
        .when(kind.isin(*_NUMERIC_KINDS), digits)
        .otherwise(F.lower(mention))
    )
    classified = staged(
        mentions.filter(given_name_surrogate.isNull())
        .withColumn("kind", F.coalesce(*kind_cases, F.lit("surname")))
        .withColumn("identity", identity)
    )

    new_digits = F.concat(
        F.left(digits, F.length(digits) - F.length("identity")), surrogate
    )
    formatted = (
        F.when(
            kind.isin(*_NUMERIC_KINDS),
            _interleave(F.split(mention, r"\d"), F.split(new_digits, "")),
        )
        .when(kind == "surname", F.initcap(surrogate))
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(surrogate)
    )
    with_surrogates = classified.join(
        generate_surrogates(classified.select("kind", "identity").distinct(), key),
        ["kind", "identity"],
    )
    given_name_replacements = mentions.filter(given_name_surrogate.isNotNull()).select(
        "mention", given_name_surrogate
    )
    return with_surrogates.select("mention", formatted.alias("replacement")).union(
        given_name_replacements
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _seed(key: str, attempt: int) -> Column:
    """Return a keyed digest of the entity. The query plan only exposes a digest of the key."""
    derived_key = F.lit(
        hmac.digest(key.encode(), str(attempt).encode(), "sha256").hex()
    )
    return F.sha2(
        F.concat(
            derived_key, F.sha2(F.concat_ws(":", derived_key, "kind", "identity"), 256)
        ),
        256,
    )


def _random_index(place: Column | int, n_choices: int) -> Column:
    return F.pmod(F.xxhash64("seed", F.lit(place)), F.lit(n_choices)).cast("int")


def _draw_surrogate(attempt: int) -> Column:
    """Generate a candidate surrogate of the same kind and format, determined by ``seed``."""
    kind, identity = F.col("kind"), F.col("identity")
    suffix = (
        F.when(kind == "email", F.regexp_extract(identity, r"\.[a-z]+$", 0))
        .when(kind == "surname", F.regexp_extract(identity, GENDERED_ENDING, 0))
        .otherwise("")
    )
    pad_length = max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
    padding = F.when(
        kind.isin("email", "surname"), ("ba" * pad_length)[:pad_length]
    ).otherwise("0" * pad_length)
    stem = F.concat(F.left(identity, F.length(identity) - F.length(suffix)), padding)
    substituted = F.array_join(
        F.transform(F.split(stem, ""), _substitute_character), ""
    )

    ip_address = F.concat_ws(
        ".",
        1 + _random_index(0, 223),
        _random_index(1, 256),
        _random_index(2, 256),
        1 + _random_index(3, 254),
    )
    issuer_and_account = F.concat(
        F.left(identity, F.lit(1)), F.substr(substituted, F.lit(3))
    )
    return (
        F.when((kind == "ip") & F.lit(pad_length == 0), ip_address)
        .when(kind == "card", _append_luhn_digit(issuer_and_account))
        .otherwise(F.concat(substituted, suffix))
    )


def _substitute_character(character: Column, place: Column) -> Column:
    substitutions = (
        F.when(
            F.lit(group).contains(character),
            F.substr(F.lit(group), 1 + _random_index(place, len(group)), F.lit(1)),
        )
        for group in CHARACTER_GROUPS
    )
    # The unified Han characters are the 20,902 code points starting at U+4E00.
    han_character = F.decode(
        F.unhex(F.hex(0x4E00 + _random_index(place, 20_902))), "UTF-16BE"
    )
    return F.coalesce(
        *substitutions, F.when(character.rlike(r"\p{IsHan}"), han_character), character
    )


def _append_luhn_digit(number: Column) -> Column:
    """Append the Luhn check digit to a card number."""

    def apply_luhn_weight(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 0, doubled).otherwise(digit)

    weighted = F.transform(F.split(F.reverse(number), ""), apply_luhn_weight)
    total = F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit.cast("int"))
    return F.concat(number, F.pmod(-total, F.lit(10)).cast("string"))
