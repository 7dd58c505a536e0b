"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession

_SYLLABLES = "an ble co de é ing ka lo men nu or pa que ri st ta ü ve wo".split()

# Possible input columns whose names collide with those the operators create or use.
CONFLICTING_COLUMNS = (
    "class_id",
    "row",
    "shard",
    "spans",
    "secrets",
    "score",
    "p_toxic",
    "fingerprint",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return _create_documents_df(spark, list(enumerate(texts)))


def create_dirty_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents like `create_documents`, adding conflicting columns and three dirty rows.

    The extra rows are a duplicate of the first row, a row with the first row's ID and null text,
    and a row with a null ID.
    """
    rows = [*enumerate(texts), (0, texts[0]), (0, None), (None, texts[0])]
    return _create_documents_df(spark, rows).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by `doc_id`, asserting that the IDs are consecutive from 0."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(range(len(rows)))
    return rows


def _create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
