"""Training examples for bootstrapping a secret detector when no labelled data is available.

The credentials here are random strings in well-known formats. None of them is real.
"""

import re
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feeledger.llm.arrays import split_batches
from feeledger.llm.corpus import readable
from feeledger.llm.secret_scan import RULES, find_candidate_spans

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)

# In a template, <name:min-max> expands to between min and max random characters of that alphabet.
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+):(\d+)-(\d+)>")
_PROSE_ALPHABET = ascii_lowercase + "eeeeeettttaaaoooiiinnnsshhrrdlu"
_ALPHABETS = {
    "word": _PROSE_ALPHABET,
    "WORD": _PROSE_ALPHABET.upper(),
    "prose": _PROSE_ALPHABET + " " * 12 + ".,\nTé",
    "digit": digits,
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "lower36": ascii_lowercase + digits,
    "upper36": ascii_uppercase + digits,
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "url64": ascii_letters + digits + "-_",
}
_CREDENTIAL_TEMPLATES = (
    "<base62:20-64>",
    "<base64:40-88>",
    "<base64:22-86>==",
    "<url64:24-64>",
    "<lower36:28-48>",
    "<hex:32-64>",
    "<HEX:32-64>",
    "AKIA<upper36:16-16>",
    "ASIA<upper36:16-16>",
    "AIza<url64:35-35>",
    "ghp_<base62:36-36>",
    "glpat-<url64:20-20>",
    "sk_live_<base62:24-32>",
    "sk-<base62:32-48>",
    "xoxb-<digit:10-12>-<digit:10-12>-<base62:24-24>",
    "eyJ<url64:17-33>.eyJ<url64:20-60>.<url64:43-43>",
)
_HARD_NEGATIVE_TEMPLATES = (
    "<word:16-60>",
    "<WORD:16-40>",
    "<WORD:1-1><word:15-30>",
    "<word:5-9>_<word:4-9>_<word:5-9>",
    "<WORD:5-9>_<WORD:4-9>_<WORD:5-9>",
    "<word:5-9>-<word:4-9>-<word:5-9><digit:0-4>",
    "<word:5-8><WORD:1-1><word:4-8><WORD:1-1><word:5-8><digit:0-2>",
    "<WORD:1-1><word:4-8><WORD:1-1><word:3-8><WORD:1-1><word:3-8><WORD:1-1><word:2-8>",
    "<word:5-9><digit:0-2>.<word:6-10>.<word:3-3>",
    "<word:13-20>.<digit:1-4>",
    "<word:8-14>.<WORD:1-1><word:6-12>",
    "/<word:3-8>/<word:4-8><digit:0-2>/<word:4-10>.<word:2-4>",
    "//<word:3-9>.<word:5-9>.<word:2-3>/<word:2-8>/<digit:1-6>",
    "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "20<digit:2-2>-<digit:2-2>-<digit:2-2>_<word:5-12>",
    "<word:6-12>-<digit:1-2>.<digit:1-2>.<digit:1-2>.<word:3-5>",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "------------------------",
    "________________________",
)
# (before, after) context pairs. Each is used for both credentials and hard negatives.
_CONTEXT_TEMPLATES = (
    ("<prose:0-30> ", " <prose:0-10>"),
    ("<prose:24-30> ", ". <prose:8-8>"),
    ("<WORD:2-9>!! <WORD:2-9>, <WORD:2-9> ", "! <WORD:2-9>"),
    ("", ""),
    ("<prose:0-20> <word:3-9> = '", "'\n<prose:0-8>"),
    ('<prose:0-20> "<word:3-9>": "', '", <prose:0-8>'),
    ("<prose:0-20> <WORD:3-9>_KEY=", "\n<prose:0-8>"),
    ('<prose:0-20> TOKEN = "', '" <prose:0-8>'),
    ("Authorization: Bearer ", "\n<prose:0-8>"),
)

_PLAIN_WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)[0-9]{0,2}+(?:[./_-]++|$))++")


def generate_synthetic_findings(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate a deterministic, class-balanced set of fake credentials and hard negatives."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                [_generate_finding(seed) for seed in batch["id"].to_pylist()]
            )

    return spark.range(count).mapInArrow(generate_batches, FINDINGS_SCHEMA)


def label_findings_by_rules(docs: DataFrame) -> DataFrame:
    """Label unambiguous corpus findings: rule matches as secrets and plain words as non-secrets."""

    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _to_record_batch(
                [
                    (*span.in_context(text), span.kind in RULES)
                    for text in batch["text"].to_pylist()
                    for span in find_candidate_spans(text)
                    if span.kind in RULES
                    or _PLAIN_WORDS.fullmatch(text, span.start, span.end)
                ]
            )

    return docs.select(readable()).mapInArrow(label_batches, FINDINGS_SCHEMA)


def _generate_finding(seed: int) -> tuple[str, str, str, bool]:
    rng, is_secret = Random(seed), seed % 2 == 0

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    before, after = rng.choice(_CONTEXT_TEMPLATES)
    value = rng.choice(_CREDENTIAL_TEMPLATES if is_secret else _HARD_NEGATIVE_TEMPLATES)
    return (
        *(
            _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
            for template in (before, value, after)
        ),
        is_secret,
    )


def _to_record_batch(findings: list[tuple[str, str, str, bool]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(findings, _FINDING_TYPE))
