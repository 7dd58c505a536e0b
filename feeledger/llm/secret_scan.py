"""Detect and redact credentials in text.

Three regex rules match the most obvious formats. Every other long run of token characters is a
candidate, which a character-level CNN scores together with its context. Scores are calibrated on a
holdout set, and the decision threshold is lowered as needed to reach a target recall on that set.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.adam import sigmoid
from feeledger.llm.arrays import to_struct_array
from feeledger.llm.char_cnn import AFTER, BEFORE, CharNetwork, Finding
from feeledger.llm.corpus import readable, staged, with_computed_columns

RULES = ("assign", "access", "hex")
KINDS = (*RULES, "model")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
# Matches of these two patterns always fall within a candidate span.
_RULE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/-])[\w+/-][\w+/.-]{14,}[\w+/-]={0,2}", re.ASCII
)

_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)
_LOGIT_STEP = 1 / 16


class Span(NamedTuple):
    """A range of code points in a text (end exclusive), tagged with its detection kind."""

    kind: str
    start: int
    end: int

    def in_context(self, text: str) -> Finding:
        """Return ``(before, value, after)``: the span's text and the model's context window."""
        before = text[max(self.start - BEFORE, 0) : self.start]
        return before, text[self.start : self.end], text[self.end : self.end + AFTER]


def _find_assignments(text: str) -> dict[Span, int]:
    """Map the span of each assigned value to the start offset of its keyword."""
    matches = _ASSIGNMENT_PATTERN.finditer(text) if ":" in text or "=" in text else ()
    return {
        Span("assign", *match.span(1)): match.start()
        for match in matches
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    }


def find_candidate_spans(text: str) -> list[Span]:
    """Return rule matches and the ``model`` candidates they do not cover, sorted by start and kind.

    For an assignment, the span covers only the assigned value.
    """
    spans = list(_find_assignments(text))
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        spans.append(Span("model", *candidate.span()))
        for kind, pattern in _RULE_PATTERNS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *candidate.span())
            ]

    selected_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind in RULES or span.end > max_end:
            selected_spans.append(span)
            max_end = max(max_end, span.end)
    return selected_spans


@dataclass(frozen=True)
class Detector:
    """A character-level CNN with Platt scaling parameters and a probability threshold."""

    network: CharNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret."""
        return sigmoid(self.slope * self.network.logits(findings) + self.intercept)

    def scan(
        self, texts: Sequence[str]
    ) -> Iterator[list[tuple[str, int, int, float, int]]]:
        """Yield each text's secrets as ``(kind, start, end, probability, match_start)`` tuples."""
        spans_by_text = [find_candidate_spans(text) for text in texts]
        findings = [
            span.in_context(text)
            for text, spans in zip(texts, spans_by_text)
            for span in spans
        ]
        probabilities = iter(self.probabilities(findings).tolist())
        for text, spans in zip(texts, spans_by_text):
            keyword_starts = (
                _find_assignments(text)
                if any(span.kind == "assign" for span in spans)
                else {}
            )
            scored = ((span, next(probabilities)) for span in spans)
            yield [
                (*span, p, keyword_starts.get(span, span.start))
                for span, p in scored
                if span.kind in RULES or p >= self.threshold
            ]


def fit_detector(
    *findings: DataFrame, recall: float = 0.99, max_examples: int = 16_000
) -> Detector:
    """Train a detector on DataFrames of ``before``, ``value``, ``after`` and ``is_secret``.

    A quarter of the values are held out. The network trains on at most ``max_examples`` of the
    remaining rows, sampled by hash and stratified equally by input table and label. Calibration and
    threshold selection use the full holdout set. The threshold is 0.5, or lower if needed to reach
    ``recall``.

    Findings are deduplicated, null text is treated as empty, and unlabelled rows are ignored. If
    the holdout set contains no secrets, the detector reports only rule matches.
    """
    text_columns = ("before", "value", "after")
    tables = (
        table.select(
            *map(readable, text_columns),
            F.col("is_secret").cast("boolean"),
            F.lit(table_index).alias("table"),
        )
        for table_index, table in enumerate(findings)
    )
    labelled = staged(
        reduce(DataFrame.union, tables).filter("is_secret IS NOT NULL").distinct()
    )
    is_held_out = F.pmod(F.xxhash64("value"), F.lit(4)) == 0

    sample = []
    for table_index in range(len(findings)):
        for label in (False, True):
            stratum = labelled.filter(~is_held_out).filter(
                f"table = {table_index} AND is_secret = {label}"
            )
            sample += stratum.orderBy(F.xxhash64(*text_columns)).take(
                max_examples // (2 * len(findings))
            )
    network = CharNetwork.fit(
        [row[:3] for row in sample], np.array([row.is_secret for row in sample])
    )

    def compute_logit_bins(
        value: pa.Array, before: pa.Array, after: pa.Array
    ) -> pa.Array:
        rows = zip(before.to_pylist(), value.to_pylist(), after.to_pylist())
        return to_struct_array(step=np.floor(network.logits(list(rows)) / _LOGIT_STEP))

    scored = with_computed_columns(
        labelled.filter(is_held_out),
        compute_logit_bins,
        "step double",
        *map(F.col, ("value", "before", "after")),
    )
    histogram = (
        scored.groupBy("step").agg(F.count_if("is_secret"), F.count("*")).toArrow()
    )
    bins, secret_counts, totals = (
        column.to_numpy() for column in histogram.sort_by("step").columns
    )
    return Detector(
        network, *calibrate(bins * _LOGIT_STEP, secret_counts, totals, recall)
    )


def calibrate(
    logits: np.ndarray, secret_counts: np.ndarray, totals: np.ndarray, recall: float
) -> tuple[float, float, float]:
    """Fit Platt scaling to an ascending logit histogram; return slope, intercept and threshold."""
    positives = secret_counts.sum()
    negatives = (totals - secret_counts).sum()
    if positives == 0:
        return 1.0, 0.0, np.inf
    targets = secret_counts * (positives + 1) / (positives + 2) + (
        totals - secret_counts
    ) / (negatives + 2)
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (totals * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (totals * probs - targets))
    slope = max(coefficients[0], 1e-6)
    intercept = coefficients[1]
    true_positives = np.cumsum(secret_counts[::-1])[::-1]
    recall_threshold = sigmoid(
        slope * logits[true_positives >= recall * positives][-1] + intercept
    )
    return float(slope), float(intercept), min(0.5, float(recall_threshold))


def with_secrets(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``secrets`` column listing the secrets detected in ``text``.

    Each entry has a ``kind``, ``start``, ``end``, ``probability`` and ``match_start``. For an
    assignment, ``match_start`` is the offset of the keyword, which is not part of the secret;
    otherwise it equals ``start``.

    Rule matches are included regardless of probability and may overlap. Null text is treated as
    empty. All rows are preserved, including duplicates, and an existing ``secrets`` column is
    replaced. Texts and candidates are never truncated. An empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            secrets=pa.array(detector.scan(texts.to_pylist()), _SECRETS_TYPE)
        )

    secret_schema = (
        "kind string, start long, end long, probability double, match_start long"
    )
    return with_computed_columns(
        docs, scan_batch, f"secrets array<struct<{secret_schema}>>", readable()
    )


def redact_secrets(
    docs: DataFrame, detector: Detector, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlaps. Nulls and all rows are kept."""

    def redact_batch(column: pa.Array) -> pa.Array:
        texts, redacted = column.to_pylist(), []
        for text, secrets in zip(texts, detector.scan([text or "" for text in texts])):
            fragments, max_end = [], 0
            for _, start, end, *_ in secrets:
                if start >= max_end:
                    fragments.append(text[max_end:start])
                max_end = max(max_end, end)
            redacted.append(
                marker.join([*fragments, text[max_end:]]) if secrets else text
            )
        return to_struct_array(text=pa.array(redacted, pa.string()))

    return with_computed_columns(
        docs, redact_batch, "text string", F.make_valid_utf8("text")
    )
