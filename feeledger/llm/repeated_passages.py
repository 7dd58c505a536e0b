"""Exact substring deduplication of a corpus using a partitioned suffix array.

Suffixes are partitioned by an anchor (a minimizer of their leading bytes), so suffixes with the
same prefix land in the same partition of the array. Adjacent suffixes usually share an anchor and
are shuffled together as one text segment. If an anchor occurs only once, its suffixes are unique
and are filtered out before the shuffle.

Skewed anchors are salted across many tasks, each of which forwards one suffix per distinct prefix
to the next round. These are also shuffled in runs, keyed by the bytes shared by a block of adjacent
suffixes, which cover most of the prefix. Only if that key is skewed too are suffixes forwarded
individually, keyed by their full prefix, until no key needs salting.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.arrays import (
    Ragged,
    to_list_array,
    to_struct_array,
    ranges,
    run_offsets,
    split_batches,
    rebatch_by_key,
)
from feeledger.llm.corpus import (
    deduplicate_by_id,
    repartition_and_sort,
    staged,
    with_merged_spans,
    with_computed_columns,
)
from feeledger.llm.suffix_sort import PrefixHashes, find_anchor_runs, sort_suffixes
from feeledger.operators.joins import lookup

# An anchor run covers ``suffixes`` consecutive suffixes, starting at offset ``first`` from the
# document byte offset ``origin``. ``sightings`` counts occurrences of anchor ``key`` in the run.
_ANCHOR_SCHEMA = "key long, first long, suffixes long, sightings long"
_SORTED_SEGMENTS_SCHEMA = (
    "doc_id long, origin long, spans array<struct<start long, end long>>, "
    f"data binary, anchors array<struct<{_ANCHOR_SCHEMA}>>"
)

# Approximate number of suffixes per segment in periodic text, where the same anchor keeps repeating.
_PERIODIC_SUFFIXES = 512


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, part_segments: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Returns each ``doc_id`` with its UTF-8 length ``n_bytes``, the removed ``spans`` (maximal, end
    exclusive) and the ``kept`` bytes, which may contain partial characters. All occurrences are
    removed, including the first and any within the same document. Matches never cross document
    boundaries. Null text is treated as empty, and an empty input returns no rows.

    Rows are deduplicated with ``deduplicate_by_id``; other columns are not read. Anchors with more
    than ``part_segments`` segments are salted, which affects performance only.
    """
    if min_bytes < 1 or part_segments < 2:
        raise ValueError("min_bytes must be at least 1 and part_segments at least 2")
    texts = deduplicate_by_id(docs).selectExpr(
        "CAST(doc_id AS long)", "0L AS origin", "CAST(nvl(text, '') AS binary) AS data"
    )
    pieces = texts
    anchors = staged(
        texts.mapInArrow(
            partial(_compute_anchors, min_bytes),
            f"doc_id long, origin long, {_ANCHOR_SCHEMA}",
        )
    )
    span_dfs = []
    while not span_dfs or not pieces.isEmpty():
        segments = repartition_and_sort(
            _segments(pieces, anchors, min_bytes, part_segments), "part"
        )
        block = 1 if span_dfs else isqrt(min_bytes // 2) + 1
        results = staged(
            segments.mapInArrow(
                partial(_sort_partition_suffixes, min_bytes, block),
                _SORTED_SEGMENTS_SCHEMA,
            )
        )
        span_dfs.append(results.select("doc_id", F.explode("spans").alias("span")))
        pieces = results.filter("data IS NOT NULL").select("doc_id", "origin", "data")
        anchors = results.select("doc_id", "origin", F.inline("anchors"))

    spans = (
        reduce(DataFrame.union, span_dfs)
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    texts_with_spans = (
        texts.join(
            with_merged_spans(spans, "spans").hint("shuffle_hash"), "doc_id", "left"
        )
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("n_bytes", F.octet_length("data").cast("long"))
    )
    deduplicated = with_computed_columns(
        texts_with_spans, _remove_spans, "kept binary", F.col("data"), F.col("spans")
    )
    return deduplicated.select("doc_id", "n_bytes", "spans", "kept")


def _remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Ragged.of_bytes(data)
    rows = spans.value_parent_indices().to_numpy()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    removed = ranges(texts.offsets[rows] + starts, ends - starts)
    offsets = texts.offsets - np.searchsorted(removed, texts.offsets)
    return to_struct_array(
        kept=Ragged(np.delete(texts.values, removed), offsets).to_binary()
    )


def _compute_anchors(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group suffixes of at least ``depth`` bytes into runs that share an anchor."""
    for batch in split_batches(batches, "data"):
        texts = Ragged.of_bytes(batch["data"])
        boundaries, _, keys = find_anchor_runs(texts.values, depth)
        rows = np.searchsorted(texts.offsets, boundaries[1:] - 1, "right") - 1
        starts = np.maximum(boundaries[:-1] - texts.offsets[rows], 0)
        ends = (
            np.minimum(boundaries[1:], texts.offsets[rows + 1] - depth + 1)
            - texts.offsets[rows]
        )
        rows, keys, starts, ends = (
            column[starts < ends] for column in (rows, keys, starts, ends)
        )

        runs = run_offsets(rows, keys, starts // _PERIODIC_SUFFIXES)
        run_starts = runs[:-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[run_starts]),
                "origin": batch["origin"].take(rows[run_starts]),
                "key": keys[run_starts].view(np.int64),
                "first": starts[run_starts],
                "suffixes": ends[runs[1:] - 1] - starts[run_starts],
                "sightings": np.diff(runs),
            }
        )


def _segments(
    pieces: DataFrame, anchors: DataFrame, depth: int, part_segments: int
) -> DataFrame:
    """Extract segments with a repeated anchor and assign each a salted partition key, ``part``."""
    repeated_keys = (
        anchors.groupBy("key")
        .agg(
            F.expr(
                f"if(sum(sightings) > 1, ceil(count(*) / {part_segments}), 0) AS parts"
            )
        )
        .filter("parts > 0")
    )
    segment_ranges = staged(
        lookup(anchors, repeated_keys.hint("shuffle_hash"), ["key"])
        .withColumn(
            "part",
            F.expr(
                "xxhash64(key, pmod(xxhash64(doc_id, origin, first, parts), parts))"
            ),
        )
        .groupBy("doc_id", "origin")
        .agg(
            F.expr(
                "collect_list((part, parts > 1 AS is_split, first, suffixes)) AS wanted"
            )
        )
    )
    return (
        pieces.join(segment_ranges.hint("shuffle_hash"), ["doc_id", "origin"])
        .select("doc_id", "origin", "data", F.inline("wanted"))
        .withColumn(
            "data",
            F.expr(f"substring(data, int(first) + 1, int(suffixes) + {depth - 1})"),
        )
        .withColumn("origin", F.col("origin") + F.col("first"))
        .drop("first")
    )


def _sort_partition_suffixes(
    depth: int, block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's duplicate spans within its partition and its next-round suffixes."""
    for batch in rebatch_by_key(split_batches(batches, "data", 1 << 18), "part"):
        segments = Ragged.of_bytes(batch["data"])
        num_segments = len(batch)
        segment_ids = segments.rows
        boundaries, anchor_positions, _ = find_anchor_runs(segments.values, depth)
        anchor_offsets = np.repeat(anchor_positions, np.diff(boundaries)) - np.arange(
            boundaries[-1]
        )
        repeated, distinct = _compare_suffixes(batch, segments, anchor_offsets, depth)

        runs = run_offsets(repeated - np.arange(len(repeated)), segment_ids[repeated])
        starts = repeated[runs[:-1]]
        rows = segment_ids[repeated[runs[:-1]]]
        starts = starts - segments.offsets[rows] + batch["origin"].to_numpy()[rows]
        spans = to_list_array(
            to_struct_array(start=starts, end=starts + np.diff(runs) + depth - 1),
            rows,
            num_segments,
        )

        forwarded = distinct[
            batch["is_split"].to_numpy(zero_copy_only=False)[segment_ids[distinct]]
        ]
        # Align blocks to the anchor so that equal prefixes get the same key.
        key_starts = forwarded + anchor_offsets[forwarded] % block
        runs = run_offsets(key_starts, forwarded - np.arange(len(forwarded)))
        first_suffixes = forwarded[runs[:-1]]
        key_starts = key_starts[runs[:-1]]
        rows = segment_ids[first_suffixes]
        anchors = to_struct_array(
            key=PrefixHashes(segments.values)
            .of(key_starts, depth - block + 1)
            .view(np.int64),
            first=first_suffixes - segments.offsets[rows],
            suffixes=np.diff(runs),
            sightings=np.ones(len(rows), np.int64),
        )
        is_resolved = np.bincount(rows, minlength=num_segments) == 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "origin": batch["origin"],
                "spans": spans,
                "data": batch["data"].take(
                    pa.array(np.arange(num_segments), mask=is_resolved)
                ),
                "anchors": to_list_array(anchors, rows, num_segments),
            }
        )


def _compare_suffixes(
    batch: pa.RecordBatch, segments: Ragged, anchor_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per partition, suffixes with a duplicate prefix and one suffix per distinct prefix."""
    counts = batch["suffixes"].to_numpy()
    suffixes = ranges(segments.offsets[:-1], counts)
    partition_ids = Ragged(counts, run_offsets(batch["part"].to_numpy())).rows
    buckets = np.repeat(partition_ids, counts) * depth + anchor_offsets[suffixes]

    suffix_array, lcp = sort_suffixes(segments.values, suffixes, buckets, depth)
    matches_previous = lcp == depth
    is_repeated = matches_previous | np.append(matches_previous[1:], False)
    return np.sort(suffix_array[is_repeated]), np.sort(suffix_array[~matches_previous])
