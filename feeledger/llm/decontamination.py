"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a set of shingles: word bigrams with their positions. A
document span that meets the overlap threshold must contain one of the window's rarest shingles
(its prefix), so only prefixes are joined with the document shingles. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008. Frequencies are computed over the whole
corpus, which keeps boilerplate out of the prefixes.

The benchmark is indexed in size-limited blocks, and each block is sent to the executors, so corpus
text is not shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.arrays import (
    Ragged,
    to_list_array,
    to_struct_array,
    slice_by_size,
    find,
    ranges,
    run_offsets,
    split_batches,
)
from feeledger.llm.corpus import deduplicate_by_id, readable, staged, with_merged_spans
from feeledger.llm.words import LETTER_OR_DIGIT, Words

_MATCHES_SCHEMA = "doc_id long, n_words long, spans array<struct<start long, end long>>, item_ids array<string>"

# A block's index is about 15 times the size of its text.
BLOCK_BYTES = 1 << 22

_CANDIDATE_BATCH_SIZE = 1 << 17
_MISSING_WORD_ID = -1


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), LETTER_OR_DIGIT)


def _encode_bigram(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Pack two word IDs into one integer. One-word windows use ``_MISSING_WORD_ID`` as the second."""
    return (first.astype(np.int64) << 32) + second + 1


@dataclass(frozen=True)
class Windows:
    """A benchmark block's distinct windows, as rows of word IDs padded with ``_MISSING_WORD_ID``."""

    vocabulary: pa.Array
    words: np.ndarray
    sizes: np.ndarray
    items: Ragged
    item_ids: pa.Array
    shingles: np.ndarray
    members: Ragged

    @classmethod
    def of(cls, block: pa.Table, window_size: int) -> "Windows":
        """Index a block of items. ``members`` holds each window's indices into ``shingles``."""
        tokens = _words(block["text"].combine_chunks())
        encoded = tokens.to_binary().dictionary_encode()
        lengths = np.diff(tokens.offsets)
        counts = np.maximum(lengths - window_size + 1, np.minimum(lengths, 1))
        item_rows = np.repeat(np.arange(len(block)), counts)
        positions = ranges(tokens.offsets[:-1], counts)[:, None] + np.arange(
            window_size + 1
        )
        in_bounds = (positions < tokens.offsets[item_rows + 1, None]) & (
            np.arange(window_size + 1) < window_size
        )
        padded_ids = np.append(encoded.indices.to_numpy(), np.int32(_MISSING_WORD_ID))[
            np.where(in_bounds, positions, -1)
        ]

        words, window_ids = np.unique(padded_ids, axis=0, return_inverse=True)
        items = Ragged.of_lengths(
            item_rows[np.argsort(window_ids)], np.bincount(window_ids)
        )
        sizes = (words != _MISSING_WORD_ID).sum(axis=1)
        bigram_counts = np.maximum(sizes - 1, 1)
        codes = _encode_bigram(words[:, :-1], words[:, 1:])[
            np.arange(window_size) < bigram_counts[:, None]
        ]
        shingles, members = np.unique(codes, return_inverse=True)
        item_ids = block["item_id"].combine_chunks()
        members = Ragged.of_lengths(members.astype(np.int32), bigram_counts)
        return cls(encoded.dictionary, words, sizes, items, item_ids, shingles, members)

    def read(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the texts as word IDs, plus the positions and IDs of matching benchmark shingles."""
        tokens = _words(texts)
        word_ids = (
            pc.index_in(tokens.to_binary(), self.vocabulary)
            .fill_null(_MISSING_WORD_ID)
            .to_numpy()
        )
        in_vocab = word_ids != _MISSING_WORD_ID
        unigrams = np.flatnonzero(in_vocab)
        bigrams = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        codes = [
            _encode_bigram(word_ids[unigrams], _MISSING_WORD_ID),
            _encode_bigram(word_ids[bigrams], word_ids[bigrams + 1]),
        ]
        matched, shingle_ids = find(self.shingles, np.concatenate(codes))
        return (
            Ragged(word_ids, tokens.offsets),
            np.concatenate([unigrams, bigrams])[matched],
            shingle_ids,
        )

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each benchmark shingle in one partition of documents."""
        totals = np.zeros(len(self.shingles), np.int64)
        for batch in split_batches(batches):
            totals += np.bincount(self.read(batch["text"])[2], minlength=len(totals))
        yield pa.record_batch(
            {"shingle": np.flatnonzero(totals), "seen": totals[totals > 0]}
        )


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index from each prefix shingle to its (window, position) pairs."""

    windows: Windows
    needed: np.ndarray
    postings: Ragged

    @classmethod
    def of(
        cls, windows: Windows, frequencies: np.ndarray, containment: float
    ) -> "PrefixIndex":
        """Index enough of each window's rarest shingles that any match must include one."""
        members = windows.members
        lengths = windows.members.lengths
        min_overlap = np.maximum(np.ceil(containment * lengths - 1e-9), 1).astype(
            np.int64
        )
        by_frequency = np.lexsort(
            (members.values, frequencies[members.values], members.rows)
        )
        prefixes = by_frequency[ranges(members.offsets[:-1], lengths - min_overlap + 1)]
        prefixes = prefixes[np.argsort(members.values[prefixes])]
        window_ids = members.rows[prefixes]
        entries = np.column_stack([window_ids, prefixes - members.offsets[window_ids]])
        counts = np.bincount(members.values[prefixes], minlength=len(frequencies))
        return cls(windows, min_overlap, Ragged.of_lengths(entries, counts))

    def match(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's matching word spans and the IDs of the matched benchmark items."""
        for batch in split_batches(batches):
            docs, positions, shingle_ids = self.windows.read(batch["text"])
            rows = docs.rows
            item_count = max(len(self.windows.item_ids), 1)
            is_matched = np.zeros(len(rows), bool)
            doc_item_keys = np.empty(0, np.int64)
            for part in slice_by_size(
                self.postings.lengths[shingle_ids], _CANDIDATE_BATCH_SIZE
            ):
                starts, window_ids = self._occurrences(
                    docs, rows, positions[part], shingle_ids[part]
                )
                is_matched[ranges(starts, self.windows.sizes[window_ids])] = True
                doc_rows, window_ids = np.unique(
                    np.stack([rows[starts], window_ids]), axis=1
                )
                items = self.windows.items.take(window_ids)
                doc_item_keys = np.union1d(
                    doc_item_keys, doc_rows[items.rows] * item_count + items.values
                )

            matches = np.flatnonzero(is_matched)
            runs = run_offsets(matches - np.arange(len(matches)), rows[matches])
            doc_rows = rows[matches[runs[:-1]]]
            starts = matches[runs[:-1]] - docs.offsets[doc_rows]
            spans = to_struct_array(start=starts, end=starts + np.diff(runs))
            item_ids = self.windows.item_ids.take(doc_item_keys % item_count)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": docs.lengths,
                    "spans": to_list_array(spans, doc_rows, len(batch)),
                    "item_ids": to_list_array(
                        item_ids, doc_item_keys // item_count, len(batch)
                    ),
                }
            )

    def _occurrences(
        self,
        docs: Ragged,
        rows: np.ndarray,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join shingles with prefixes and return the start and window ID of each verified match."""
        candidates = self.postings.take(shingle_ids)
        positions, (window_ids, window_offsets) = (
            positions[candidates.rows],
            candidates.values.T,
        )
        starts = positions - window_offsets
        doc_rows = rows[positions]

        # Length and positional filters: the window around this shingle must fit in the document.
        ends = starts + self.windows.sizes[window_ids]
        in_bounds = (starts >= docs.offsets[doc_rows]) & (
            ends <= docs.offsets[doc_rows + 1]
        )
        starts = starts[in_bounds]
        window_ids = window_ids[in_bounds]

        expected = self.windows.words[window_ids]
        actual = docs.values.take(
            starts[:, None] + np.arange(expected.shape[1]), mode="clip"
        )
        is_equal = (actual == expected) & (expected != _MISSING_WORD_ID)
        overlap = (is_equal[:, :-1] & is_equal[:, 1:]).sum(axis=1) + (
            self.windows.sizes[window_ids] == 1
        )
        verified = overlap >= self.needed[window_ids]
        return starts[verified], window_ids[verified]


@dataclass(frozen=True)
class OverlapConfig:
    """Window matching criteria and the amount of benchmark text indexed per block.

    A ``containment`` of 1 requires an exact word-for-word match.
    """

    window_words: int = 10
    containment: float = 1.0
    block_bytes: int = BLOCK_BYTES


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``n_words``, matching word ``spans`` and matched ``item_ids`` for each ``doc_id``.

    Words are runs of letters, digits and non-ASCII characters; only A to Z are lowercased. An item
    shorter than a window forms a single window. Null text in either input has no words. Item IDs
    are deduplicated and sorted as strings; items with a null ID produce spans but are not listed.

    Documents are deduplicated with ``deduplicate_by_id``, and only ``doc_id`` and ``text`` are read.
    An empty benchmark matches nothing, and duplicate items count once. An empty ``docs`` table
    returns no rows.
    """
    merged = (
        _match_benchmark_blocks(deduplicate_by_id(docs), benchmark, config)
        .groupBy("doc_id", "n_words")
        .agg(
            F.expr("flatten(collect_list(spans)) AS spans"),
            F.expr("flatten(collect_list(item_ids)) AS item_ids"),
        )
        .withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
        )
    )
    return with_merged_spans(merged, "spans")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents in which ``find_benchmark_passages`` finds a match, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated = staged(
        _match_benchmark_blocks(docs, benchmark, config)
        .filter("size(spans) > 0")
        .select("doc_id")
    )
    return docs.join(
        contaminated.hint("shuffle_hash"),
        docs.doc_id == contaminated.doc_id,
        "left_anti",
    )


def _match_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row of match results per document and benchmark block."""
    texts = docs.select(F.col("doc_id").cast("long"), readable())
    block_matches = []
    for block in _blocks(benchmark, config.block_bytes):
        windows = Windows.of(block, config.window_words)
        counts = texts.mapInArrow(windows.count, "shingle long, seen long")
        shingle_ids, totals = counts.groupBy("shingle").sum("seen").toArrow().columns
        frequencies = np.zeros(len(windows.shingles), np.int64)
        frequencies[shingle_ids.to_numpy()] = totals.to_numpy()
        index = PrefixIndex.of(windows, frequencies, config.containment)
        block_matches.append(texts.mapInArrow(index.match, _MATCHES_SCHEMA))
    return reduce(DataFrame.union, block_matches)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the benchmark items into one or more blocks.

    Each block is at most ``block_bytes`` in size, excluding its largest item.
    """
    items = benchmark.select(F.col("item_id").cast("string"), readable()).distinct()
    item_bytes, num_blocks = F.octet_length("text") + 16, 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        max_size = block_sizes.agg(F.max("load")).first()[0] or 0
        if max_size <= block_bytes:
            return (items.filter(block_id == i).toArrow() for i in range(num_blocks))
        num_blocks = int(num_blocks * 1.1 * max_size / block_bytes) + 1
