"""Order-preserving packing of documents into fixed-capacity training sequences.

Documents are concatenated into one token stream in ``doc_id`` order. Dynamic programming selects
split points, among document and sentence boundaries, that minimise padding plus a penalty for each
split inside a document. The stream is sharded by ID range and each shard is packed independently,
at the cost of one partially filled sequence per shard.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.arrays import Ragged, ranges
from feeledger.llm.corpus import Shards, deduplicate_by_id, repartition_and_sort
from feeledger.llm.subwords import SubwordTokenizer

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

# Matches a sentence-ending token, with optional trailing quotes, brackets or end-of-word marker.
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")

# Approximate maximum number of tokens that a task packs at once.
_BATCH_TOKENS = 1 << 22

Document = tuple[int, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence settings and split penalties, with penalties measured in padding tokens.

    A sentence longer than 1/16 of the capacity may also be split mid-sentence, at a higher penalty.
    """

    capacity: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    shard_documents: int = 4096

    def boundaries(
        self, stream: Ragged, is_sentence_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate split positions, from 0 to the stream's end, and their penalties."""
        penalties = np.full(len(stream.values) + 1, -1, np.int32)
        penalties[1:][is_sentence_end[stream.values]] = self.sentence_penalty
        penalties[stream.offsets[1:] - 1] = -1
        penalties[stream.offsets] = 0
        sentence_bounds = np.flatnonzero(penalties >= 0)
        lengths = np.diff(sentence_bounds)
        step = max(self.capacity // 64, 1)
        split_counts = (lengths > self.capacity // 16) * ((lengths - 1) // step)
        mid_sentence_splits = (
            np.repeat(sentence_bounds[:-1], split_counts)
            + ranges(1, split_counts) * step
        )
        penalties[mid_sentence_splits] = self.mid_sentence_penalty
        positions = np.flatnonzero(penalties >= 0)
        return positions, penalties[positions]


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including both endpoints.

    A sequence from ``a`` to ``b`` costs ``capacity - b + a``, so the best start for ``b`` is the
    one within ``capacity`` tokens that minimises ``cost + a``. A monotonic queue tracks this
    sliding-window minimum. Ties are broken by the latest start.
    """
    predecessors = [0] * len(positions)
    starts = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[index] - positions[starts[0][1]] > capacity:
            starts.popleft()
        min_value, predecessors[index] = starts[0]
        value = min_value + capacity + penalties[index]
        while starts and starts[-1][0] >= value:
            starts.pop()
        starts.append((value, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def pack_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence (see ``PIECES_SCHEMA``).

    A document is encoded as its subword IDs followed by ``end_id``, so a null or empty text is one
    token. ``ids`` holds little-endian uint32 values. ``start`` is the piece's token offset in its
    document and ``offset`` is its token offset in its sequence. Sequence IDs increase with
    ``doc_id`` but are not contiguous across shards. Input rows go through ``deduplicate_by_id``;
    other columns are not read.
    """
    docs = deduplicate_by_id(docs)
    is_sentence_end = np.zeros(max(tokenizer.size, config.end_id + 1), bool)
    for token, token_id in tokenizer.vocabulary.items():
        is_sentence_end[token_id] = bool(_SENTENCE_END.search(token))
    dtype = tokenizer.dtype

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["shard"].to_pylist(),
                batch["doc_id"].to_pylist(),
                Ragged.of_bytes(batch["ids"], dtype),
            )
        )
        for shard, documents in groupby(rows, itemgetter(0)):
            first_sequence_id = shard << 32
            for doc_batch in _batch_documents(row[1:] for row in documents):
                pieces = _pieces(doc_batch, first_sequence_id, is_sentence_end, config)
                first_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    sharded = Shards.of(docs, config.shard_documents).assign(tokenizer.encode(docs))
    return repartition_and_sort(sharded, "shard", "doc_id").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with ``n_tokens`` and its ``ids``, padded to ``capacity``.

    Sequences whose length is a power of two are not padded.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded = F.rpad("ids", capacity * 4, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") > 1, padded).otherwise(F.col("ids"))
    )


def _batch_documents(documents: Iterable[Document]) -> Iterator[list[Document]]:
    doc_batch, n_tokens = [], 0
    for document in documents:
        doc_batch.append(document)
        n_tokens += len(document[1]) + 1
        if n_tokens >= _BATCH_TOKENS:
            yield doc_batch
            doc_batch, n_tokens = [], 0
    if doc_batch:
        yield doc_batch


def _pieces(
    doc_batch: list[Document],
    first_sequence_id: int,
    is_sentence_end: np.ndarray,
    config: PackingConfig,
) -> pa.RecordBatch:
    doc_ids, token_arrays = zip(*doc_batch)
    end_token = np.array([config.end_id], "<u4")
    tokens = np.concatenate(
        [part for ids in token_arrays for part in (ids, end_token)], dtype="<u4"
    )
    stream = Ragged.of_lengths(tokens, np.array([len(ids) + 1 for ids in token_arrays]))

    positions, penalties = config.boundaries(stream, is_sentence_end)
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), config.capacity)
    )
    pieces = Ragged(tokens, np.union1d(splits, stream.offsets))
    starts = pieces.offsets[:-1]
    doc_indices = np.searchsorted(stream.offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": np.array(doc_ids, np.int64)[doc_indices],
            "start": starts - stream.offsets[doc_indices],
            "length": pieces.lengths,
            "ids": pieces.to_binary(),
            "doc_tokens": stream.lengths[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
        }
    )
