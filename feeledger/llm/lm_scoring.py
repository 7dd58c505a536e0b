"""Document scoring with a language model trained on the corpus itself.

Training runs for one epoch, split into phases. In each phase, all tasks start from the same weights
and train on their own partition, and Spark averages the resulting weights.
"""

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.adam import Adam
from feeledger.llm.arrays import Ragged, split_batches
from feeledger.llm.attention import AttentionModel, ModelConfig
from feeledger.llm.corpus import deduplicate_by_id, staged
from feeledger.llm.subwords import SubwordTokenizer

# Document hash buckets (out of 16) and learning rate for each phase. Early phases are short, so
# that tasks share a consistent embedding space before their weights diverge.
PHASES = (
    (range(0, 1), 0.03),
    (range(1, 4), 0.03),
    (range(4, 9), 0.02),
    (range(9, 16), 0.01),
)

# Tasks pack several vector elements into each output row to reduce Spark's per-row overhead.
_VALUE_COLUMNS = [f"value_{i}" for i in range(16)]
_VECTOR_SCHEMA = ", ".join(
    ["place long", *(f"{name} double" for name in _VALUE_COLUMNS)]
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer: SubwordTokenizer,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Return ``n_subwords`` and ``score``, the text's log10 probability, for each ``doc_id``.

    The model is trained on documents where ``is_training`` is true, then scores all documents. Null
    or empty text is scored as an immediate end of sequence. Without training documents, all token
    IDs are equally likely. Documents are deduplicated with ``deduplicate_by_id``.
    """
    bucket = F.when(
        is_training, F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(16))
    )
    encoded = tokenizer.encode(deduplicate_by_id(docs), bucket.alias("sixteenth"))
    # Sort by bucket so each phase can skip the other phases' Parquet pages. Token IDs compress too
    # poorly to justify the cost of compression.
    encoded = staged(
        encoded.sortWithinPartitions("sixteenth", "doc_id"), codec="uncompressed"
    )
    model = train(encoded.filter("sixteenth IS NOT NULL"), tokenizer, config)
    return score(encoded, model, tokenizer)


def train(
    encoded: DataFrame, tokenizer: SubwordTokenizer, config: ModelConfig = ModelConfig()
) -> AttentionModel:
    """Train on ``SubwordTokenizer.encode`` output with a ``sixteenth`` bucket column (0 to 15)."""
    model = AttentionModel.untrained(
        _count_token_ids(encoded, tokenizer.size, tokenizer.dtype), config
    )
    for buckets, learning_rate in PHASES:
        phase_docs = encoded.filter(F.col("sixteenth").between(buckets[0], buckets[-1]))
        model = _train_phase(model, phase_docs, tokenizer.dtype, learning_rate)
    return model


def score(
    encoded: DataFrame, model: AttentionModel, tokenizer: SubwordTokenizer
) -> DataFrame:
    """Score the output of ``SubwordTokenizer.encode`` with a trained model."""
    dtype = tokenizer.dtype

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            sequences = Ragged.of_bytes(batch["ids"], dtype)
            scores = model.log10_probabilities(sequences)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_subwords": sequences.lengths,
                    "score": scores,
                }
            )

    return encoded.mapInArrow(
        score_partition, "doc_id long, n_subwords long, score double"
    )


def _count_token_ids(encoded: DataFrame, vocab_size: int, dtype: type) -> np.ndarray:
    """Count occurrences of each token ID. The last element is the end-of-sequence count."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                Ragged.of_bytes(batch["ids"], dtype).values, minlength=vocab_size + 1
            )
            counts[vocab_size] += len(batch)
        yield _vector_to_batch(counts)

    return _sum_vectors(
        encoded.mapInArrow(count_partition, _VECTOR_SCHEMA), vocab_size + 1
    )


def _train_phase(
    model: AttentionModel, encoded: DataFrame, dtype: type, learning_rate: float
) -> AttentionModel:
    """Train a model replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, token_count = deepcopy(model), 0.0
        optimiser = Adam(replica.weights, learning_rate)
        for batch in split_batches(batches, "ids"):
            sequences = Ragged.of_bytes(batch["ids"], dtype)
            token_count += len(sequences.values) + len(sequences)
            for windows in replica.batches(sequences):
                optimiser.step(replica.gradients(windows))
        yield _vector_to_batch(
            np.concatenate([*replica.weights.values(), [1.0]], axis=None) * token_count
        )

    sizes = [array.size for array in model.weights.values()]
    totals = _sum_vectors(
        encoded.mapInArrow(train_partition, _VECTOR_SCHEMA), sum(sizes) + 1
    )
    if totals[-1] == 0:
        return model
    means = Ragged.of_lengths((totals / totals[-1]).astype(np.float32), np.array(sizes))
    pairs = zip(model.weights.items(), means)
    return replace(
        model, weights={name: mean.reshape(old.shape) for (name, old), mean in pairs}
    )


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    rows = np.pad(vector, (0, -len(vector) % len(_VALUE_COLUMNS))).reshape(
        -1, len(_VALUE_COLUMNS)
    )
    row_indices = np.flatnonzero(rows.any(axis=1))
    return pa.record_batch(
        [row_indices, *rows[row_indices].T], ["place", *_VALUE_COLUMNS]
    )


def _sum_vectors(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum the per-partition vectors on the executors and collect only the result to the driver."""
    row_indices, *values = (
        partial_sums.groupBy("place").sum(*_VALUE_COLUMNS).toArrow().columns
    )
    rows = np.zeros((size // len(_VALUE_COLUMNS) + 1, len(_VALUE_COLUMNS)))
    rows[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in values]
    )
    return rows.ravel()[:size]
