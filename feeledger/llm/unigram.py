"""Unigram scoring with add-one (Laplace) smoothing, a baseline for the language model."""

from collections.abc import Iterable, Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.arrays import split_batches
from feeledger.llm.corpus import deduplicate_by_id, readable, staged
from feeledger.operators.joins import lookup

# Frequent words within these limits are sent to every task. The rest are looked up with a join.
MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 32

_SLICE_BYTES = 1 << 23


def unigram_scores(
    docs: DataFrame, is_training: Column, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Compute each document's unigram log-likelihood from token counts in the training documents.

    Text is ASCII-lowercased and split on whitespace, then an end-of-document token is appended.
    Given ``N`` training tokens and vocabulary size ``V``, a token with count ``c`` contributes
    ``log10((c + 1) / (N + V + 1))``. Returns ``doc_id``, ``n_tokens``, ``n_known`` (``c > 0``),
    ``train_tokens`` (``N``) and ``base_score``.

    Null text is treated as empty, and rows are deduplicated with ``deduplicate_by_id``.
    ``max_common_words`` affects performance only.
    """
    docs = deduplicate_by_id(docs)
    train_texts = docs.filter(is_training).select(readable())
    partial_counts = train_texts.mapInArrow(_count_words, "word string, seen long")
    counts = staged(partial_counts.groupBy("word").agg(F.sum("seen").alias("seen")))
    n_end_tokens = train_texts.count()
    n_words, vocab_size = counts.agg(F.zeroifnull(F.sum("seen")), F.count("*")).first()
    n_train_tokens = n_words + n_end_tokens
    vocab_size = vocab_size + (n_end_tokens > 0)

    common_scores = staged(
        _score_common(docs, _select_common_words(counts, max_common_words))
    )
    rare_words = common_scores.select("doc_id", F.explode("rare").alias("word"))
    rare_scores = lookup(rare_words, counts.hint("shuffle_hash"), ["word"]).selectExpr(
        "doc_id", "0L AS n_words", "1L AS n_known", "log10(seen + 1) AS evidence"
    )
    n_tokens = F.sum("n_words") + 1
    log_count_sum = F.sum("evidence") + log10(n_end_tokens + 1)
    return (
        common_scores.drop("rare")
        .unionByName(rare_scores)
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(n_end_tokens > 0)).alias("n_known"),
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            (log_count_sum - n_tokens * log10(n_train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
        )
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """ASCII-lowercase each text and split it on whitespace.

    Empty text and leading or trailing whitespace produce empty tokens.
    """
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_SLICE_BYTES):
        words, counts = _tokenize(batch["text"]).flatten().value_counts().flatten()
        yield pa.record_batch({"word": words, "seen": counts}).filter(
            pc.not_equal(words, "")
        )


def _select_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, using a power-of-two cutoff."""
    short_words = counts.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    count_bucket = F.floor(F.log2("seen"))
    for bucket, size in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= size
        if limit < 0:
            return short_words.filter(count_bucket > bucket).toArrow()
    return short_words.toArrow()


def _score_common(docs: DataFrame, common_words: pa.Table) -> DataFrame:
    """Score each document's common words and return its remaining words in ``rare``."""
    vocabulary = pa.concat_arrays([pa.array([""]), *common_words["word"].chunks])
    # Zero-pad so that the empty token (index 0) and rare words (index -1) contribute nothing.
    log_counts = np.pad(np.log10(common_words["seen"].to_numpy() + 1), 1)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=_SLICE_BYTES):
            tokenized = _tokenize(batch["text"])
            words = tokenized.flatten()
            offsets = tokenized.offsets.to_numpy()
            word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
            rare_indices = np.flatnonzero(word_ids < 0)
            rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
            n_known = np.add.reduceat(word_ids > 0, offsets[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_known + np.diff(rare_offsets),
                    "n_known": n_known,
                    "evidence": np.add.reduceat(
                        log_counts.take(word_ids), offsets[:-1]
                    ),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, words.take(rare_indices)
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), readable())
    return texts.mapInArrow(
        score_batches,
        "doc_id long, n_words long, n_known long, evidence double, rare array<string>",
    )
