"""Tests for the attention model's numerics and training, and for the unigram baseline."""

import math
import zlib
from itertools import product
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feeledger.llm import queries, queries_sql
from feeledger.llm.arrays import Ragged
from feeledger.llm.attention import AttentionModel, ModelConfig
from feeledger.llm.lm_scoring import score_documents
from feeledger.llm.subwords import SubwordTokenizer
from feeledger.llm.unigram import unigram_scores
from tests.llm.samples import (
    collect_by_id,
    create_documents,
    generate_text,
    create_dirty_documents,
)

TINY_SHAPE = ModelConfig(
    width=4, window=5, stride=3, shortlist=5, classes=3, batch_tokens=9
)
EOS_TOKEN_ID = 7


def random_model():
    model = AttentionModel.untrained(np.array([9.0, 0, 4, 1, 30, 2, 1, 6]), TINY_SHAPE)
    rng = np.random.default_rng(1)
    model.weights = {
        name: rng.normal(size=array.shape) for name, array in model.weights.items()
    }
    return model


def to_ragged(sequences):
    return Ragged.of_lengths(
        np.array(sum(sequences, []), np.int64),
        np.array([len(seq) for seq in sequences]),
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def next_token_probabilities(model, history):
    """Run a reference forward pass for a single position, without batching or masking."""
    weights, edges = model.weights, model.class_edges
    start = max(
        len(history) // TINY_SHAPE.stride * TINY_SHAPE.stride
        - (TINY_SHAPE.window - TINY_SHAPE.stride),
        0,
    )
    embeddings = weights["embedding"][model.symbols[[EOS_TOKEN_ID, *history][start:]]]
    scores = (
        (embeddings @ weights["key"])
        @ (embeddings[-1] @ weights["query"])
        / math.sqrt(TINY_SHAPE.width)
    )
    context = (
        softmax(scores + weights["distance"][: len(embeddings)][::-1]) @ embeddings
    )
    pre_activation = embeddings[-1] + context @ weights["value"]
    hidden = np.append(pre_activation / (1 + np.abs(pre_activation)), 1)
    classes = zip(
        softmax(weights["classes"] @ hidden), np.split(weights["members"], edges[1:-1])
    )
    symbol_probs = np.concatenate(
        [class_prob * softmax(members @ hidden) for class_prob, members in classes]
    )
    return symbol_probs[model.symbols] * np.exp(model.log_shares)


def test_sliding_windows_score_each_token_once_with_causal_context():
    model, rng = random_model(), Random(0)
    sequences = [
        rng.choices(range(EOS_TOKEN_ID), k=length) for length in (0, 1, 2, 3, 4, 6, 25)
    ]
    for seq, actual in zip(sequences, model.log10_probabilities(to_ragged(sequences))):
        step_probs = [
            next_token_probabilities(model, seq[:pos]) for pos in range(len(seq) + 1)
        ]
        assert np.sum(step_probs, axis=1) == pytest.approx(1)
        assert actual == pytest.approx(
            sum(
                np.log10(probs[token])
                for probs, token in zip(step_probs, [*seq, EOS_TOKEN_ID])
            )
        )


def test_gradients_match_finite_differences():
    model = random_model()
    sequences = to_ragged([[0, 4, 2, 4, 1], [5]])
    (batch,) = model.batches(sequences)
    for name, gradient in model.gradients(batch).items():
        for index in product(*map(range, gradient.shape)):
            baseline = model.log10_probabilities(sequences).sum()
            model.weights[name][index] += 1e-7
            finite_diff = (model.log10_probabilities(sequences).sum() - baseline) / 1e-7
            assert gradient[index] == pytest.approx(
                -finite_diff * math.log(10) / 8, abs=1e-4
            )


def test_batched_scores_and_gradients_match_unbatched():
    model, rng = random_model(), Random(0)
    sequences = [
        rng.choices(range(EOS_TOKEN_ID), k=rng.randrange(30)) for _ in range(60)
    ]
    unbatched_scores = [
        model.log10_probabilities(to_ragged([seq]))[0] for seq in sequences
    ]
    assert model.log10_probabilities(to_ragged(sequences)) == pytest.approx(
        unbatched_scores
    )

    def total_gradient(batch_sequences):
        (batch,) = model.batches(to_ragged(batch_sequences), tokens=10_000)
        num_tokens = sum(len(seq) + 1 for seq in batch_sequences)
        return (
            np.concatenate([*model.gradients(batch).values()], axis=None) * num_tokens
        )

    assert total_gradient(sequences) == pytest.approx(
        sum(total_gradient([seq]) for seq in sequences)
    )


def test_large_logits_give_finite_scores_and_gradients():
    model = random_model()
    sequences = to_ragged([[0, 4, 2, 4, 1], [5]])
    model.weights = {
        name: np.float32(100 * array) for name, array in model.weights.items()
    }
    (batch,) = model.batches(sequences)
    assert np.isfinite(model.log10_probabilities(sequences)).all()
    assert all(
        np.isfinite(gradient).all() for gradient in model.gradients(batch).values()
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    phrases = [
        "the red fox runs home",
        "a cold wind blows north",
        "we ship ten boxes today",
    ]
    texts = [" ".join(Random(seed).choices(phrases, k=40)) for seed in range(121)]
    shuffled = " ".join(Random(0).sample(texts[120].split(), 200))
    docs = create_dirty_documents(
        spark, [*texts, shuffled, None, "", generate_text(0, 20_000)]
    )
    rows = collect_by_id(
        score_documents(
            docs,
            F.col("doc_id") < 120,
            SubwordTokenizer(),
            ModelConfig(batch_tokens=128),
        )
    )
    ordered_score, shuffled_score, null_score, empty_score, long_score = (
        row.score for row in rows[120:]
    )
    assert ordered_score > 200 * math.log10(1 / 15) / 3 > shuffled_score
    assert (
        null_score == pytest.approx(empty_score)
        and -math.inf < long_score < empty_score < 0
    )


def test_token_distribution_is_uniform_without_training_data(spark):
    tokenizer = SubwordTokenizer()
    docs = create_documents(spark, ["two words"])
    (row,) = score_documents(docs, F.lit(None).cast("boolean"), tokenizer).collect()
    assert row.score == pytest.approx(-3 * math.log10(tokenizer.size + 1))
    assert unigram_scores(docs, F.lit(False)).collect() == [(0, 3, 0, 0, 0.0)]


def test_empty_input_returns_no_scores(spark):
    assert (
        score_documents(
            create_documents(spark, []), F.lit(True), SubwordTokenizer()
        ).collect()
        == []
    )
    assert unigram_scores(create_documents(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize("common_words", [0, 1, 100])
def test_unigram_scores_match_hand_computed_values(spark, common_words):
    docs = create_dirty_documents(spark, ["a A\x0bb\tÉ a", None, "A é b b"])
    rows = collect_by_id(unigram_scores(docs, F.col("doc_id") < 2, common_words))
    assert [row[1:4] for row in rows] == [(6, 6, 7), (1, 1, 7), (4, 3, 7)]
    expected = [4**3 * 2 * 2 * 3 / 12**6, 3 / 12, 4 * 1 * 2 * 3 / 12**4]
    assert [10**row.base_score for row in rows] == pytest.approx(expected)


def test_ignores_leading_and_trailing_whitespace(spark):
    docs = create_documents(spark, ["a b", " \ta  b\r\n", " ", "", "b"])
    rows = collect_by_id(unigram_scores(docs, F.lit(True)))
    assert [row[1:4] for row in rows] == [(size, size, 10) for size in (3, 3, 1, 1, 2)]
    assert (
        rows[0].base_score == rows[1].base_score
        and rows[2].base_score == rows[3].base_score
    )


def test_language_model_scores_query_matches_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    ids = [doc_id for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()]
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    conn.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    expected = sorted(conn.sql(queries_sql.UNIGRAM_SCORES).fetchall())
    actual = sorted(queries.language_model_scores(spark, small_dir).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
