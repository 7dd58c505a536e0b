"""Tests for classifier chains using held-out accuracy. The toxic examples are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeledger.llm.corpus import read_table
from feeledger.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_chain,
    with_probabilities,
)
from tests.llm.samples import (
    collect_by_id,
    create_documents,
    generate_text,
    create_dirty_documents,
)

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
INSULTS = ("dolt", "buffoon", "nitwit")
THREATS = ("smite", "trounce", "wallop")


def example(seed):
    rng = Random(seed)
    words = generate_text(seed, 40 + seed % 200).split()
    insult = int(rng.random() < 0.2)
    threat = int(rng.random() < 0.2)
    words += rng.choices(INSULTS, k=2 * insult) + rng.choices(THREATS, k=2 * threat)
    return " ".join(rng.sample(words, len(words))), (
        seed,
        insult,
        threat,
        insult | threat,
    )


TEXTS, TRUTH = zip(*map(example, range(700)))


@pytest.fixture(scope="module")
def chain(spark):
    dirty_labels = [
        TRUTH[0],
        (None, 1, 1, 1),
        (1, None, None, None),
        (2, None, *TRUTH[2][2:]),
        (9999, 1, 1, 1),
    ]
    labels_df = spark.createDataFrame([*TRUTH[:500], *dirty_labels], LABELS_SCHEMA)
    return fit_chain(
        create_dirty_documents(spark, list(TEXTS)),
        labels_df,
        CATEGORIES,
        TrainingConfig(max_examples=450),
    )


def test_held_out_accuracy_per_category(spark, chain):
    rows = collect_by_id(with_probabilities(create_documents(spark, TEXTS), chain))[
        500:
    ]
    predicted = np.array(
        [[row[f"p_{name}"] >= 0.5 for name in CATEGORIES] for row in rows]
    )
    assert (np.mean(predicted == np.array(TRUTH[500:])[:, 1:], axis=0) >= 0.98).all()


def test_final_classifier_uses_upstream_predictions(chain):
    assert (chain.links["toxic"].dense_weights[-2:] > 2).all()


def test_overfit_upstream_classifier_gets_low_weight(spark):
    random_labels = [
        (doc_id, *[Random(-doc_id).random() < 0.1] * 2) for doc_id in range(1000, 1200)
    ]
    texts = [
        (doc_id, generate_text(doc_id + 5000, 30)) for doc_id, _, _ in random_labels
    ]
    labels_df = spark.createDataFrame(
        random_labels, "doc_id long, first boolean, second boolean"
    )
    model = fit_chain(
        spark.createDataFrame(texts, "doc_id long, text string"),
        labels_df,
        ("first", "second"),
    )
    assert model.links["second"].dense_weights[-1] < 2


def test_drops_only_toxic_rows(spark, chain):
    long_text = generate_text(1, 3000)
    docs = create_dirty_documents(
        spark,
        [
            generate_text(2, 80),
            "",
            long_text * 80,
            f"{long_text * 80} you DOLT, you buffoon",
        ],
    )
    clean_df = drop_toxic(docs, chain)
    assert clean_df.columns == docs.columns
    assert [(row.doc_id, row.p_toxic) for row in clean_df.collect()] == [
        (n, "mine") for n in (0, 1, 2, 0, 0, None)
    ]


def test_drops_no_rows_without_training_labels(spark):
    docs = create_documents(spark, TEXTS[:20])
    untrained_model = fit_chain(
        docs, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(docs, untrained_model).count() == 20
    assert (
        with_probabilities(create_documents(spark, []), untrained_model).collect() == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    docs, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_chain(docs, labels_df.filter(~is_held_out), ("quality", "toxic"))
    rows = with_probabilities(
        docs.join(labels_df.filter(is_held_out), "doc_id"), model
    ).collect()
    assert np.mean([(row.p_toxic >= 0.5) == row.toxic for row in rows]) >= 0.93
