"""Tests for DartMinHash and near-duplicate clustering against exact all-pairs similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feeledger.llm.dart_minhash import (
    compute_signatures,
    weighted_jaccard,
    hash_shingles,
)
from feeledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.samples import (
    collect_by_id,
    create_documents,
    replace_words,
    generate_text,
    create_dirty_documents,
)


def weights(text):
    words = (text or "").lower().split()
    shingles = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter(
        {shingle: 1 + math.log(count) for shingle, count in shingles.items()}
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    weighted_sets, cluster_ids = [weights(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if jaccard(weighted_sets[i], weighted_sets[j]) >= 0.8:
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def mixed_corpus():
    base = generate_text(0, 150)
    boilerplate = generate_text(1, 100)
    edit_chain = [generate_text(2, 200)]
    for step in range(6):
        edit_chain.append(replace_words(edit_chain[-1], 3, step))
    exactly_at_threshold = [
        generate_text(3, 44),
        " ".join(generate_text(3, 44).split()[:36]),
    ]
    return [
        *(replace_words(base, 1 + seed % 5, seed) for seed in range(60)),
        *(f"{boilerplate} {generate_text(seed, 30)}" for seed in range(100, 130)),
        *edit_chain,
        *exactly_at_threshold,
        *[generate_text(4, 60)] * 20,
        *(
            generate_text(4, 60).upper(),
            None,
            "",
            " \n",
            "two words",
            "Two  words",
            "two other words",
        ),
        *(generate_text(5, 40_000), replace_words(generate_text(5, 40_000), 200, 0)),
    ]


def test_signature_match_rate_approximates_weighted_jaccard():
    phrase = generate_text(9, 12) + " "
    texts = [
        phrase * 30 + generate_text(1, 20),
        phrase * 2 + generate_text(1, 20),
        generate_text(1, 20),
        "one word",
    ]
    shingles = hash_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 4000)
    similarities = weighted_jaccard(shingles, np.arange(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        expected = jaccard(weights(texts[i]), weights(texts[j]))
        assert similarities[i, j] == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["short", generate_text(1, 3000), "", generate_text(2, 9)])
    batched = compute_signatures(hash_shingles(texts, 5), 160)
    for i in range(len(texts)):
        unbatched = compute_signatures(hash_shingles(texts[i : i + 1], 5), 160)
        assert np.array_equal(batched[i], unbatched[0])


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_documents=6, crowd=8)]
)
def test_clusters_match_brute_force(spark, likeness):
    texts = mixed_corpus()
    rows = collect_by_id(
        find_duplicate_clusters(create_dirty_documents(spark, texts), likeness)
    )
    assert [row.class_id for row in rows] == brute_force_clusters(texts)


def test_keeps_first_document_per_cluster_and_preserves_columns(spark):
    docs = create_dirty_documents(
        spark,
        [
            generate_text(0, 200),
            generate_text(1, 200),
            replace_words(generate_text(0, 200), 1, 0),
            None,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id, row.class_id) for row in deduplicated_df.collect()) == [
        (n, "mine") for n in (0, 1, 3)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(create_documents(spark, [])).collect() == []
