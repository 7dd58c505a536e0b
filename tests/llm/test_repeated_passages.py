"""Tests for hash-based suffix sorting and repeated passage removal against Python references."""

from collections import Counter
from hashlib import sha512
from itertools import chain, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feeledger.llm import repeated_passages
from feeledger.llm.repeated_passages import remove_repeated_passages
from feeledger.llm.suffix_sort import hash_bases, sort_suffixes
from tests.llm.samples import (
    collect_by_id,
    create_documents,
    replace_words,
    generate_text,
    create_dirty_documents,
)


def brute_force_remove_passages(texts, min_bytes):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_bytes]
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            if counts[data[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        remaining_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        yield len(data), [(run[0], run[-1] + 1) for run in runs], remaining_bytes


def collect_results(df):
    return [
        (row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for row in collect_by_id(df)
    ]


@settings(deadline=None)
@given(
    st.text("abc", min_size=9, max_size=120),
    st.integers(1, 9),
    st.integers(1, 3),
    st.booleans(),
)
def test_sorts_suffixes_despite_initial_hash_collision(
    text, depth, num_buckets, force_collision
):
    data = text.encode()
    starts = np.arange(len(text) - depth + 1)
    # With a base of 1, all anagrams have the same hash.
    bases = chain([1] * force_collision, hash_bases())
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % num_buckets, depth, bases
    )
    keys = [
        (start % num_buckets, data[start : start + depth]) for start in suffix_array
    ]
    assert sorted(suffix_array) == list(starts) and keys == sorted(keys)
    expected_lcp = [
        len(commonprefix([a[1], b[1]])) * (a[0] == b[0]) for a, b in pairwise(keys)
    ]
    assert list(lcp) == [0, *expected_lcp]


@pytest.mark.parametrize("part_segments", [512, 8])
def test_removal_matches_brute_force(spark, part_segments):
    passage = generate_text(0, 60)
    min_passage = generate_text(1, 80).encode("ascii", "ignore").decode()[:200]
    texts = [
        generate_text(2, 300),
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(seed + 50, seed % 3 * 10)}"
            for seed in range(10, 40)
        ),
        *(
            generate_text(3, 400),
            replace_words(generate_text(3, 400), 5, 0),
            generate_text(3, 400),
        ),
        *(f"<{min_passage}>", f"({min_passage})", f"[{min_passage[:199]}]"),
        *(min_passage[:120], min_passage[120:]),
        *(
            "a" * 200,
            "b" * 201,
            "é漢" * 700,
            f"{generate_text(4, 50)} | {generate_text(4, 50)}",
            None,
            "",
            "tiny",
        ),
        f"{generate_text(5, 30_000)} {passage} {generate_text(6, 200)}",
    ]
    result_df = remove_repeated_passages(
        create_dirty_documents(spark, texts), part_segments=part_segments
    )
    assert collect_results(result_df) == list(brute_force_remove_passages(texts, 200))


def test_suffixes_near_frequent_passage_are_forwarded_as_runs(spark, monkeypatch):
    passage = generate_text(0, 60)
    anchor_counts = []
    original_segments = repeated_passages._segments
    contexts = (sha512(bytes([seed])).hexdigest() for seed in range(100))
    texts = [f"{context}{passage}{context}" for context in contexts]

    def segments_spy(pieces_df, anchors_df, *args):
        anchor_counts.append(anchors_df.count())
        return original_segments(pieces_df, anchors_df, *args)

    monkeypatch.setattr(repeated_passages, "_segments", segments_spy)
    result_df = remove_repeated_passages(
        create_documents(spark, texts), part_segments=32
    )
    assert collect_results(result_df) == list(brute_force_remove_passages(texts, 200))
    assert 0 < sum(anchor_counts[1:]) < 50 * len(texts)


def test_short_matches_can_split_multibyte_characters(spark):
    texts = ["xé1234", "yè1234", "1234é", "1234è"]
    assert collect_results(
        remove_repeated_passages(create_documents(spark, texts), 5)
    ) == list(brute_force_remove_passages(texts, 5))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents(spark, [])).collect() == []
