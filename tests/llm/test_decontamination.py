"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import math
import re
from itertools import pairwise
from random import Random

import duckdb
import pytest

from feeledger.llm import queries, queries_sql
from feeledger.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.llm.samples import (
    collect_by_id,
    create_documents,
    generate_text,
    create_dirty_documents,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def meets_containment(window, candidate, threshold):
    if len(window) == 1:
        return window == candidate
    shared_bigrams = sum(a == b for a, b in zip(pairwise(window), pairwise(candidate)))
    return shared_bigrams >= math.ceil(threshold * (len(window) - 1))


def brute_force_contamination(text, items, threshold):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        for window in (item[i : i + 10] for i in range(max(len(item) - 9, bool(item)))):
            for start in range(len(words) - len(window) + 1):
                if meets_containment(
                    window, words[start : start + len(window)], threshold
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def create_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(containment=0.7, block_bytes=400)]
)
def test_benchmark_passages_match_brute_force(spark, overlap):
    rng = Random(0)
    long_item = generate_text(0, 30).split()
    ab_texts = [
        " ".join(rng.choices("ab", k=size)) for size in (14, 10, 7, 300, 200, 9)
    ]
    items = [
        *enumerate(
            [" ".join(long_item), "Lone", "Short, ÉTÉ item", None, "?!", *ab_texts[:3]],
            8,
        ),
        *(
            (100, " ".join(long_item[5:20])),
            (8, " ".join(long_item)),
            (None, "no id at all"),
        ),
    ]
    texts = [
        f"{generate_text(1, 40)} {' - '.join(long_item[2:17])} {generate_text(2, 5)}",
        *(
            " ".join(long_item[:9]),
            " ".join(long_item[9:18]),
            " ".join([*long_item[:5], "x", *long_item[6:]]),
        ),
        *(
            "LONE",
            "alone lonely",
            "short ÉTÉ item lone",
            "short été item",
            "with no id at all",
            None,
            "",
        ),
        *ab_texts[3:],
        f"{generate_text(3, 4000)} {' '.join(long_item[-10:])}",
    ]
    rows = collect_by_id(
        find_benchmark_passages(
            create_dirty_documents(spark, texts),
            create_benchmark(spark, items),
            overlap,
        )
    )
    actual = [
        (row.n_words, [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in rows
    ]
    assert actual == [
        brute_force_contamination(text, items, overlap.containment) for text in texts
    ]


def test_drops_only_contaminated_documents(spark):
    docs = create_dirty_documents(
        spark,
        [
            generate_text(1, 50),
            f"{generate_text(2, 300_000)} {generate_text(0, 10)}",
            None,
        ],
    )
    clean_df = drop_contaminated(
        docs, create_benchmark(spark, [(1, generate_text(0, 30))])
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 2]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_benchmark_passages(
            create_documents(spark, []), create_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_benchmark_passages(
        create_documents(spark, ["a b"]), create_benchmark(spark, [])
    )
    assert result_df.collect() == [(0, 2, [], [])]


def test_benchmark_overlap_query_matches_sql(spark, small_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.sql(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
    expected = sorted(conn.sql(queries_sql.BENCHMARK_OVERLAP).fetchall())
    assert sorted(queries.benchmark_overlap(spark, small_dir).collect()) == expected
