"""Tests for content-defined chunking against a byte-by-byte reference implementation."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feeledger.llm.arrays import Ragged, mix64
from feeledger.llm.fingerprints import ChunkingConfig, with_fingerprints
from tests.llm.samples import create_documents, generate_text, create_dirty_documents

GEAR_TABLE = mix64(np.arange(256)).tolist()


def reference_chunks(text):
    chunk, gear_hash = b"", 0
    for byte in text.encode():
        chunk = chunk + bytes([byte])
        gear_hash = (2 * gear_hash + GEAR_TABLE[byte]) % 2**16
        if (
            len(chunk) == 256
            or len(chunk) >= 16
            and gear_hash < (1024 if len(chunk) <= 32 else 4096)
        ):
            yield chunk
            chunk = b""
    if chunk:
        yield chunk


def test_chunks_match_reference_implementation():
    texts = [
        "",
        "short",
        generate_text(0, 3000),
        "",
        "a" * 1000,
        "é漢😀" * 99,
        generate_text(1, 3),
        generate_text(2, 7),
        "",
    ]
    column = Ragged.of_bytes(pa.array(texts))
    chunks = [
        column.values[start:end].tobytes()
        for start, end in pairwise(ChunkingConfig().edges(column))
    ]
    assert chunks == [chunk for text in texts for chunk in reference_chunks(text)]


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    text = generate_text(0, 2000)
    others = [
        text,
        f"A shift. {text} {generate_text(1, 9000)}",
        text[: len(text) // 2],
        generate_text(2, 2000),
        "",
    ]
    pairs_df = spark.createDataFrame(
        [(text, other) for other in others], "text string, other string"
    )
    actual = [
        row.near_other for row in with_fingerprints(pairs_df, ("other",)).collect()
    ]
    chunks = set(reference_chunks(text))
    expected = [
        sum(map(len, chunks & set(reference_chunks(other)))) / sum(map(len, chunks))
        for other in others
    ]
    assert actual == pytest.approx(expected)
    assert actual == pytest.approx([1, 1, 0.5, 0, 0], abs=0.03)


def test_preserves_all_rows_and_identical_texts_share_fingerprint(spark):
    docs = create_dirty_documents(spark, [generate_text(0, 300_000), ""]).withColumn(
        "other", F.lit(None).cast("string")
    )
    original, empty, duplicate, null_text, null_id = with_fingerprints(
        docs, ("other",)
    ).collect()
    assert (
        original.fingerprint == duplicate.fingerprint == null_id.fingerprint
        and original.near_other == 0
    )
    assert (
        (empty.fingerprint, empty.near_other)
        == (null_text.fingerprint, null_text.near_other)
        == (b"", 1)
    )
    assert with_fingerprints(create_documents(spark, [])).collect() == []


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        ChunkingConfig(shortest=8)
