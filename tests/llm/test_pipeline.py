"""End-to-end pipeline tests on a fully synthetic corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from feeledger.llm.corpus import SCHEMAS, read_table, staged
from tests.llm.samples import CONFLICTING_COLUMNS, replace_words, generate_text

TOXIC, COPY, NEAR_COPY, LEAK, SECRET, NULL, EMPTY, LONG = range(100, 108)


def write_corpus(corpus_dir, **tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {
        n: generate_text(n, 150) + " dolt buffoon" * (n < 12) for n in range(60)
    } | {
        TOXIC: f"{generate_text(TOXIC, 150)} buffoon dolt",
        COPY: generate_text(20, 150),
        NEAR_COPY: replace_words(generate_text(21, 150), 2, 0),
        LEAK: f"{generate_text(LEAK, 100)} {generate_text(999, 12)}",
        SECRET: f"{generate_text(SECRET, 100)} password: correct-horse-battery",
        NULL: None,
        EMPTY: "",
        LONG: generate_text(LONG, 30_000),
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), (30, texts[30]), (None, generate_text(500, 50))],
        labels=[(n, 1, int(n < 12)) for n in range(50)],
        benchmark=[(1, generate_text(999, 40))],
    )
    docs = read_table(spark, corpus_dir, "documents")
    docs = docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    columns, remaining_ids = docs.columns, {*texts, None}
    removed_ids_by_stage = [
        {*range(12), TOXIC},
        {COPY, NEAR_COPY, EMPTY, None},
        {LEAK},
        set(),
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs, remaining_ids = (
            staged(stage(spark, docs, corpus_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            docs.columns == columns
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    texts[SECRET] = f"{generate_text(SECRET, 100)} password: [SECRET]"
    assert sorted(docs.select("doc_id", "text").collect()) == [
        (n, texts[n]) for n in sorted(remaining_ids)
    ]
    packed_df = corpus_pipeline.pack(spark, docs, corpus_dir)
    assert {piece.doc_id for piece in packed_df.collect()} == remaining_ids


@pytest.mark.slow
def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
