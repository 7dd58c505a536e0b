"""Test table storage under retries and write failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from feeledger import schemas
from feeledger.operators.checksums import checksum
from feeledger.plans import storage, storage_sql
from feeledger.schemas import LONG, build_schema
from feeledger.sources import folders, stores
from feeledger.sources.ledger import Ledger
from feeledger.sources.scratch import materialize, get_scratch_root, scratch_scope
from feeledger.sources.stores import (
    BatchTable,
    GroupUpsertTable,
    UpsertTable,
    get_latest_run,
)
from tests.builders import write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import generate_edge_case_tables

PAIR_SCHEMA = build_schema(key=LONG, value=LONG)


def create_pairs_df(spark, *rows: tuple[int, int]):
    values = ", ".join(f"({key}L, {value}L)" for key, value in rows)
    return spark.sql(f"VALUES {values} AS pairs(key, value)")


def create_failing_df(spark):
    return spark.range(2).selectExpr(
        "id AS key", "if(id = 1, raise_error('lost'), id) AS value"
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def test_new_ledger_is_empty_with_full_schema(spark, tmp_path):
    ledger_df = Ledger(spark, str(tmp_path)).create().scan()
    assert ledger_df.schema == schemas.LEDGER and ledger_df.isEmpty()


def test_reloading_ledger_does_not_modify_files(spark, odd_dir, tmp_path):
    storage.ledger_append_and_scan(spark, odd_dir, str(tmp_path), runs=2)
    mtimes_before = get_file_mtimes(tmp_path)
    reloaded_df = storage.ledger_append_and_scan(spark, odd_dir, str(tmp_path), runs=9)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(reloaded_df, storage_sql.FULL_LEDGER, odd_dir)


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), PAIR_SCHEMA)
    with pytest.raises(Exception, match="lost"):
        table.append(create_failing_df(spark), 1)
    assert table.batch_ids() == []
    table.append(create_pairs_df(spark, (1, 1)), 1)
    table.append(create_pairs_df(spark, (1, 1)), 1)
    assert_same_rows(table.read(), [(1, 1, 1)])


def test_publish_copy_skips_unchanged_data_and_rejects_mismatches(
    spark, tmp_path, monkeypatch
):
    for _ in range(2):
        stores.publish_copy(create_pairs_df(spark, (1, 1)), str(tmp_path), "value")
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="does not match"
    ):
        patch.setattr(stores, "gathered", lambda df, _: df.limit(1))
        stores.publish_copy(
            create_pairs_df(spark, (2, 2), (2, 2)), str(tmp_path), "value"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["run=1"]
    assert_same_rows(
        stores.publish_copy(create_pairs_df(spark, (3, 4)), str(tmp_path), "value"),
        [(3, 4)],
    )


def test_concurrent_write_to_same_batch_is_rejected(spark, tmp_path):
    with pytest.raises(FileExistsError), folders.committed(
        spark, str(tmp_path), "batch"
    ) as staging_dir:
        folders.make_folder(spark, staging_dir)
        (tmp_path / "batch").mkdir()


@pytest.mark.parametrize("merge_every", [2, 3, 32])
def test_upsert_table_returns_latest_rows_as_of_any_batch(spark, tmp_path, merge_every):
    table = UpsertTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], merge_every)
    snapshots, current = {}, {}
    for batch_id in range(5):
        snapshots[batch_id] = dict(current)
        changes = {batch_id % 3: batch_id, 9: -batch_id}
        table.upsert(create_pairs_df(spark, *changes.items()), batch_id)
        current |= changes
    table.upsert(create_pairs_df(spark, (9, 1000)), 4)
    assert_same_rows(table.read(), list(current.items()))
    assert_same_rows(
        table.read(keys_of=create_pairs_df(spark, (9, 0), (9, 1), (7, 0))), [(9, -4)]
    )
    for batch_id, snapshot in snapshots.items():
        assert_same_rows(table.read(before=batch_id), list(snapshot.items()))


def test_group_upsert_replaces_entire_group(spark, tmp_path):
    table = GroupUpsertTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], merge_every=2)
    table.upsert(create_pairs_df(spark, (1, 1), (1, 1), (2, 1), (2, 2), (3, 1)), 1)
    table.upsert(create_pairs_df(spark, (2, 3)), 2)
    table.upsert(create_pairs_df(spark, (3, 4), (3, 5)), 7)
    assert_same_rows(table.read(), [(1, 1), (1, 1), (2, 3), (3, 4), (3, 5)])
    with pytest.raises(ValueError, match="after batch 7"):
        table.upsert(create_pairs_df(spark, (1, 9)), 5)


def test_fee_totals_resume_without_earlier_ledger_batches(spark, odd_dir, tmp_path):
    ledger = generate_edge_case_tables(seed=1)["ledger"]
    for name, batch_ids in {
        "first": (-1, 0, 2),
        "later": (2, 9, 10),
        "again": (10,),
    }.items():
        rows = [row for row in ledger if row["batch_id"] in batch_ids]
        input_dir = write_tables(tmp_path / name, ledger=rows)
        totals = storage.fee_totals_upsert(spark, input_dir, f"{tmp_path}/out", runs=1)
    assert_matches_sql(totals, storage_sql.DAILY_FEE_TOTALS, odd_dir)


def test_compacted_month_partition_can_be_read_directly(spark, odd_dir, tmp_path):
    storage.ledger_compaction(spark, odd_dir, str(tmp_path))
    partition_dir = (
        f"{get_latest_run(spark, f'{tmp_path}/monthly_ledger')}/month_start=2024-01-01"
    )
    january_df = spark.read.parquet(partition_dir)
    assert_matches_sql(january_df, "SELECT * FROM ledger WHERE month(ts) = 1", odd_dir)


def test_checksum_is_sensitive_to_duplicates_and_null_position(spark):
    def hash_rows(*rows):
        return checksum(spark.createDataFrame(rows, "a string, b string"))

    assert hash_rows(("x", None), ("y", "")) == hash_rows(("y", ""), ("x", None))
    assert (
        len(
            {
                hash_rows(("x", None)),
                hash_rows((None, "x")),
                hash_rows(("x", "")),
                hash_rows(*[("x", None)] * 3),
            }
        )
        == 4
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert folders.exists(spark, scoped_file)
    assert not folders.exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(session) == "hdfs:///shared"
