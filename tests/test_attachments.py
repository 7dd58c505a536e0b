"""Tests for the output persisted by the attachment jobs."""

from datetime import datetime
from hashlib import sha256

from feeledger.plans import attachments
from feeledger.sources.stores import get_latest_run
from tests.builders import line, submission, upload, write_tables
from tests.compare import assert_same_rows, query


def test_ingest_is_idempotent_and_returns_latest_uploads(spark, tmp_path):
    uploads = [upload(1, 1, content=b""), upload(2, 2, content=b"draft")]
    out_dir = f"{tmp_path}/out"
    attachments.attachment_ingest(
        spark, write_tables(tmp_path / "first", uploads=uploads), out_dir
    )
    updated_dir = write_tables(
        tmp_path / "second", uploads=[*uploads, upload(3, 2, content=b"final")]
    )
    for _ in range(2):
        latest_df = attachments.attachment_ingest(spark, updated_dir, out_dir)
    assert_same_rows(latest_df.select("submission_id", "upload_id"), [(1, 1), (2, 3)])
    stored_df = spark.read.parquet(f"{out_dir}/attachments").select(
        "upload_id", "content"
    )
    assert_same_rows(stored_df, [(1, b""), (2, b"draft"), (3, b"final")])


def test_content_store_round_trips_all_uploads(spark, odd_dir, tmp_path):
    for _ in range(2):
        attachments.attachment_content_store(spark, odd_dir, str(tmp_path))
    index_df = spark.read.parquet(get_latest_run(spark, f"{tmp_path}/upload_index"))
    restored_df = index_df.join(spark.read.parquet(f"{tmp_path}/contents"), "sha256")
    expected = query(odd_dir, "SELECT upload_id, content FROM uploads")
    assert_same_rows(restored_df.select("upload_id", "content"), expected)


def test_cleanup_retains_only_linked_uploads(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        submissions=[submission(1), submission(2)],
        fee_lines=[line(1)],
        uploads=[
            upload(1, 1),
            upload(2, 1, content=b"kept"),
            upload(3, 2),
            upload(4, 9),
        ],
    )
    unused_df = attachments.unused_upload_cleanup(spark, input_dir, f"{tmp_path}/out")
    expected_reasons = [(1, "superseded"), (3, "rejected"), (4, "no_submission")]
    assert_same_rows(unused_df.select("upload_id", "reason"), expected_reasons)
    retained_df = spark.read.parquet(
        get_latest_run(spark, f"{tmp_path}/out/uploads_in_use")
    )
    assert_same_rows(retained_df.select("upload_id", "content"), [(2, b"kept")])


def test_folder_import_preserves_file_names_and_content(spark, tmp_path):
    files = {
        "_a_b.PDF": b"",
        "50% +#[1].gz": b"not gzip",
        "door%20reçu:納品書": b"\x00\xff",
        "": b"x",
    }
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    for name, content in files.items():
        (uploads_dir / f"20240310_023009_{name}").write_bytes(content)
    for _ in range(2):
        imported_df = attachments.attachment_folder_import(
            spark, str(uploads_dir), f"{tmp_path}/out"
        )
    saved_at = datetime(2024, 3, 10, 2, 30, 9)
    assert_same_rows(
        imported_df,
        [
            (
                f"uploads/20240310_023009_{name}",
                saved_at,
                name,
                len(data),
                sha256(data).hexdigest(),
            )
            for name, data in files.items()
        ],
    )
    assert len(list(uploads_dir.iterdir())) == len(files)
