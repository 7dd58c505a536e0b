"""Jobs that ingest attachments and clean up duplicate and unused form uploads."""

from pyspark.sql import DataFrame, SparkSession

from feeledger import schemas
from feeledger.operators import attachments, validation
from feeledger.operators.selection import KeySet
from feeledger.sources.documents import read_upload_folder
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.stores import BatchTable, resolve_output_folder, publish
from feeledger.sources.tables import Tables


def attachment_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each submission's latest attachment, unchanged, under its timestamped link.

    Appends attachments not already in ``out_dir/attachments``. If two submissions share a link,
    the content of both is kept. Returns each submission's attachment metadata from the store.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/attachments"
    store = BatchTable(spark, path, schemas.ATTACHMENTS)
    uploads = Tables(spark, tables_dir).uploads
    with scratch_scope(spark):
        new_ids = materialize(
            store.unseen(attachments.get_latest_upload_ids(uploads), "upload_id")
        )
        documents = attachments.with_link(KeySet(new_ids, "upload_id").pick(uploads))
        store.append(documents, store.next_batch_id())
    stored = attachments.get_latest_uploads(
        attachments.with_digest(store.read()).drop("content")
    )
    return stored.select(
        "submission_id", "upload_id", "file_link", "size_bytes", "sha256"
    )


def attachment_folder_import(
    spark: SparkSession, upload_folder: str, out_dir: str | None = None
) -> DataFrame:
    """Import an upload folder into a table, recovering each file's timestamp and original name.

    Takes the upload folder instead of a tables directory and does not modify it. Appends files not
    already in ``out_dir/imported_attachments`` and returns metadata for every file in that table.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/imported_attachments"
    store = BatchTable(spark, path, schemas.IMPORTED_ATTACHMENTS)
    store.append_unseen(read_upload_folder(spark, upload_folder), "file_link")
    return attachments.with_digest(store.read()).drop("content", "batch_id")


def attachment_content_store(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate uploads into a content-addressed store and report the space saved.

    ``out_dir/contents`` stores the content keyed by SHA-256, and ``out_dir/upload_index`` maps
    every upload and link to its hash.
    """
    uploads = Tables(spark, tables_dir).uploads
    out_dir = resolve_output_folder(spark, out_dir)
    contents = attachments.with_digest(uploads).select(*schemas.CONTENTS.names)
    store = BatchTable(spark, f"{out_dir}/contents", schemas.CONTENTS)
    store.append_unseen(contents.dropDuplicates(["sha256"]), "sha256")
    index = publish(attachments.build_upload_index(uploads), f"{out_dir}/upload_index")
    return attachments.compute_deduplication_savings(index)


def attachment_link_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find uploads overwritten by a different file saved with the same name in the same second."""
    return attachments.find_link_collisions(Tables(spark, tables_dir).uploads)


def unused_upload_cleanup(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the uploads that no accepted order references, and copy the rest to a new store.

    Publishes ``out_dir/removal_list``, which is returned, and ``out_dir/uploads_in_use``. Nothing
    is deleted.
    """
    tables = Tables(spark, tables_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    validated = validation.validate_submissions(
        tables.submissions, tables.fee_lines, tables.catalogs
    )
    orphaned = attachments.find_orphaned_uploads(tables.uploads, validated)
    removal_list = publish(orphaned, f"{out_dir}/removal_list")
    in_use = tables.uploads.join(removal_list, "upload_id", "left_anti")
    publish(attachments.with_link(in_use), f"{out_dir}/uploads_in_use")
    return removal_list
