"""Operators for order attachments.

The form re-saves the selected file on every interaction, so a submission can have many uploads,
and its order links only to the latest. Unless file content is being stored, it is reduced to a
size and a digest during the scan and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.links import attachment_path
from feeledger.operators.joins import lookup
from feeledger.operators.validation import OK
from feeledger.sources.scratch import materialize


def upload_sort_key() -> Column:
    """Return the sort key that orders uploads by time, breaking ties by ID."""
    return F.struct("uploaded_at", "upload_id")


def with_link(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``file_link``."""
    link = attachment_path(F.col("uploaded_at"), F.col("file_name"))
    return uploads.withColumn("file_link", link)


def with_digest(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``sha256`` of the content."""
    return files.selectExpr(
        "*", "bigint(length(content)) AS size_bytes", "sha2(content, 256) AS sha256"
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each submission, with all its columns."""
    return (
        uploads.filter("submission_id IS NOT NULL")
        .groupBy("submission_id")
        .agg(F.max_by(F.struct("*"), upload_sort_key()).alias("latest"))
        .select("latest.*")
    )


def get_latest_upload_ids(uploads: DataFrame) -> DataFrame:
    """Return each submission's latest ``upload_id`` without reading file content."""
    metadata = uploads.select("submission_id", "upload_id", "uploaded_at")
    return get_latest_uploads(metadata).select("upload_id")


def link_attachment(orders: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``file_link``: the link to each order's latest upload, or '' if it has none."""
    metadata = uploads.select("submission_id", "upload_id", "uploaded_at", "file_name")
    links = with_link(get_latest_uploads(metadata)).select("submission_id", "file_link")
    return orders.join(links, "submission_id", "left").fillna("", ["file_link"])


def build_upload_index(uploads: DataFrame) -> DataFrame:
    """Replace each upload's content with its link, size and digest."""
    return with_digest(with_link(uploads)).drop("content")


def compute_deduplication_savings(upload_index: DataFrame) -> DataFrame:
    """Compute the bytes deduplication saves per digest, from ``build_upload_index`` output."""
    return (
        upload_index.groupBy("sha256", "size_bytes")
        .agg(
            F.count("*").alias("upload_count"),
            F.count_distinct("submission_id").alias("submission_count"),
            F.min_by("upload_id", upload_sort_key()).alias("first_upload_id"),
        )
        .withColumn("saved_bytes", F.expr("size_bytes * (upload_count - 1)"))
    )


def find_link_collisions(uploads: DataFrame) -> DataFrame:
    """Find links with conflicting content and count the uploads lost under last-write-wins."""
    upload_index = materialize(build_upload_index(uploads).drop("file_name"))
    latest_upload = F.max_by(F.struct("upload_id", "sha256"), upload_sort_key())
    collisions = (
        upload_index.groupBy("file_link")
        .agg(
            latest_upload.alias("survivor"),
            F.expr("min(sha256) <> max(sha256) AS contested"),
        )
        .filter("contested")
    )
    is_lost = F.col("sha256") != F.col("survivor.sha256")
    return (
        lookup(upload_index, collisions, ["file_link"])
        .groupBy("file_link")
        .agg(
            F.count("*").alias("upload_count"),
            F.count_distinct("sha256").alias("content_count"),
            F.max("survivor.upload_id").alias("surviving_upload_id"),
            F.count_if(is_lost).alias("lost_uploads"),
            F.count_distinct(F.when(is_lost, F.col("submission_id"))).alias(
                "affected_submissions"
            ),
        )
    )


def find_orphaned_uploads(
    uploads: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Find uploads that no accepted order links to, each with a ``reason``."""
    latest = get_latest_uploads(
        uploads.select("submission_id", "upload_id", "uploaded_at")
    )
    submissions = validation_results.select("submission_id", "status").join(
        latest.selectExpr("submission_id", "upload_id AS linked_upload_id"),
        "submission_id",
    )
    upload_sizes = with_digest(uploads).select(
        "upload_id", "submission_id", "size_bytes"
    )
    reason = (
        F.when(F.col("status").isNull(), "no_submission")
        .when(F.col("upload_id") != F.col("linked_upload_id"), "superseded")
        .when(F.col("status") != OK, "rejected")
    )
    return (
        lookup(upload_sizes, submissions, ["submission_id"], "left")
        .select("upload_id", "submission_id", reason.alias("reason"), "size_bytes")
        .filter("reason IS NOT NULL")
    )
