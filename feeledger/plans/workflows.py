"""End-to-end order workflows covering multi-feed ingestion, corrections and billing.

Each job posts to ``ledger_dir`` if given, otherwise to ``out_dir/ledger``. Posting is idempotent,
so a job can be rerun at any time without creating duplicates.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.times import month_start
from feeledger.operators import (
    attachments,
    orders,
    sessions,
    sheets,
    submission_reviews,
)
from feeledger.operators.numbering import assign_line_numbers
from feeledger.operators.selection import KeySet
from feeledger.plans.feeds import (
    prepare_all_submissions,
    create_order_feed,
    post_submissions,
)
from feeledger.plans.reports import publish_statements
from feeledger.session import run_concurrently
from feeledger.sources import archives, workbooks
from feeledger.sources.files import ExportFolder
from feeledger.sources.ledger import post_orders
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.stores import resolve_output_folder, publish, publish_copy
from feeledger.sources.tables import Tables

ALL_FEEDS_ORDER = ("submitted_at", "feed", "submission_id")


def submit_and_bill(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Post the submissions, then bill from both existing and new rows in the stored ledger.

    Writes the same outputs as ``customer_fee_statement`` and ``workbook_export``. Returns the
    statements, where ``posted_lines`` counts the rows that came from submissions.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    feed = create_order_feed(spark, out_dir, "submissions", ledger_dir)
    post_submissions(tables, feed)
    posted_lines = F.count_if(F.col("feed") == feed.name).alias("posted_lines")
    statements, _ = run_concurrently(
        spark,
        lambda: publish_statements(
            feed.ledger.read(), tables.catalogs, out_dir, posted_lines
        ),
        lambda: workbooks.export_workbooks(feed.ledger.scan(), out_dir, ["customer"]),
    )
    return statements


def post_repaired_submissions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Post the submissions, then fix misspelled fees in the rejects and post those now valid.

    Publishes the corrected lines to ``out_dir/repaired_fee_lines`` and the remaining rejects to
    ``out_dir/still_refused``. Returns the rows posted after repair, with their original fee labels.
    """
    tables = Tables(spark, tables_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    feed = create_order_feed(spark, out_dir, "submissions", ledger_dir)
    post_submissions(tables, feed)
    with scratch_scope(spark):
        repaired_lines = submission_reviews.repair_lines(
            tables.fee_lines, tables.fee_catalog
        )
        published_lines = publish_copy(
            materialize(repaired_lines), f"{out_dir}/repaired_fee_lines"
        )
        affected_submissions = KeySet(published_lines, "submission_id").pick(
            tables.submissions
        )
        revalidated_orders = orders.prepare_submissions(
            affected_submissions, published_lines, tables.uploads, tables.catalogs
        )
        posted_rows = feed.ledger.read(feed.post(revalidated_orders)).filter(
            F.col("feed") == feed.name
        )
        publish_copy(materialize(feed.still_refused()), f"{out_dir}/still_refused")

    first_seqs = posted_rows.groupBy("submission_id").agg(
        F.min("ledger_seq").alias("first_ledger_seq")
    )
    numbered_lines = assign_line_numbers(published_lines).join(first_seqs)
    original_labels = numbered_lines.selectExpr(
        "first_ledger_seq + line_no - 1 AS ledger_seq",
        "nvl(typed_fee, fee_type) AS typed_fee_type",
    )
    return posted_rows.join(original_labels, "ledger_seq").select(
        *orders.LEDGER_ROW, "submission_id", "typed_fee_type"
    )


def adopt_site_workbook(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
    source_file: str | None = None,
) -> DataFrame:
    """Seed the live ledger from a site's workbook, and post the submissions after its last ID.

    ``source_file`` selects the workbook. It defaults to the largest of the sites' latest workbooks
    whose ID sequence can be continued. Seeding is skipped if the ledger already has history.
    Returns the full ledger, with the source file and sheet row of each imported row.
    """
    tables = Tables(spark, tables_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    feed = create_order_feed(spark, out_dir, "submissions", ledger_dir)
    with scratch_scope(spark):
        if not feed.ledger.has_history():
            feed.ledger.adopt(
                _load_workbook_history(tables.workbook_files, source_file)
            )
        feed.post(prepare_all_submissions(tables))
    return feed.ledger.read().select(*orders.LEDGER_ROW, "source_file", "sheet_row")


def _load_workbook_history(files: DataFrame, source_file: str | None) -> DataFrame:
    """Load ``source_file`` (default: the largest current workbook) as the initial ledger batch."""
    if source_file is None:
        sheet_records = materialize(workbooks.read_sheets(files))
        source_file = sheets.find_largest_current_ledger(sheet_records)
    else:
        sheet_records = materialize(
            workbooks.read_sheets(files.filter(F.col("source_file") == source_file))
        )
        if sheets.get_ledger_files(sheet_records).isEmpty():
            raise ValueError(f"there is no ledger workbook named {source_file!r}")
    parsed_rows = sheets.parse_ledger_rows(
        sheet_records.filter(F.col("source_file") == source_file)
    )
    value_cols = (*schemas.LEDGER_VALUES.names, "source_file", "sheet_row")
    return parsed_rows.selectExpr(
        "row_pos AS ledger_seq", *value_cols, "0L AS batch_id"
    )


def all_feeds_to_ledger(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Post flat submissions, nested baskets and form sessions in time order with one ID sequence.

    Orders are committed in several ``runs``. Each run receives all orders up to a later cutoff and
    relies only on persisted state. Returns the posted rows with their ``feed`` and ``source_id``.
    """
    tables, out_dir = Tables(spark, tables_dir), resolve_output_folder(spark, out_dir)
    ledger = create_order_feed(spark, out_dir, "submissions", ledger_dir).ledger.adopt(
        tables.ledger
    )
    validators = {
        "submissions": lambda: prepare_all_submissions(tables),
        "basket_orders": lambda: orders.prepare_basket_orders(
            tables.basket_orders, tables.catalogs
        ),
        "form_events": lambda: sessions.judge_log(tables.form_events, tables.catalogs),
    }
    with scratch_scope(spark):
        validated_by_feed = dict(
            zip(validators, run_concurrently(spark, *validators.values()))
        )
        submit_times = (
            validated.orders.select("submitted_at")
            for validated in validated_by_feed.values()
        )
        min_max_exprs = F.min("submitted_at"), F.max("submitted_at")
        min_ts, max_ts = (
            reduce(DataFrame.union, submit_times).agg(*min_max_exprs).first()
        )
        cutoffs = [
            min_ts + (max_ts - min_ts) * run / runs for run in range(1, runs) if min_ts
        ]
        for cutoff_filter in [
            *(f"submitted_at <= TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs),
            "true",
        ]:
            orders_by_feed = {
                create_order_feed(spark, out_dir, feed_name, ledger.path): replace(
                    validated, orders=validated.orders.filter(cutoff_filter)
                )
                for feed_name, validated in validated_by_feed.items()
            }
            post_orders(ledger, orders_by_feed, ALL_FEEDS_ORDER)
    posted_rows = ledger.read().filter("feed IS NOT NULL")
    return posted_rows.selectExpr(
        *orders.LEDGER_ROW, "feed", "submission_id AS source_id"
    )


def billing_document_packs(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
    archive_bytes: int = archives.ARCHIVE_BYTES,
) -> DataFrame:
    """Post the submissions and write their documents to ZIP archives by customer and month.

    Archives go to ``out_dir/document_packs``. Publishes and returns ``out_dir/document_index``,
    which maps each work order to its archive member, with size and digest read back from the ZIP.
    """
    tables = Tables(spark, tables_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    feed = create_order_feed(spark, out_dir, "submissions", ledger_dir)
    post_submissions(tables, feed)
    header_cols = [
        "work_order_id",
        "customer",
        "month_start",
        "reference_number",
        "file_link",
    ]
    submission_keys = KeySet(tables.submissions, "submission_id")
    posted_orders = (
        submission_keys.pick(
            feed.ledger.read(feed.ledger.batches_meeting(feed.name, submission_keys))
        )
        .filter((F.col("feed") == feed.name) & (F.col("file_link") != ""))
        .withColumn("month_start", month_start(F.col("ts")))
        .groupBy("submission_id", *header_cols)
        .agg(F.min("ledger_seq").alias("ledger_seq"))
    )
    upload_metadata = attachments.with_digest(tables.uploads).drop("content", "sha256")
    export_folder = ExportFolder(spark, out_dir, "document_packs", "documents", ".zip")
    with scratch_scope(spark):
        documents = materialize(
            posted_orders.join(
                attachments.get_latest_uploads(upload_metadata), "submission_id"
            )
        )
        archive_plan = materialize(
            archives.plan_archives(
                documents, export_folder, ["customer", "month_start"], archive_bytes
            )
        )
        contents = KeySet(archive_plan, "upload_id").narrow(
            tables.uploads.select("upload_id", "content")
        )
        written_archives = archives.write_archives(
            contents.join(archive_plan.hint("shuffle_hash"), "upload_id"), export_folder
        )
        member_key_cols = ["archive_path", "member_name"]
        document_index = archive_plan.drop("size_bytes").join(
            archives.read_members(written_archives, export_folder), member_key_cols
        )
        document_index = publish(
            document_index.select(
                *header_cols, "size_bytes", "sha256", *member_key_cols
            ),
            f"{out_dir}/document_index",
        )
        export_folder.retire_others(written_archives)
    return document_index
