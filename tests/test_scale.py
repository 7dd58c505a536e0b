"""Test the query plan properties that let jobs scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.operators import attachments, orders, selection
from feeledger.operators.joins import lookup
from feeledger.operators.scans import MAX_UNSLICED_ROWS_KEY, row_count, scan
from feeledger.operators.sessions import HEADER_FIELDS, judge_log, replay_events
from feeledger.plans import audits, intake, intake_sql, sessions, steps
from feeledger.session import changed_settings
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import Tables
from tests.compare import assert_matches_sql

NUM_ROWS = 90_000

# Lower Spark's size thresholds so that small test tables are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    MAX_UNSLICED_ROWS_KEY: "1000",
}


def max_task_row_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == NUM_ROWS
    return max(partition_ids.value_counts().field("counts").to_pylist()) / NUM_ROWS


@pytest.fixture
def hot_lines(spark) -> DataFrame:
    """Return skewed fee lines, with a third of the rows belonging to one order."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id DIV 6) AS submission_id",
        "xxhash64(id) AS add_seq",
        "'Shipping' AS department",
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skewed_order_is_numbered_and_joined_across_tasks(spark, hot_lines):
    headers = hot_lines.groupBy("submission_id").count()
    with changed_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        expanded = orders.expand_lines(headers, hot_lines)
        assert max_task_row_fraction(expanded) < 0.1
        line_numbers = (
            expanded.where("submission_id = 0").toArrow()["line_no"].to_pylist()
        )
    assert sorted(line_numbers) == list(range(1, len(line_numbers) + 1))


def test_small_orders_are_numbered_and_joined_with_one_shuffle_per_side(spark, plan_of):
    lines = spark.range(NUM_ROWS).selectExpr(
        "id DIV 6 AS submission_id", "id % 6 + 1 AS add_seq", "'Shipping' AS department"
    )
    headers = spark.range(NUM_ROWS // 6).toDF("submission_id")
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        expanded = orders.expand_lines(headers, lines)
        assert len(re.findall(r"\(\d+\) \w*Exchange", plan_of(expanded))) == 2
        assert max_task_row_fraction(expanded.where("line_no = add_seq")) < 0.1


def test_only_skewed_session_is_sliced(spark):
    events = spark.range(NUM_ROWS).selectExpr(
        "if(id < 30000, 0, id DIV 6) AS session_id",
        "if(id < 30000, id, id % 6) AS event_seq",
    )
    session_ids = spark.range(NUM_ROWS // 6).selectExpr("int(id) AS session_id")
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        event_scan = scan(events, ["event_seq"], ["session_id"], large_only=True)
        counted = event_scan.before(earlier=row_count())
        sliced_sessions = (
            counted.sliced.where("_slice > 0").select("session_id").distinct()
        )
        assert sliced_sessions.collect() == [(0,)]
        assert (
            max_task_row_fraction(
                counted.join(session_ids).where("earlier = event_seq")
            )
            < 0.1
        )


def test_short_sessions_are_replayed_in_one_shuffle(spark, plan_of):
    events = spark.range(NUM_ROWS).selectExpr(
        "id DIV 6 AS session_id",
        "id AS event_seq",
        "CASE id % 6 WHEN 0 THEN 'set_header' WHEN 5 THEN 'submit' ELSE 'add_fee' END AS action",
        *(f"string(id) AS {field}" for field in HEADER_FIELDS),
    )
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        replayed = replay_events(events, "ACE100")
        assert len(re.findall(r"\(\d+\) \w*Exchange", plan_of(replayed))) == 1
        assert (
            replayed.where("status = 'ok' AND line_count = 4").count() == NUM_ROWS // 6
        )


def test_lookup_splits_hot_key_across_tasks(spark, hot_lines):
    totals = hot_lines.groupBy("submission_id").count()
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        assert max_task_row_fraction(lookup(hot_lines, totals, ["submission_id"])) < 0.1


def test_selection_above_broadcast_limit_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 0)
    posted = intake.submit_in_batches(spark, odd_dir)
    assert_matches_sql(posted, intake_sql.MONTHLY_BATCH_ORDERS, odd_dir)


@pytest.mark.parametrize("job", [steps.project_ledger_rows, sessions.order_entry_times])
def test_core_jobs_avoid_python_udfs_and_cross_joins(
    spark, small_dir, tiny_slices, plan_of, job
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(job(spark, small_dir))
    )


def test_link_attachment_prunes_content_column(spark, small_dir, plan_of):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(steps.link_attachment(spark, small_dir))
    )
    assert len(read_schemas) == 2 and "content" not in "".join(read_schemas)


def test_replay_scans_and_deduplicates_event_log_once(
    spark, small_dir, tiny_slices, plan_of, monkeypatch
):
    plans, tables = [], Tables(spark, small_dir)

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr("feeledger.operators.sessions.materialize", materialize_spy)
    validated = judge_log(tables.form_events, tables.catalogs)
    all_plans = "".join([*plans, plan_of(validated.orders), plan_of(validated.rejects)])
    assert all_plans.count("form_events.parquet") == 1
    assert len(re.findall(r"hashpartitioning\(.*arrived_at", all_plans)) == 1


@pytest.mark.parametrize("broadcast_ids", [0, selection.MAX_BROADCAST_IDS])
def test_selecting_latest_uploads_does_not_sort_content(
    spark, small_dir, plan_of, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", broadcast_ids)
    uploads = Tables(spark, small_dir).uploads
    latest_ids = attachments.get_latest_upload_ids(uploads)
    latest_uploads = selection.KeySet(materialize(latest_ids), "upload_id").pick(
        uploads
    )
    assert "content" not in plan_of(latest_ids) and "Sort" not in plan_of(
        latest_uploads
    )
    assert latest_uploads.count() == latest_ids.count()


def test_quantity_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "GreaterThanOrEqual(quantity,20)" in plan_of(
        audits.quantity_outliers(spark, small_dir)
    )
