"""Tests for the command-line interface."""

import inspect

import pytest

from feeledger import cli
from feeledger.plans import intake_sql
from tests.compare import assert_matches_sql


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and inspect.getdoc(job)
        for name, job in cli.discover_jobs().items()
    )


def test_job_writes_output_and_saves_result(spark, small_dir, tmp_path):
    result_path = f"{tmp_path}/result"
    cli.main(
        ["catalog_load", small_dir, "--out-dir", str(tmp_path), "--save", result_path]
    )
    assert (tmp_path / "pick_lists" / "run=1" / "list_name=customers").is_dir()
    assert_matches_sql(
        spark.read.parquet(result_path), intake_sql.PICK_LISTS, small_dir
    )


def test_job_parameters_become_options():
    parse = cli.build_parser().parse_args
    assert parse(["workbook_export", "in", "--by", "customer", "ts"]).by == [
        "customer",
        "ts",
    ]
    assert parse(["stream_to_ledger", "in", "--deliveries", "5"]).deliveries == 5
