"""Command-line interface with one subcommand per job and job parameters exposed as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feeledger.plans import (
    attachments,
    audits,
    intake,
    learning,
    reports,
    sessions,
    steps,
    storage,
    streams,
    workbooks,
    workflows,
)
from feeledger.session import build_session

JOB_MODULES = (
    intake,
    workflows,
    sessions,
    streams,
    storage,
    workbooks,
    attachments,
    audits,
    reports,
    learning,
    steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that take ``spark`` first, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="feeledger", description="A warehouse fee ledger."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, tuple):
        parser.add_argument(option, nargs="*", default=default)
    else:
        parser.add_argument(
            option, type=int if isinstance(default, int) else str, default=default
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feeledger").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("save")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result_df = job(build_session(f"feeledger {job.__name__}", spark_conf), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
