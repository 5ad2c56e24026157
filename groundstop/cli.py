"""Command-line interface: ``python -m groundstop <job> <data folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from typing import Any

from groundstop.catalog import Job, get_all_jobs
from groundstop.plans.preparation import encode_csv, featurize_csv
from groundstop.runtime import releasing_staged
from groundstop.session import build_session
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.raw_files import import_table

# Commands that take input files instead of a data directory.
FILE_COMMANDS = (import_table, featurize_csv, encode_csv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the flight jobs."""
    run(build_parser(), argv)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the flight jobs."""
    return build_jobs_parser(
        (*FILE_COMMANDS, *get_all_jobs().values()),
        "groundstop",
        "Analyse and predict flight cancellations.",
    )


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result. If an output directory is set, also save the result under the job's name."""
    args = vars(parser.parse_args(argv))
    job_fn = args["function"]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("groundstop").setLevel(logging.INFO)

    spark = build_session(args["master"])
    with releasing_staged(spark):
        result_df = job_fn(
            spark,
            **{
                param.name: _value(param, args) for param in _get_job_parameters(job_fn)
            },
        )
        if args["output_dir"]:
            results_folder = OutputFolder(spark, args["output_dir"]).subfolder(
                "results"
            )
            result_df = results_folder.write_table(job_fn.__name__, result_df)
        result_df.show(args["show"], truncate=40)


def build_jobs_parser(
    jobs: Sequence[Job], program_name: str, program_description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog=program_name, description=program_description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job_fn in jobs:
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_fn.__name__, help=summary, description=description
        )
        subparser.set_defaults(function=job_fn)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output-dir",
            help="folder for the result and for the files that the job delivers",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for param in _get_job_parameters(job_fn):
            if param.name != "output_dir":
                _add_argument(subparser, param.name, param.default)
    return parser


def _get_job_parameters(job_fn: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job_fn).parameters.values())[1:]


def _value(param: inspect.Parameter, args: Mapping[str, Any]) -> Any:
    if is_dataclass(param.default):
        return replace(
            param.default, **{name: args[name] for name in asdict(param.default)}
        )
    return args[param.name]


def _add_argument(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add a CLI argument for a job parameter. A dataclass parameter expands to one option per field."""
    option = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif is_dataclass(default):
        for field_item in asdict(default).items():
            _add_argument(parser, *field_item)
    elif default is None:
        parser.add_argument(option)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            option, nargs="+", default=default, help="default: %(default)s"
        )
    else:
        parser.add_argument(
            option, type=type(default), default=default, help="default: %(default)s"
        )
