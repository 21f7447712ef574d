"""Command-line interface: `python -m floodgauge JOB INPUT [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from floodgauge.jobs import JOBS
from floodgauge.session import create_session
from floodgauge.sources.versioned import publish

MAX_DISPLAY_ROWS = 20


def _add_job_subparser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    """Add a subcommand with the job's docstring as help and its keyword parameters as options."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _, input_param, *options = inspect.signature(job).parameters.values()
    parser.add_argument(input_param.name)
    for option in options:
        flag = "--" + option.name.replace("_", "-")
        if option.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = (*get_args(option.annotation), option.annotation)[0]
            help_text = None if option.default is None else f"default: {option.default}"
            parser.add_argument(
                flag, type=arg_type, default=option.default, help=help_text
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="publish the whole result as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=MAX_DISPLAY_ROWS, help="result rows to print"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "floodgauge", description="Analyse flow records for DDoS."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    save_dir = options.pop("save")
    display_rows = options.pop("show")
    result = JOBS[name](spark or create_session(f"floodgauge {name}"), **options)
    if save_dir:
        result = publish(result, name, save_dir)
    if display_rows:
        result.show(display_rows, truncate=False)
