"""Command-line interface: ``python -m coverline JOB DATA_DIR [options]``, with one option per job parameter."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from coverline.plans import (
    backtests,
    crawl,
    examples,
    fitting,
    forecasts,
    form,
    games,
    ingest,
    profile,
    tuning,
    weekly,
)
from coverline.session import get_session
from coverline.streaming import jobs as streams

_ARG_PARSERS = {
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
    Sequence[str]: lambda names: [name for name in names.split(",") if name],
    Sequence[int]: lambda numbers: list(map(int, numbers.split(","))),
    Sequence[float]: lambda numbers: list(map(float, numbers.split(","))),
}
Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = discover_jobs(
    ingest,
    crawl,
    games,
    form,
    profile,
    forecasts,
    fitting,
    examples,
    backtests,
    tuning,
    weekly,
    streams,
)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="coverline", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job and print or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, save_path, num_rows = (
        options.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coverline").setLevel(logging.INFO)
    result_df = jobs[job_name](get_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=40)


def _add_job_parameters(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI argument for each supported job parameter.

    Lists are comma-separated. Objects such as learners and estimators can only be passed from Python.
    """
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        arg_type = (
            hints[name]
            if hints[name] in _ARG_PARSERS
            else (typing.get_args(hints[name]) or [hints[name]])[0]
        )
        flag = "--" + name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif arg_type not in (*_ARG_PARSERS, bool, int, float, str):
            continue
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_ARG_PARSERS.get(arg_type, arg_type),
                default=parameter.default,
                help="default: %(default)s",
            )
