"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from starmill.plans import (
    effects,
    evaluation,
    explore,
    feed,
    ingest,
    probability,
    report,
    segments,
    splits,
    trends,
    tuning,
)
from starmill.session import build_session

Job = Callable[..., DataFrame]

_MODULES = (
    report,
    ingest,
    explore,
    splits,
    effects,
    evaluation,
    tuning,
    trends,
    segments,
    probability,
    feed,
)


def _numbers(text: str) -> list[float]:
    return [float(number) for number in text.split(",")]


_OPTION_TYPES = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Sequence[float]": _numbers,
}


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[0] == "spark"
        and signature.return_annotation == "DataFrame"
    )


def jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Discover public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(function)
    }


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        type_name = parameter.annotation.removesuffix(" | None")
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_TYPES.get(type_name, str),
            nargs="+" if type_name == "Sequence[str]" else None,
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    subparser.add_argument("--master", help="Spark master, unless spark-submit sets it")


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="starmill", description="Run a ready-made job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a job, optionally save its result, and print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, save_path, n_rows, master = (
        options.pop(key) for key in ("job", "save", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    spark = build_session(master)
    result = jobs(modules)[job_name](spark, **options)
    if save_path is not None:
        result.write.parquet(save_path)
        result = spark.read.schema(result.schema).parquet(save_path)
    if n_rows > 0:
        result.show(n_rows, truncate=100)
