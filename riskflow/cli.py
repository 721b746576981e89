"""Command-line interface: ``python -m riskflow JOB --input-dir DIR --output-dir DIR [options]``.

Each job function is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from riskflow.operators.training import TrainingError
from riskflow.plans import (
    audits,
    datasets,
    evaluation,
    experiments,
    ingestion,
    jobs,
    maintenance,
    monitoring,
    registry,
    replay,
    service_metrics,
    serving,
    training,
)
from riskflow.plans.model_store import ArtifactError
from riskflow.session import build_session
from riskflow.streaming import arrivals, consumers, live_tables

JOB_MODULES = (
    ingestion,
    datasets,
    training,
    experiments,
    evaluation,
    registry,
    serving,
    monitoring,
    jobs,
    audits,
    service_metrics,
    replay,
    arrivals,
    consumers,
    live_tables,
    maintenance,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name. A job is a function defined in ``JOB_MODULES`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each keyword-only parameter. Strings are passed as is; other types are parsed as JSON."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            is_string = str in (parameter.annotation, *get_args(parameter.annotation))
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_string else json.loads,
                metavar="TEXT" if is_string else "JSON",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskflow", description="Fraud-model operations on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input-dir",
            help="folder of the input tables; leave out to start from nothing",
        )
        subparser.add_argument(
            "--output-dir", help="folder that jobs add their tables to"
        )
        subparser.add_argument(
            "--save-to", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, save_to, num_rows = (options.pop(name) for name in ("job", "save_to", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = job(spark, **options)
    except (ArtifactError, LookupError, TrainingError, ValueError) as error:
        parser.exit(1, f"{job.__name__}: {error}\n")
    if save_to:
        result_df.write.parquet(save_to)
        result_df = spark.read.parquet(save_to)
    result_df.show(num_rows, truncate=False)
