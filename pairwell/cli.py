"""Command-line interface. Each job is a subcommand, with its keyword parameters exposed as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from pairwell.plans import (
    baskets,
    films,
    ingest,
    matrices,
    mining,
    models,
    neighbors,
    ratings,
    refresh,
    shop,
    similarity,
    transactions,
)
from pairwell.session import build_session
from pairwell.sources.sinks import write_table
from pairwell.streaming import films as film_streams
from pairwell.streaming import shop as shop_streams

SHOP_MODULES = (shop, transactions, baskets, mining, shop_streams)
FILM_MODULES = (films, ratings, neighbors, similarity, film_streams)
SHARED_MODULES = (ingest, matrices, refresh, models)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(
    modules: Sequence[ModuleType] = (*SHOP_MODULES, *FILM_MODULES, *SHARED_MODULES)
) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job. If it takes no ``output_dir``, write its result to a table named after the job."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    job, master, data_dir, n_preview_rows = (
        options.pop(name) for name in ("job", "master", "data_dir", "show")
    )
    spark = build_session(master)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, **options)
    else:
        output_dir = options.pop("output_dir")
        result = write_table(job(spark, data_dir, **options), output_dir, job.__name__)
    if n_preview_rows:
        result.show(n_preview_rows, truncate=40)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pairwell", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument("output_dir", help="folder for the result tables")
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="N",
            help="result rows to print (default: 10)",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a parameter of type ``T``, ``T | None`` or ``tuple[T, ...]``."""
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=value_type,
        nargs="+" if typing.get_origin(parameter.annotation) is tuple else None,
        default=parameter.default,
        help=f"default: {parameter.default}",
    )
