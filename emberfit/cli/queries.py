"""Commands that list and run the built-in queries over a folder of tables."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from emberfit.cli.options import add_command
from emberfit.plans import (
    baselines,
    conversion,
    evaluation,
    linear,
    networks,
    preparation,
    reading,
    scoring,
    streams,
)

_QUERY_MODULES = (
    conversion,
    reading,
    preparation,
    networks,
    linear,
    baselines,
    evaluation,
    scoring,
    streams,
)


def add_commands(subparsers) -> None:
    """Register the ``query`` command, with one subcommand per query."""
    query_parsers = add_command(subparsers, query).add_subparsers(
        metavar="name", required=True
    )
    for plan in all_queries():
        doc = inspect.getdoc(plan)
        parser = query_parsers.add_parser(
            plan.__name__, help=doc.partition("\n")[0], description=doc
        )
        parser.add_argument(
            "tables", help="folder that holds each table as <name>.parquet"
        )
        parser.add_argument("output", help="new folder for the result, as Parquet")
        parser.set_defaults(plan=plan)


def all_queries() -> Iterator[Callable]:
    """Yield the public query functions in :mod:`emberfit.plans`, grouped by module."""
    for module in _QUERY_MODULES:
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                yield member


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a folder of tables."""
    options.plan(spark, options.tables).write.parquet(options.output)
