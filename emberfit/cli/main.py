"""Command-line entry point: argument parsing and command dispatch."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import emberfit
from emberfit.cli import data, models, queries, streams
from emberfit.models.model import ModelNotFound
from emberfit.operators.conform import BadExample
from emberfit.runtime import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="emberfit", description=emberfit.__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for module in (data, models, streams, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(emberfit.__name__).setLevel(logging.INFO)
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (BadExample, FileExistsError, FileNotFoundError, ModelNotFound) as exc:
        raise SystemExit(f"emberfit: {exc}") from exc
