"""Spark jobs for a members-only shop: applications, sales, team access and images."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from clubmart import commands
from clubmart.operators.constraints import ConstraintError
from clubmart.plans.applications.quality import QualityGateError
from clubmart.plans.warehouse.analyst import NotAQueryError
from clubmart.queries import QUERIES
from clubmart.scratch import temporary_scratch
from clubmart.session import build_session

MAX_DISPLAY_ROWS = 50

# Exit code for failures caused by invalid input, which a retry will not fix.
EXIT_BAD_INPUT = 3

log = logging.getLogger("clubmart")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command, and one per query under ``query``."""
    parser = argparse.ArgumentParser(prog="clubmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        _add_parser(
            subparsers, command.__name__.replace("_", "-"), command
        ).set_defaults(run=command)

    query_parser = subparsers.add_parser("query", help=inspect.getdoc(commands.query))
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in QUERIES.items():
        subparser = _add_parser(query_subparsers, name, function)
        subparser.add_argument(
            "--output-dir", default="", help="a new folder for the whole result"
        )
        subparser.set_defaults(run=partial(commands.query, name=name))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    run_command = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with temporary_scratch(spark):
            result_df = run_command(spark, **options)
            if result_df is not None:
                result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    except (ConstraintError, NotAQueryError, QualityGateError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
    return 0


def _add_parser(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(option, required=True)
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif default:
            parser.add_argument(
                option, type=type(default), default=default, help="[%(default)s]"
            )
        else:
            parser.add_argument(option, default=default)
    return parser
