"""Command-line interface. Commands are plain functions taking a session and options, so schedulers can call them."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import ArithmeticException, DateTimeException, NumberFormatException

from tallyhouse.cli import analytics, etl, models, streams
from tallyhouse.cli.options import add_options, read_options
from tallyhouse.errors import TallyhouseError
from tallyhouse.session import build_session
from tallyhouse.sources.tables import Table

COMMANDS = (*etl.COMMANDS, *analytics.COMMANDS, *models.COMMANDS, *streams.COMMANDS)

# Errors reported without a traceback. Spark raises the last three when ad hoc SQL hits an invalid value.
USER_FACING_ERRORS = (
    TallyhouseError,
    ArithmeticException,
    DateTimeException,
    NumberFormatException,
)


def build_parser(
    program: str, summary: str, commands: Sequence[Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        add_options(subparser, command)
        if inspect.signature(command, eval_str=True).return_annotation is not None:
            subparser.add_argument(
                "--show", type=int, default=40, help="rows of the result to print"
            )
            subparser.add_argument(
                "--save-to", help="publish the whole result as a table here instead"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(
        build_parser(
            "tallyhouse", "Transaction analytics on Spark.", COMMANDS
        ).parse_args(argv)
    )


def run_command(args: argparse.Namespace) -> int:
    """Run the parsed command. Return 0 on success, or 1 after printing a user-facing error to stderr."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {args.command.__name__}")
    try:
        result_df = args.command(spark, **read_options(args, args.command))
        if result_df is not None and args.save_to:
            Table(spark, args.save_to).replace(result_df)
        elif result_df is not None:
            result_df.show(args.show, truncate=False)
    except USER_FACING_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
