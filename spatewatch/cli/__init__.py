"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from spatewatch.cli import analysis, core, tables
from spatewatch.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser and register all subcommands."""
    parser = ArgumentParser(
        "spatewatch", description="Flood and cyclone risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*core.COMMANDS, *tables.COMMANDS, *analysis.COMMANDS):
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Input errors are reported without a traceback."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spatewatch").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"spatewatch: {error}", file=sys.stderr)
        return 1
    return 0
