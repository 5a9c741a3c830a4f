"""Shared CLI options and helpers for declaring commands."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from spatewatch.defaults import SCORED_YEAR, TRAINING_PERIOD
from spatewatch.models.forest import ForestSpec
from spatewatch.sources.alert_sink import HttpSender, Sender

CommandHandler = Callable[[SparkSession, Namespace], None]


class Option(NamedTuple):
    """A CLI argument's name or flag and its ``add_argument`` keyword arguments."""

    flag: str
    settings: dict[str, Any]


class Command(NamedTuple):
    """A subcommand. The docstring of ``run`` is its help text."""

    name: str
    run: CommandHandler
    options: tuple[Option, ...]


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Return a decorator that turns a handler into a subcommand of the same name."""
    return lambda handler: Command(handler.__name__.replace("_", "-"), handler, options)


def option(flag: str, text: str, **settings: Any) -> Option:
    """Define a CLI argument with the given help text."""
    return Option(flag, {"help": text, **settings})


def path(flag: str, text: str) -> Option:
    """Define a required path option."""
    return option(flag, text, required=True, metavar="PATH")


def flag_option(flag: str, text: str) -> Option:
    """Define a boolean flag that defaults to False."""
    return option(flag, text, action="store_true")


def date_option(flag: str, text: str, **settings: Any) -> Option:
    """Define an option that takes an ISO date."""
    return option(flag, text, type=date.fromisoformat, metavar="YYYY-MM-DD", **settings)


DATA_OPTION = path("--data", "folder of input tables, each as <name>.parquet")
RAIN_OPTION = path(
    "--rain", "CSV file or folder with Date, Rainfall_mm and optionally region"
)
TRACKS_OPTION = path("--tracks", "CSV file or folder of storm tracks")
OUTPUT_OPTION = path("--output", "folder for the job's tables")
MODEL_OPTION = path("--model", "folder for the model and its reports")
REGIONS_OPTION = option(
    "--regions", "Parquet table of regions (default: the home region)", metavar="PATH"
)
YEAR = option(
    "--year",
    "the year to work on (default: %(default)s)",
    type=int,
    default=SCORED_YEAR,
)
TODAY_OPTION = date_option(
    "--today", "first day of the outlook (default: the current date)"
)
TRAINING_YEARS_OPTION = option(
    "--training-years",
    "first and last year to learn from (default: %(default)s)",
    type=int,
    nargs=2,
    metavar="YEAR",
    default=(TRAINING_PERIOD.first.year, TRAINING_PERIOD.last.year),
)
FOREST_SIZE_OPTIONS = (
    option("--trees", "number of trees (default: 300)", type=int),
    option(
        "--depth",
        "greatest tree depth (default: 15 for floods, 10 for cyclones)",
        type=int,
    ),
    option(
        "--max-fit-rows",
        "fit on a sample beyond this many rows (default: 10000)",
        type=int,
    ),
)
ALERT_OPTIONS = (
    option(
        "--alert-url",
        "POST alerts to <URL>/<topic>; without it none is sent",
        metavar="URL",
    ),
    option(
        "--alert-topic",
        "topic for regions that have none of their own",
        metavar="TOPIC",
    ),
)


def override_forest_size(spec: ForestSpec, args: Namespace) -> ForestSpec:
    """Return a copy of ``spec`` with the CLI's forest size overrides applied."""
    overrides = {
        name: getattr(args, name) for name in ("trees", "depth", "max_fit_rows")
    }
    return replace(spec, **{name: value for name, value in overrides.items() if value})


def sender(args: Namespace) -> Sender | None:
    """Return an HTTP alert sender, or None if ``--alert-url`` is not set."""
    return HttpSender(args.alert_url, args.alert_topic) if args.alert_url else None
