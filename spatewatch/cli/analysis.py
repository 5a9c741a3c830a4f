"""CLI commands for data analysis and model evaluation."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spatewatch.cli import options
from spatewatch.cli.options import command, option, path
from spatewatch.functions.periods import Period
from spatewatch.jobs import clipping, experiments
from spatewatch.jobs.promotion import FloodPromotion
from spatewatch.models.forest import FLOOD_FOREST
from spatewatch.models.registry import ModelRegistry
from spatewatch.plans.catalog import PLANS
from spatewatch.sources.tables import read_regions, read_table
from spatewatch.storage.outputs import OutputFolder

REGISTRY_OPTION = path("--registry", "folder of the flood model's versions")

RAIN_TABLES = ("daily_rain",)
RAIN_AND_STORM_TABLES = ("daily_rain", "storm_tracks", "watch_regions")

# Experiment name -> (job function, input tables).
EXPERIMENTS = {
    "regional": (experiments.train_regional_floods, RAIN_TABLES),
    "backtest": (experiments.backtest_floods, RAIN_TABLES),
    "flood-forecast": (experiments.train_flood_forecast, RAIN_TABLES),
    "cyclone-forecast": (experiments.train_cyclone_forecast, RAIN_AND_STORM_TABLES),
    "tune-cyclone": (experiments.tune_cyclone_forest, RAIN_AND_STORM_TABLES),
}


@command(
    option("name", "the experiment", choices=list(EXPERIMENTS)),
    options.DATA_OPTION,
    options.MODEL_OPTION,
)
def experiment(spark: SparkSession, args: Namespace) -> None:
    """Run a modelling experiment and save its model and reports."""
    job, table_names = EXPERIMENTS[args.name]
    job(
        *[read_table(spark, args.data, table_name) for table_name in table_names],
        args.model
    )


@command(
    options.RAIN_OPTION,
    options.TRACKS_OPTION,
    options.REGIONS_OPTION,
    path("--cyclone-model", "the saved cyclone classifier"),
    options.YEAR,
    options.OUTPUT_OPTION,
)
def compare_clipping(spark: SparkSession, args: Namespace) -> None:
    """Count cyclone alerts that change when storms are clipped to a region's track bounding box."""
    inputs = (
        args.rain,
        args.tracks,
        read_regions(spark, args.regions),
        args.cyclone_model,
    )
    comparison_df = clipping.compare_clipping(spark, *inputs, args.year, args.output)
    OutputFolder(spark, args.output).write("compared_days", comparison_df)


@command(
    options.DATA_OPTION,
    REGISTRY_OPTION,
    options.TRAINING_YEARS_OPTION,
    options.YEAR,
    *options.FOREST_SIZE_OPTIONS
)
def promote(spark: SparkSession, args: Namespace) -> None:
    """Train a flood model and promote it if it outperforms the current one on a later year."""
    raw_rain_df = read_table(spark, args.data, "daily_rain")
    training_period = Period.of_years(*args.training_years)
    eval_period = Period.of_years(args.year)
    promotion = FloodPromotion(raw_rain_df, args.registry, eval_period, training_period)
    promotion.propose(training_period, options.override_forest_size(FLOOD_FOREST, args))


@command(REGISTRY_OPTION, option("version", "the number of the version", type=int))
def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back the flood model to an earlier version."""
    ModelRegistry(spark, args.registry).restore(args.version)


@command(
    option("name", "one of: %(choices)s", choices=list(PLANS), metavar="NAME"),
    options.DATA_OPTION,
    option(
        "--output",
        "write the result below this folder instead of showing it",
        metavar="PATH",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of input tables."""
    result = PLANS[args.name](spark, args.data)
    if args.output:
        OutputFolder(spark, args.output).write(args.name, result)
    else:
        result.show(truncate=False)


COMMANDS = (experiment, compare_clipping, promote, roll_back, query)
