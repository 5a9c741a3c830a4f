"""CLI commands for the core pipeline, from rainfall grids to alerts and the dashboard."""

from argparse import Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from spatewatch.cli import options
from spatewatch.cli.options import command, date_option, option, path, flag_option
from spatewatch.functions.periods import Period
from spatewatch.jobs import extraction, full_run, prediction, training
from spatewatch.jobs.dashboard import build_dashboard
from spatewatch.models.forest import CYCLONE_FOREST, FLOOD_FOREST
from spatewatch.operators.features import LOW_PRESSURE_FEATURES
from spatewatch.sources.csv_tables import read_tracks
from spatewatch.sources.grid_files import read_grid_files
from spatewatch.sources.tables import read_regions, read_table

TIMED_OPTION = flag_option(
    "--timed", "accept a time of day after the date in the rainfall files"
)


@command(
    path("--grids", "a .nc file, or a folder of them"),
    options.REGIONS_OPTION,
    options.YEAR,
    date_option("--period", "first and last day, in place of a whole year", nargs=2),
    options.OUTPUT_OPTION,
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a time series for each region from NetCDF rainfall grids."""
    period = Period(*args.period) if args.period else Period.of_years(args.year)
    regions = read_regions(spark, args.regions)
    series = extraction.extract(spark, args.grids, regions, period, args.output)
    series.orderBy("region_id", "obs_time").show(5)


@command(
    options.RAIN_OPTION,
    options.MODEL_OPTION,
    options.TRAINING_YEARS_OPTION,
    *options.FOREST_SIZE_OPTIONS,
    flag_option("--strict", "stop on a bad date instead of leaving its row out"),
    TIMED_OPTION,
)
def train_flood(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the flood classifier."""
    training.train_flood(
        spark,
        args.rain,
        args.model,
        Period.of_years(*args.training_years),
        strict=args.strict,
        timed=args.timed,
        spec=options.override_forest_size(FLOOD_FOREST, args),
    )


@command(
    options.RAIN_OPTION,
    options.TRACKS_OPTION,
    options.REGIONS_OPTION,
    options.MODEL_OPTION,
    options.TRAINING_YEARS_OPTION,
    *options.FOREST_SIZE_OPTIONS,
    flag_option(
        "--lowest-pressure", "learn from a day's minimum pressure, not its maximum"
    ),
    flag_option(
        "--storms-anywhere",
        "count storms outside a region's track box too, as scoring does",
    ),
    TIMED_OPTION,
)
def train_cyclone(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the cyclone classifier."""
    spec = options.override_forest_size(CYCLONE_FOREST, args)
    training.train_cyclone(
        spark,
        args.rain,
        args.tracks,
        read_regions(spark, args.regions),
        args.model,
        Period.of_years(*args.training_years),
        clip_storms=not args.storms_anywhere,
        timed=args.timed,
        spec=(
            replace(spec, features=LOW_PRESSURE_FEATURES)
            if args.lowest_pressure
            else spec
        ),
    )


@command(
    options.RAIN_OPTION,
    options.TRACKS_OPTION,
    path("--flood-model", "the saved flood classifier, or a registry of its versions"),
    path("--cyclone-model", "the saved cyclone classifier"),
    options.YEAR,
    options.OUTPUT_OPTION,
    options.REGIONS_OPTION,
    *options.ALERT_OPTIONS,
    flag_option(
        "--clip-storms", "count only storms in a region's track box, as training does"
    ),
    flag_option("--dates-only", "treat a Date with a time of day as a bad date"),
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Score a year, write daily and monthly predictions and raise alerts."""
    prediction.predict(
        spark,
        args.rain,
        args.tracks,
        args.flood_model,
        args.cyclone_model,
        args.year,
        args.output,
        regions=read_regions(spark, args.regions),
        sender=options.sender(args),
        clip_storms=args.clip_storms,
        timed=not args.dates_only,
    )


@command(
    path("--predictions", "the output folder of predict"),
    options.YEAR,
    options.TODAY_OPTION,
    options.OUTPUT_OPTION,
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build the dashboard's four tables from saved predictions."""
    build_dashboard(
        spark, args.predictions, args.year, args.today or date.today(), args.output
    )


@command(
    options.DATA_OPTION,
    options.OUTPUT_OPTION,
    option(
        "--grids", "take the grids from .nc files, not from their table", metavar="PATH"
    ),
    option(
        "--tracks", "take the tracks from CSV, not from their table", metavar="PATH"
    ),
    option(
        "--stage",
        "run only this stage, even if finished",
        choices=list(full_run.STAGE_DEPENDENCIES),
    ),
    options.YEAR,
    options.TRAINING_YEARS_OPTION,
    options.TODAY_OPTION,
    *options.FOREST_SIZE_OPTIONS,
    *options.ALERT_OPTIONS,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run extraction, training, scoring, alerts and dashboard, skipping up-to-date stages."""
    if args.grids:
        grid_files = read_grid_files(spark, args.grids)
    else:
        grid_files = read_table(spark, args.data, "grid_files")
    if args.tracks:
        tracks = read_tracks(spark, args.tracks)
    else:
        tracks = read_table(spark, args.data, "storm_tracks")
    full_run.FullRun(
        grid_files=grid_files,
        deliveries=read_table(spark, args.data, "daily_rain"),
        tracks=tracks,
        regions=read_table(spark, args.data, "watch_regions"),
        output_dir=args.output,
        today=args.today or date.today(),
        year=args.year,
        training=Period.of_years(*args.training_years),
        flood_spec=options.override_forest_size(FLOOD_FOREST, args),
        cyclone_spec=options.override_forest_size(CYCLONE_FOREST, args),
        sender=options.sender(args),
    ).run(args.stage)


COMMANDS = (extract, train_flood, train_cyclone, predict, dashboard, run)
