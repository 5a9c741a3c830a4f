"""CLI commands for data ingestion and table maintenance."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from spatewatch.cli import options
from spatewatch.cli.options import command, date_option, option, path, flag_option
from spatewatch.functions.periods import Period
from spatewatch.jobs import ingestion, upkeep
from spatewatch.jobs.delivery import deliver_alerts
from spatewatch.operators.rainfall import parse_rain_deliveries
from spatewatch.sources.csv_tables import write_yearly_rain
from spatewatch.sources.delivered_csv import parse_rain_files, read_delivered_files
from spatewatch.sources.grid_files import read_grid_files
from spatewatch.sources.tables import (
    read_with_table_schema,
    read_regions,
    read_table,
    table_path,
)
from spatewatch.storage.outputs import OutputFolder
from spatewatch.streaming.feeds import read_feed
from spatewatch.streaming.grid import ArealMeanStream
from spatewatch.streaming.rainfall import RiskScoringStream, TrailingSumStream
from spatewatch.streaming.risk import AlertStream, MonthlyRiskStream
from spatewatch.streaming.storms import PassageStream, StormRainStream
from spatewatch.streaming.table_stream import TableStream

TABLE_OPTION = path("--table", "folder of the stored table")
RAIN_FILES_OPTION = path(
    "--files", "folder of rainfall CSV files, in subfolders like region_id=7"
)

# Input table name -> class of the target table that its rows are merged into.
MERGE_TARGETS = {
    "daily_rain": upkeep.RainSeries,
    "storm_tracks": upkeep.TrackArchive,
    "risk_scores": upkeep.RiskTables,
}

STREAMS = {
    "areal-mean": ArealMeanStream,
    "flood-features": TrailingSumStream,
    "storm-rain": StormRainStream,
    "storm-passages": PassageStream,
    "alerts": AlertStream,
    "monthly-risk": MonthlyRiskStream,
    "risk-scoring": RiskScoringStream,
}


@command(path("--grids", "a .nc file, or a folder of them"), TABLE_OPTION)
def ingest_grids(spark: SparkSession, args: Namespace) -> None:
    """Ingest grid cells from new NetCDF files into a table partitioned by year."""
    ingestion.ingest_grid_files(read_grid_files(spark, args.grids), args.table)


@command(
    RAIN_FILES_OPTION,
    options.OUTPUT_OPTION,
    flag_option("--strict", "stop on a file with a bad date"),
)
def ingest_rain(spark: SparkSession, args: Namespace) -> None:
    """Validate rainfall CSV files and load them into one typed table."""
    files = read_delivered_files(spark, args.files)
    validation_df = ingestion.validate_rain_files(files, args.strict)
    OutputFolder(spark, args.output).write("findings", validation_df)
    ingestion.ingest_rain_files(files, args.output)


@command(path("--files", "folder of storm-track CSV files"), options.OUTPUT_OPTION)
def ingest_tracks(spark: SparkSession, args: Namespace) -> None:
    """Load storm-track CSV files as typed points and report files with missing columns."""
    ingestion.ingest_track_files(read_delivered_files(spark, args.files), args.output)


@command(
    options.DATA_OPTION,
    options.OUTPUT_OPTION,
    option("--year", "replace only this year", type=int),
)
def export_rain(spark: SparkSession, args: Namespace) -> None:
    """Export the daily rainfall series as CSV, with one directory per year."""
    period = Period.of_years(args.year) if args.year else None
    rain = parse_rain_deliveries(read_table(spark, args.data, "daily_rain"), period)
    write_yearly_rain(OutputFolder(spark, args.output), "rain", rain)


@command(
    option("kind", "the schema of the new rows", choices=list(MERGE_TARGETS)),
    path("--rows", "Parquet files with the new rows"),
    TABLE_OPTION,
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert new rows into a stored table, keeping the latest version of each record."""
    MERGE_TARGETS[args.kind](spark, args.table).merge(
        read_with_table_schema(spark, args.rows, args.kind)
    )


@command(RAIN_FILES_OPTION, TABLE_OPTION)
def merge_rain_files(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming yearly CSV files into the stored daily series."""
    files = read_delivered_files(spark, args.files)
    upkeep.RainSeries(spark, args.table).merge(parse_rain_files(files))


@command(
    options.DATA_OPTION,
    TABLE_OPTION,
    date_option("--since", "refresh what cells received since then touch"),
)
def refresh_means(spark: SparkSession, args: Namespace) -> None:
    """Store regional grid means, or refresh those affected by late or corrected cells."""
    means_table = upkeep.RegionalMeans(
        spark, args.table, read_table(spark, args.data, "watch_regions")
    )
    cells = read_table(spark, args.data, "rain_cells")
    if args.since:
        means_table.refresh(cells, args.since)
    else:
        means_table.store(cells)


@command(
    path("--predictions", "Parquet files of daily predictions"),
    options.REGIONS_OPTION,
    path("--log", "folder of the delivery log"),
    *options.ALERT_OPTIONS,
)
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Send alerts that are not yet marked as sent in the delivery log."""
    sender = options.sender(args)
    if sender is None:
        raise ValueError("deliver needs --alert-url; there is no default address")
    predictions = read_with_table_schema(spark, args.predictions, "risk_scores")
    deliver_alerts(predictions, read_regions(spark, args.regions), args.log, sender)


@command(
    option("name", "the streaming job", choices=list(STREAMS)),
    path(
        "--data",
        "folder of input tables; those followed are folders that receive files",
    ),
    path("--state", "folder for the job's tables and checkpoint"),
    option(
        "--every",
        "keep running at an interval like '5 minutes' (default: stop when drained)",
    ),
    option("--files-per-batch", "the most files that one batch takes", type=int),
    option(
        "--models", "flood and cyclone model, for risk-scoring", nargs=2, metavar="PATH"
    ),
    options.YEAR,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job = _create_stream_job(spark, args)

    def read_source_stream(table_name: str) -> DataFrame:
        return read_feed(
            spark, table_path(args.data, table_name), table_name, args.files_per_batch
        )

    job.start(*map(read_source_stream, job.feeds), every=args.every).awaitTermination()


def _create_stream_job(spark: SparkSession, args: Namespace) -> TableStream:
    job_class = STREAMS[args.name]
    if job_class in (ArealMeanStream, StormRainStream, PassageStream):
        return job_class(
            spark, args.state, read_table(spark, args.data, "watch_regions")
        )
    if job_class is RiskScoringStream:
        if not args.models:
            raise ValueError("risk-scoring needs --models")
        tracks = read_table(spark, args.data, "storm_tracks")
        return job_class(
            spark, args.state, Period.of_years(args.year), tracks, *args.models
        )
    return job_class(spark, args.state)


COMMANDS = (
    ingest_grids,
    ingest_rain,
    ingest_tracks,
    export_rain,
    merge,
    merge_rain_files,
    refresh_means,
    deliver,
    stream,
)
