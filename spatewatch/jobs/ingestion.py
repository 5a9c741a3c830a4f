"""Ingest raw files into typed tables, quarantining invalid files and records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.functions.parsing import strict_date, with_parsed_columns
from spatewatch.limits import broadcast_if_small
from spatewatch.operators.storms import POINT_COLUMNS, clean_points
from spatewatch.operators.versions import latest
from spatewatch.sources import delivered_csv, grid_files
from spatewatch.storage.dated_table import DatePartitionedTable
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import cached, materialize

LEDGER_SCHEMA = "file_id bigint, digest bigint, load bigint, loaded_on date"


def ingest_grid_files(files: DataFrame, table_dir: str) -> DataFrame:
    """Incrementally load grid cells into a table partitioned by year, and return the table.

    Readable files are first recorded in a ledger under a load ID, and their cells are then
    committed with the same ID. If the job fails in between, the next run detects the uncommitted
    load and completes it. Rejected files are reported and retried on the next run.
    If an ingested file is redelivered with different, readable content, its cells are replaced.
    """
    spark = files.sparkSession
    ledger = DatePartitionedTable(
        spark, f"{table_dir}/ledger", LEDGER_SCHEMA, "loaded_on"
    )
    cells = DatePartitionedTable(
        spark, f"{table_dir}/cells", grid_files.CELL_SCHEMA, "obs_time", "year"
    )

    files = files.withColumn("digest", F.xxhash64("file_bytes"))
    ingested = latest(ledger.read(), ["file_id"], ["load", "digest"])
    new_files = files.join(
        _select_with_join_hint(ingested, "file_id", "digest"),
        ["file_id", "digest"],
        "left_anti",
    )
    catalog = materialize(grid_files.build_catalog(new_files, "digest"), "grid-catalog")
    OutputFolder(spark, table_dir).write(
        "rejected_files", grid_files.filter_rejected_files(catalog)
    )
    load_id = ledger.last_batch() + 1
    readable = catalog.filter(F.col("status") == "ok")
    ledger.append(
        readable.withColumns({"load": F.lit(load_id), "loaded_on": F.current_date()}),
        load_id,
    )

    is_pending = F.col("load") > cells.last_batch()
    pending_ids = _select_with_join_hint(ledger.read().filter(is_pending), "file_id")
    new_cells = grid_files.decode_cells(files.join(pending_ids, "file_id", "left_semi"))
    if (
        ledger.read()
        .filter(~is_pending)
        .join(pending_ids, "file_id", "left_semi")
        .isEmpty()
    ):
        stale_partitions = []
    else:
        stale_partitions = cells.periods_of(
            cells.read().join(pending_ids, "file_id", "left_semi")
        )
    if stale_partitions:
        cells.rewrite(
            stale_partitions,
            lambda df: df.join(pending_ids, "file_id", "anti").union(new_cells),
            load_id,
        )
    else:
        cells.append(new_cells, load_id)
    return cells.read()


def ingest_rain_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write typed rows to ``daily_rain`` and lines without a valid date to ``quarantine``."""
    output = OutputFolder(files.sparkSession, output_dir)
    deliveries = delivered_csv.parse_rain_files(files)
    id_columns = ["file_id", "region_id"]
    has_bad_date = F.col("obs_date").isNull()
    error_details = F.when(has_bad_date, F.struct("file_name", "line")).alias("fault")
    parsed = with_parsed_columns(deliveries, {"obs_date": strict_date("obs_date")})
    with cached(
        parsed.select(*id_columns, "obs_date", "rainfall_mm", error_details)
    ) as records:
        if not records.count():
            raise ValueError("No rainfall file has any rows")
        output.write(
            "quarantine", records.filter(has_bad_date).select(*id_columns, "fault.*")
        )
        return output.write("daily_rain", records.filter(~has_bad_date).drop("fault"))


def validate_rain_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Return per-file validation results. With ``strict``, raise on a bad date, naming its file."""
    results = delivered_csv.rain_file_findings(files)
    if strict:
        results = materialize(results, "rain-file-findings")
        bad_file = results.filter(F.col("bad_dates") > 0).orderBy("file_id").first()
        if bad_file:
            raise ValueError(
                f"{bad_file.file_name} (file {bad_file.file_id}) has {bad_file.bad_dates} bad dates"
            )
    return results


def ingest_track_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write typed ``storm_points`` and list ``rejected_files`` with their missing columns."""
    output = OutputFolder(files.sparkSession, output_dir)
    rejected = delivered_csv.validate_track_headers(files).filter(~F.col("accepted"))
    output.write(
        "rejected_files", rejected.select("file_id", "file_name", "missing_columns")
    )
    points = clean_points(delivered_csv.parse_track_files(files))
    return output.write(
        "storm_points", points.select("file_id", *POINT_COLUMNS, "basin")
    )


def _select_with_join_hint(entries: DataFrame, *columns: str) -> DataFrame:
    """Select ledger columns for a join, broadcasting if small to avoid shuffling file contents."""
    return broadcast_if_small(entries.select(*columns), entries.count())
