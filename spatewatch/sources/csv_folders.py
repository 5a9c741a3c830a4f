"""Read CSV files of any size, resolving columns by name.

Spark's CSV reader binds columns by position, so it silently misaligns files with a different
column order. This module reads the headers first and maps each file's fields by its own header.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.functions import csv_text
from spatewatch.limits import broadcast_if_small
from spatewatch.sources.folders import FileListing
from spatewatch.storage.outputs import CSV_DIALECT
from spatewatch.storage.scratch import materialize

log = logging.getLogger(__name__)

CSV_GLOB = "*.[cC][sS][vV]"
GZIP_CSV_GLOB = f"{CSV_GLOB}.gz"


def list_csv_files(
    spark: SparkSession, path: str, patterns: Sequence[str]
) -> FileListing:
    """List the CSV files at a path. Warn about other files, and raise if there is no CSV file."""
    listing = FileListing.of(spark, path, patterns)
    if skipped := listing.unmatched:
        log.warning(
            "%d files in %s are not read as CSV: %.500s",
            len(skipped),
            path,
            sorted(skipped),
        )
    if not listing.readable + listing.empty:
        raise ValueError(f"No CSV file at {path}")
    return listing


def read_named_columns(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    required: Sequence[str] = (),
    fallbacks: Mapping[str, Column] | None = None,
    trim_names: bool = False,
) -> DataFrame:
    """Read a file of any name, or the CSV files under a folder, as strings plus ``file_name``.

    ``columns`` maps header names to column names. A column missing from a file defaults to its
    ``fallbacks`` value or null; if it is ``required``, a ValueError naming the file is raised.
    Empty files produce no rows, but a ValueError is raised if all files are empty.
    """
    listing = list_csv_files(spark, path, [CSV_GLOB, GZIP_CSV_GLOB])
    layouts = materialize(
        _read_headers(spark, listing, columns, trim_names).select(
            "file_name",
            csv_text.find_column_positions(columns, "header").alias("positions"),
            csv_text.find_missing_columns(required, "header").alias("missing"),
            F.array_size("header").alias("width"),
        ),
        "csv-layouts",
    )
    summary = layouts.agg(
        F.count("*").alias("n_files"),
        F.max("width").alias("width"),
        F.when(F.min("positions") == F.max("positions"), F.min("positions")).alias(
            "shared"
        ),
        F.min(F.when(F.col("missing") != "", F.struct("file_name", "missing"))).alias(
            "lacking"
        ),
    ).first()
    if not summary.n_files:
        raise ValueError(f"No CSV file with any content at {path}")
    if summary.lacking:
        raise ValueError(
            f"{summary.lacking.file_name} lacks the columns {summary.lacking.missing}"
        )

    fields = [f"_field{position}" for position in range(1, (summary.width or 1) + 1)]
    reader = spark.read.format("csv").schema(
        ", ".join(f"{field} string" for field in fields)
    )
    records = listing.load(reader.options(**CSV_DIALECT))
    records = records.withColumn("file_name", listing.url())
    defaults = [
        (fallbacks or {}).get(name, F.lit(None)).cast("string") for name in columns
    ]
    candidates = [[default, *fields] for default in defaults]
    if summary.shared:
        selected = [
            cols[position] for cols, position in zip(candidates, summary.shared)
        ]
    else:
        file_id = F.xxhash64("file_name").alias("file_id")
        positions = broadcast_if_small(
            layouts.select(file_id, "positions"), summary.n_files
        )
        records = records.select("*", file_id).join(positions, "file_id")
        selected = [
            F.elt(F.col("positions")[i] + 1, *cols) for i, cols in enumerate(candidates)
        ]
    return records.select("file_name", *selected).toDF("file_name", *columns.values())


def _read_headers(
    spark: SparkSession, listing: FileListing, names: Sequence[str], trim: bool
) -> DataFrame:
    """Parse each file's first non-empty line as its header."""
    line = F.col("value")
    # Lines with no requested column name collapse into one group per file before the shuffle.
    candidate_header = F.when(reduce(or_, map(line.contains, names)), line)
    return (
        listing.load(spark.read.format("text"))
        .filter((F.col("_metadata.file_block_start") == 0) & (F.trim(line) != ""))
        .select(
            listing.url().alias("file_name"),
            candidate_header.alias("line"),
            F.monotonically_increasing_id().alias("line_no"),
        )
        .groupBy("file_name", "line")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("file_name")
        .agg(F.min_by("line", "line_no").alias("line"))
        .select("file_name", csv_text.parse_header("line", trim).alias("header"))
    )
