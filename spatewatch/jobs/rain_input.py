"""Rainfall CSV reader shared by the training and scoring jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.functions.parsing import strict_date, with_parsed_columns
from spatewatch.functions.periods import Period
from spatewatch.sources.csv_tables import read_rain_deliveries
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import materialize

log = logging.getLogger(__name__)

BAD_DATES = "bad_dates"


def read_rain(
    spark: SparkSession,
    path: str,
    period: Period,
    reports: OutputFolder,
    *,
    timed: bool,
    strict: bool = False,
) -> DataFrame:
    """Read rainfall for the period, materializing it so the input is parsed only once.

    Rows without a valid date are reported in ``bad_dates`` and dropped with a warning. With
    ``strict``, they raise a ``ValueError`` after being reported.
    """
    deliveries = read_rain_deliveries(spark, path, timed)
    has_bad_date = F.col("day").isNull()
    parsed = materialize(
        with_parsed_columns(deliveries, {"day": strict_date("obs_date")})
        .filter(has_bad_date | period.holds_date("day"))
        .select(
            "region_id",
            F.col("day").alias("obs_date"),
            "rainfall_mm",
            "flooded",
            F.when(has_bad_date, F.struct("file_name", "obs_date")).alias("fault"),
        ),
        "rain",
    )
    bad_rows = parsed.filter(F.col("obs_date").isNull()).select(
        "fault.*", "region_id", "rainfall_mm"
    )
    bad_rows = reports.write(BAD_DATES, bad_rows)
    n_bad, sample = bad_rows.agg(
        F.count("*"), F.min(F.struct("file_name", "obs_date"))
    ).first()
    if n_bad:
        message = f"{n_bad} rows have a bad date, such as {sample.obs_date!r} in {sample.file_name}"
        if strict:
            raise ValueError(message)
        log.warning("%s; they are left out", message)
    return parsed.filter(F.col("obs_date").isNotNull()).drop("fault")
