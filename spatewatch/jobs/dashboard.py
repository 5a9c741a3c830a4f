"""Build the four dashboard tables from saved predictions."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.concurrency import run_concurrently
from spatewatch.jobs.prediction import DAILY_PREDICTIONS, MONTHLY_PREDICTIONS
from spatewatch.operators import reports
from spatewatch.sources.csv_tables import (
    read_daily_predictions,
    read_monthly_predictions,
)
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import materialize

STACKED_COLUMNS = ("panel", "region_id", "obs_date", "hazard", "probability", "label")


class Dashboard(NamedTuple):
    """Dashboard data, with one DataFrame per panel."""

    outlook: DataFrame
    daily: DataFrame
    monthly: DataFrame
    calendar: DataFrame

    def stacked(self) -> DataFrame:
        """Union all panels into one long-format table for tools that require a single source."""

        def select_panel(name: str, *columns: Column | str) -> DataFrame:
            panel_df = getattr(self, name)
            return panel_df.select(F.lit(name), "region_id", *columns).toDF(
                *STACKED_COLUMNS
            )

        return (
            select_panel("outlook", "as_of", "hazard", "probability", "status")
            .union(select_panel("daily", "obs_date", "hazard", "probability", "colour"))
            .union(
                select_panel(
                    "monthly", "month_start", "hazard", "probability", F.lit(None)
                )
            )
            .union(
                select_panel("calendar", "obs_date", F.lit(None), F.lit(None), "risk")
            )
        )


def build_dashboard(
    spark: SparkSession,
    predictions_dir: str,
    year: int,
    as_of_date: date,
    output_dir: str,
) -> Dashboard:
    """Write the four panels as separate tables, without modifying predictions or sending alerts."""
    predictions_folder = OutputFolder(spark, predictions_dir)
    daily_path = predictions_folder.path(DAILY_PREDICTIONS.format(year=year))
    monthly_path = predictions_folder.path(MONTHLY_PREDICTIONS.format(year=year))
    daily_df, monthly_df = run_concurrently(
        spark,
        [
            lambda: materialize(
                read_daily_predictions(spark, daily_path), "predictions"
            ),
            lambda: read_monthly_predictions(spark, monthly_path),
        ],
    )
    outlook_df = reports.outlook(
        daily_df, daily_df.select("region_id").distinct(), as_of_date
    )
    panels = Dashboard(
        outlook=outlook_df.withColumn("as_of", F.lit(as_of_date)),
        daily=reports.daily_series(daily_df),
        monthly=reports.monthly_series(monthly_df),
        calendar=reports.risk_calendar(daily_df),
    )
    output = OutputFolder(spark, output_dir)
    write_steps = [
        partial(output.write, name, panel_df)
        for name, panel_df in panels._asdict().items()
    ]
    return Dashboard(*run_concurrently(spark, write_steps))
