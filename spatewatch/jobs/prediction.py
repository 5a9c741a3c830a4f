"""Score a year of data with the saved flood and cyclone classifiers."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.concurrency import run_concurrently
from spatewatch.functions.periods import Period
from spatewatch.jobs.delivery import with_delivery_columns, send_pending_alerts
from spatewatch.jobs.rain_input import read_rain
from spatewatch.models.classifiers import RiskModels
from spatewatch.operators import storms
from spatewatch.operators.alerts import ALERT_KEY, filter_high_risk
from spatewatch.operators.features import scoring_features
from spatewatch.operators.metrics import accuracy
from spatewatch.operators.rainfall import REGION_DAY_KEY
from spatewatch.operators.reports import unpivot_hazards_with_labels, monthly_rollup
from spatewatch.sources import csv_tables
from spatewatch.sources.alert_sink import Sender
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import materialize

DAILY_PREDICTIONS = "daily_predictions_{year}"
MONTHLY_PREDICTIONS = "monthly_predictions_{year}"

# Unlike training, scoring accepts track files without storm ID and basin columns.
SCORED_TRACK_COLUMNS = ("ISO_TIME", "LAT", "LON", "WMO_WIND", "WMO_PRES")


def predict(
    spark: SparkSession,
    rain_path: str,
    tracks_path: str,
    flood_model_path: str,
    cyclone_model_path: str,
    year: int,
    output_dir: str,
    *,
    regions: DataFrame | None = None,
    sender: Sender | None = None,
    clip_storms: bool = False,
    timed: bool = True,
) -> DataFrame:
    """Write a year's daily and monthly predictions, alerts and accuracy. Return the daily rows.

    Rolling sums reset on 1 January. By default every storm applies to every region;
    ``clip_storms`` restricts storms to each region's track box, as in training. ``regions`` also
    supplies the alert topics. Without a ``sender``, alerts are written but not sent. With one,
    alerts already marked as sent in ``delivery_log`` are not resent.

    Unless ``timed`` is false, the Date column may include a time of day, as in the extraction
    output. Rows without a valid date are dropped and reported in ``bad_dates``.
    """
    if clip_storms and regions is None:
        raise ValueError("Clipping storms to track boxes needs the regions")
    period = Period.of_years(year)
    tracks = csv_tables.read_tracks(spark, tracks_path, SCORED_TRACK_COLUMNS)
    if clip_storms:
        storm_days = storms.regional_storm_days(tracks, regions, period)
    else:
        storm_days = storms.global_storm_days(tracks, period)
    output = OutputFolder(spark, output_dir)
    rain = read_rain(spark, rain_path, period, output, timed=timed)

    models = RiskModels.load(spark, flood_model_path, cyclone_model_path)
    scored = materialize(
        models.score(scoring_features(rain, storm_days)), "predictions"
    )
    features = dict.fromkeys(
        [*models.flood.spec.features, *models.cyclone.spec.features]
    )
    daily = scored.select(
        *REGION_DAY_KEY, *features, "cyclone_flag", "flood_prob", "cyclone_prob"
    )

    publish_predictions(daily, output, year)
    alerts = with_delivery_columns(filter_high_risk(daily), regions)
    if sender:
        delivery_log = send_pending_alerts(alerts, output.path("delivery_log"), sender)
        alerts = alerts.join(
            delivery_log.select(*ALERT_KEY, "status", "error"), ALERT_KEY
        )
    output.write(f"alerts_{year}", alerts)
    output.report(
        f"accuracy_{year}", accuracy(unpivot_hazards_with_labels(scored), ["hazard"])
    )
    return daily


def publish_predictions(daily: DataFrame, output: OutputFolder, year: int) -> None:
    """Write a year's daily predictions and their monthly rollup as CSV."""
    daily_name = DAILY_PREDICTIONS.format(year=year)
    monthly_name = MONTHLY_PREDICTIONS.format(year=year)
    run_concurrently(
        daily.sparkSession,
        [
            lambda: csv_tables.write_daily_predictions(output, daily_name, daily),
            lambda: csv_tables.write_monthly_predictions(
                output, monthly_name, monthly_rollup(daily)
            ),
        ],
    )
