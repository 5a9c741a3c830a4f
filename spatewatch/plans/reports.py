"""Alerts and reports from saved daily predictions."""

from pyspark.sql import DataFrame, SparkSession

from spatewatch.defaults import OUTLOOK_DATE, SCORED_PERIOD, SCORED_YEAR
from spatewatch.jobs import dashboard
from spatewatch.jobs.delivery import deliver_alerts
from spatewatch.jobs.prediction import publish_predictions
from spatewatch.operators import alerts, reports
from spatewatch.sources.alert_sink import dry_run_sender
from spatewatch.sources.csv_tables import write_monthly_predictions
from spatewatch.sources.tables import read_table
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import materialize, scratch_folder


def monthly_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rainfall, mean probabilities and cyclone days by region and month, and write CSV."""
    monthly = materialize(
        reports.monthly_rollup(_read_predictions(spark, data_dir)), "monthly"
    )
    output = OutputFolder(spark, scratch_folder(spark, "rollup"))
    write_monthly_predictions(output, "monthly_predictions", monthly)
    return monthly


def daily_risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chart data for all years: each probability with its marker colour."""
    return reports.daily_series(_read_predictions(spark, data_dir))


def monthly_risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly chart data for all years: the mean probability per region and hazard."""
    return reports.monthly_series(
        reports.monthly_rollup(_read_predictions(spark, data_dir))
    )


def risk_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each predicted day as High or Low risk, indexed by month and day."""
    return reports.risk_calendar(_read_predictions(spark, data_dir))


def weekly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-week outlook status and message for each monitored region and hazard."""
    regions = read_table(spark, data_dir, "watch_regions")
    return reports.outlook(_read_predictions(spark, data_dir), regions, OUTLOOK_DATE)


def rolling_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly outlook as of every predicted day, for lookup by date."""
    return reports.rolling_outlook(_read_predictions(spark, data_dir))


def build_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scored year's predictions, build the dashboard from them and union its panels."""
    predictions_dir = scratch_folder(spark, "predictions")
    dashboard_dir = scratch_folder(spark, "dashboard")
    predictions = _read_predictions(spark, data_dir).filter(
        SCORED_PERIOD.holds_date("obs_date")
    )
    publish_predictions(
        predictions.drop("issued_at"), OutputFolder(spark, predictions_dir), SCORED_YEAR
    )
    return dashboard.build_dashboard(
        spark, predictions_dir, SCORED_YEAR, OUTLOOK_DATE, dashboard_dir
    ).stacked()


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an alert message for every prediction and hazard above the alert threshold."""
    return alerts.with_messages(
        alerts.filter_high_risk(_read_predictions(spark, data_dir))
    )


def alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run alert delivery offline and return the log. Alerts without a topic fail."""
    regions = read_table(spark, data_dir, "watch_regions")
    log_dir = scratch_folder(spark, "delivery-log")
    delivery_log = deliver_alerts(
        _read_predictions(spark, data_dir), regions, log_dir, dry_run_sender
    )
    return delivery_log.drop("error")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alerts on consecutive days into episodes so each event is reported once."""
    return alerts.build_alert_episodes(
        alerts.get_alert_days(_read_predictions(spark, data_dir))
    )


def alert_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that need follow-up because a rerun raised them late or invalidated them."""
    return alerts.find_forecast_reversals(_read_predictions(spark, data_dir))


def top_risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk regions per day and hazard."""
    regions = read_table(spark, data_dir, "watch_regions")
    return alerts.rank_regions_by_risk(
        alerts.get_alert_days(_read_predictions(spark, data_dir)), regions
    )


def flood_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each observed flood had an alert, and the lead time in days."""
    return alerts.warning_lead_times(_read_predictions(spark, data_dir))


def flood_alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flood alerts into events that span adjacent regions and consecutive days."""
    regions = read_table(spark, data_dir, "watch_regions")
    return alerts.assign_flood_events(_read_predictions(spark, data_dir), regions)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores")
