"""Build alerts from daily predictions and group them into episodes and events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.defaults import ALERT_THRESHOLD, OUTLOOK_DAYS
from spatewatch.functions.hazards import CYCLONE, FLOOD, alert_message, is_high
from spatewatch.operators.boxes import rain_boxes, build_adjacency_edges
from spatewatch.operators.components import assign_node_ids, with_connected_components
from spatewatch.operators.rainfall import REGION_DAY_KEY
from spatewatch.operators.reports import unpivot_hazards
from spatewatch.storage.scratch import prepare_lookup_table

ALERT_KEY = [*REGION_DAY_KEY, "hazard"]


def filter_high_risk(
    predictions: DataFrame, *kept: str, cut: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per prediction and hazard with a probability strictly above ``cut``."""
    any_high_risk = (F.col(FLOOD.probability) > cut) | (
        F.col(CYCLONE.probability) > cut
    )
    candidates = unpivot_hazards(
        predictions.filter(any_high_risk), *REGION_DAY_KEY, *kept
    )
    return candidates.filter(F.col("probability") > cut)


def get_alert_days(predictions: DataFrame, cut: float = ALERT_THRESHOLD) -> DataFrame:
    """Return the maximum probability for each high-risk region, day and hazard."""
    by_alert = filter_high_risk(predictions, cut=cut).groupBy(*ALERT_KEY)
    return by_alert.agg(F.max("probability").alias("probability"))


def with_messages(risks: DataFrame) -> DataFrame:
    """Add the alert message sent to subscribers."""
    return risks.withColumn("message", alert_message("obs_date", "probability"))


def build_alert_episodes(days: DataFrame) -> DataFrame:
    """Aggregate consecutive alert days into episodes for each region and hazard."""
    peak = F.min(F.struct((-F.col("probability")).alias("shortfall"), "obs_date"))
    return (
        days.withColumn("run", _consecutive_days_key("region_id", "hazard"))
        .groupBy("region_id", "hazard", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max("probability").alias("peak_prob"),
            peak["obs_date"].alias("peak_date"),
        )
        .drop("run")
    )


def find_forecast_reversals(
    predictions: DataFrame, cut: float = ALERT_THRESHOLD
) -> DataFrame:
    """Find forecasts whose first and last issued probabilities are on opposite sides of ``cut``.

    Null probabilities are ignored. Ties on ``issued_at`` resolve to the highest probability.
    """
    first_issued = F.min(
        F.struct("issued_at", (-F.col("probability")).alias("negated"))
    )
    last_issued = F.max(F.struct("issued_at", "probability"))
    first_is_high = F.col("first_prob") > cut
    last_is_high = F.col("last_prob") > cut
    return (
        unpivot_hazards(predictions, *REGION_DAY_KEY, "issued_at")
        .dropna(subset="probability")
        .groupBy(*ALERT_KEY)
        .agg(
            (-first_issued["negated"]).alias("first_prob"),
            last_issued["probability"].alias("last_prob"),
            last_issued["issued_at"].alias("revised_at"),
        )
        .filter(first_is_high != last_is_high)
        .withColumn("change", F.when(last_is_high, "raised").otherwise("withdrawn"))
    )


def rank_regions_by_risk(
    days: DataFrame, regions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top regions per date and hazard. Spark limits each group before the shuffle."""
    risk_window = Window.partitionBy("obs_date", "hazard").orderBy(
        F.desc("probability"), "region_id"
    )
    return (
        days.withColumn("place", F.row_number().over(risk_window))
        .filter(F.col("place") <= top_n)
        .join(regions.select("region_id", "region_name"), "region_id", "left")
        .select(
            "obs_date", "hazard", "place", "region_id", "region_name", "probability"
        )
    )


def warning_lead_times(
    predictions: DataFrame, cut: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute the lead time of the first alert for each observed flood.

    Alerts count from the one-week outlook before the flood through its last day.
    """
    is_flooded = F.col(FLOOD.label).eqNullSafe(1)
    is_alerted = is_high(FLOOD.probability, cut)
    days = (
        predictions.filter(is_flooded | is_alerted)
        .groupBy(*REGION_DAY_KEY)
        .agg(
            F.bool_or(is_flooded).alias("flooded"),
            F.bool_or(is_alerted).alias("alerted"),
        )
    )
    date_window = Window.partitionBy("region_id").orderBy(F.unix_date("obs_date"))
    alert_date = F.when(F.col("alerted"), F.col("obs_date"))
    floods = (
        days.withColumn(
            "warned",
            F.min(alert_date).over(date_window.rangeBetween(1 - OUTLOOK_DAYS, 0)),
        )
        .filter(F.col("flooded"))
        .withColumn("run", _consecutive_days_key("region_id"))
        .groupBy("region_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.min("warned").alias("first_alert"),
        )
        .drop("run")
    )
    lead = F.datediff("start_date", "first_alert")
    outcome = (
        F.when(lead > 0, "early").when(lead == 0, "same_day").when(lead < 0, "late")
    )
    return floods.withColumns(
        {"lead_days": lead, "outcome": outcome.otherwise("missed")}
    )


def assign_flood_events(
    predictions: DataFrame, regions: DataFrame, cut: float = ALERT_THRESHOLD
) -> DataFrame:
    """Assign each flood alert day to an event using connected components.

    Alert days are connected if they are consecutive in one region, or share a date in regions
    whose rain boxes intersect. An event is identified by its first date and the lowest region
    ID on that date.
    """
    flood_alerts = predictions.filter(is_high(FLOOD.probability, cut))
    days = assign_node_ids(flood_alerts.select(*REGION_DAY_KEY).distinct())
    next_days = days.selectExpr(
        "region_id", "date_add(obs_date, 1) AS obs_date", "node AS src"
    )
    temporal_edges = next_days.join(days, REGION_DAY_KEY).selectExpr(
        "src", "node AS dst"
    )
    spatial_edges = build_adjacency_edges(days, rain_boxes(regions), ["obs_date"])

    members = with_connected_components(days, temporal_edges.unionByName(spatial_edges))
    first_alert = F.min(F.struct("obs_date", "region_id"))
    events = members.groupBy("component").agg(
        first_alert["obs_date"].alias("event_date"),
        first_alert["region_id"].alias("event_region_id"),
        F.count("*").alias("event_size"),
    )
    return members.join(prepare_lookup_table(events, "events"), "component").drop(
        "component", "node"
    )


def _consecutive_days_key(*keys: str) -> Column:
    """Return a gaps-and-islands ID for consecutive dates. Requires one row per key and date."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return F.unix_date("obs_date") - row_number
