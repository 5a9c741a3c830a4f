"""Report tables built from daily predictions.

``predictions`` have ``region_id``, ``obs_date`` and a probability column per hazard. They may
contain multiple rows per region and day, for example after a rerun.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.defaults import ALERT_THRESHOLD, OUTLOOK_DAYS
from spatewatch.functions.hazards import (
    CYCLONE,
    FLOOD,
    HAZARDS,
    HIGH_RISK_COLOUR,
    select_by_hazard,
    is_high,
    outlook_message,
    outlook_status,
    explode_hazards,
)
from spatewatch.functions.numbers import finite_or_null
from spatewatch.functions.periods import Period, month_start
from spatewatch.operators.rainfall import REGION_DAY_KEY


def unpivot_hazards(predictions: DataFrame, *kept: str) -> DataFrame:
    """Unpivot to one row per prediction and hazard, with a finite or null ``probability``."""
    hazards = explode_hazards(
        lambda hazard: [finite_or_null(hazard.probability).alias("probability")]
    )
    return predictions.select(*kept, hazards)


def unpivot_hazards_with_labels(predictions: DataFrame, *kept: str) -> DataFrame:
    """Unpivot like ``unpivot_hazards``, adding the observed ``label`` (null if its column is absent)."""

    def get_label_or_null(name: str) -> Column:
        return F.col(name) if name in predictions.columns else F.lit(None).cast("int")

    hazards = explode_hazards(
        lambda hazard: [
            finite_or_null(hazard.probability).alias("probability"),
            get_label_or_null(hazard.label).alias("label"),
        ]
    )
    return predictions.select(*kept, hazards)


def daily_max_probabilities(predictions: DataFrame) -> DataFrame:
    """Return the maximum probability for each region, day and hazard."""
    max_probs = [
        F.max(finite_or_null(hazard.probability)).alias(hazard.probability)
        for hazard in HAZARDS
    ]
    return unpivot_hazards(
        predictions.groupBy(*REGION_DAY_KEY).agg(*max_probs), *REGION_DAY_KEY
    )


def monthly_rollup(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute total rainfall, mean probabilities, cyclone days and ``extra_aggs`` per region and month."""
    return predictions.groupBy(
        "region_id", month_start("obs_date").alias("month_start")
    ).agg(
        F.zeroifnull(F.sum(finite_or_null("rainfall_mm"))).alias("rainfall_mm"),
        *[
            F.avg(finite_or_null(hazard.probability)).alias(hazard.probability)
            for hazard in HAZARDS
        ],
        F.sum("cyclone_flag").alias("cyclone_days"),
        *extra_aggs,
    )


def daily_series(
    predictions: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the daily chart's data points with their marker colours."""
    default_colour = select_by_hazard(lambda hazard: F.lit(hazard.colour))
    colour = F.when(is_high("probability", threshold), HIGH_RISK_COLOUR).otherwise(
        default_colour
    )
    return unpivot_hazards(predictions, *REGION_DAY_KEY).withColumn("colour", colour)


def monthly_series(rollup: DataFrame) -> DataFrame:
    """Unpivot a monthly rollup into the data for the monthly bar chart."""
    return unpivot_hazards(rollup, "region_id", "month_start")


def risk_calendar(
    predictions: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Classify per-hazard and overall risk as High or Low, with month and day for a calendar grid."""

    def classify_risk(is_high_risk: Column) -> Column:
        return F.when(is_high_risk, "High").otherwise("Low")

    is_flood_high = is_high(FLOOD.probability, threshold)
    is_cyclone_high = is_high(CYCLONE.probability, threshold)
    return predictions.select(
        *REGION_DAY_KEY,
        F.month("obs_date").alias("month"),
        F.date_format("obs_date", "MMMM").alias("month_name"),
        F.dayofmonth("obs_date").alias("day"),
        classify_risk(is_flood_high).alias("flood_risk"),
        classify_risk(is_cyclone_high).alias("cyclone_risk"),
        classify_risk(is_flood_high | is_cyclone_high).alias("risk"),
    )


def outlook(
    predictions: DataFrame,
    regions: DataFrame,
    today: date,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Report whether risk is high today, this week or neither, per listed region and hazard.

    A week without predictions is also 'clear'; ``days_covered`` distinguishes it from low risk.
    """
    week = Period(today, today + timedelta(days=OUTLOOK_DAYS - 1))
    days_ahead = F.datediff("obs_date", F.lit(today))
    max_probs = [
        F.struct(
            F.max(F.when(days_ahead == 0, finite_or_null(hazard.probability))).alias(
                "today"
            ),
            F.max(finite_or_null(hazard.probability)).alias("week"),
        ).alias(hazard.name)
        for hazard in HAZARDS
    ]
    day_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1), days_ahead))
    weekly_summary = (
        predictions.filter(week.holds_date("obs_date"))
        .groupBy("region_id")
        .agg(F.bit_count(day_bitmask).alias("days_covered"), *max_probs)
    )
    today_peak = F.col("peak.today")
    week_peak = F.col("peak.week")
    return (
        regions.select("region_id")
        .join(weekly_summary, "region_id", "left")
        .select("*", explode_hazards(lambda hazard: [F.col(hazard.name).alias("peak")]))
        .select(
            "region_id",
            "hazard",
            outlook_status(today_peak, week_peak, threshold).alias("status"),
            F.when(today_peak > threshold, today_peak)
            .when(week_peak > threshold, week_peak)
            .alias("probability"),
            F.zeroifnull("days_covered").alias("days_covered"),
        )
        .withColumn("message", outlook_message("status", "probability"))
    )


def rolling_outlook(
    predictions: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute the outlook as of every predicted day, using a single forward-looking window."""
    epoch_day = F.unix_date("obs_date")
    week_window = (
        Window.partitionBy("region_id", "hazard")
        .orderBy(epoch_day)
        .rangeBetween(0, OUTLOOK_DAYS - 1)
    )
    # Negate the day so that max() breaks probability ties by earliest date.
    peak = F.max(F.struct("probability", (-epoch_day).alias("earliness"))).over(
        week_window
    )
    week_peak = F.col("peak.probability")
    peak_date = F.when(
        week_peak.isNotNull(), F.date_from_unix_date(-F.col("peak.earliness"))
    )
    return (
        daily_max_probabilities(predictions)
        .withColumns(
            {"peak": peak, "days_covered": F.count("*").over(week_window).cast("int")}
        )
        .select(
            "region_id",
            F.col("obs_date").alias("as_of"),
            "hazard",
            F.zeroifnull("probability").alias("today_prob"),
            week_peak.alias("week_peak"),
            peak_date.alias("peak_date"),
            "days_covered",
            outlook_status("probability", week_peak, threshold).alias("status"),
        )
    )
