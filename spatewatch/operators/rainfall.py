"""Daily rainfall series: date validation, trailing sums, flood thresholds and labels.

``deliveries`` are raw input rows, with ``obs_date`` as a string. ``rain`` is the typed output
of ``parse_rain_deliveries``, which may still have multiple rows per region and day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spatewatch.defaults import FLOOD_QUANTILE, ROLLING_SUM_WINDOWS
from spatewatch.functions.numbers import finite_or_null, indicator
from spatewatch.functions.parsing import strict_date, with_parsed_columns
from spatewatch.functions.periods import Period
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.operators.versions import latest

REGION_DAY_KEY = ["region_id", "obs_date"]
SUM_COLUMNS = tuple(f"rain{length}d" for length in ROLLING_SUM_WINDOWS)

# Deduplication keeps the most recently received row, breaking ties by highest rainfall.
RAIN_DEDUP_ORDER = ["received_at", "rainfall_mm"]

# Number of preceding rows needed by the longest trailing sum.
SUM_LOOKBACK = max(ROLLING_SUM_WINDOWS) - 1


def parse_rain_deliveries(
    deliveries: DataFrame, period: Period | None = None
) -> DataFrame:
    """Parse ``obs_date``, drop rows with invalid dates and replace non-finite rainfall with null."""
    if period:
        deliveries = deliveries.filter(period.holds_text("obs_date"))
    parsed = with_parsed_columns(deliveries, {"obs_date": strict_date("obs_date")})
    return parsed.dropna(subset="obs_date").withColumn(
        "rainfall_mm", finite_or_null("rainfall_mm")
    )


def filter_invalid_dates(deliveries: DataFrame) -> DataFrame:
    """Return the raw deliveries that have no valid date."""
    return deliveries.filter(strict_date("obs_date").isNull())


def current_rain(rain: DataFrame) -> DataFrame:
    """Return the latest record for each region and day."""
    return latest(rain, REGION_DAY_KEY, RAIN_DEDUP_ORDER)


def get_latest_series(rain: DataFrame) -> SkewAwareGroups:
    """Return ``current_rain`` partitioned by region, so later windows need no further shuffle."""
    return SkewAwareGroups.of(rain, "region_id").gathered().map(current_rain)


def take_first_days(rain: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return each region's first ``n_rows`` rows. Spark applies the limit before the shuffle."""
    date_window = Window.partitionBy("region_id").orderBy(
        "obs_date", F.asc_nulls_last("rainfall_mm")
    )
    row_no = F.row_number().over(date_window).alias("row_no")
    numbered = rain.select("region_id", row_no, "obs_date", "rainfall_mm")
    return numbered.filter(F.col("row_no") <= n_rows)


def trailing_sums(in_order: WindowSpec) -> dict[str, Column]:
    """Build rolling sums ending at the current row. Frames count rows, not days; sums skip nulls."""
    return {
        name: F.sum("rainfall_mm").over(in_order.rowsBetween(1 - length, 0))
        for name, length in zip(SUM_COLUMNS, ROLLING_SUM_WINDOWS)
    }


def with_trailing_sums(
    series: SkewAwareGroups, time_col: str = "obs_date"
) -> SkewAwareGroups:
    """Add rain3d, rain7d and rain10d to each series, breaking time ties by ascending rainfall."""
    return series.with_lookback([time_col, "rainfall_mm"], SUM_LOOKBACK, trailing_sums)


def regional_sums(rain: DataFrame) -> SkewAwareGroups:
    """Add trailing sums to each region's series, keeping duplicates regardless of arrival time."""
    return with_trailing_sums(
        SkewAwareGroups.of(rain.drop("received_at"), "region_id").gathered()
    )


def with_season(rain: DataFrame) -> DataFrame:
    """Add the day of the year and the month."""
    return rain.withColumns(
        {"doy": F.dayofyear("obs_date"), "month": F.month("obs_date")}
    )


def flood_label(threshold_col: str = "threshold") -> Column:
    """Return 1 where rain7d reaches the threshold, otherwise 0; null if the threshold is null."""
    threshold = F.col(threshold_col)
    return F.when(threshold.isNotNull(), indicator(F.col("rain7d") >= threshold))


def with_flood_labels(
    series: SkewAwareGroups,
    training_period: Period | None = None,
    quantile: float = FLOOD_QUANTILE,
) -> SkewAwareGroups:
    """Add each series' ``threshold``, fitted on ``training_period`` or all rows, and ``flooded``."""
    training_values = F.col("rain7d")
    if training_period:
        training_values = F.when(
            training_period.holds_date("obs_date"), training_values
        )
    with_threshold = series.with_percentile("threshold", training_values, quantile)
    return with_threshold.map(lambda df: df.withColumn("flooded", flood_label()))


def flood_day_count() -> Column:
    """Return an aggregate expression that counts flooded rows as ``flood_days``."""
    return F.count_if(F.col("flooded") == 1).alias("flood_days")


def summarize_thresholds(labelled: DataFrame) -> DataFrame:
    """Return each region's threshold with its counts of training rows and flood days."""
    return labelled.groupBy("region_id").agg(
        F.count("*").alias("n_rows"),
        F.count("rain7d").alias("n_values"),
        F.max("threshold").alias("threshold"),
        flood_day_count(),
    )


def calendar_day_sums(rain: DataFrame) -> DataFrame:
    """Compute calendar-day trailing sums from the latest records, filling date gaps with nulls."""
    return get_latest_series(rain).map(_sums_on_full_calendar).rows


def _sums_on_full_calendar(days: DataFrame) -> DataFrame:
    date_window = Window.partitionBy("region_id").orderBy("obs_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("obs_date").over(date_window), 1), "obs_date"
    )
    is_reported = F.col("days_since_report") == 0
    calendar = (
        days.withColumn("covered", F.sequence("obs_date", fill_end_date))
        .select(
            "region_id",
            "rainfall_mm",
            F.posexplode("covered").alias("days_since_report", "day"),
        )
        .select(
            "region_id",
            F.col("day").alias("obs_date"),
            is_reported.alias("reported"),
            F.when(is_reported, F.col("rainfall_mm")).alias("rainfall_mm"),
        )
    )
    values_7d = F.count("rainfall_mm").over(date_window.rowsBetween(-6, 0)).cast("int")
    return calendar.withColumns({**trailing_sums(date_window), "values_7d": values_7d})


def monthly_anomaly(
    rain: DataFrame, baseline_period: Period, scoring_period: Period
) -> DataFrame:
    """Compare each scored month's mean daily rainfall with the same month's baseline mean."""
    scored_mm = F.when(scoring_period.holds_date("obs_date"), F.col("rainfall_mm"))
    baseline_mm = F.when(baseline_period.holds_date("obs_date"), F.col("rainfall_mm"))
    return (
        current_rain(rain)
        .groupBy("region_id", F.month("obs_date").alias("month"))
        .agg(
            F.count(scored_mm).alias("n_days"),
            F.avg(scored_mm).alias("mean_mm"),
            F.count(baseline_mm).alias("normal_days"),
            F.avg(baseline_mm).alias("normal_mm"),
        )
        .filter(F.col("n_days") > 0)
        .withColumn(
            "percent_of_normal", F.try_divide(100 * F.col("mean_mm"), "normal_mm")
        )
    )


def seasonal_profiles(rain: DataFrame) -> DataFrame:
    """Return mean rainfall for January to December, for regions with values in all twelve months."""
    month = F.month("obs_date")
    monthly_means = [
        F.avg(F.when(month == month_number, F.col("rainfall_mm")))
        for month_number in range(1, 13)
    ]
    profiles = rain.groupBy("region_id").agg(F.array(*monthly_means).alias("profile"))
    return profiles.filter(F.forall("profile", F.isnotnull))
