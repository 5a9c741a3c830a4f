"""Data quality checks and gap filling for model inputs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spatewatch.functions.numbers import finite_or_null
from spatewatch.functions.parsing import strict_date
from spatewatch.functions.periods import Period
from spatewatch.operators.grid import daily_means
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.operators.rainfall import REGION_DAY_KEY, SUM_LOOKBACK, current_rain

# Each day's rainfall is due on the following day.
DELIVERY_SLA_DAYS = 1

# Absolute tolerance, in millimetres, for treating two sums as equal.
SUM_TOLERANCE_MM = 1e-6


def audit_series(deliveries: DataFrame, regions: DataFrame) -> DataFrame:
    """Count invalid dates, duplicates, gaps, missing values and late rows per region.

    The result includes every region present in either input.
    """
    metrics = (
        SkewAwareGroups.of(deliveries, "region_id")
        .gathered()
        .map(_compute_quality_metrics)
        .rows
    )
    return metrics.join(regions.select("region_id"), "region_id", "full").fillna(0)


def _compute_quality_metrics(deliveries: DataFrame) -> DataFrame:
    is_late = F.datediff(F.to_date("received_at"), "obs_date") > DELIVERY_SLA_DAYS
    daily_counts = (
        deliveries.withColumn("obs_date", strict_date("obs_date"))
        .groupBy(*REGION_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(finite_or_null("rainfall_mm").isNull()).alias("n_blank"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    previous_date = F.lag("obs_date").over(
        Window.partitionBy("region_id").orderBy("obs_date")
    )
    has_valid_date = F.col("obs_date").isNotNull()
    return (
        daily_counts.withColumn(
            "gap", (F.datediff("obs_date", previous_date) - 1).cast("bigint")
        )
        .groupBy("region_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(~has_valid_date, F.col("n_rows"))).alias("bad_dates"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("obs_date").alias("n_dates"),
            F.count_if(has_valid_date & (F.col("n_rows") > 1)).alias("repeated_dates"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            F.sum(F.when(has_valid_date, F.col("n_blank"))).alias("missing_values"),
            F.sum("n_late").alias("late_rows"),
        )
    )


def reconcile_with_grid(matched_cells: DataFrame, rain: DataFrame) -> DataFrame:
    """Compare each region's delivered series with the daily means of its grid cells.

    The sources are unioned and aggregated together in place of a full outer join.
    """
    rainfall = F.col("rainfall_mm")
    grid_readings = matched_cells.select(
        "region_id", F.to_date("obs_time").alias("obs_date"), rainfall.alias("grid")
    )
    series_readings = rain.select(*REGION_DAY_KEY, rainfall.alias("series"))
    grid, series = F.col("grid"), F.col("series")
    has_both = grid.isNotNull() & series.isNotNull()
    return (
        grid_readings.unionByName(series_readings, allowMissingColumns=True)
        .groupBy(*REGION_DAY_KEY)
        .agg(F.avg(grid).alias("grid"), F.avg(series).alias("series"))
        .filter(grid.isNotNull() | series.isNotNull())
        .groupBy("region_id")
        .agg(
            F.count_if(has_both).alias("both_days"),
            F.count_if(series.isNull()).alias("grid_only_days"),
            F.count_if(grid.isNull()).alias("series_only_days"),
            F.sum(F.when(has_both, grid)).alias("grid_mm"),
            F.sum(F.when(has_both, series)).alias("series_mm"),
            F.avg(F.abs(grid - series)).alias("mean_abs_diff"),
            F.max(F.abs(grid - series)).alias("max_abs_diff"),
        )
    )


def fill_from_grid(matched_cells: DataFrame, rain: DataFrame) -> DataFrame:
    """Return one row per calendar day, from each region's first to last date in either input.

    ``source`` records the value's origin: the latest delivery ('series'), falling back to the
    daily grid mean ('grid'), or null if neither has a value ('missing').
    """
    delivered = current_rain(rain).select(
        *REGION_DAY_KEY, F.col("rainfall_mm").alias("delivered")
    )
    next_date = F.lead("obs_date").over(
        Window.partitionBy("region_id").orderBy("obs_date")
    )
    is_original_row = F.col("days_after") == 0
    rainfall = F.when(is_original_row, F.coalesce("delivered", "rainfall_mm"))
    source = F.when(rainfall.isNull(), "missing").when(
        F.col("delivered").isNull(), "grid"
    )
    return (
        delivered.join(daily_means(matched_cells), REGION_DAY_KEY, "full")
        .withColumn(
            "days", F.sequence("obs_date", F.coalesce(next_date - 1, "obs_date"))
        )
        .select("*", F.posexplode("days").alias("days_after", "day"))
        .select(
            "region_id",
            F.col("day").alias("obs_date"),
            rainfall.alias("rainfall_mm"),
            source.otherwise("series").alias("source"),
        )
    )


def training_serving_skew(
    rain: DataFrame,
    global_storm_days: DataFrame,
    regional_storm_days: DataFrame,
    scoring_period: Period,
) -> DataFrame:
    """Count, per region, the scored rows whose features differ between training and scoring.

    Scoring resets the rolling sums at the start of its period and counts storms anywhere.
    Training carries the sums over and counts only storms in the region's track bounding box.
    """
    is_scored = scoring_period.holds_date("obs_date")

    def build_carryover_columns(window: WindowSpec) -> dict[str, Column]:
        prior_rainfall = F.when(~is_scored, F.col("rainfall_mm"))
        return {
            "carried_mm": F.sum(prior_rainfall).over(
                window.rowsBetween(-SUM_LOOKBACK, 0)
            )
        }

    history = rain.filter(F.col("obs_date") <= scoring_period.last).select(
        *REGION_DAY_KEY, "rainfall_mm"
    )
    series = SkewAwareGroups.of(history, "region_id")
    return (
        series.with_lookback(
            ["obs_date", "rainfall_mm"], SUM_LOOKBACK, build_carryover_columns
        )
        .rows.filter(is_scored)
        .join(
            global_storm_days.select("obs_date", F.lit(1).alias("anywhere")),
            "obs_date",
            "left",
        )
        .join(
            regional_storm_days.select(*REGION_DAY_KEY, F.lit(1).alias("in_box")),
            REGION_DAY_KEY,
            "left",
        )
        .groupBy("region_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.abs("carried_mm") > SUM_TOLERANCE_MM).alias("cold_start_rows"),
            F.count("anywhere").alias("flagged_anywhere"),
            F.count("in_box").alias("flagged_in_box"),
        )
    )
