"""Point-in-time backtesting, using only the rainfall a live run would have had available."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.functions.periods import Period, midnight
from spatewatch.operators.quality import DELIVERY_SLA_DAYS
from spatewatch.operators.rainfall import (
    RAIN_DEDUP_ORDER,
    REGION_DAY_KEY,
    get_latest_series,
    regional_sums,
    summarize_thresholds,
    trailing_sums,
    with_flood_labels,
)
from spatewatch.operators.versions import latest
from spatewatch.storage.scratch import prepare_lookup_table

SUM_WINDOW_DAYS = 7


def flood_days_as_known(
    rain: DataFrame, training: Period, scoring_period: Period
) -> DataFrame:
    """Compare the final ``rain7d`` with the value known the next day, per region and scored day.

    ``outcome`` records which values reach the threshold as of the start of the scoring period:
    both ('seen'), final only ('missed'), point-in-time only ('withdrawn') or neither ('quiet').
    """
    is_training_row = training.holds_date("obs_date") & (
        F.col("received_at") < midnight(scoring_period.first)
    )
    thresholds = summarize_thresholds(
        with_flood_labels(regional_sums(rain.filter(is_training_row))).rows
    )
    thresholds = prepare_lookup_table(
        thresholds.select("region_id", "threshold"), "thresholds"
    )
    date_window = Window.partitionBy("region_id").orderBy("obs_date")
    final_sums = get_latest_series(rain).rows.withColumns(trailing_sums(date_window))

    is_final_flood, is_known_flood = (
        F.col(name) >= F.col("threshold") for name in ("rain7d", "known_rain7d")
    )
    outcome = (
        F.when(is_final_flood & is_known_flood, "seen")
        .when(is_final_flood, "missed")
        .when(is_known_flood, "withdrawn")
    )
    return (
        final_sums.select(*REGION_DAY_KEY, "rain7d")
        .filter(scoring_period.holds_date("obs_date"))
        .join(point_in_time_sums(rain, scoring_period), REGION_DAY_KEY, "left")
        .join(thresholds, "region_id", "left")
        .withColumn("outcome", outcome.otherwise("quiet"))
    )


def point_in_time_sums(rain: DataFrame, period: Period) -> DataFrame:
    """Compute ``known_rain7d`` for each on-time day from the rows received by its deadline.

    An on-time day is available to all later days, so each version of a day can affect only the
    next seven on-time days. Versions are exploded onto those days to avoid replaying the series.
    """
    known_from = F.greatest("obs_date", F.to_date("received_at") - DELIVERY_SLA_DAYS)
    versions = rain.withColumn("known_from", known_from).filter(
        F.col("known_from") <= period.last
    )
    on_time_date = F.when(F.col("known_from") == F.col("obs_date"), F.col("obs_date"))
    region_window = Window.partitionBy("region_id")
    lookahead_window = region_window.orderBy("n_punctual").rangeBetween(
        0, SUM_WINDOW_DAYS - 1
    )
    candidate_versions = (
        latest(versions, [*REGION_DAY_KEY, "known_from"], RAIN_DEDUP_ORDER)
        .withColumn(
            "n_punctual", F.count(on_time_date).over(region_window.orderBy("obs_date"))
        )
        .withColumn("reached", F.collect_list(on_time_date).over(lookahead_window))
        .withColumn("as_of", F.explode("reached"))
        .filter((F.col("as_of") >= F.col("known_from")) & period.holds_date("as_of"))
    )
    known_readings = F.sort_array(
        F.collect_list(F.struct("obs_date", "rainfall_mm")), asc=False
    )
    values = F.array_compact(
        F.reverse(F.slice(known_readings, 1, SUM_WINDOW_DAYS))["rainfall_mm"]
    )
    total = F.aggregate(
        values, F.lit(None).cast("double"), lambda acc, x: F.zeroifnull(acc) + x
    )
    return (
        latest(candidate_versions, [*REGION_DAY_KEY, "as_of"], RAIN_DEDUP_ORDER)
        .groupBy("region_id", F.col("as_of").alias("obs_date"))
        .agg(total.alias("known_rain7d"))
    )
