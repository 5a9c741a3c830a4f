"""Aggregate gridded rainfall cells (``obs_time``, ``lat``, ``lon``, ``rainfall_mm``) by region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.functions.numbers import finite_or_null
from spatewatch.functions.periods import Period, month_start
from spatewatch.operators.boxes import BoxIndex, rain_boxes
from spatewatch.operators.groups import SkewAwareGroups
from spatewatch.operators.rainfall import (
    RAIN_DEDUP_ORDER,
    flood_day_count,
    with_flood_labels,
    with_trailing_sums,
)
from spatewatch.operators.versions import latest

CELL_KEY = ["grid_id", "lat", "lon"]
REGION_TIME_KEY = ["region_id", "obs_time"]


def build_rain_index(regions: DataFrame) -> BoxIndex:
    """Build the spatial index used to match cells to regions."""
    return BoxIndex.of(rain_boxes(regions))


def match_cells_to_regions(
    cells: DataFrame, index: BoxIndex, period: Period | None = None
) -> DataFrame:
    """Join each cell to the regions that contain it, replacing non-finite rainfall with null."""
    if period:
        cells = cells.filter(period.holds_time("obs_time"))
    return index.match(
        index.within_extent(cells).withColumn(
            "rainfall_mm", finite_or_null("rainfall_mm")
        )
    )


def areal_means(matched_cells: DataFrame) -> DataFrame:
    """Compute the unweighted mean per region and time step, keeping all-null time steps."""
    return matched_cells.groupBy(*REGION_TIME_KEY).agg(
        F.avg("rainfall_mm").alias("rainfall_mm"),
        F.count("*").alias("n_rows"),
        F.count("rainfall_mm").alias("n_values"),
    )


def area_weighted_means(matched_cells: DataFrame) -> DataFrame:
    """Compute unweighted and area-weighted means. Cell area is proportional to cos(latitude)."""
    rainfall = F.col("rainfall_mm")
    area_weight = F.when(rainfall.isNotNull(), F.cos(F.radians("lat")))
    return matched_cells.groupBy(*REGION_TIME_KEY).agg(
        F.avg(rainfall).alias("plain_mm"),
        F.try_divide(F.sum(area_weight * rainfall), F.sum(area_weight)).alias(
            "weighted_mm"
        ),
    )


def daily_means(matched_cells: DataFrame) -> DataFrame:
    """Compute the unweighted mean over all time steps for each region and calendar date."""
    by_day = matched_cells.groupBy("region_id", F.to_date("obs_time").alias("obs_date"))
    return by_day.agg(F.avg("rainfall_mm").alias("rainfall_mm"))


def monthly_flood_days(matched_cells: DataFrame) -> DataFrame:
    """Compute total rainfall and the number of flood-risk days per region and month."""
    series = SkewAwareGroups.bounded(daily_means(matched_cells), "region_id")
    labelled = with_flood_labels(with_trailing_sums(series)).rows
    return labelled.groupBy(
        "region_id", month_start("obs_date").alias("month_start")
    ).agg(
        F.count("*").alias("n_days"),
        F.zeroifnull(F.sum("rainfall_mm")).alias("rainfall_mm"),
        flood_day_count(),
    )


def cell_thresholds(cells: DataFrame) -> DataFrame:
    """Compute each cell's flood threshold from the latest version of each of its observations."""
    # Spark does not preserve partitioning on double columns between operations, so add a hash key.
    cell_key = ["cell_hash", *CELL_KEY]
    hashed_cells = cells.withColumns(
        {
            "cell_hash": F.xxhash64(*CELL_KEY),
            "rainfall_mm": finite_or_null("rainfall_mm"),
        }
    )
    by_cell = SkewAwareGroups.of(hashed_cells, *cell_key).gathered()
    series = by_cell.map(
        lambda df: latest(df, [*cell_key, "obs_time"], RAIN_DEDUP_ORDER)
    )
    labelled = with_flood_labels(with_trailing_sums(series, "obs_time")).rows
    summaries = labelled.groupBy(*cell_key).agg(
        F.count("*").alias("n_steps"),
        F.max("threshold").alias("threshold"),
        F.max("rain7d").alias("peak_rain7d"),
        flood_day_count(),
    )
    return summaries.drop("cell_hash")


def wet_cell_quantiles(cells: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate quantiles of positive rainfall per grid and month.

    The rank error is at most 1/accuracy.
    """
    return (
        cells.filter(
            (F.col("rainfall_mm") > 0) & finite_or_null("rainfall_mm").isNotNull()
        )
        .groupBy("grid_id", month_start("obs_time").alias("month_start"))
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("rainfall_mm", [0.5, 0.9, 0.99], accuracy).alias(
                "found"
            ),
            F.max("rainfall_mm").alias("max_mm"),
        )
        .select(
            "grid_id",
            "month_start",
            "n_values",
            *[
                F.col("found")[i].alias(name)
                for i, name in enumerate(["p50", "p90", "p99"])
            ],
            "max_mm",
        )
    )
