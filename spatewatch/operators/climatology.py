"""Rainfall return levels and storm frequencies over the full historical record."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatewatch.operators.boxes import BoxIndex
from spatewatch.operators.rainfall import current_rain

RETURN_PERIOD_YEARS = (2, 5, 10, 25)

# Fewer years are not enough to estimate the scale parameter.
MIN_YEARS_TO_FIT = 3


def estimate_return_levels(
    rain: DataFrame,
    return_years: Sequence[int] = RETURN_PERIOD_YEARS,
    min_values: int = 1,
) -> DataFrame:
    """Estimate each region's daily rainfall expected to be exceeded once per return period.

    Fits a Gumbel distribution to the annual maxima by the method of moments. An incomplete year
    may be missing its true maximum, so years with fewer than ``min_values`` non-null values are
    excluded and counted in ``years_left_out``. The level is null if too few years remain.
    """
    has_enough_values = F.count("rainfall_mm") >= min_values
    gumbel_fits = (
        current_rain(rain)
        .groupBy("region_id", F.year("obs_date"))
        .agg(F.when(has_enough_values, F.max("rainfall_mm")).alias("wettest"))
        .groupBy("region_id")
        .agg(
            F.count("wettest").alias("n_years"),
            F.count_if(F.col("wettest").isNull()).alias("years_left_out"),
            F.avg("wettest").alias("mean"),
            (F.stddev_samp("wettest") * math.sqrt(6) / math.pi).alias("scale"),
        )
    )
    reduced_variate = -F.ln(-F.ln(1 - 1 / F.col("return_years")))
    return_level = F.col("mean") + F.col("scale") * (reduced_variate - np.euler_gamma)
    return gumbel_fits.withColumn(
        "return_years", F.explode(F.lit(list(return_years)))
    ).select(
        "region_id",
        "return_years",
        "n_years",
        "years_left_out",
        F.when(F.col("n_years") >= MIN_YEARS_TO_FIT, return_level).alias("rainfall_mm"),
    )


def monthly_storm_frequency(points: DataFrame, index: BoxIndex) -> DataFrame:
    """Compute the fraction of archive years with a storm, per region and calendar month.

    Months with no storms in a region are omitted.
    """
    year = F.year("iso_time")
    (years_on_record,) = points.agg(F.max(year) - F.min(year) + 1).first()
    return (
        index.match(points)
        .groupBy("region_id", F.month("iso_time").alias("month"))
        .agg(
            F.count_distinct(year).alias("storm_years"),
            F.max("wind").alias("peak_wind"),
        )
        .withColumn("share_of_years", F.col("storm_years") / (years_on_record or 1))
    )
