"""Measure how many cyclone alerts are caused by storms outside a region's track bounding box."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.functions.hazards import CYCLONE, is_high
from spatewatch.functions.periods import Period
from spatewatch.jobs.prediction import SCORED_TRACK_COLUMNS
from spatewatch.jobs.rain_input import read_rain
from spatewatch.models.forest import Forest
from spatewatch.operators.features import trailing_sums_for_scoring
from spatewatch.operators.storms import (
    regional_storm_days,
    global_storm_days,
    with_storm_readings,
)
from spatewatch.sources.csv_tables import read_tracks
from spatewatch.storage.outputs import OutputFolder
from spatewatch.storage.scratch import prepare_lookup_table, materialize

CLIPPED_COLUMN_NAMES = {
    "wind": "clipped_wind",
    "pressure": "clipped_pressure",
    "min_pressure": "clipped_min_pressure",
    "cyclone_flag": "clipped_flag",
}
ALERT_MISMATCH_LABELS = ("unclipped_only", "clipped_only")


def compare_clipping(
    spark: SparkSession,
    rain_path: str,
    tracks_path: str,
    regions: DataFrame,
    cyclone_model_path: str,
    year: int,
    output_dir: str,
    *,
    timed: bool = True,
) -> DataFrame:
    """Score a year of data with and without clipping storms to each region's track bounding box.

    ``alert`` indicates which scores trigger an alert: 'both', 'unclipped_only', 'clipped_only' or
    'neither'. ``differing_alerts`` counts the rows per region where exactly one does. Counts by
    category are written to ``alerts_by_region`` and ``alerts_in_all``. No alerts are sent.
    """
    period = Period.of_years(year)
    output = OutputFolder(spark, output_dir)
    tracks = read_tracks(spark, tracks_path, SCORED_TRACK_COLUMNS)
    rain_features_df = trailing_sums_for_scoring(
        read_rain(spark, rain_path, period, output, timed=timed)
    )
    forest = Forest.load(spark, cyclone_model_path)

    clipped_df = with_storm_readings(
        rain_features_df, regional_storm_days(tracks, regions, period)
    )
    clipped_df = clipped_df.withColumnsRenamed(CLIPPED_COLUMN_NAMES)
    # Join before scoring so Spark computes both scores in a single round trip to Python workers.
    features_df = with_storm_readings(clipped_df, global_storm_days(tracks, period))
    clipped_scored_df = forest.score(features_df, "clipped_prob", CLIPPED_COLUMN_NAMES)
    scored_df = materialize(
        forest.score(clipped_scored_df, CYCLONE.probability), "scored-twice"
    )

    unclipped_alert = is_high(CYCLONE.probability)
    clipped_alert = is_high("clipped_prob")
    category = (
        F.when(unclipped_alert & clipped_alert, "both")
        .when(unclipped_alert, ALERT_MISMATCH_LABELS[0])
        .when(clipped_alert, ALERT_MISMATCH_LABELS[1])
    )
    scored_df = scored_df.withColumn("alert", category.otherwise("neither"))
    alert_counts = scored_df.groupBy("region_id", "alert").agg(
        F.count("*").alias("n_rows")
    )
    alert_counts = output.write("alerts_by_region", alert_counts)
    output.report(
        "alerts_in_all",
        alert_counts.groupBy("alert").agg(F.sum("n_rows").alias("n_rows")),
    )

    mismatch_count = F.sum(
        F.when(F.col("alert").isin(*ALERT_MISMATCH_LABELS), F.col("n_rows")).otherwise(
            0
        )
    )
    mismatches_by_region = alert_counts.groupBy("region_id").agg(
        mismatch_count.alias("differing_alerts")
    )
    return scored_df.join(
        prepare_lookup_table(mismatches_by_region, "differing-alerts"), "region_id"
    )
