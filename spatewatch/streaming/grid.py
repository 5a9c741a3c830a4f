"""Regional rainfall means from a stream of grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.functions.numbers import finite_or_null
from spatewatch.limits import estimate_num_partitions
from spatewatch.operators.grid import REGION_TIME_KEY, build_rain_index
from spatewatch.sources.tables import SCHEMAS
from spatewatch.storage.dated_table import DatePartitionedTable
from spatewatch.storage.scratch import materialize
from spatewatch.streaming.table_stream import TableStream


class ArealMeanStream(TableStream):
    """Deduplicates incoming grid cell rows and adds them to their regions' totals.

    Processed rows are partitioned by ``received_at``. Duplicates share that timestamp, so each
    batch is compared only with the stored rows in its own time range.
    """

    feeds = ("rain_cells",)

    TOTALS = """
        region_id bigint, obs_time timestamp_ntz, n_rows bigint, n_values bigint,
        total_mm double, last_received timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str, regions: DataFrame) -> None:
        super().__init__(spark, folder)
        self.seen = DatePartitionedTable(
            spark, f"{folder}/seen", SCHEMAS["rain_cells"], "received_at"
        )
        self.totals = DatePartitionedTable(
            spark, f"{folder}/totals", self.TOTALS, "obs_time"
        )
        self._index = build_rain_index(regions)

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        (cells,) = feeds
        return self._index.within_extent(cells).withColumn(
            "rainfall_mm", finite_or_null("rainfall_mm")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_cells = materialize(self._unseen(batch), "fresh-cells")
        # Commit the totals first: until the rows are marked as seen, a retried batch finds the
        # same new rows, and the batch ID check prevents double counting.
        if batch_id > self.totals.last_batch():
            shares = self._index.match(new_cells).select(
                *REGION_TIME_KEY,
                F.lit(1).alias("n_rows"),
                F.col("rainfall_mm").isNotNull().cast("int").alias("n_values"),
                F.col("rainfall_mm").alias("total_mm"),
                F.col("received_at").alias("last_received"),
            )
            self.totals.merge(
                _merge_partial_totals(shares), _merge_partial_totals, batch_id
            )
        self.seen.append(new_cells, in_place=True)

    def result(self) -> DataFrame:
        mean = F.try_divide("total_mm", "n_values").alias("rainfall_mm")
        return self.totals.read().select(
            *REGION_TIME_KEY, "n_rows", "n_values", mean, "last_received"
        )

    def _unseen(self, batch: DataFrame) -> DataFrame:
        """Return the distinct rows of the batch that are not already stored.

        One shuffle deduplicates within and across batches. It partitions by arrival time into
        task-sized ranges and co-locates each grid row, which improves compression.
        """
        existing = self.seen.read_around(batch).withColumn("seen", F.lit(True))
        combined = batch.withColumn("seen", F.lit(False)).unionByName(existing)
        n_partitions = estimate_num_partitions(self.spark, combined.count())
        return (
            combined.withColumn("line", F.hash(F.col("lat") + 0.0))
            .repartitionByRange(
                n_partitions, "received_at", "obs_time", "grid_id", "line"
            )
            .groupBy(*batch.columns, "line")
            .agg(F.max("seen").alias("seen"))
            .filter(~F.col("seen"))
            .select(*batch.columns)
        )


def _merge_partial_totals(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*REGION_TIME_KEY).agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_values", "total_mm")],
        F.max("last_received").alias("last_received"),
    )
