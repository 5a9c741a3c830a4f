"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spatewatch.storage.scratch import scratch_scope


class TableStream(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. ``apply``
    must therefore be idempotent, even after a partially completed attempt.
    """

    # Names of the input tables, in the order ``start`` expects them.
    feeds: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (feed,) = feeds
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with trigger interval ``every`` (e.g. '5 minutes'), or availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*feeds).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)
