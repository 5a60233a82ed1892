"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repotide.runtime import session_settings
from repotide.storage.versions import COMPACT_FROM

# No output waits on a watermark, so state eviction can be deferred to the next non-empty batch.
_QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``.

    Spark may replay the last micro-batch after a restart, so ``apply`` must be idempotent:
    it either upserts or appends keyed by batch ID.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Without ``trigger_interval``, process available data and stop."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._compact_and_apply)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, _QUERY_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(*streams).awaitTermination()

    def compact(self) -> None:
        """Compact recent appends to the job's tables. Called every ``COMPACT_FROM`` batches."""

    def _compact_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPACT_FROM == 0:
            self.compact()
        self.apply(batch_df, batch_id)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``transform``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output from storage."""
