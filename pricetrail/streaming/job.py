"""Base class for streaming jobs with an output folder, a checkpoint and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetrail.distributed.scratch import materialize, temporary_scratch


class StreamJob(ABC):
    """A streaming job that maintains tables in `folder`. Each job needs its own folder and resumes from it.

    On restart, Spark replays the last batch with the same batch ID. Jobs read their tables as they were before that ID
    and use it as the update number, so input is neither lost nor duplicated. No watermarks are used, because bills can
    arrive months late and must not be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def aggregate(self, stream: DataFrame) -> DataFrame | None:
        """Return the job's streaming aggregation, if any. Each batch then contains only the groups that changed."""
        return None

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. '1 minute'. If unset, process available data and stop."""
        aggregated = self.aggregate(stream)

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.spark):
                # Spark commits state when a batch is evaluated. That must happen once, even with nothing to write.
                self.store(
                    batch_df if aggregated is None else materialize(batch_df), batch_id
                )

        writer = (
            (stream if aggregated is None else aggregated)
            .writeStream.outputMode("update")
            .foreachBatch(run_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
