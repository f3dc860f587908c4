"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.storage.folders import Folder


class StreamJob(ABC):
    """A streaming query that maintains tables through ``foreachBatch``.

    The checkpoint is stored in the job's folder alongside the tables. On restart, Spark replays the uncommitted
    micro-batch with the same ID. Table writes are idempotent per batch ID, so input is processed exactly once.
    """

    def __init__(self, folder: Folder, stream_df: DataFrame) -> None:
        self._folder = folder
        self._changes = stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output from the current state of its tables."""

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="5 minutes"``, resuming from the checkpoint."""
        return (
            self._changes.writeStream.outputMode("update")
            .option("checkpointLocation", (self._folder / "checkpoint").path)
            .foreachBatch(self.apply)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
