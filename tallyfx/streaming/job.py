"""Base class for streaming jobs, providing checkpointing, triggers and table replay."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfx.sinks.lake import Lake
from tallyfx.sources.feeds import FileFeed


class MergingJob(ABC):
    """A streaming job that merges each micro-batch into tables under the lake subfolder given by ``name``.

    After a failure, Spark retries the same batch with the same batch ID, so ``merge`` must be idempotent.
    """

    name: str

    def __init__(self, lake: Lake):
        self.lake = Lake(lake.spark, lake.folder(self.name))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering at an interval such as ``"1 hour"`` or once for all available data."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.merge)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.lake.folder("checkpoints/merge"))

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates, propagating any batch failure."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, *stream_batches: Sequence[DataFrame]) -> DataFrame:
        """Replay static data through file sources, given one list of batches per stream, and return the result.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        feeds = [
            FileFeed(
                self.lake.spark, self.lake.folder(f"replay/{index}"), batches[0].schema
            )
            for index, batches in enumerate(stream_batches)
        ]
        for current_batches in zip(*stream_batches, strict=True):
            for feed, batch_df in zip(feeds, current_batches):
                feed.deliver(batch_df)
            self.run(*(feed.stream() for feed in feeds))
        return self.result()
