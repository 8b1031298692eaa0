"""Fixture that runs a streaming job over two batches, simulating crashes during the second."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tallyfx.sources.feeds import FileFeed
from tallyfx.streaming.job import MergingJob
from tests.support.conditions import run_with_simulated_crashes


@pytest.fixture
def consume(spark, tmp_path) -> Callable[..., DataFrame]:
    """Provide a function that runs a job over two batches per input stream and returns its result."""

    def run_job(
        job: MergingJob, *stream_batches: tuple[DataFrame, DataFrame]
    ) -> DataFrame:
        feeds = [
            FileFeed(spark, f"{tmp_path}/feed{index}", df.schema)
            for index, (df, _) in enumerate(stream_batches)
        ]
        for feed, (first_batch, _) in zip(feeds, stream_batches):
            feed.deliver(first_batch)
        job.run(*(feed.stream() for feed in feeds))
        for feed, (_, second_batch) in zip(feeds, stream_batches):
            feed.deliver(second_batch)
        run_with_simulated_crashes(lambda: job.run(*(feed.stream() for feed in feeds)))
        return job.result()

    return run_job
