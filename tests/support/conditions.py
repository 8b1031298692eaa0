"""Helpers for simulating cluster conditions on small inputs: large data volumes and mid-run crashes."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tallyfx.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_BYTES_SETTING
from tallyfx.sinks.table import Table

LARGE_DATA_CONF = {
    BLOCK_ROWS_SETTING: "1",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stopped(Exception):
    """Raised to simulate a failure that aborts a run."""


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_after(writes: int) -> Iterator[None]:
    """Raise ``Stopped`` immediately after the given number of table writes."""
    original_write = Table._write
    write_counter = count(1)

    def write_then_crash(*args: object, **kwargs: object) -> None:
        original_write(*args, **kwargs)
        if next(write_counter) == writes:
            raise Stopped

    with mock.patch.object(Table, "_write", write_then_crash):
        yield


def run_with_simulated_crashes[Result](job: Callable[[], Result]) -> Result:
    """Retry a job until it succeeds, injecting a crash after the nth write of the nth attempt."""
    for writes in count(1):
        try:
            with stopping_after(writes):
                result = job()
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
            continue
        assert writes > 1, "the job wrote nothing"
        return result
