"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfx.queries import (
    accounts,
    corrections,
    estimates,
    ingestion,
    integrity,
    learning,
    processing,
    rates,
    reports,
    streams,
    transfers,
    valuation,
)

_QUERY_MODULES = (
    ingestion,
    processing,
    corrections,
    reports,
    rates,
    valuation,
    accounts,
    integrity,
    transfers,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
