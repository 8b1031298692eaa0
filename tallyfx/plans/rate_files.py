"""Land the provider's rate documents in the rate folder, and load that folder into the rate table."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import date_range
from tallyfx.functions.documents import is_usable
from tallyfx.operators.rates import (
    LANDING_ORDER,
    filter_dated_files,
    get_latest_landings,
    explode_rates,
    parse_rate_documents,
    to_rate_sheets,
)
from tallyfx.sinks.folders import ScratchFolder
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month
from tallyfx.sinks.table import Table
from tallyfx.sources.rate_folder import read_files_including_empty, write_files

log = logging.getLogger(__name__)


def get_landing_manifest(lake: Lake) -> Table:
    """Return the manifest table that maps each file in the rate folder to its source landing."""
    schema = (
        "rate_date DATE, landing_id BIGINT, landed_at TIMESTAMP_NTZ, landings BIGINT"
    )
    return lake.table("rate_landings", schema, by_month("rate_date"))


def get_rate_table(lake: Lake) -> Table:
    """Return the table of valid rates by date and currency."""
    return lake.table(
        "rates", "rate_date DATE, currency STRING, base STRING, rate DOUBLE"
    )


def get_rate_errors_table(lake: Lake) -> Table:
    """Return the table of malformed documents and invalid rates, each with its raw body or value."""
    return lake.table(
        "rate_faults", "rate_date DATE, fault STRING, currency STRING, text STRING"
    )


def land_latest_files(
    landings: DataFrame, lake: Lake, start: date | None = None, end: date | None = None
) -> list[date]:
    """Write the latest provider response per date to the rate folder, and return the dates in range with no response.

    The range defaults to the span of the responses. A response older than the one already landed for its date is skipped.
    """
    responses = filter_dated_files(get_latest_landings(landings))
    if start:
        responses = responses.filter(F.col("rate_date") >= start)
    if end:
        responses = responses.filter(F.col("rate_date") <= end)
    manifest = get_landing_manifest(lake)
    manifest.recover()
    with ScratchFolder(lake.spark) as scratch:
        responses = scratch.save(responses)
        response_dates = {
            row.rate_date for row in responses.select("rate_date").collect()
        }
        landed = manifest.read_days(response_dates).select(
            "rate_date", F.struct(*LANDING_ORDER).alias("landed")
        )
        pending = responses.join(landed, "rate_date", "left").filter(
            F.col("landed").isNull() | (F.struct(*LANDING_ORDER) >= F.col("landed"))
        )
        write_files(pending, lake.rate_folder)
        manifest.upsert(pending, ["rate_date"])
    start, end = start or min(response_dates, default=None), end or max(
        response_dates, default=None
    )
    missing_dates = (
        [day for day in date_range(start, end) if day not in response_dates]
        if start and end
        else []
    )
    if missing_dates:
        log.warning("no rate document for %s", ", ".join(map(str, missing_dates)))
    return missing_dates


def read_landed_files(lake: Lake) -> DataFrame:
    """Read the files in the rate folder and join them to the landing manifest."""
    files = read_files_including_empty(lake.spark, lake.rate_folder).join(
        get_landing_manifest(lake).read(), "rate_date", "left"
    )
    return files.select("rate_date", "file_name", "body", "landing_id", "landings")


def load_history(lake: Lake) -> Table:
    """Rebuild the rate table from the rate folder, routing malformed documents and invalid rates to the errors table."""
    with ScratchFolder(lake.spark) as scratch:
        documents = scratch.save(
            parse_rate_documents(
                read_files_including_empty(lake.spark, lake.rate_folder), "body"
            )
        )
        malformed_documents = documents.filter(~F.col("readable")).select(
            "rate_date",
            F.lit("unreadable_document").alias("fault"),
            F.col("body").alias("text"),
        )
        invalid_rates = (
            documents.filter("readable")
            .select(
                "rate_date",
                F.lit("unusable_rate").alias("fault"),
                F.inline("listed").alias("currency", "text"),
            )
            .filter(~is_usable(F.col("text")))
        )
        get_rate_errors_table(lake).overwrite(
            malformed_documents.unionByName(invalid_rates, allowMissingColumns=True)
        )
        get_rate_table(lake).overwrite(explode_rates(to_rate_sheets(documents)))
    return get_rate_table(lake)
