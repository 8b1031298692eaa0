"""Job entry points for schedulers, taking paths and dates as plain arguments. ``cli`` exposes each as a subcommand."""

import logging
from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfx import schemas
from tallyfx.operators.controls import BALANCED, reconcile_control_totals
from tallyfx.plans import backfill as backfilling
from tallyfx.plans import changes as change_feed
from tallyfx.plans import hand_over, maintenance, normalization, rate_files, warehouse
from tallyfx.plans.incremental import IncrementalLoad
from tallyfx.plans.medallion import MedallionPipeline
from tallyfx.plans.restatement import Restatement
from tallyfx.plans.retention import RetentionManager
from tallyfx.plans.search import InvertedIndex
from tallyfx.queries.registry import QUERIES
from tallyfx.sinks import catalog
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.table import Table
from tallyfx.sources.feeds import FileFeed, read_rate_topic
from tallyfx.sources.ledger_csv import stream_deliveries
from tallyfx.sources.rate_folder import sheet_snapshot
from tallyfx.streaming.deliveries import DeliveryImport
from tallyfx.streaming.following import RateRestatementJob
from tallyfx.streaming.joined import OpeningRateJoin, land_and_convert
from tallyfx.streaming.ledger_feed import (
    AccountBalances,
    DailyTotals,
    LedgerNormalizer,
    WithdrawalBursts,
)
from tallyfx.streaming.rate_topic import (
    DocumentDeduplicator,
    FeedOutages,
    JumpAlerts,
    RateBars,
    RateLanding,
)

log = logging.getLogger(__name__)

LEDGER_JOBS = {
    job.name: job
    for job in (LedgerNormalizer, DailyTotals, AccountBalances, WithdrawalBursts)
}
RATE_JOBS = {
    job.name: job
    for job in (RateLanding, DocumentDeduplicator, RateBars, JumpAlerts, FeedOutages)
}
KAFKA_SCHEME = "kafka://"


def land_rates(
    lake: Lake, landings: str, start: date | None = None, end: date | None = None
) -> None:
    """Write the provider's latest response for each date to the rate folder and rebuild the rate table."""
    rate_files.land_latest_files(
        _read(lake, landings, schemas.RATE_FILES_SCHEMA), lake, start, end
    )
    rate_files.load_history(lake)


def import_csv(lake: Lake, deliveries: str, every: str | None = None) -> None:
    """Ingest each new row from a folder of CSV files exactly once into the lake's raw ledger at imported/ledger."""
    DeliveryImport(lake).run(stream_deliveries(lake.spark, deliveries), every=every)


def validate(lake: Lake, ledger: str, run_date: date | None = None) -> None:
    """Split the ledger, optionally for a single date, into accepted, rejected and undated CSV folders."""
    hand_over.stage_ledger_by_status(_read(lake, ledger), lake, run_date)


def load_bronze(lake: Lake, table: str, run_date: date | None = None) -> None:
    """Load the accepted rows from the last validation run into the bronze table and register their partitions."""
    hand_over.load_bronze(lake, table, run_date)


def daily(
    lake: Lake,
    ledger: str,
    run_date: date,
    rates: str | None = None,
    target: str | None = None,
) -> None:
    """Validate one date's rows, store them in bronze, convert them with that date's rate file and publish them."""
    normalization.run_day(
        _read(lake, ledger), run_date, lake, rates or lake.rate_folder, target
    )


def normalize(
    lake: Lake, ledger: str, rates: str | None = None, target: str | None = None
) -> None:
    """Validate, convert and publish the ledger for all dates."""
    with sheet_snapshot(lake.spark, rates or lake.rate_folder) as rate_sheets:
        normalization.normalize(_read(lake, ledger), rate_sheets, lake, target)


def backfill(
    lake: Lake, ledger: str, start: date, end: date, rates: str | None = None
) -> None:
    """Backfill a date range, skipping dates marked as finished in the run log."""
    with sheet_snapshot(lake.spark, rates or lake.rate_folder) as rate_sheets:
        backfilling.backfill(_read(lake, ledger), rate_sheets, lake, start, end)


def incremental(lake: Lake, ledger: str, rates: str | None = None) -> None:
    """Process the rows that have arrived since the last run."""
    with sheet_snapshot(lake.spark, rates or lake.rate_folder) as rate_sheets:
        log.info(
            "finished run %d",
            IncrementalLoad(lake).run(_read(lake, ledger), rate_sheets),
        )


def layers(lake: Lake, deliveries: str, table: str, rates: str | None = None) -> None:
    """Build and register the bronze, silver and gold layers from a folder of delivered CSV files."""
    MedallionPipeline(lake).build(deliveries, rates or lake.rate_folder, table)


def reconcile(lake: Lake, ledger: str, target: str | None = None) -> None:
    """Fail unless the processed and quarantine tables together match the ledger with released corrections applied."""
    corrected_df = normalization.apply_resolved_corrections(_read(lake, ledger), lake)
    totals = reconcile_control_totals(
        corrected_df, lake.processed(target).read(), lake.quarantine.read()
    )
    if (
        mismatches := totals.filter(F.col("verdict") != BALANCED)
        .orderBy("txn_date")
        .collect()
    ):
        raise RuntimeError(
            "; ".join(
                f"{row.txn_date or 'undated'}: {row.verdict}" for row in mismatches
            )
        )


def restate(lake: Lake, landings: str) -> None:
    """Restate the SGD table for dates whose rate file has changed since they were converted."""
    log.info(
        "restated %d dates",
        len(
            Restatement(lake).restate(_read(lake, landings, schemas.RATE_FILES_SCHEMA))
        ),
    )


def merge_changes(lake: Lake, changes: str, ledger: str | None = None) -> None:
    """Merge a batch of changes into the ledger replica, first reloading it from the ledger if one is given."""
    replica = change_feed.LedgerReplica(lake)
    if ledger:
        replica.load(_read(lake, ledger))
    replica.merge(_read(lake, changes, schemas.LEDGER_CHANGES_SCHEMA))


def release_rejected(lake: Lake, changes: str, rates: str | None = None) -> None:
    """Move quarantined rows that are valid after correction to the SGD table."""
    with sheet_snapshot(lake.spark, rates or lake.rate_folder) as rate_sheets:
        change_feed.release_corrected_rows(
            _read(lake, changes, schemas.LEDGER_CHANGES_SCHEMA), rate_sheets, lake
        )


def load_warehouse(
    lake: Lake,
    table: str,
    rates: str | None = None,
    jdbc_url: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Load the SGD table, or the full months covering a date range, into a star schema in the lake or a database."""
    processed = lake.processed(schemas.REPORTING_CURRENCY)
    if days := _optional_date_range(start, end):
        days = _optional_date_range(
            start.replace(day=1), end.replace(day=monthrange(end.year, end.month)[1])
        )
    target = warehouse.open_warehouse(lake, table, jdbc_url, days)
    with sheet_snapshot(lake.spark, rates or lake.rate_folder) as rate_sheets:
        warehouse.load_star_schema(
            processed.read_days(days) if days else processed.read(), rate_sheets, target
        )


def index_words(
    lake: Lake,
    target: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Build the inverted index over the processed table's descriptions, or refresh it for a date range."""
    index = InvertedIndex(lake)
    processed = lake.processed(target)
    if days := _optional_date_range(start, end):
        index.replace_days(processed.read_days(days), days)
    else:
        index.build(processed.read())


def search(lake: Lake, words: str, output: str | None = None) -> None:
    """Find the indexed postings whose description contains all the search terms."""
    _write_or_show(InvertedIndex(lake).search([words]), output)


def crawl(spark: SparkSession, folder: str, table: str) -> None:
    """Register a Parquet folder as an external table, adding any new columns and partitions."""
    log.info(
        "registered %d partitions",
        len(catalog.crawl(_open_existing_table(spark, folder), table)),
    )


def compact(spark: SparkSession, folder: str) -> None:
    """Compact the partitions of a Parquet table that appends have fragmented into small files."""
    log.info(
        "compacted %d partitions",
        len(maintenance.compact(_open_existing_table(spark, folder))),
    )


def repair_bronze(lake: Lake) -> None:
    """Deduplicate the bronze table, rewriting the date partitions that contain duplicate postings."""
    log.info(
        "repaired %d dates",
        maintenance.deduplicate_table(lake.bronze).filter("repaired").count(),
    )


def erase_expired(lake: Lake, cutoff: date) -> None:
    """Erase accounts with no postings since the cutoff from all layers, the quarantine and the inverted index."""
    report = RetentionManager(lake).erase(cutoff)
    for layer, erased_count in (
        report.groupBy("layer")
        .agg(F.sum(F.col("rows_before") - F.col("rows_after")))
        .collect()
    ):
        log.info("erased %d rows from %s", erased_count, layer)


def stream_ledger(
    lake: Lake,
    ledger_job: str,
    ledger: str,
    rates: str | None = None,
    every: str | None = None,
) -> None:
    """Stream incoming ledger files, converting each micro-batch with the rate files available at that time."""
    feed = FileFeed(lake.spark, ledger, schemas.LEDGER_ENTRIES_SCHEMA)
    LEDGER_JOBS[ledger_job](lake, rates or lake.rate_folder).run(
        feed.stream(), every=every
    )


def follow_rates(
    lake: Lake, ledger: str, landings: str, every: str | None = None
) -> None:
    """Store incoming ledger rows in SGD and restate a date whenever its rate file lands or is replaced."""
    feeds = FileFeed(lake.spark, ledger, schemas.LEDGER_ENTRIES_SCHEMA), FileFeed(
        lake.spark, landings, schemas.RATE_FILES_SCHEMA
    )
    RateRestatementJob(lake).run(*(feed.stream() for feed in feeds), every=every)


def stream_rates(
    lake: Lake, rate_job: str, topic: str, every: str | None = None
) -> None:
    """Consume the rate topic. The landing job also writes documents to the lake's rate folder."""
    job = (
        RateLanding(lake, lake.rate_folder)
        if rate_job == RateLanding.name
        else RATE_JOBS[rate_job](lake)
    )
    job.run(_messages(lake.spark, topic), every=every)


def stream_opening_rates(
    lake: Lake, ledger: str, topic: str, every: str | None = None
) -> None:
    """Buffer each incoming posting until its date's opening rates arrive on the topic, then convert it."""
    feed = FileFeed(lake.spark, ledger, schemas.LEDGER_ENTRIES_SCHEMA)
    OpeningRateJoin(lake).run(feed.stream(), _messages(lake.spark, topic), every=every)


def topic_to_processed(lake: Lake, ledger: str, topic: str) -> None:
    """Land the topic's new messages as rate files, then convert the ledger to SGD using those files."""
    land_and_convert(_messages(lake.spark, topic), _read(lake, ledger), lake)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query and write its result or show its first rows."""
    _write_or_show(QUERIES[name](spark, data), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _optional_date_range(start: date | None, end: date | None) -> list[date] | None:
    """Return the dates from ``start`` to ``end`` inclusive, or None if neither is given."""
    if start is None and end is None:
        return None
    if start is None or end is None or start > end:
        raise ValueError(
            "a date range needs a start and an end that doesn't lie before it"
        )
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _read(
    lake: Lake, path: str, schema: str = schemas.LEDGER_ENTRIES_SCHEMA
) -> DataFrame:
    """Read Parquet with the given schema, dropping any partition columns that it doesn't declare."""
    return (
        lake.spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def _open_existing_table(spark: SparkSession, folder: str) -> Table:
    if table := catalog.discover_table(spark, folder):
        return table
    raise FileNotFoundError(f"{folder} holds no Parquet files")


def _messages(spark: SparkSession, topic: str) -> DataFrame:
    if not topic.startswith(KAFKA_SCHEME):
        return FileFeed(spark, topic, schemas.RATE_MESSAGES_SCHEMA).stream()
    bootstrap_servers, _, topic_name = topic.removeprefix(KAFKA_SCHEME).partition("/")
    return read_rate_topic(spark, bootstrap_servers, topic_name)
