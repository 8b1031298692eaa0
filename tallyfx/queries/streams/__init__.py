"""Streaming jobs. Each replays a stored table in several batches and restarts between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.operators.skew import lookup_join, add_global_row_number
from tallyfx.queries.shared import materialize_rate_sheets
from tallyfx.schemas import RATE_MESSAGES_SCHEMA
from tallyfx.sinks.lake import Lake
from tallyfx.sources.feeds import FileFeed, split_into_ranges, split_at_times
from tallyfx.sources.inputs import InputReader
from tallyfx.sources.ledger_csv import write_delivery_files, stream_deliveries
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

NUM_DELIVERIES = 3
CYCLE_TIMES = ("2024-07-01 12:00", "2025-01-01 12:00", "2025-06-27 12:00")


def stream_land_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the rate topic, keep the latest document for each date, and return the stored rates."""
    return RateLanding(Lake.fresh(spark, "stream")).replay(_messages(spark, data_dir))


def topic_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the rate topic as one file per date, then convert the ledger to SGD using the landed files."""
    lake = Lake.fresh(spark, "stream")
    topic = FileFeed(spark, lake.folder("topic"), RATE_MESSAGES_SCHEMA)
    first_batch_df, second_batch_df = split_into_ranges(
        InputReader(spark, data_dir).messages(), "message_id", 2
    )
    topic.deliver(first_batch_df)
    RateLanding(lake, lake.rate_folder).run(topic.stream())
    topic.deliver(second_batch_df)
    processed_table = land_and_convert(
        topic.stream(), InputReader(spark, data_dir).ledger(), lake
    )
    return processed_table.read().select(
        "txn_id",
        "account_id",
        "txn_date",
        "message_id",
        "withdrawal_sgd",
        "deposit_sgd",
    )


def stream_dedup_rate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rate documents, dropping redelivered and resent messages."""
    return DocumentDeduplicator(Lake.fresh(spark, "stream")).replay(
        _messages(spark, data_dir)
    )


def stream_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rate topic into daily open, high, low and close (OHLC) prices in SGD for each currency."""
    return RateBars(Lake.fresh(spark, "stream")).replay(_messages(spark, data_dir))


def stream_rate_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a currency's SGD price moves more than 5% between consecutive messages."""
    return JumpAlerts(Lake.fresh(spark, "stream")).replay(_messages(spark, data_dir))


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 12 hours in which the rate topic delivered no parseable document."""
    return FeedOutages(Lake.fresh(spark, "stream")).replay(_messages(spark, data_dir))


def stream_import_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming ledger CSV rows into the raw ledger exactly once, and quarantine all other lines."""
    lake = Lake.fresh(spark, "stream")
    job = DeliveryImport(lake)
    landing_dir = lake.folder("deliveries")
    lines_df = InputReader(spark, data_dir).csv_lines()
    files_df = add_global_row_number(
        lines_df.select("file_name").distinct(), [F.col("file_name")], "file_no"
    )
    for batch_files_df in split_into_ranges(files_df, "file_no", NUM_DELIVERIES):
        write_delivery_files(
            lookup_join(
                lines_df, batch_files_df, ["file_name"], ["line_id"], "left_semi"
            ),
            landing_dir,
        )
        job.run(stream_deliveries(spark, landing_dir))
    return job.result().drop("received_at")


def stream_normalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and convert ledger files as they arrive, appending each accepted row exactly once."""
    job = LedgerNormalizer(
        Lake.fresh(spark, "stream"), materialize_rate_sheets(spark, data_dir)
    )
    processed_df = job.replay(_split_ledger_into_deliveries(spark, data_dir))
    conversion_columns = (
        "withdrawal_rate",
        "deposit_rate",
        "normalized_withdrawal",
        "normalized_deposit",
    )
    return processed_df.select("txn_id", "account_id", "txn_date", *conversion_columns)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a gold table of daily SGD totals and rejections, including late-arriving rows."""
    job = DailyTotals(
        Lake.fresh(spark, "stream"), materialize_rate_sheets(spark, data_dir)
    )
    return job.replay(_split_ledger_into_deliveries(spark, data_dir))


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's latest balance and lifetime SGD totals from the ledger stream."""
    job = AccountBalances(
        Lake.fresh(spark, "stream"), materialize_rate_sheets(spark, data_dir)
    )
    return job.replay(_split_ledger_into_deliveries(spark, data_dir))


def stream_withdrawal_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on accounts that post five or more withdrawals within an hour."""
    job = WithdrawalBursts(
        Lake.fresh(spark, "stream"), materialize_rate_sheets(spark, data_dir)
    )
    return job.replay(_split_ledger_into_deliveries(spark, data_dir))


def stream_await_opening_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ledger stream with the rate topic, buffering each posting until its date's opening rates arrive."""
    return OpeningRateJoin(Lake.fresh(spark, "stream")).replay(
        _split_ledger_into_deliveries(spark, data_dir), _messages(spark, data_dir)
    )


def stream_follow_landed_rates(
    spark: SparkSession, data_dir: str, times: Sequence[str] = CYCLE_TIMES
) -> DataFrame:
    """Convert incoming rows to SGD with the available rate files, and restate a date when its file arrives late."""
    inputs = InputReader(spark, data_dir)
    job = RateRestatementJob(Lake.fresh(spark, "stream"))
    ledger_batches = split_at_times(inputs.ledger(), "received_at", times)
    landing_batches = split_at_times(inputs.landings(), "landed_at", times)
    initial_columns = ("stored_in", "first_withdrawal_sgd", "first_deposit_sgd")
    final_columns = ("converted_in", "landing_id", "withdrawal_sgd", "deposit_sgd")
    return job.replay(ledger_batches, landing_batches).select(
        "txn_id", "txn_date", *initial_columns, *final_columns
    )


def _messages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_ranges(
        InputReader(spark, data_dir).messages(), "message_id", NUM_DELIVERIES
    )


def _split_ledger_into_deliveries(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return split_into_ranges(
        InputReader(spark, data_dir).ledger(), "received_at", NUM_DELIVERIES
    )
