"""Intraday and daily analytics on the rate topic: OHLC bars, price jumps, rate versions and feed outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfx.functions.money import get_rate
from tallyfx.operators.rates import MESSAGE_ORDER
from tallyfx.operators.skew import OrderedBlocks
from tallyfx.sinks.folders import ScratchFolder

_QUOTE_TYPE = "STRUCT<sent_at: TIMESTAMP_NTZ, message_id: BIGINT, price: DOUBLE>"
BAR_SCHEMA = f"""
    rate_date DATE, currency STRING, opening {_QUOTE_TYPE}, high_price DOUBLE, low_price DOUBLE, closing {_QUOTE_TYPE},
    quote_count BIGINT
"""
PRICE_JUMPS_SCHEMA = """
    rate_date DATE, currency STRING, message_id BIGINT, sent_at TIMESTAMP_NTZ, sgd_price DOUBLE,
    previous_message_id BIGINT, previous_price DOUBLE
"""
RATE_VERSIONS_SCHEMA = """
    rate_date DATE, currency STRING, version_no INT, base STRING, rate DOUBLE,
    valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ
"""
FEED_HOURS_SCHEMA = """
    sent_on DATE, hour INT, first_readable TIMESTAMP_NTZ, last_readable TIMESTAMP_NTZ,
    unreadable_before BIGINT, unreadable_after BIGINT
"""
OUTAGES_SCHEMA = "silent_from TIMESTAMP_NTZ, silent_until TIMESTAMP_NTZ, silent_seconds BIGINT, unreadable_count BIGINT"


def build_daily_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into one OHLC bar per date and currency, with the quote count."""
    quote = F.struct(*MESSAGE_ORDER, "price")
    return quotes.groupBy("rate_date", "currency").agg(
        F.min(quote).alias("opening"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(quote).alias("closing"),
        F.count("*").alias("quote_count"),
    )


def get_previous_closes(bars: DataFrame) -> DataFrame:
    """Return the previous bar's closing quote and date (``closed_on``) for each bar except a currency's first."""
    window = Window.partitionBy("currency").orderBy("rate_date")
    lagged = bars.withColumns(
        {
            "closed_on": F.lag("rate_date").over(window),
            "closing": F.lag("closing").over(window),
        }
    )
    return lagged.filter(F.col("closed_on").isNotNull()).select(
        "rate_date", "currency", "closing.*", "closed_on"
    )


def detect_price_jumps(quotes: DataFrame, threshold: float) -> DataFrame:
    """Return quotes whose relative change from the previous quote for that date and currency exceeds ``threshold``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_message_id": F.lag("message_id").over(window),
            "previous_price": F.lag("price").over(window),
        }

    return (
        OrderedBlocks(quotes, ["rate_date", "currency"], MESSAGE_ORDER)
        .looking_back(1, build_lag_columns)
        .filter(
            F.abs(F.col("price") - F.col("previous_price"))
            > threshold * F.col("previous_price")
        )
        .withColumnRenamed("price", "sgd_price")
    )


def build_rate_versions(sheets: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Build an SCD Type 2 history of the base and rate for each date and currency.

    Each message is a full snapshot and is diffed against the previous one. Each change event closes the
    currency's current version and, unless the currency was dropped, opens the next.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier_base": F.lag("base").over(window),
            "earlier_rates": F.lag("rates").over(window),
        }

    lagged = OrderedBlocks(sheets, ["rate_date"], MESSAGE_ORDER).looking_back(
        1, build_lag_columns
    )
    codes = F.array_union(
        F.map_keys("rates"), F.map_keys(F.coalesce("earlier_rates", "rates"))
    )
    currency = F.col("currency")
    unchanged = F.col("rate").eqNullSafe(get_rate(currency, "earlier_rates")) & (
        F.col("base") == F.col("earlier_base")
    )
    change_events = scratch.save(
        lagged.withColumn("currency", F.explode(codes))
        .withColumn("rate", get_rate(currency))
        .filter(~unchanged)
        .select("rate_date", "currency", "base", "rate", *MESSAGE_ORDER)
    )
    blocks = OrderedBlocks(change_events, ["rate_date", "currency"], MESSAGE_ORDER)
    starts_version = F.col("rate").isNotNull()
    numbered = blocks.running(
        blocks.rows, version_no=(F.sum, starts_version.cast("int"))
    )
    return (
        blocks.following(numbered, "valid_to", F.col("sent_at"))
        .filter(starts_version)
        .withColumns(
            {
                "version_no": F.col("version_no").cast("int"),
                "valid_from": F.col("sent_at"),
            }
        )
    )


def summarize_feed_by_hour(messages: DataFrame) -> DataFrame:
    """Summarize distinct messages by hour: first and last readable timestamps, and unreadable counts outside them.

    In an hour without a readable message, all unreadable ones count as ``unreadable_after``.
    """
    hour_keys = ["sent_on", "hour"]
    sent_at = F.col("sent_at")
    with_hour = messages.withColumns(
        {"sent_on": sent_at.cast("date"), "hour": F.hour(sent_at)}
    )
    readable_bounds = (
        with_hour.filter("readable")
        .groupBy(*hour_keys)
        .agg(
            F.min(sent_at).alias("first_readable"),
            F.max(sent_at).alias("last_readable"),
        )
    )
    unreadable_counts = (
        with_hour.filter(~F.col("readable"))
        .join(readable_bounds, hour_keys, "left")
        .groupBy(*hour_keys)
        .agg(
            F.count_if(sent_at < F.col("first_readable")).alias("unreadable_before"),
            F.count_if(
                F.col("last_readable").isNull() | (sent_at > F.col("last_readable"))
            ).alias("unreadable_after"),
        )
    )
    return readable_bounds.join(unreadable_counts, hour_keys, "full").fillna(
        0, ["unreadable_before", "unreadable_after"]
    )


def outages(hourly_summaries: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Return gaps between readable messages that exceed ``gap_threshold``, which must be at least an hour.

    Such a gap can't fall within one hour, so hourly summaries suffice. Their row count is bounded by the date range.
    """
    if gap_threshold < timedelta(hours=1):
        raise ValueError(
            "outages shorter than an hour can't be told from hourly summaries"
        )
    window = Window.orderBy("sent_on", "hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative = hourly_summaries.withColumn(
        "passed", F.coalesce(F.sum("unreadable_after").over(window), F.lit(0))
    )
    last_seen = F.max(
        F.when(F.col("last_readable").isNotNull(), F.struct("last_readable", "passed"))
    ).over(window)
    gap_duration = F.col("first_readable") - F.col("heard.last_readable")
    return (
        cumulative.withColumn("heard", last_seen)
        .filter(gap_duration > F.lit(gap_threshold))
        .select(
            F.col("heard.last_readable").alias("silent_from"),
            F.col("first_readable").alias("silent_until"),
            gap_duration.cast("bigint").alias("silent_seconds"),
            (
                F.col("passed") - F.col("heard.passed") + F.col("unreadable_before")
            ).alias("unreadable_count"),
        )
    )
