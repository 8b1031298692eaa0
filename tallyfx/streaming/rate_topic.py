"""Consumers of the rate topic.

Messages can arrive days late or be delivered more than once, and late data must not be dropped, so these jobs use no
watermark. They store their state in tables keyed by date and reprocess only the dates affected by each batch.
"""

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.dates import is_in_dates
from tallyfx.functions.documents import rate_file_name
from tallyfx.operators import quotes
from tallyfx.operators.rates import (
    MESSAGE_ORDER,
    compute_foreign_prices,
    is_live_quote,
    get_latest_per_date,
    explode_rates,
    parse_rate_documents,
    parse_messages,
    to_rate_sheets,
)
from tallyfx.schemas import MESSAGE_SHEET_SCHEMA, RATE_MESSAGES_SCHEMA
from tallyfx.sinks.batch_log import BatchLog
from tallyfx.sinks.distinct_log import DeduplicationLog
from tallyfx.sinks.folders import cached
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_month
from tallyfx.sources.rate_folder import write_files
from tallyfx.streaming.job import MergingJob

DATED_MESSAGES_SCHEMA = f"{RATE_MESSAGES_SCHEMA}, rate_date DATE"


class TopicJob(MergingJob):
    """Parses each batch of messages once and quarantines the malformed ones."""

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.unreadable = BatchLog(self.lake, "unreadable", RATE_MESSAGES_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.unreadable.add(batch.filter(~F.col("readable")), batch_id)
            self.consume(batch, batch_id)

    @abstractmethod
    def consume(self, messages: DataFrame, batch_id: int) -> None:
        """Merge a batch of parsed messages, which may include malformed ones, into the job's tables."""


class RateLanding(TopicJob):
    """Upserts the latest valid document for each date and optionally exports it to a rate folder."""

    name = "landed_rates"

    def __init__(self, lake: Lake, rate_folder: str | None = None):
        super().__init__(lake)
        self._rate_folder = rate_folder
        self.documents = self.lake.table(
            "documents", DATED_MESSAGES_SCHEMA, by_month("rate_date")
        )

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        incoming = messages.filter("readable").select(*self.documents.columns)
        dates = [
            row.rate_date for row in incoming.select("rate_date").distinct().collect()
        ]
        partitions = self.documents.layout.folders_of_days(dates)
        self.documents.update(
            partitions, lambda existing: get_latest_per_date(existing.union(incoming))
        )
        if self._rate_folder:
            current = self.documents.read_days(dates)
            files = current.select(
                rate_file_name(F.col("rate_date")).alias("file_name"),
                F.col("payload").alias("body"),
            )
            write_files(files, self._rate_folder)

    def result(self) -> DataFrame:
        sheets = to_rate_sheets(
            parse_rate_documents(self.documents.read(), "payload"), *MESSAGE_ORDER
        )
        return explode_rates(sheets, "message_id", "sent_at")


class DocumentDeduplicator(TopicJob):
    """Deduplicates valid messages by payload, with no limit on the time between duplicates."""

    name = "distinct_documents"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.output = DeduplicationLog(
            self.lake, "output", DATED_MESSAGES_SCHEMA, "payload", "rate_date"
        )

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        self.output.admit(
            messages.filter("readable").select("payload", "rate_date", *MESSAGE_ORDER),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.output.read().select(
            "payload", "rate_date", "message_id", "sent_at"
        )


class RateBars(TopicJob):
    """Maintains daily OHLC bars in SGD for each currency, using only messages sent on their rate date."""

    name = "rate_bars"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._sheets = DeduplicationLog(
            self.lake, "messages", MESSAGE_SHEET_SCHEMA, "message_id", "rate_date"
        )
        self.bars = self.lake.table("bars", quotes.BAR_SCHEMA, by_month("rate_date"))

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        self._refresh(
            self._sheets.admit(
                to_rate_sheets(messages.filter(is_live_quote()), *MESSAGE_ORDER),
                batch_id,
            )
        )

    def result(self) -> DataFrame:
        return self.bars.read().select(
            "rate_date",
            "currency",
            F.col("opening.price").alias("open_price"),
            "high_price",
            "low_price",
            F.col("closing.price").alias("close_price"),
            "quote_count",
        )

    def _refresh(self, dates: list[date]) -> None:
        self.bars.replace_days(quotes.build_daily_bars(self._quotes(dates)), dates)

    def _quotes(self, dates: list[date]) -> DataFrame:
        return compute_foreign_prices(self._sheets.read_days(dates), *MESSAGE_ORDER)


class JumpAlerts(RateBars):
    """Alerts when the relative change in a currency's SGD price between consecutive messages exceeds a threshold.

    A late message can change the alerts for its own date. If it becomes that date's closing quote, it can also change
    the first alert on the currency's next quoted date. The bars are used to find that date and each previous close.
    """

    name = "jump_alerts"

    def __init__(self, lake: Lake, threshold: float = 0.05):
        super().__init__(lake)
        self._threshold = threshold
        self.alerts = self.lake.table(
            "alerts", quotes.PRICE_JUMPS_SCHEMA, by_month("rate_date")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("rate_date")

    def _refresh(self, dates: list[date]) -> None:
        super()._refresh(dates)
        previous_closes = quotes.get_previous_closes(self.bars.read())
        next_date_rows = (
            previous_closes.filter(is_in_dates("closed_on", dates))
            .select("rate_date")
            .distinct()
            .collect()
        )
        affected_dates = sorted({*dates, *(row.rate_date for row in next_date_rows)})
        baseline_quotes = previous_closes.filter(
            is_in_dates("rate_date", affected_dates)
        ).drop("closed_on")
        jumps = quotes.detect_price_jumps(
            self._quotes(affected_dates).unionByName(baseline_quotes), self._threshold
        )
        self.alerts.replace_days(jumps, affected_dates)


class FeedOutages(TopicJob):
    """Tracks outages: periods exceeding ``longer_than`` in which the topic delivered no valid document."""

    name = "feed_outages"

    def __init__(self, lake: Lake, longer_than: timedelta = timedelta(hours=12)):
        super().__init__(lake)
        self._longer_than = longer_than
        schema = (
            "message_id BIGINT, sent_at TIMESTAMP_NTZ, readable BOOLEAN, sent_on DATE"
        )
        self._heard = DeduplicationLog(
            self.lake, "messages", schema, "message_id", "sent_on"
        )
        self._hours = self.lake.table(
            "hours", quotes.FEED_HOURS_SCHEMA, by_month("sent_on")
        )
        self.outages = self.lake.table("outages", quotes.OUTAGES_SCHEMA)

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        incoming = messages.select(
            *MESSAGE_ORDER, "readable", F.col("sent_at").cast("date").alias("sent_on")
        )
        dates = self._heard.admit(incoming, batch_id)
        self._hours.replace_days(
            quotes.summarize_feed_by_hour(self._heard.read_days(dates)), dates
        )
        self.outages.overwrite(quotes.outages(self._hours.read(), self._longer_than))

    def result(self) -> DataFrame:
        return self.outages.read()
