"""Jobs that convert ledger amounts using exchange rates from the rate topic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.operators.conversion import to_currency
from tallyfx.operators.rates import (
    MESSAGE_ORDER,
    get_earliest_per_date,
    is_live_quote,
    parse_rate_documents,
    parse_messages,
    to_rate_sheets,
)
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.operators.validation import filter_accepted
from tallyfx.plans.normalization import normalize
from tallyfx.schemas import (
    MONEY_FIELDS,
    REPORTING_CURRENCY,
    build_converted_amounts_schema,
)
from tallyfx.sinks.batch_log import BatchLog
from tallyfx.sinks.folders import ScratchFolder, cached
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import by_date, by_month
from tallyfx.sinks.table import Table
from tallyfx.sources.rate_folder import read_sheets
from tallyfx.streaming.job import MergingJob
from tallyfx.streaming.rate_topic import DATED_MESSAGES_SCHEMA, RateLanding

_BUFFERED_COLUMNS = ["txn_id", "txn_date", *MONEY_FIELDS]


def land_and_convert(messages_df: DataFrame, ledger_df: DataFrame, lake: Lake) -> Table:
    """Write the stream's available messages as rate files, then use those files to convert the ledger to SGD.

    Each row includes the ``message_id`` of its date's rate document. Subsequent runs consume only new messages.
    """
    landing_job = RateLanding(lake, lake.rate_folder)
    landing_job.run(messages_df)
    base_table = lake.processed(REPORTING_CURRENCY)
    target_table = lake.table(
        "processed_from_topic",
        f"{base_table.schema}, message_id BIGINT",
        base_table.layout,
    )
    lineage_df = landing_job.documents.read().select("rate_date", "message_id")
    with ScratchFolder(lake.spark) as scratch:
        sheets_df = broadcast_if_small(
            scratch.save(
                read_sheets(lake.spark, lake.rate_folder).join(lineage_df, "rate_date")
            )
        )
        return normalize(
            ledger_df, sheets_df, lake, REPORTING_CURRENCY, into=target_table
        )


class OpeningRateJoin(MergingJob):
    """Converts each posting to SGD at its date's opening rates, marking it ``waiting`` until they are available.

    Both streams share one query, so their offsets are checkpointed together. Waiting rows are buffered in the
    output table itself. When a date's opening message arrives, or an earlier one arrives out of order, the stored
    rows for that date are reconverted.
    """

    name = "opening_rates"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.openings = self.lake.table(
            "openings",
            f"{DATED_MESSAGES_SCHEMA}, batch_id BIGINT",
            by_month("rate_date"),
        )
        schema = f"""
            txn_id BIGINT, txn_date DATE, withdrawal_amt DOUBLE, withdrawal_currency STRING, deposit_amt DOUBLE,
            deposit_currency STRING, status STRING, message_id BIGINT, {build_converted_amounts_schema(REPORTING_CURRENCY)}
        """
        self.postings = BatchLog(self.lake, "postings", schema, by_date("txn_date"))

    def prepare(self, ledger_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        quotes_df = parse_messages(messages_df).filter(
            F.col("readable") & is_live_quote()
        )
        postings_df = filter_accepted(ledger_df).select(*_BUFFERED_COLUMNS)
        return postings_df.unionByName(
            quotes_df.select("rate_date", "payload", *MESSAGE_ORDER),
            allowMissingColumns=True,
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        changed_days = self._open_days(
            incoming_df.filter(F.col("message_id").isNotNull()), batch_id
        )
        openings_df = self.openings.read()
        sheets_df = broadcast_if_small(
            to_rate_sheets(parse_rate_documents(openings_df, "payload"), "message_id"),
            openings_df,
        )

        def convert_amounts(df: DataFrame) -> DataFrame:
            status = F.when(F.col("message_id").isNull(), "waiting").otherwise(
                "released"
            )
            return to_currency(df.drop("message_id"), sheets_df).withColumn(
                "status", status
            )

        self.postings.table.update(
            self.postings.layout.folders_of_days(changed_days), convert_amounts
        )
        self.postings.add(
            convert_amounts(batch_df.filter(F.col("txn_id").isNotNull())), batch_id
        )

    def result(self) -> DataFrame:
        postings_df = self.postings.read()
        return postings_df.select(
            "txn_id",
            "txn_date",
            "status",
            "message_id",
            "withdrawal_sgd",
            "deposit_sgd",
        )

    def _open_days(self, messages_df: DataFrame, batch_id: int) -> list[date]:
        """Upsert the earliest message per date and return the dates changed by this batch, even on a retry."""
        with cached(
            get_earliest_per_date(messages_df.select(*self.openings.columns))
        ) as incoming_df:

            def merge_earliest(stored_df: DataFrame) -> DataFrame:
                return get_earliest_per_date(
                    stored_df.unionByName(
                        incoming_df.join(stored_df, "message_id", "left_anti")
                    )
                )

            partitions = self.openings.partitions_of(incoming_df)
            self.openings.update(partitions, merge_earliest)
        changed_df = self.openings.read(partitions).filter(
            F.col("batch_id") == batch_id
        )
        return [row.rate_date for row in changed_df.select("rate_date").collect()]
