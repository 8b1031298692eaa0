"""Build *rate sheets* from rate files and topic messages: one row per date with a base and a map of valid rates.

A newer document fully replaces an older one, so a currency missing from it has no rate on that date.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.functions import documents
from tallyfx.functions.dates import iso_date
from tallyfx.functions.money import get_rate
from tallyfx.functions.rows import evaluate_once, first_row, last_row
from tallyfx.operators.skew import broadcast_if_small, is_broadcastable
from tallyfx.schemas import REPORTING_CURRENCY

LANDING_ORDER = ("landed_at", "landing_id")
MESSAGE_ORDER = ("sent_at", "message_id")


def parse_rate_documents(df: DataFrame, text_col: str) -> DataFrame:
    """Parse a text column, adding ``readable``, ``base``, ``stated_date`` and the ``listed`` rates."""
    parsed = F.col("parsed")
    return (
        df.withColumn(
            "parsed", evaluate_once(documents.parse_document(F.col(text_col)))
        )
        .withColumns(
            {
                "readable": documents.is_valid_document(parsed),
                "base": documents.get_base_currency(parsed),
                "stated_date": documents.get_document_date(parsed),
                "listed": documents.get_rate_entries(parsed),
            }
        )
        .drop("parsed")
    )


def to_rate_sheets(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each readable parsed document to a rate sheet, passing through ``extra_cols``."""
    rates = documents.build_rate_map(F.col("listed"), F.col("base"))
    return parsed.filter("readable").select(
        "rate_date", "base", rates.alias("rates"), *extra_cols
    )


def explode_rates(sheets: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode rate sheets into a long-format table of date, currency, base and rate."""
    entries = sheets.select(
        "rate_date",
        "base",
        *extra_cols,
        F.explode_outer("rates").alias("currency", "rate")
    )
    return entries.filter(F.col("currency").isNotNull()).select(
        "rate_date", "currency", "base", "rate", *extra_cols
    )


def compute_prices(
    sheets: DataFrame, *extra_cols: str, target: str = REPORTING_CURRENCY
) -> DataFrame:
    """Compute each currency's ``price`` in the target currency, for every sheet that has a rate for both."""
    with_target = sheets.withColumn(
        "target_rate", evaluate_once(get_rate(F.lit(target)))
    )
    rates = explode_rates(
        with_target.filter(F.col("target_rate").isNotNull()), "target_rate", *extra_cols
    )
    return rates.select(
        "rate_date",
        "currency",
        (F.col("target_rate") / F.col("rate")).alias("price"),
        *extra_cols
    )


def compute_foreign_prices(sheets: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute SGD prices for all currencies except SGD itself."""
    return compute_prices(sheets, *extra_cols).filter(
        F.col("currency") != REPORTING_CURRENCY
    )


def get_latest_landings(landings: DataFrame) -> DataFrame:
    """Return the latest landing for each file name, with the count of ``landings`` under that name."""
    return _deduplicate_landings_by_name(landings, last_row)


def get_earliest_landings(landings: DataFrame) -> DataFrame:
    """Return the earliest landing for each file name."""
    return _deduplicate_landings_by_name(landings, first_row)


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep files named exactly after a date and use it as their ``rate_date``, ignoring any date in the body."""
    dated = files.withColumn("rate_date", documents.date_in_name(F.col("file_name")))
    return dated.filter(F.col("rate_date").isNotNull())


def build_file_sheets(landings: DataFrame) -> DataFrame:
    """Build a rate sheet from each date's latest file. Dates whose latest file is malformed are omitted."""
    return to_rate_sheets(
        parse_rate_documents(filter_dated_files(get_latest_landings(landings)), "body")
    )


def build_rate_lookup(landings: DataFrame) -> DataFrame:
    """Return the ``build_file_sheets`` result, broadcast if small enough so that joins don't shuffle the ledger.

    The landings are larger but cheaper to measure, so the sheets are measured only if the landings exceed the limit.
    """
    sheets = build_file_sheets(landings)
    return (
        F.broadcast(sheets)
        if is_broadcastable(landings.select("body"))
        else broadcast_if_small(sheets)
    )


def compute_sheet_hashes(sheets: DataFrame) -> DataFrame:
    """Hash the base and rates into a ``sheet_hash`` for each ``txn_date`` that has a sheet."""
    content_hash = F.xxhash64("base", F.sort_array(F.map_entries("rates")))
    return sheets.select(
        F.col("rate_date").alias("txn_date"), content_hash.alias("sheet_hash")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse topic messages. A message is ``readable`` if its document is valid and contains a valid ``rate_date``."""
    parsed = parse_rate_documents(messages, "payload").withColumn(
        "rate_date", iso_date(F.col("stated_date"))
    )
    return parsed.withColumn(
        "readable", F.col("readable") & F.col("rate_date").isNotNull()
    )


def is_live_quote() -> Column:
    """Return whether a parsed message is a same-day quote rather than a correction for an earlier date."""
    return F.col("rate_date") == F.col("sent_at").cast("date")


def get_latest_per_date(messages: DataFrame) -> DataFrame:
    """Return the latest message sent for each ``rate_date``."""
    return _deduplicate_messages_by_date(messages, last_row)


def get_earliest_per_date(messages: DataFrame) -> DataFrame:
    """Return the earliest message sent for each ``rate_date``."""
    return _deduplicate_messages_by_date(messages, first_row)


def build_topic_sheets(messages: DataFrame) -> DataFrame:
    """Build a rate sheet from each date's latest readable message, keeping its ``sent_at`` and ``message_id``."""
    readable = (
        parse_messages(messages)
        .filter("readable")
        .select("rate_date", "payload", *MESSAGE_ORDER)
    )
    return to_rate_sheets(
        parse_rate_documents(get_latest_per_date(readable), "payload"), *MESSAGE_ORDER
    )


def _deduplicate_landings_by_name(
    landings: DataFrame, select_row: Callable[..., Column]
) -> DataFrame:
    selected = select_row(["landing_id", "landed_at", "body"], LANDING_ORDER).alias(
        "chosen"
    )
    per_name = landings.groupBy("file_name").agg(
        selected, F.count("*").alias("landings")
    )
    return per_name.select("file_name", "chosen.*", "landings")


def _deduplicate_messages_by_date(
    messages: DataFrame, select_row: Callable[..., Column]
) -> DataFrame:
    selected = select_row(
        [name for name in messages.columns if name != "rate_date"], MESSAGE_ORDER
    ).alias("chosen")
    return messages.groupBy("rate_date").agg(selected).select("rate_date", "chosen.*")
