"""Data quality checks on exchange rates: missing rates, malformed files, price jumps and source reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.documents import date_in_name, is_usable
from tallyfx.functions.money import get_rate
from tallyfx.operators.calendar import date_spine_from_column
from tallyfx.operators.conversion import extract_legs, join_daily_rates
from tallyfx.operators.rates import (
    filter_dated_files,
    compute_foreign_prices,
    get_latest_landings,
    parse_rate_documents,
)
from tallyfx.schemas import MAIN_CURRENCIES


def summarize_unmatched_legs(postings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Summarize accepted legs with no matching rate by date and raw currency code, with the gross amount and reason."""
    volumes = (
        extract_legs(postings)
        .groupBy("txn_date", "currency")
        .agg(
            F.count("*").alias("leg_count"),
            F.sum(F.abs("amount")).alias("gross_amount"),
        )
    )
    reason = (
        F.when(F.col("rates").isNull(), "no_document")
        .when(get_rate(F.trim(F.upper("currency"))).isNotNull(), "spelling")
        .otherwise("no_rate")
    )
    unmatched = join_daily_rates(volumes, sheets).filter(
        get_rate(F.col("currency")).isNull()
    )
    return unmatched.select(*volumes.columns, reason.alias("reason"))


def find_dates_without_rates(ledger: DataFrame, landings: DataFrame) -> DataFrame:
    """Return dates in the ledger's range without rates, with the affected row count and the gap's start and length."""
    daily_counts = ledger.groupBy(F.col("txn_date").alias("rate_date")).agg(
        F.count("*").alias("ledger_rows")
    )
    files = parse_rate_documents(
        filter_dated_files(get_latest_landings(landings)), "body"
    ).select("rate_date", "readable")
    missing_dates = (
        date_spine_from_column(daily_counts, "rate_date")
        .join(files, "rate_date", "left")
        .filter(~F.col("readable").eqNullSafe(True))
        .join(daily_counts, "rate_date", "left")
    )
    # Gaps and islands: consecutive dates share a gap key. With one row per date, an unpartitioned window is cheap.
    keyed = missing_dates.withColumn(
        "gap", F.date_sub("rate_date", F.row_number().over(Window.orderBy("rate_date")))
    )
    gap_window = Window.partitionBy("gap")
    return keyed.select(
        "rate_date",
        F.when(F.col("readable").isNull(), "no_file")
        .otherwise("unreadable")
        .alias("reason"),
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        F.min("rate_date").over(gap_window).alias("gap_start"),
        F.count("*").over(gap_window).cast("int").alias("gap_days"),
    )


def audit_landings(landings: DataFrame) -> DataFrame:
    """Validate each landed file's name and structure and, if it is readable, its date and rate values."""
    latest = get_latest_landings(landings).select(
        "landing_id", F.lit(True).alias("is_newest")
    )
    files = parse_rate_documents(landings, "body").withColumn(
        "rate_date", date_in_name(F.col("file_name"))
    )
    is_dated = F.col("rate_date").isNotNull()
    document_date = F.col("stated_date")
    date_check = (
        F.when(document_date.isNull(), "absent")
        .when(document_date == F.col("rate_date").cast("string"), "equal")
        .otherwise("different")
    )
    invalid_codes = F.filter("listed", lambda entry: ~is_usable(entry["value"]))["key"]
    missing_codes = F.array_except(
        F.lit(list(MAIN_CURRENCIES)), F.array_append(F.col("listed.key"), F.col("base"))
    )
    checks = {
        "date_check": date_check,
        "listed_count": F.size("listed"),
        "invalid_codes": _format_code_list(invalid_codes),
        "lacking_codes": _format_code_list(missing_codes),
    }
    return files.join(latest, "landing_id", "left").select(
        "landing_id",
        "file_name",
        F.when(~is_dated, "ignored")
        .when(F.col("readable"), "readable")
        .otherwise("unreadable")
        .alias("status"),
        (is_dated & F.col("is_newest").isNotNull()).alias("is_current"),
        *(
            F.when(is_dated & F.col("readable"), check).alias(name)
            for name, check in checks.items()
        ),
    )


def compute_volatility(
    sheets: DataFrame, days: int = 30, jump_threshold: float = 0.05
) -> DataFrame:
    """Compute each currency's daily log return against SGD, its trailing standard deviation and a price jump flag."""
    window = Window.partitionBy("currency").orderBy(F.unix_date("rate_date"))
    return (
        compute_foreign_prices(sheets)
        .withColumnRenamed("price", "sgd_price")
        .withColumn(
            "log_return",
            F.ln(F.try_divide("sgd_price", F.lag("sgd_price").over(window))),
        )
        .withColumn(
            f"volatility_{days}d",
            F.stddev_samp("log_return").over(window.rangeBetween(1 - days, 0)),
        )
        .withColumn("is_jump", (F.abs("log_return") > jump_threshold).eqNullSafe(True))
    )


def reconcile_prices(
    file_sheets: DataFrame, topic_sheets: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile the two rate sources on SGD prices, which are comparable even when their base currencies differ."""
    from_files = compute_foreign_prices(file_sheets).withColumnRenamed(
        "price", "file_price"
    )
    from_topic = compute_foreign_prices(topic_sheets).withColumnRenamed(
        "price", "topic_price"
    )
    file_price = F.col("file_price")
    topic_price = F.col("topic_price")
    match_status = (
        F.when(topic_price.isNull(), "file_only")
        .when(file_price.isNull(), "topic_only")
        .when(F.abs(topic_price - file_price) > tolerance * file_price, "differs")
        .otherwise("agrees")
    )
    return from_files.join(from_topic, ["rate_date", "currency"], "full").withColumn(
        "verdict", match_status
    )


def _format_code_list(codes: Column) -> Column:
    return F.array_join(F.sort_array(codes), ",")
