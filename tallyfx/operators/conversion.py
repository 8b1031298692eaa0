"""Currency conversion of postings at the exchange rates of their transaction date.

A single join attaches the date's full rate sheet, which provides the rates for both sides and the target. Each date
has at most one sheet, so the join never drops or duplicates rows. All operators also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.money import nan_to_null, get_rate, total, preserve_zero_amount
from tallyfx.schemas import MAIN_CURRENCIES, REPORTING_CURRENCY, SIDES


def join_daily_rates(df: DataFrame, rate_sheets: DataFrame) -> DataFrame:
    """Left join the rate sheets on ``txn_date``. The added columns are null for dates without a sheet."""
    # Spark map lookups are linear scans, so put the most common currencies first.
    main_rates = F.map_filter("rates", lambda code, _: code.isin(*MAIN_CURRENCIES))
    other_rates = F.map_filter("rates", lambda code, _: ~code.isin(*MAIN_CURRENCIES))
    lookup = rate_sheets.withColumn(
        "rates", F.map_concat(main_rates, other_rates)
    ).withColumnRenamed("rate_date", "txn_date")
    return df.join(lookup, "txn_date", "left")


def to_base(
    postings: DataFrame, rate_sheets: DataFrame, uppercase_codes: bool = False
) -> DataFrame:
    """Add the day's ``base`` currency, each side's rate and each side's amount in the base currency.

    Currency codes are case-sensitive unless ``uppercase_codes`` is set. A non-zero amount without a rate becomes null.
    """
    rates, amounts = {}, {}
    for side in SIDES:
        amount = F.col(f"{side}_amt")
        code = F.col(f"{side}_currency")
        rates[f"{side}_rate"] = get_rate(F.upper(code) if uppercase_codes else code)
        amounts[f"normalized_{side}"] = preserve_zero_amount(
            amount, F.try_divide(amount, F.col(f"{side}_rate"))
        )
    return (
        join_daily_rates(postings, rate_sheets)
        .withColumns(rates)
        .withColumns(amounts)
        .drop("rates")
    )


def to_currency(
    postings: DataFrame, rate_sheets: DataFrame, target: str = REPORTING_CURRENCY
) -> DataFrame:
    """Upper-case the currency codes and add each side's amount in the target currency, e.g. ``withdrawal_sgd``.

    A non-zero amount converts to null unless its date has rates for both its currency and the target.
    """
    amounts = {}
    for side in SIDES:
        amount = F.col(f"{side}_amt")
        cross_rate = F.try_divide("target_rate", get_rate(F.col(f"{side}_currency")))
        amounts[f"{side}_{target.lower()}"] = preserve_zero_amount(
            amount, amount * cross_rate
        )
    lookup = rate_sheets.withColumn("target_rate", get_rate(F.lit(target.upper())))
    return (
        join_daily_rates(uppercase_currency_codes(postings), lookup)
        .withColumns(amounts)
        .drop("base", "rates", "target_rate")
    )


def convert(
    postings: DataFrame, rate_sheets: DataFrame, target: str | None = None
) -> DataFrame:
    """Convert postings to the target currency, or to each day's base currency if no target is given."""
    return (
        to_currency(postings, rate_sheets, target)
        if target
        else to_base(postings, rate_sheets)
    )


def convert_amounts(
    df: DataFrame,
    rate_sheets: DataFrame,
    amount_col: str,
    currency_col: str,
    date_col: str,
    strict: bool = False,
) -> DataFrame:
    """Convert an arbitrary amount column to each date's base currency, matching currency codes case-insensitively.

    Adds ``normalized_amount`` and ``failure``, which is ``unknown_date`` or ``unknown_currency`` when the rate lookup
    fails, even for a zero amount. With ``strict``, the job instead raises an error identifying the failed lookup.
    """
    lookup = rate_sheets.select(
        F.col("rate_date").alias("_rate_date"), F.col("rates").alias("_rates")
    )
    rate = get_rate(F.upper(currency_col), "_rates")
    failure = F.when(F.col("_rates").isNull(), "unknown_date").when(
        rate.isNull(), "unknown_currency"
    )
    joined = df.join(lookup, F.col(date_col) == F.col("_rate_date"), "left")
    if strict:
        message = F.format_string(
            "%s: no rate for %s on %s",
            failure,
            F.col(currency_col),
            F.col(date_col).cast("string"),
        )
        # Assert in a filter so that column pruning cannot remove the check.
        joined = joined.filter(F.assert_true(failure.isNull(), message).isNull())
    converted = joined.withColumns(
        {"normalized_amount": F.try_divide(F.col(amount_col), rate), "failure": failure}
    )
    return converted.drop("_rate_date", "_rates")


def uppercase_currency_codes(postings: DataFrame) -> DataFrame:
    """Upper-case both currency codes, without trimming them."""
    return postings.withColumns(
        {f"{side}_currency": F.upper(f"{side}_currency") for side in SIDES}
    )


def unpivot_sides(postings: DataFrame) -> DataFrame:
    """Unpivot each posting into two rows with ``side``, ``amount``, ``currency`` and, if converted, ``amount_sgd``."""

    def build_side_struct(side: str) -> Column:
        sgd_fields = (
            [F.col(f"{side}_sgd").alias("amount_sgd")]
            if f"{side}_sgd" in postings.columns
            else []
        )
        amount = nan_to_null(f"{side}_amt").alias("amount")
        currency = F.col(f"{side}_currency").alias("currency")
        return F.struct(F.lit(side).alias("side"), amount, currency, *sgd_fields)

    return postings.select("*", F.inline(F.array(*map(build_side_struct, SIDES))))


def extract_legs(postings: DataFrame) -> DataFrame:
    """Return one row per posting side with a non-zero amount."""
    return unpivot_sides(postings).filter(F.col("amount") != 0)


def is_unconverted() -> Column:
    """Return whether a posting's SGD amount is null on either side."""
    return F.col("withdrawal_sgd").isNull() | F.col("deposit_sgd").isNull()


def sgd_totals() -> list[Column]:
    """Return aggregate expressions for the ``withdrawals_sgd`` and ``deposits_sgd`` totals."""
    return [total(f"{side}_sgd").alias(f"{side}s_sgd") for side in SIDES]
