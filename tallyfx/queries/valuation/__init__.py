"""Valuation queries: conversion at alternative rates, currency positions and FX gains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.operators import valuation
from tallyfx.operators.conversion import (
    convert_amounts,
    unpivot_sides,
    uppercase_currency_codes,
)
from tallyfx.operators.rates import build_file_sheets, build_rate_lookup
from tallyfx.operators.validation import filter_accepted
from tallyfx.queries.shared import load_sgd_postings
from tallyfx.sources.inputs import InputReader


def strict_currency_conversion(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert every non-null amount, valid or not. Report each failed rate lookup, or raise if ``strict`` is set."""
    inputs = InputReader(spark, data_dir)
    amounts_df = unpivot_sides(uppercase_currency_codes(inputs.ledger())).filter(
        F.col("amount").isNotNull()
    )
    converted_df = convert_amounts(
        amounts_df,
        build_rate_lookup(inputs.landings()),
        "amount",
        "currency",
        "txn_date",
        strict,
    )
    return converted_df.select(
        "txn_id", "side", "amount", "currency", "normalized_amount", "failure"
    )


def normalize_with_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount to SGD at the last known rate within three days, and report that rate's age."""
    inputs = InputReader(spark, data_dir)
    return valuation.convert_at_last_known_rate(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )


def normalize_at_arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount to SGD at the intraday rate as of its row's arrival time."""
    inputs = InputReader(spark, data_dir)
    return valuation.convert_at_arrival_rate(
        filter_accepted(inputs.ledger()), inputs.messages()
    )


def value_date_fx_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FX gain or loss between transaction date and value date, by month and currency."""
    inputs = InputReader(spark, data_dir)
    return valuation.compute_settlement_differences(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running net position in each currency and its SGD value."""
    inputs = InputReader(spark, data_dir)
    return valuation.compute_exposure(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )


def constant_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue monthly volumes at the previous month's average rates, to separate volume changes from FX effects."""
    inputs = InputReader(spark, data_dir)
    return valuation.compute_constant_currency_volumes(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )


def realized_fx_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's realized SGD proceeds and FIFO cost basis on foreign currency."""
    return valuation.compute_fifo_gains(load_sgd_postings(spark, data_dir))


def month_end_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue the net position in each foreign currency at month end, to book the unrealized gain or loss."""
    inputs = InputReader(spark, data_dir)
    return valuation.compute_revaluation(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )


def exchange_deal_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bank's margin on customer FX deals relative to the daily rates, by month and currency pair."""
    return valuation.compute_exchange_margins(load_sgd_postings(spark, data_dir))


def account_fx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day value at risk (VaR) of each account's FX positions by historical simulation."""
    inputs = InputReader(spark, data_dir)
    return valuation.compute_value_at_risk(
        filter_accepted(inputs.ledger()), build_file_sheets(inputs.landings())
    )
