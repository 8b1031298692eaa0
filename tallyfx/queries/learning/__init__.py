"""Prediction and clustering models trained on the ledger. Where a cutoff date applies, later labels are held out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.models import (
    anomalies,
    categories,
    credit,
    currency_guess,
    demand,
    segments,
)
from tallyfx.operators import payees
from tallyfx.operators.accounts import applicant_histories
from tallyfx.queries.shared import load_sgd_ledger, load_sgd_postings
from tallyfx.sinks.folders import ScratchFolder, materialize
from tallyfx.sources.inputs import InputReader

LABELS_BEFORE = date(2025, 3, 1)
LAST_MONTH = (date(2025, 6, 1), date(2025, 6, 30))


def loan_default_model(
    spark: SparkSession, data_dir: str, train_before: date = LABELS_BEFORE
) -> DataFrame:
    """Train on loan applications before ``train_before`` and predict the default probability of later ones."""
    histories = materialize(
        applicant_histories(
            InputReader(spark, data_dir).applications(),
            load_sgd_postings(spark, data_dir),
        )
    )
    model_path = ScratchFolder.for_run(spark, "credit-model").path
    credit.train(histories.filter(F.col("applied_on") < train_before), model_path)
    predictions = credit.score(
        histories.filter(F.col("applied_on") >= train_before), model_path
    )
    return predictions.select(
        "application_id", "account_id", "defaulted", "default_probability"
    )


def categorize_transactions(
    spark: SparkSession, data_dir: str, train_before: date = LABELS_BEFORE
) -> DataFrame:
    """Train on hand-labelled postings before ``train_before`` and predict a category for every ledger row."""
    inputs = InputReader(spark, data_dir)
    model_path = ScratchFolder.for_run(spark, "category-model").path
    has_label = F.col("category").isNotNull()
    dataset_split = (
        F.when(has_label & (F.col("txn_date") < train_before), "train")
        .when(has_label & (F.col("txn_date") >= train_before), "test")
        .otherwise("none")
    )
    ledger = inputs.ledger()
    labels = categories.get_unanimous_labels(inputs.judgements())
    categories.train(
        ledger.filter(F.col("txn_date") < train_before).join(labels, "txn_id"),
        model_path,
    )
    predictions = categories.predict(ledger, model_path).join(labels, "txn_id", "left")
    return predictions.select(
        "txn_id", dataset_split.alias("label_use"), "predicted_category"
    )


def suggest_missing_currency(
    spark: SparkSession, data_dir: str, learn_before: date = LAST_MONTH[0]
) -> DataFrame:
    """Suggest the most likely currency for each amount missing one, to help staff correct rejected rows."""
    return currency_guess.suggest_currencies(
        InputReader(spark, data_dir).ledger(), learn_before
    )


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by activity, SGD volume and foreign-currency usage."""
    return segments.segment(
        segments.account_activity(load_sgd_postings(spark, data_dir))
    )


def forecast_currency_demand(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = LAST_MONTH
) -> DataFrame:
    """Forecast a period's daily withdrawals in each main currency, valued in SGD, using only earlier data."""
    return demand.forecast(
        demand.daily_demand(load_sgd_postings(spark, data_dir)), *period
    )


def learn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ledger row by its deviation from the account's typical amounts, currencies, payees and timing."""
    return anomalies.score(load_sgd_ledger(spark, data_dir))


def resolve_payee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every ledger row to a canonical payee name, handling truncated, misspelled and annotated descriptions."""
    return payees.with_payees(
        InputReader(spark, data_dir).ledger().select("txn_id", "details")
    )


def payee_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum SGD withdrawals across all accounts by resolved payee."""
    withdrawals = load_sgd_postings(spark, data_dir).filter(
        F.col("withdrawal_amt") != 0
    )
    resolved = payees.with_payees(
        withdrawals.select("txn_id", "account_id", "details", "withdrawal_sgd")
    )
    return payees.spending_by_payee(resolved)
