"""Prediction of an amount's most likely currency, using count-based naive Bayes.

There are three features. The implied exchange rate (the change in the account's SGD balance divided by the amount) is
close to the currency's SGD rate. The amount's magnitude depends on its channel and currency. Finally, each account
tends to reuse the same currencies.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyfx.functions.money import fill_missing_amount, nan_to_null
from tallyfx.operators.conversion import extract_legs, uppercase_currency_codes
from tallyfx.operators.integrity import POSTING_ORDER
from tallyfx.operators.payees import with_channels
from tallyfx.operators.skew import OrderedBlocks, KeySalter
from tallyfx.schemas import MAIN_CURRENCIES, MONEY_FIELDS
from tallyfx.sinks.folders import materialize

_FEATURES = ("implied_price", "size", "account")
# Smoothing pseudocount per feature value, split according to the overall currency distribution.
_PRIOR_WEIGHT = 2.0


def suggest_currencies(ledger: DataFrame, cutoff_date: date) -> DataFrame:
    """Suggest one of the main currencies, with a ``confidence``, for every amount without a currency code.

    Codes dated on or after ``cutoff_date`` are held out from training. Their amounts also get suggestions, with
    ``kind`` set to ``test``, so that accuracy can be measured.
    """
    features_df = materialize(_extract_features(ledger))
    is_known = F.col("currency").isin(*MAIN_CURRENCIES)
    train_df = features_df.filter(is_known & (F.col("txn_date") < cutoff_date))
    kind = F.when(F.col("currency").isNull(), "missing").when(
        is_known & (F.col("txn_date") >= cutoff_date), "test"
    )
    inference_df = features_df.select(
        "txn_id", "side", kind.alias("kind"), *_FEATURES
    ).filter(F.col("kind").isNotNull())

    counts = dict(train_df.groupBy("currency").count().collect())
    smoothed_total = sum(counts.values()) + len(MAIN_CURRENCIES)
    prior = {
        code: (counts.get(code, 0) + 1) / smoothed_total for code in MAIN_CURRENCIES
    }
    salters = {feature: KeySalter(inference_df, [feature]) for feature in _FEATURES}
    scores = inference_df.withColumns(
        {code: F.lit(probability) for code, probability in prior.items()}
    )
    for feature, salter in salters.items():
        scores = salter.join(
            scores, _compute_lifts(train_df, feature, prior), ["txn_id"], "left"
        )
        scores = scores.withColumns(
            {
                code: F.col(code) * F.coalesce(f"lift.{code}", F.lit(1.0))
                for code in prior
            }
        )
        scores = scores.drop("lift")

    best = F.greatest(
        *(
            F.struct(F.col(code).alias("odds"), F.lit(code).alias("code"))
            for code in prior
        )
    )
    confidence = (best["odds"] / reduce(add, map(F.col, prior))).alias("confidence")
    return scores.select(
        "txn_id", "side", "kind", best["code"].alias("suggested_currency"), confidence
    )


def _extract_features(ledger: DataFrame) -> DataFrame:
    required_cols = (
        "account_id",
        *POSTING_ORDER,
        "channel",
        *MONEY_FIELDS,
        "balance_amt",
    )
    postings = with_channels(uppercase_currency_codes(ledger)).select(*required_cols)
    is_orderable = F.col("account_id").isNotNull() & F.col("txn_date").isNotNull()

    def compute_balance_delta(account_window: WindowSpec) -> dict[str, Column]:
        return {
            "step": nan_to_null(
                F.col("balance_amt") - F.lag("balance_amt").over(account_window)
            )
        }

    with_deltas = OrderedBlocks(
        postings.filter(is_orderable), ["account_id"], POSTING_ORDER
    ).looking_back(1, compute_balance_delta)
    is_one_sided = (fill_missing_amount("withdrawal_amt") == 0) | (
        fill_missing_amount("deposit_amt") == 0
    )
    # Log-scale buckets: 2% wide for the implied rate, a factor of 1.6 for the amount.
    rate_bucket = F.floor(50 * F.ln(F.abs(F.try_divide("step", "amount"))))
    amount_bucket = F.floor(2 * F.ln(F.abs("amount")))
    return extract_legs(
        with_deltas.unionByName(
            postings.filter(~is_orderable), allowMissingColumns=True
        )
    ).select(
        "txn_id",
        "txn_date",
        "side",
        "currency",
        F.xxhash64(F.when(is_one_sided, rate_bucket)).alias("implied_price"),
        F.xxhash64("channel", "side", amount_bucket).alias("size"),
        F.xxhash64("account_id", "side").alias("account"),
    )


def _compute_lifts(
    train_df: DataFrame, feature: str, prior: dict[str, float]
) -> DataFrame:
    """Compute each currency's smoothed lift over its prior, per feature value."""

    def compute_lift(code: str) -> Column:
        match_count = F.count_if(F.col("currency") == code)
        return (
            (match_count / prior[code] + _PRIOR_WEIGHT) / (F.count("*") + _PRIOR_WEIGHT)
        ).alias(code)

    return train_df.groupBy(feature).agg(
        F.struct(*map(compute_lift, prior)).alias("lift")
    )
