"""Anomaly scoring of postings against their account's baseline for amount, currency, counterparty and timing.

Each component is the log-likelihood ratio of the account's most typical posting to the scored one, so the four are
additive. Baselines are leave-one-out (they use the account's *other* legs), so an outlier can't mask itself. Accounts
with few legs are smoothed toward a bank-wide prior.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.operators.conversion import unpivot_sides
from tallyfx.operators.payees import with_channels, with_payees
from tallyfx.operators.skew import lookup_join, salted_join, split_hot_keys
from tallyfx.operators.validation import add_validation_status
from tallyfx.sinks.folders import materialize

ASPECTS = ("amount", "currency", "payee", "timing")

# Weight of the bank-wide prior, as a pseudocount of legs per account.
_PRIOR_LEGS = 5.0
# Variance floor for log amounts: otherwise constant amounts can differ by about 10% without looking anomalous.
_MIN_VARIANCE = 0.01
# For the Student's t distribution, whose heavy tails allow for the occasional large purchase.
_DEGREES_OF_FREEDOM = 20
# Floor for the bank-wide share of a currency or time slot.
_MIN_SHARE = 0.02
# Currency codes are uppercased, so this sentinel can't collide with one.
_MISSING_CURRENCY = "missing"
_PEER_GROUP_KEYS = ["side", "channel"]
_CELL_KEYS = [*_PEER_GROUP_KEYS, "currency", "time_slot"]
# Small enough to sort in memory, so a larger ledger gets more tasks instead of spilling to disk.
_LEGS_PER_TASK = 500_000


def score(postings: DataFrame) -> DataFrame:
    """Return one row per SGD-converted posting with its ``anomaly_score``, four components and ``main_reason``.

    Postings are scored regardless of validation ``status``. The amount component is zero without an SGD value, and the
    currency component is zero without a currency code. A posting with both sides is scored on its withdrawal.
    """
    events = materialize(_build_events(postings))
    hot_events, regular_events = split_hot_keys(events, ["account_id"])
    with_stats = _with_account_stats_by_window(
        regular_events, events.count() // _LEGS_PER_TASK + 1
    )
    if hot_events is not None:
        with_stats = with_stats.unionByName(_with_account_stats_by_join(hot_events))
    with_stats = lookup_join(
        with_stats, materialize(_compute_bank_stats(events)), _CELL_KEYS, ["txn_id"]
    )

    # The share of payees seen only once estimates the probability of a new payee (Good-Turing).
    new_payee_surprisal = F.ln(
        (F.col("account_legs") + 1) / (F.col("one_off_payees") + 1)
    )
    surprisals = {
        "amount": _amount_surprisal(),
        "currency": F.when(F.col("currency") == _MISSING_CURRENCY, 0.0).otherwise(
            _relative_rarity("currency")
        ),
        "payee": new_payee_surprisal / F.col("with_payee"),
        "timing": _relative_rarity("time_slot"),
    }
    components = [F.col(f"{aspect}_surprise") for aspect in ASPECTS]
    named_components = (
        F.struct(col.alias("part"), F.lit(aspect).alias("aspect"))
        for aspect, col in zip(ASPECTS, components)
    )
    return with_stats.withColumns(
        {f"{aspect}_surprise": surprisals[aspect] for aspect in ASPECTS}
    ).select(
        "txn_id",
        "account_id",
        "txn_date",
        "status",
        sum(components).alias("anomaly_score"),
        F.greatest(*named_components)["aspect"].alias("main_reason"),
        *components,
    )


def _build_events(postings: DataFrame) -> DataFrame:
    is_deposit = (F.col("withdrawal_amt") == 0) & (F.col("deposit_amt") != 0)
    is_weekend = (
        F.weekday(F.coalesce("txn_date", F.col("received_at").cast("date"))) >= 5
    ).cast("int")
    # Prune columns first, since resolving payees may trigger a shuffle.
    legs = (
        unpivot_sides(with_channels(add_validation_status(postings)))
        .filter((F.col("side") == "deposit") == is_deposit)
        .select(
            "txn_id",
            "account_id",
            "txn_date",
            "status",
            "side",
            "details",
            "channel",
            F.when(
                F.col("amount") != 0,
                F.nvl(F.trim("currency"), F.lit(_MISSING_CURRENCY)),
            )
            .otherwise("")
            .alias("currency"),
            (4 * is_weekend + F.floor(F.hour("received_at") / 6)).alias("time_slot"),
            F.ln(F.abs("amount_sgd")).alias("size"),
        )
    )
    # Hashing gives postings without a payee a non-null join key.
    return (
        with_payees(legs)
        .withColumn("payee", F.xxhash64("payee_kind", "payee"))
        .drop("details", "payee_kind")
    )


def _with_account_stats_by_window(events: DataFrame, min_partitions: int) -> DataFrame:
    """Add account statistics to each leg using window functions, with a single shuffle on ``account_id``."""
    by_account = events.repartition(
        max(min_partitions, events.sparkSession.sparkContext.defaultParallelism),
        "account_id",
    )
    with_counts = by_account.withColumn(
        "with_payee", _window_sum(F.lit(1), "account_id", "payee")
    ).drop("payee")
    one_off_count = _window_sum((F.col("with_payee") == 1).cast("int"), "account_id")
    return _with_account_stats(with_counts, **_stat_terms()).withColumn(
        "one_off_payees", one_off_count
    )


def _with_account_stats_by_join(events: DataFrame) -> DataFrame:
    """Add account statistics to each leg by aggregating and joining back, for hot accounts too large for one task."""
    # Hashing gives postings without an account a non-null join key.
    account_key = F.xxhash64("account_id")
    keyed_events = events.withColumn("account", account_key)
    payee_counts = materialize(
        keyed_events.groupBy("account", "payee").agg(F.count("*").alias("with_payee"))
    )
    one_off_counts = payee_counts.groupBy("account").agg(
        F.count_if(F.col("with_payee") == 1).alias("one_off_payees")
    )
    cell_stats = _with_account_stats(
        _aggregate_stat_terms(events, "account_id", *_CELL_KEYS),
        **{name: F.col(name) for name in _stat_terms()},
    )
    account_stats = materialize(
        cell_stats.withColumn("account", account_key)
        .drop("account_id", "legs")
        .join(one_off_counts, "account")
    )
    # Join the wide account statistics last so that their columns aren't shuffled with the legs.
    with_counts = salted_join(
        keyed_events, payee_counts, ["account", "payee"], ["txn_id"]
    )
    return lookup_join(
        with_counts, account_stats, ["account", *_CELL_KEYS], ["txn_id"]
    ).drop("account", "payee")


def _with_account_stats(
    df: DataFrame, legs: Column, **amount_terms: Column
) -> DataFrame:
    """Add per-account currency, timing and amount statistics. Rows may be single legs or pre-aggregated."""
    account_window = Window.partitionBy("account_id")
    mode_counts = {
        f"with_usual_{name}": F.max(f"with_{name}").over(account_window)
        for name in ("currency", "time_slot")
    }
    return (
        df.withColumn("with_currency", _window_sum(legs, "account_id", "currency"))
        .withColumn("with_time_slot", _window_sum(legs, "account_id", "time_slot"))
        .withColumns(
            {
                name: _window_sum(term, "account_id", *_PEER_GROUP_KEYS)
                for name, term in amount_terms.items()
            }
        )
        .withColumns({"account_legs": _window_sum(legs, "account_id"), **mode_counts})
    )


def _compute_bank_stats(events: DataFrame) -> DataFrame:
    """Compute the bank-wide baseline for each combination of side, channel, currency and time slot."""
    cell_stats = materialize(_aggregate_stat_terms(events, *_CELL_KEYS))
    total_legs = cell_stats.agg(F.sum("legs")).scalar()
    amount_count = _window_sum("sized", *_PEER_GROUP_KEYS)
    mean = F.try_divide(_window_sum("size_sum", *_PEER_GROUP_KEYS), amount_count)
    return cell_stats.select(
        *_CELL_KEYS,
        (_window_sum("legs", "currency") / total_legs).alias("currency_share"),
        (_window_sum("legs", "time_slot") / total_legs).alias("time_slot_share"),
        mean.alias("bank_mean"),
        (
            F.try_divide(_window_sum("size_squares", *_PEER_GROUP_KEYS), amount_count)
            - mean**2
        ).alias("bank_variance"),
    )


def _stat_terms() -> dict[str, Column]:
    """Return each leg's contribution to the counts, sum and sum of squares used for the baselines."""
    log_amount = F.col("size")
    return {
        "legs": F.lit(1),
        "sized": log_amount.isNotNull().cast("int"),
        "size_sum": log_amount,
        "size_squares": log_amount * log_amount,
    }


def _aggregate_stat_terms(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        *(F.sum(term).alias(name) for name, term in _stat_terms().items())
    )


def _window_sum(col: Column | str, *keys: str) -> Column:
    return F.sum(col).over(Window.partitionBy(*keys))


def _amount_surprisal() -> Column:
    """Return the surprisal of the log amount, given the account's other legs with the same side and channel."""
    log_amount = F.col("size")
    other_count = F.col("sized") - 1
    other_sum = F.col("size_sum") - log_amount
    other_sum_sq = F.col("size_squares") - log_amount * log_amount
    mean = (other_sum + F.col("bank_mean")) / (other_count + 1)
    sum_sq_deviations = F.when(
        other_count > 0, other_sum_sq - other_sum**2 / other_count
    ).otherwise(0.0)
    variance = F.greatest(
        (sum_sq_deviations + F.col("bank_variance"))
        / F.greatest(other_count, F.lit(1)),
        F.lit(_MIN_VARIANCE),
    )
    distance = F.log1p((log_amount - mean) ** 2 / variance / _DEGREES_OF_FREEDOM)
    return F.coalesce((_DEGREES_OF_FREEDOM + 1) / 2 * distance, F.lit(0.0))


def _relative_rarity(feature: str) -> Column:
    """Return the smoothed log frequency ratio of the account's most common currency or time slot to the leg's."""
    pseudocount = _PRIOR_LEGS * F.greatest(f"{feature}_share", F.lit(_MIN_SHARE))
    return F.ln(
        (F.col(f"with_usual_{feature}") - 1 + _PRIOR_LEGS)
        / (F.col(f"with_{feature}") - 1 + pseudocount)
    )
