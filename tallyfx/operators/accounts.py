"""Per-account income and spending metrics, computed from accepted postings converted to SGD.

Every operator first aggregates an account to one row per day or month, with partial aggregation before the shuffle.
Window partition size is therefore bounded by the date range, even for the busiest account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.dates import month_start, month_range
from tallyfx.functions.money import nan_to_null, total
from tallyfx.operators.conversion import is_unconverted, extract_legs, sgd_totals
from tallyfx.operators.skew import salted_join
from tallyfx.schemas import MAIN_CURRENCIES, REPORTING_CURRENCY, SIDES

HALF_A_CENT = 0.005

ACCOUNT_MONTH_SCHEMA = "account_id BIGINT, month_start DATE, txn_count BIGINT, withdrawals_sgd DOUBLE, deposits_sgd DOUBLE"


def filter_has_account(postings: DataFrame) -> DataFrame:
    """Return the postings with a non-null ``account_id``."""
    return postings.filter(F.col("account_id").isNotNull())


def at_last_balance(column: str) -> Column:
    """Return an aggregate that takes ``column`` from the last posting with a balance, by date and then row number.

    The sort key is packed into one number, because a struct would force sort aggregation instead of hash aggregation.
    """
    sort_key = F.expr("unix_date(txn_date) * 100000000000000000000 + txn_id")
    return F.max_by(column, F.when(nan_to_null("balance_amt").isNotNull(), sort_key))


def monthly_statements(postings: DataFrame) -> DataFrame:
    """Return totals and reported opening and closing balances for every month from an account's first to its last."""
    metric_cols = ["txn_count", "unconverted_count", "deposits_sgd", "withdrawals_sgd"]
    active_months = (
        filter_has_account(postings)
        .groupBy("account_id", month_start().alias("active_month"))
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(is_unconverted()).alias("unconverted_count"),
            *sgd_totals(),
            at_last_balance("balance_amt").alias("balance"),
        )
    )
    month_window = Window.partitionBy("account_id").orderBy("active_month")
    with_balances = active_months.withColumns(
        {
            "closing_balance": F.last("balance", ignorenulls=True).over(month_window),
            "opening": F.last("balance", ignorenulls=True).over(
                month_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "quiet_until": F.coalesce(
                F.add_months(F.lead("active_month").over(month_window), -1),
                "active_month",
            ),
        }
    )
    is_active = F.col("month_start") == F.col("active_month")
    return with_balances.withColumn(
        "month_start", F.explode(month_range("active_month", "quiet_until"))
    ).select(
        "account_id",
        "month_start",
        *(
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in metric_cols
        ),
        F.when(is_active, F.col("opening"))
        .otherwise(F.col("closing_balance"))
        .alias("opening_balance"),
        "closing_balance",
    )


def financial_health(postings: DataFrame) -> DataFrame:
    """Compute each account's mean monthly income and spending, and income volatility. Inactive months count as zero."""
    postings = filter_has_account(postings)
    monthly = postings.groupBy("account_id", month_start()).agg(
        *sgd_totals(),
        F.min(nan_to_null("balance_amt")).alias("lowest_balance"),
        F.max("txn_date").alias("last_date"),
    )
    account_stats = monthly.groupBy("account_id").agg(
        (
            F.months_between(F.max("month_start"), F.min("month_start")).cast("int") + 1
        ).alias("month_count"),
        F.count("*").alias("active_months"),
        F.sum("deposits_sgd").alias("deposits"),
        F.sum("withdrawals_sgd").alias("withdrawals"),
        F.var_pop("deposits_sgd").alias("active_variance"),
        F.count_if(F.col("withdrawals_sgd") - F.col("deposits_sgd") > HALF_A_CENT)
        .cast("int")
        .alias("deficit_months"),
        F.min("lowest_balance").alias("lowest_balance"),
        F.max("last_date").alias("last_date"),
    )
    income = F.col("deposits") / F.col("month_count")
    spending = F.col("withdrawals") / F.col("month_count")
    # Use the mixture variance formula to combine the active months with the zero-valued inactive months.
    active_share = F.col("active_months") / F.col("month_count")
    active_mean = F.col("deposits") / F.col("active_months")
    variance = (
        active_share * F.col("active_variance")
        + active_share * (1 - active_share) * active_mean * active_mean
    )
    return account_stats.select(
        "account_id",
        "month_count",
        income.alias("avg_deposits_sgd"),
        spending.alias("avg_withdrawals_sgd"),
        F.when(income > HALF_A_CENT, spending / income).alias("spend_ratio"),
        F.when(income > HALF_A_CENT, F.round(F.sqrt(variance) / income, 4)).alias(
            "deposit_variation"
        ),
        "deficit_months",
        "lowest_balance",
        F.datediff(postings.agg(F.max("txn_date")).scalar(), "last_date").alias(
            "idle_days"
        ),
    )


def rolling_flows(postings: DataFrame) -> DataFrame:
    """Compute rolling 30-day and 90-day SGD flows ending on each day an account was active."""
    daily = (
        filter_has_account(postings)
        .groupBy("account_id", "txn_date")
        .agg(F.count("*").alias("txn_count"), *sgd_totals())
    )
    day_window = Window.partitionBy("account_id").orderBy("day_number")

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(column).over(day_window.rangeBetween(1 - days, 0))

    return daily.withColumn("day_number", F.unix_date("txn_date")).select(
        "account_id",
        "txn_date",
        rolling_sum("txn_count", 30).alias("txn_count_30d"),
        *(
            rolling_sum(f"{side}s_sgd", days).alias(f"{side}s_{days}d")
            for days in (30, 90)
            for side in SIDES
        ),
    )


def monthly_totals(postings: DataFrame) -> DataFrame:
    """Return the posting count and SGD totals for each account and active month."""
    grouped = filter_has_account(postings).groupBy("account_id", month_start())
    return grouped.agg(F.count("*").alias("txn_count"), *sgd_totals())


def reactivations(
    postings: DataFrame, dormant_days: int = 90, observation_days: int = 7
) -> DataFrame:
    """Find reactivations after ``dormant_days`` without money movement, with flows over the first ``observation_days``.

    Include rejected rows in the input: a posting without a currency or a rate still ends a dormant period.
    """
    nonzero_postings = filter_has_account(postings).filter(
        (F.col("withdrawal_amt") != 0) | (F.col("deposit_amt") != 0)
    )
    counts = F.count("*").alias("txn_count"), F.count_if(is_unconverted()).alias(
        "unconverted_count"
    )
    daily = (
        nonzero_postings.filter(F.isnotnull("txn_date"))
        .groupBy("account_id", "txn_date")
        .agg(*counts, *sgd_totals())
    )
    day_window = Window.partitionBy("account_id").orderBy("day_number")
    observation_window = day_window.rangeBetween(0, observation_days - 1)
    candidates = daily.withColumn("day_number", F.unix_date("txn_date")).select(
        "account_id",
        F.col("txn_date").alias("reactivated_on"),
        (F.col("day_number") - F.lag("day_number").over(day_window) - 1).alias(
            "quiet_days"
        ),
        *(
            F.sum(name).over(observation_window).alias(name)
            for name in daily.columns[2:]
        ),
    )
    return candidates.filter(F.col("quiet_days") >= dormant_days)


def currency_mix(postings: DataFrame) -> DataFrame:
    """Compute the share of each account's SGD turnover in each main currency and in all others combined."""
    per_currency = (
        extract_legs(filter_has_account(postings))
        .filter(F.col("amount_sgd").isNotNull())
        .groupBy("account_id", "currency")
        .agg(
            F.sum(F.abs("amount_sgd")).alias("turnover"),
            F.count("*").alias("leg_count"),
        )
    )

    def turnover_share(condition: Column) -> Column:
        return F.try_divide(
            total(F.when(condition, F.col("turnover"))), F.sum("turnover")
        )

    currency = F.col("currency")
    return per_currency.groupBy("account_id").agg(
        F.sum("turnover").alias("turnover_sgd"),
        *(
            turnover_share(currency == code).alias(f"{code.lower()}_share")
            for code in ("SGD", "USD", "INR", "EUR", "GBP")
        ),
        turnover_share(~currency.isin(*MAIN_CURRENCIES)).alias("other_share"),
        F.count("*").cast("int").alias("currency_count"),
        _most_frequent_currency("leg_count").alias("main_currency"),
    )


def foreign_trips(
    postings: DataFrame, max_gap_days: int = 5, min_withdrawals: int = 3
) -> DataFrame:
    """Sessionize withdrawals by account and currency, excluding the currency the account withdraws most often."""
    daily = (
        filter_has_account(postings)
        .filter(F.col("withdrawal_amt") > 0)
        .groupBy(
            "account_id", F.col("withdrawal_currency").alias("currency"), "txn_date"
        )
        .agg(
            F.count("*").alias("withdrawal_count"),
            F.sum("withdrawal_sgd").alias("spent_sgd"),
        )
    )
    currency_window = Window.partitionBy("account_id", "currency")
    day_window = currency_window.orderBy("txn_date")
    is_after_gap = (
        F.datediff("txn_date", F.lag("txn_date").over(day_window)) > max_gap_days
    )
    # Repartition by account so that all the windows and the aggregation below share one shuffle.
    sessions = (
        daily.repartition("account_id")
        .withColumn("after_gap", is_after_gap)
        .withColumn("run", F.count_if("after_gap").over(day_window))
        .groupBy("account_id", "currency", "run")
        .agg(
            F.min("txn_date").alias("start_date"),
            F.max("txn_date").alias("end_date"),
            F.sum("withdrawal_count").alias("withdrawal_count"),
            total("spent_sgd").alias("spent_sgd"),
        )
    )
    return (
        sessions.withColumn("uses", F.sum("withdrawal_count").over(currency_window))
        .withColumn(
            "home_currency",
            _most_frequent_currency("uses").over(Window.partitionBy("account_id")),
        )
        .filter(
            (F.col("currency") != F.col("home_currency"))
            & (F.col("withdrawal_count") >= min_withdrawals)
        )
        .select(
            "account_id",
            "currency",
            "start_date",
            "end_date",
            "home_currency",
            "withdrawal_count",
            "spent_sgd",
        )
    )


def applicant_histories(
    applications: DataFrame, postings: DataFrame, lookback_days: int = 180
) -> DataFrame:
    """Add point-in-time account metrics over the last ``lookback_days``, as of the start of each application date.

    Avoids joining applications to postings. Postings are added to the account's running totals the day after they are
    both dated and received, and subtracted when they expire. Each application takes the running totals on its date.
    """
    count_cols = ["txn_count", "foreign_count", "overdrawn_count"]
    amount_cols = ["deposits_sgd", "withdrawals_sgd"]
    application_dates = (
        filter_has_account(applications)
        .select("account_id", F.col("applied_on").alias("day"))
        .distinct()
    )
    deltas = _history_changes(postings, lookback_days, count_cols, amount_cols)
    timeline = deltas.unionByName(
        application_dates.withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    running_window = Window.partitionBy("account_id").orderBy("day")
    latest = F.max("balance").over(running_window)
    histories = timeline.select(
        "account_id",
        F.col("day").alias("applied_on"),
        "asked",
        *(F.sum(name).over(running_window).alias(name) for name in count_cols),
        *(
            F.sum(name).over(running_window).cast("double").alias(name)
            for name in amount_cols
        ),
        F.when(
            F.datediff("day", latest["txn_date"]) <= lookback_days,
            latest["balance_amt"],
        ).alias("last_balance"),
    )
    snapshots = histories.filter("asked").drop("asked")
    enriched = salted_join(
        applications,
        snapshots,
        ["account_id", "applied_on"],
        ["application_id"],
        "left",
    )
    return enriched.fillna(0, count_cols + amount_cols)


def _history_changes(
    postings: DataFrame,
    lookback_days: int,
    count_cols: list[str],
    amount_cols: list[str],
) -> DataFrame:
    """Return the deltas to each account's running totals by ``day``. Amounts are decimals so they cancel exactly."""
    is_foreign_withdrawal, is_foreign_deposit = (
        (F.col(f"{side}_amt") != 0) & (F.col(f"{side}_currency") != REPORTING_CURRENCY)
        for side in SIDES
    )
    expiry_date = F.date_add("txn_date", lookback_days + 1)
    daily = (
        filter_has_account(postings)
        .withColumn(
            "enters_on",
            F.date_add(F.greatest("txn_date", F.col("received_at").cast("date")), 1),
        )
        .filter(F.col("enters_on") < expiry_date)
        .groupBy("account_id", "txn_date", "enters_on")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(is_foreign_withdrawal | is_foreign_deposit).alias(
                "foreign_count"
            ),
            F.count_if(F.col("balance_amt") < 0).alias("overdrawn_count"),
            *sgd_totals(),
            F.max(_id_if_balance()).alias("txn_id"),
            F.max_by("balance_amt", _id_if_balance()).alias("balance_amt"),
        )
        .withColumns(
            {name: F.col(name).cast("decimal(38, 15)") for name in amount_cols}
        )
    )
    balance = F.when(
        F.col("txn_id").isNotNull(), F.struct("txn_date", "txn_id", "balance_amt")
    )
    return daily.withColumn("enters", F.explode(F.lit([True, False]))).select(
        "account_id",
        F.when(F.col("enters"), F.col("enters_on")).otherwise(expiry_date).alias("day"),
        *(
            F.when(F.col("enters"), F.col(name)).otherwise(-F.col(name)).alias(name)
            for name in count_cols + amount_cols
        ),
        F.when(F.col("enters"), balance).alias("balance"),
    )


def _id_if_balance() -> Column:
    return F.when(nan_to_null("balance_amt").isNotNull(), F.col("txn_id"))


def _most_frequent_currency(count_col: str) -> Column:
    return F.min_by("currency", F.struct(-F.col(count_col), "currency"))
