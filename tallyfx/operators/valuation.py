"""Valuation at rates other than the transaction date's, and the FX gains caused by rate movements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.dates import ledger_date, month_start, month_range
from tallyfx.functions.money import cross_rate, side_total, to_cents, total
from tallyfx.functions.rows import evaluate_once
from tallyfx.operators.conversion import (
    is_unconverted,
    extract_legs,
    join_daily_rates,
    uppercase_currency_codes,
)
from tallyfx.operators.rates import (
    MESSAGE_ORDER,
    compute_foreign_prices,
    is_live_quote,
    compute_prices,
    parse_messages,
    to_rate_sheets,
)
from tallyfx.operators.reports import compute_daily_volumes
from tallyfx.operators.skew import OrderedBlocks, broadcast_if_small
from tallyfx.schemas import REPORTING_CURRENCY
from tallyfx.sinks.folders import materialize


def convert_at_last_known_rate(
    postings: DataFrame, sheets: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Convert each leg to SGD at its currency's latest price that is at most ``max_age_days`` older than the leg.

    Prices are forward-filled on the small rate table, so the ledger needs only an equi-join.
    """
    filled_prices = (
        compute_prices(sheets)
        .withColumn(
            "txn_date",
            F.explode(F.sequence("rate_date", F.date_add("rate_date", max_age_days))),
        )
        .groupBy("txn_date", "currency")
        .agg(
            F.max("rate_date").alias("rate_date"),
            F.max_by("price", "rate_date").alias("price"),
        )
    )
    priced = extract_legs(uppercase_currency_codes(postings)).join(
        broadcast_if_small(filled_prices), ["txn_date", "currency"], "left"
    )
    return priced.select(
        "txn_id",
        "side",
        "currency",
        "rate_date",
        F.datediff("txn_date", "rate_date").alias("age_days"),
        (F.col("amount") * F.col("price")).alias("amount_sgd"),
    )


def convert_at_arrival_rate(postings: DataFrame, messages: DataFrame) -> DataFrame:
    """Convert each leg to SGD at its currency's latest live quote sent at or before the row was received.

    This as-of join never joins legs to quotes directly. Both are unioned into one timeline per currency and the
    latest quote is forward-filled. High-volume currencies are split into time blocks to avoid skew.
    """
    sheets = materialize(
        to_rate_sheets(
            parse_messages(messages.distinct()).filter(is_live_quote()), *MESSAGE_ORDER
        )
    )
    quotes = compute_prices(sheets, *MESSAGE_ORDER).select(
        "currency",
        F.col("sent_at").alias("time"),
        F.lit(False).alias("is_leg"),
        F.col("message_id").alias("id"),
        F.struct(*MESSAGE_ORDER, "price").alias("quote"),
    )
    legs = extract_legs(uppercase_currency_codes(postings)).select(
        "currency",
        F.col("received_at").alias("time"),
        F.lit(True).alias("is_leg"),
        F.col("txn_id").alias("id"),
        "side",
        "amount",
    )
    timeline = OrderedBlocks(
        quotes.unionByName(legs, allowMissingColumns=True),
        ["currency"],
        ["time", "is_leg", "id"],
    )
    return (
        timeline.running(timeline.rows, latest=(F.max, F.col("quote")))
        .filter("is_leg")
        .select(
            F.col("id").alias("txn_id"),
            "side",
            "currency",
            "latest.message_id",
            "latest.sent_at",
            (F.col("amount") * F.col("latest.price")).alias("amount_sgd"),
        )
    )


def compute_settlement_differences(postings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compare the SGD value of legs at booking and at settlement, per month and foreign currency."""
    settled_other_day = postings.withColumn(
        "value_date", evaluate_once(ledger_date(F.col("value_date")))
    ).filter(F.col("value_date") != F.col("txn_date"))
    flows = (
        extract_legs(uppercase_currency_codes(settled_other_day))
        .filter(F.col("currency") != REPORTING_CURRENCY)
        .groupBy("txn_date", "value_date", "currency")
        .agg(F.sum(_signed_amount()).alias("amount"), F.count("*").alias("leg_count"))
    )
    daily_prices = compute_prices(sheets)
    return (
        flows.join(
            daily_prices.toDF("txn_date", "currency", "booked_price"),
            ["txn_date", "currency"],
        )
        .join(
            daily_prices.toDF("value_date", "currency", "settled_price"),
            ["value_date", "currency"],
        )
        .groupBy(month_start(), "currency")
        .agg(
            F.sum("leg_count").alias("leg_count"),
            F.sum(F.col("amount") * F.col("booked_price")).alias("booked_sgd"),
            F.sum(F.col("amount") * F.col("settled_price")).alias("settled_sgd"),
        )
        .withColumn("fx_gain_sgd", F.col("settled_sgd") - F.col("booked_sgd"))
    )


def compute_exposure(postings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute each currency's daily flows and running net position, exact to the cent, and the position's SGD value."""
    cents = to_cents(F.col("amount"))
    inflow = F.col("inflow")
    outflow = F.col("outflow")
    daily_flows = (
        extract_legs(uppercase_currency_codes(postings))
        .groupBy("currency", "txn_date")
        .agg(
            side_total("deposit", cents).alias("inflow"),
            side_total("withdrawal", cents).alias("outflow"),
        )
    )
    net = F.sum((inflow - outflow).cast("decimal(20, 0)")).over(
        Window.partitionBy("currency").orderBy("txn_date")
    )
    positions = daily_flows.withColumn("net_position", (net / 100).cast("double"))
    positions = positions.withColumns(
        {"inflow": inflow / 100, "outflow": outflow / 100}
    )
    value = F.col("net_position") * cross_rate(F.col("currency"))
    return join_daily_rates(positions, sheets).select(
        *positions.columns, value.alias("position_sgd")
    )


def compute_constant_currency_volumes(
    postings: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Compute monthly SGD volumes at actual and prior-month average rates, along with the prior month's volume."""
    daily_prices = compute_prices(sheets)
    monthly = (
        compute_daily_volumes(postings)
        .join(
            daily_prices.withColumnRenamed("rate_date", "txn_date"),
            ["txn_date", "currency"],
        )
        .groupBy(month_start(), "side", "currency")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(F.col("amount") * F.col("price")).alias("actual_sgd"),
        )
    )
    next_month = F.add_months(F.trunc("rate_date", "month"), 1).alias("month_start")
    prior_month_prices = daily_prices.groupBy(next_month, "currency").agg(
        F.avg("price").alias("earlier_price")
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    prior_month_window = (
        Window.partitionBy("side", "currency")
        .orderBy(month_number)
        .rangeBetween(-1, -1)
    )
    return monthly.join(prior_month_prices, ["month_start", "currency"], "left").select(
        *monthly.columns,
        (F.col("amount") * F.col("earlier_price")).alias("constant_sgd"),
        F.sum("actual_sgd").over(prior_month_window).alias("previous_sgd"),
    )


def compute_revaluation(postings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute the monthly unrealized gain from revaluing each foreign currency's net position at the last known price.

    The gain is the change in the position's SGD value minus the month's flows at their transaction-date prices.
    All legs are included. Legs on a day without a price are counted in ``unpriced_legs`` and valued at the last earlier
    price, falling back to the first later one. A currency with no prices at all has a position but null SGD values.
    """
    flows = (
        extract_legs(uppercase_currency_codes(postings))
        .filter(F.col("currency") != REPORTING_CURRENCY)
        .groupBy("currency", "txn_date")
        .agg(
            F.sum(to_cents(_signed_amount())).alias("cents"),
            F.count("*").alias("leg_count"),
        )
    )
    daily = flows.join(
        compute_foreign_prices(sheets).withColumnRenamed("rate_date", "txn_date"),
        ["currency", "txn_date"],
        "full",
    )
    by_day = Window.partitionBy("currency").orderBy("txn_date")
    first_price = F.first("price", True).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    monthly = materialize(
        daily.withColumn(
            "known_price", F.coalesce(F.last("price", True).over(by_day), first_price)
        )
        .groupBy("currency", month_start())
        .agg(
            F.max_by("known_price", "txn_date").alias("closing_price"),
            F.sum("cents").alias("cents"),
            total(F.col("cents") / 100 * F.col("known_price")).alias("net_flow_sgd"),
            total(F.when(F.isnull("price"), F.col("leg_count"))).alias("unpriced_legs"),
        )
    )
    bounds = (
        monthly.filter(F.isnotnull("cents"))
        .groupBy("currency")
        .agg(F.min("month_start").alias("first"))
    )
    bounds = bounds.withColumn("last", monthly.agg(F.max("month_start")).scalar())
    month_spine = bounds.select(
        "currency", F.explode(month_range("first", "last")).alias("month_start")
    )
    by_month = Window.partitionBy("currency").orderBy("month_start")
    value = F.col("position_sgd")
    price = F.last("closing_price", True).over(by_month)
    return (
        month_spine.join(monthly, ["currency", "month_start"], "left")
        .select(
            *month_spine.columns,
            price.alias("closing_price"),
            F.when(price.isNotNull(), F.zeroifnull("net_flow_sgd")).alias(
                "net_flow_sgd"
            ),
            F.zeroifnull("unpriced_legs").alias("unpriced_legs"),
            (F.sum("cents").over(by_month) / 100).alias("net_position"),
        )
        .withColumn("position_sgd", F.col("net_position") * F.col("closing_price"))
        .withColumn(
            "revaluation_gain_sgd",
            value - F.lag(value, default=0.0).over(by_month) - F.col("net_flow_sgd"),
        )
    )


def compute_value_at_risk(
    postings: DataFrame, sheets: DataFrame, one_day_in: int = 20
) -> DataFrame:
    """Compute historical-simulation value at risk for each account's foreign positions at the latest prices.

    ``var_95_sgd`` is the loss reached on one day in ``one_day_in``; ``shortfall_sgd`` is the mean loss on those days.
    Each currency's daily returns are stored in one array, so an account stays one row regardless of the number of days.
    """
    prices = materialize(compute_prices(sheets))
    lagged = prices.select(
        F.date_add("rate_date", 1).alias("rate_date"),
        "currency",
        F.col("price").alias("eve"),
    )
    returns = prices.join(lagged, ["rate_date", "currency"]).withColumn(
        "move", F.col("price") / F.col("eve") - 1
    )
    # SGD has a price whenever any currency does, so its returns cover every scenario date.
    scenario_dates = returns.agg(F.sort_array(F.collect_set("rate_date"))).scalar()
    returns_by_date = F.map_from_entries(
        F.collect_list(F.struct("rate_date", "move"))
    ).alias("moves")
    currencies = materialize(
        prices.filter(F.col("currency") != REPORTING_CURRENCY)
        .groupBy("currency")
        .agg(F.max_by("price", "rate_date").alias("price"))
        .join(returns.groupBy("currency").agg(returns_by_date), "currency", "left")
        .withColumn("days", scenario_dates)
        .select(
            "currency",
            "price",
            F.transform("days", lambda day: F.zeroifnull(F.col("moves")[day])).alias(
                "moves"
            ),
        )
    )
    value = (F.col("cents") / 100 * F.col("price")).alias("value")
    accounts = (
        extract_legs(
            uppercase_currency_codes(postings.filter(F.isnotnull("account_id")))
        )
        .groupBy("account_id", "currency")
        .agg(F.sum(to_cents(_signed_amount())).alias("cents"))
        .repartition("account_id")
        .join(broadcast_if_small(currencies), "currency")
        .groupBy("account_id")
        .agg(
            F.sum(F.abs(value)).alias("gross_exposure_sgd"),
            F.collect_list(F.struct(value, "moves")).alias("held"),
        )
    )

    def add_position_losses(acc: Column, position: Column) -> Column:
        return F.zip_with(
            acc,
            position["moves"],
            lambda loss, ret: F.coalesce(loss, F.lit(0.0)) - position["value"] * ret,
        )

    losses = F.sort_array(
        F.aggregate("held", F.array().cast("array<double>"), add_position_losses),
        asc=False,
    )
    tail_losses = accounts.withColumn(
        "tail",
        F.slice(
            losses,
            1,
            F.ceil(F.size(F.col("held")[0]["moves"]) / one_day_in).cast("int"),
        ),
    )
    return tail_losses.select(
        "account_id",
        "gross_exposure_sgd",
        F.array_min("tail").alias("var_95_sgd"),
        F.try_divide(
            F.aggregate("tail", F.lit(0.0), lambda acc, loss: acc + loss),
            F.size("tail"),
        ).alias("shortfall_sgd"),
    )


def compute_exchange_margins(postings: DataFrame) -> DataFrame:
    """Compute the bank's margin on customer exchanges per month and currency pair, valued at the daily rates.

    An exchange is a posting that withdraws one currency from an account and deposits another. All are counted, but
    the SGD totals exclude the ``unpriced_deals``, which lack a rate on at least one side.
    """
    sold = F.col("withdrawal_currency")
    bought = F.col("deposit_currency")
    return (
        postings.filter(
            (F.col("withdrawal_amt") > 0)
            & (F.col("deposit_amt") > 0)
            & (sold != bought)
        )
        .groupBy(
            month_start(), sold.alias("sold_currency"), bought.alias("bought_currency")
        )
        .agg(
            F.count("*").alias("deal_count"),
            F.count_if(is_unconverted()).alias("unpriced_deals"),
            F.count_if(F.col("deposit_sgd") > F.col("withdrawal_sgd")).alias(
                "losing_deals"
            ),
            total(F.when(~is_unconverted(), F.col("withdrawal_sgd"))).alias("sold_sgd"),
            total(F.col("withdrawal_sgd") - F.col("deposit_sgd")).alias("margin_sgd"),
        )
        .withColumn("margin_rate", F.try_divide("margin_sgd", "sold_sgd"))
    )


def compute_fifo_gains(postings: DataFrame) -> DataFrame:
    """Compute the SGD proceeds and FIFO cost basis of withdrawals, per account and foreign currency.

    Running totals replace a queue of lots. The cumulative uncovered quantity is the largest deficit so far in the
    running balance (deposits minus withdrawals), which determines each withdrawal's matched quantity.
    The consumed lots are then the earliest deposits, up to the total matched quantity.
    """
    legs = materialize(
        extract_legs(postings.filter(F.col("account_id").isNotNull()))
        .filter(
            (F.col("amount") > 0)
            & F.col("amount_sgd").isNotNull()
            & (F.col("currency") != REPORTING_CURRENCY)
        )
        .select(
            "account_id",
            "currency",
            "txn_date",
            "txn_id",
            (F.col("side") == "withdrawal").alias("is_withdrawal"),
            to_cents(F.col("amount")).alias("cents"),
            (F.col("amount_sgd") / F.col("amount")).alias("price"),
        )
    )
    zero = F.lit(0)
    withdrawal = F.when(F.col("is_withdrawal"), F.col("cents")).otherwise(zero)
    deposit = F.col("cents") - withdrawal
    blocks = OrderedBlocks(
        legs, ["account_id", "currency"], ["txn_date", "txn_id", "is_withdrawal"]
    )

    df = _with_fifo_aggregates(blocks, deposit, withdrawal)
    df = df.withColumn(
        "matched", F.least(withdrawal, F.col("net_before") - F.col("lowest_before"))
    )
    consumed = F.greatest(
        zero, F.least(deposit, F.col("all_matched") - (F.col("deposited") - deposit))
    )

    return df.groupBy("account_id", "currency").agg(
        (F.sum("matched") / 100).alias("matched_amount"),
        (F.sum(withdrawal - F.col("matched")) / 100).alias("uncovered_amount"),
        (F.sum(deposit - consumed) / 100).alias("open_amount"),
        (F.sum(F.col("matched") * F.col("price")) / 100).alias("proceeds_sgd"),
        (F.sum(consumed * F.col("price")) / 100).alias("cost_sgd"),
    )


def _with_fifo_aggregates(
    blocks: OrderedBlocks, deposit: Column, withdrawal: Column
) -> DataFrame:
    """Add the running ``deposited``, ``net_before`` and ``lowest_before``, and the key's total ``all_matched``.

    All are first computed within each block. Hot key blocks are then offset using a small table of per-block totals.
    """
    running_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net = deposit - withdrawal
    df = blocks.rows.withColumns(
        {
            "deposited": F.sum(deposit).over(running_window),
            "net_before": F.sum(net).over(running_window) - net,
        }
    )
    row_min = F.least("net_before", F.col("net_before") + net)
    block_cols = {
        "lowest_before": F.min("net_before").over(running_window),
        "all_matched": F.sum(withdrawal).over(full_window)
        + F.min(row_min).over(full_window),
    }
    if not blocks.is_split:
        return df.withColumns(block_cols)

    block_aggs = (
        F.sum(deposit).alias("paid_in"),
        F.sum(withdrawal).alias("taken"),
        F.min(row_min).alias("low"),
    )
    preceding_blocks = blocks.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = blocks.across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.col("shift")
    min_balance = F.min(F.col("shift") + F.col("low"))
    cross_block_aggs = materialize(
        df.filter("_hot")
        .groupBy(*blocks.block_keys)
        .agg(*block_aggs)
        .withColumn(
            "shift",
            F.coalesce(
                F.sum(F.col("paid_in") - F.col("taken")).over(preceding_blocks),
                F.lit(0),
            ),
        )
        .select(
            *blocks.block_keys,
            F.sum("paid_in").over(preceding_blocks).alias("earlier_deposits"),
            (min_balance.over(preceding_blocks) - offset).alias("earlier_lowest"),
            (F.sum("taken").over(all_blocks) + min_balance.over(all_blocks)).alias(
                "key_matched"
            ),
        )
    )
    merged = {
        "deposited": F.col("deposited") + F.zeroifnull("earlier_deposits"),
        "lowest_before": F.least("lowest_before", "earlier_lowest"),
        "all_matched": F.coalesce("key_matched", "all_matched"),
    }
    return (
        df.withColumns(block_cols)
        .join(F.broadcast(cross_block_aggs), blocks.block_keys, "left")
        .withColumns(merged)
    )


def _signed_amount() -> Column:
    return F.when(F.col("side") == "deposit", F.col("amount")).otherwise(
        -F.col("amount")
    )
