"""Forecasts of daily withdrawals per main currency, valued in SGD, for liquidity planning.

Demand is a per-currency level multiplied by weekday and day-of-month seasonality. Seasonality is fitted across all
currencies, since they share paydays and weekends and a single currency's daily series is noisy.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfx.operators.calendar import date_spine
from tallyfx.schemas import MAIN_CURRENCIES
from tallyfx.sinks.folders import materialize


def daily_demand(postings: DataFrame) -> DataFrame:
    """Sum positive withdrawals in SGD by main currency and date. ``demand`` is null on dates without rates."""
    return (
        postings.filter(
            (F.col("withdrawal_amt") > 0)
            & F.col("withdrawal_currency").isin(*MAIN_CURRENCIES)
        )
        .groupBy(
            F.col("withdrawal_currency").alias("currency"),
            F.col("txn_date").alias("demand_date"),
        )
        .agg(F.sum("withdrawal_sgd").alias("demand"))
    )


def forecast(
    demand: DataFrame, start_date: date, end_date: date, lookback_days: int = 91
) -> DataFrame:
    """Return forecast and actual demand per currency and date, from ``start_date`` to ``end_date`` inclusive.

    Training uses only dates before ``start_date``. The level is the deseasonalized median of the last
    ``lookback_days`` training days, so that one huge withdrawal doesn't inflate a whole month's forecast.
    """
    demand = materialize(demand)
    history_start = demand.agg(
        F.least(F.min("demand_date"), F.lit(start_date))
    ).first()[0]
    observed_df = demand.withColumn("seen", F.lit(True))
    daily_df = _build_calendar_features(
        demand.sparkSession, history_start, end_date
    ).join(observed_df, ["currency", "demand_date"], "left")
    daily_df = daily_df.withColumn("actual_sgd", F.coalesce("demand", F.lit(0.0)))
    # Exclude days whose withdrawals couldn't be converted: their demand is unknown, not zero.
    history_df = daily_df.filter(
        (F.col("demand_date") < start_date)
        & (F.col("seen").isNull() | F.col("demand").isNotNull())
    )
    future_df = daily_df.filter(F.col("demand_date") >= start_date)

    month_window = Window.partitionBy("currency", F.trunc("demand_date", "month"))
    train_df = history_df.withColumn(
        "mean", F.avg("actual_sgd").over(month_window)
    ).filter(F.col("mean") > 0)
    if train_df.isEmpty():
        return future_df.select(
            "currency", "demand_date", "actual_sgd", F.lit(0.0).alias("forecast_sgd")
        )
    regression = LinearRegression(
        labelCol="relative", weightCol="mean", predictionCol="rhythm", regParam=0.001
    )
    seasonal_model = regression.fit(
        materialize(
            train_df.withColumn("relative", F.col("actual_sgd") / F.col("mean"))
        )
    )

    recent_df = seasonal_model.transform(
        history_df.filter(F.col("demand_date") >= start_date - timedelta(lookback_days))
    )
    levels = recent_df.groupBy("currency").agg(
        F.median(F.try_divide("actual_sgd", "rhythm")).alias("level")
    )
    forecast_sgd = F.greatest(F.col("level") * F.col("rhythm"), F.lit(0.0)).alias(
        "forecast_sgd"
    )
    with_level = seasonal_model.transform(future_df).join(levels, "currency", "left")
    return with_level.select("currency", "demand_date", "actual_sgd", forecast_sgd)


def _build_calendar_features(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one row per main currency and date, with weekday and day of month one-hot encoded in ``features``."""
    weekday_index = F.weekday("demand_date")
    day_index = F.day("demand_date") + 6
    indicators = F.transform(
        F.sequence(F.lit(0), F.lit(37)),
        lambda i: i.isin(weekday_index, day_index).cast("double"),
    )
    return (
        date_spine(spark, start_date, end_date, "demand_date")
        .withColumn("currency", F.explode(F.lit(list(MAIN_CURRENCIES))))
        .withColumn("features", array_to_vector(indicators))
    )
