"""The dashboard star schema: fact tables for money movements, monthly activity and prices, and their dimensions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.functions.money import total
from tallyfx.functions.text import CHANNELS, OTHER_CHANNEL
from tallyfx.operators.calendar import date_spine_from_column
from tallyfx.operators.conversion import extract_legs
from tallyfx.operators.payees import with_channels
from tallyfx.operators.rates import compute_prices
from tallyfx.schemas import MAIN_CURRENCIES
from tallyfx.sinks.catalog import crawl
from tallyfx.sinks.folders import ScratchFolder
from tallyfx.sinks.lake import Lake
from tallyfx.sinks.layouts import UNPARTITIONED, PartitionLayout
from tallyfx.sinks.table import Table

# Key of the unknown-member dimension row, used for postings without an account. No real ID can be lower.
UNKNOWN_ACCOUNT_KEY = -(2**63)


class Warehouse(Protocol):
    """A storage backend that reads and writes tables by name."""

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's rows."""

    def after_writing(self, name: str, facts: DataFrame) -> DataFrame:
        """Return the rows the fact table will contain once ``facts`` is written."""

    def read(self, name: str) -> DataFrame:
        """Read the table."""


@dataclass(frozen=True)
class FolderWarehouse:
    """Parquet directories registered as external tables, which a warehouse can also query in place or bulk-copy.

    If ``months`` is set, only the fact partitions for those months are overwritten. Any date in a month selects it.
    """

    lake: Lake
    name_prefix: str
    months: Collection[date] | None = None

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite the table or its selected months and update the catalog. Facts are partitioned by month."""
        table = self._table(name, df)
        if self.months is None or table.layout == UNPARTITIONED:
            table.overwrite(df)
        else:
            partitions = [f"month_key={key}" for key in self._month_keys]
            table.replace(
                df.filter(F.col("month_key").isin(self._month_keys)), partitions
            )
        crawl(table, f"{self.name_prefix}_{name}")

    def after_writing(self, name: str, facts: DataFrame) -> DataFrame:
        """Union the new facts for the months being loaded with the existing facts for all other months."""
        if self.months is None:
            return facts
        is_target_month = F.col("month_key").isin(self._month_keys)
        return facts.filter(is_target_month).unionByName(
            self._table(name, facts).read().filter(~is_target_month)
        )

    def read(self, name: str) -> DataFrame:
        """Read the table through the catalog."""
        return self.lake.spark.table(f"{self.name_prefix}_{name}")

    @property
    def _month_keys(self) -> list[int]:
        return sorted({day.year * 100 + day.month for day in self.months})

    def _table(self, name: str, df: DataFrame) -> Table:
        layout = (
            PartitionLayout({"month_key": "month_key"})
            if name.startswith("fact_")
            else UNPARTITIONED
        )
        return self.lake.table(
            f"warehouse/{name}", df.schema.toNullable().toDDL(), layout
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """A JDBC database reachable from every executor, written with at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    name_prefix: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    def write(self, name: str, df: DataFrame) -> None:
        """Truncate and reload the table, preserving its definition, keys and grants."""
        writer = df.write.options(
            truncate=True, batchsize=10_000, numPartitions=self.connections
        )
        writer.jdbc(
            self.url, f"{self.name_prefix}_{name}", "overwrite", dict(self.properties)
        )

    def after_writing(self, name: str, facts: DataFrame) -> DataFrame:
        """Return ``facts`` unchanged, since every write overwrites the whole table."""
        return facts

    def read(self, name: str) -> DataFrame:
        """Read the table. Fact tables are read in parallel, with one date range per connection."""
        reader = self.spark.read
        if name.startswith("fact_"):
            min_key, max_key = (
                self.read("dim_date").agg(F.min("date_key"), F.max("date_key")).first()
            )
            partition_options = {
                "lowerBound": min_key or 0,
                "upperBound": max_key or 0,
                "numPartitions": self.connections,
            }
            reader = reader.options(partitionColumn="date_key", **partition_options)
        return reader.jdbc(
            self.url, f"{self.name_prefix}_{name}", properties=dict(self.properties)
        )


def open_warehouse(
    lake: Lake,
    name_prefix: str,
    jdbc_url: str | None = None,
    months: Collection[date] | None = None,
) -> Warehouse:
    """Return a JDBC warehouse if a URL is given, otherwise a lake-backed one. Only the latter supports ``months``."""
    if jdbc_url and months is not None:
        raise ValueError(
            "a database is loaded whole, since Spark's JDBC writer can't replace part of a table"
        )
    return (
        JdbcWarehouse(lake.spark, jdbc_url, name_prefix)
        if jdbc_url
        else FolderWarehouse(lake, name_prefix, months)
    )


def load_star_schema(
    postings: DataFrame, rate_sheets: DataFrame, warehouse: Warehouse
) -> None:
    """Load SGD-converted postings and daily prices as facts, with date, account, currency and channel dimensions.

    Surrogate keys are derived from natural keys, so facts need no lookup join and keys are stable across loads.
    Dimensions are written first to preserve referential integrity. They are built from each account's monthly
    activity, so loading a subset of months does not scan the movements of other months.
    """
    movements = extract_legs(with_channels(postings))
    daily_prices = compute_prices(rate_sheets)
    with ScratchFolder(postings.sparkSession) as scratch:
        activity = scratch.save(_build_monthly_activity_fact(movements))
        currency_usage = scratch.save(
            warehouse.after_writing("fact_activity", activity)
            .groupBy("account_id", "currency")
            .agg(
                *_date_range_aggregates("first_date", "last_date"),
                F.sum("legs").alias("legs"),
            )
        )
        warehouse.write("dim_date", _build_date_dimension(currency_usage, rate_sheets))
        warehouse.write("dim_account", _build_account_dimension(currency_usage))
        warehouse.write(
            "dim_currency", _build_currency_dimension(currency_usage, daily_prices)
        )
        channels = postings.sparkSession.tvf.explode(
            F.lit([*CHANNELS, OTHER_CHANNEL])
        ).toDF("channel")
        warehouse.write(
            "dim_channel", channels.select(_surrogate_key("channel"), "channel")
        )
        warehouse.write("fact_activity", activity)
    warehouse.write(
        "fact_price",
        daily_prices.select(
            *_date_keys("rate_date"),
            _surrogate_key("currency"),
            F.col("price").alias("sgd_price"),
        ),
    )
    dimension_keys = [
        *_date_keys("txn_date"),
        _account_key(),
        _surrogate_key("currency"),
        _surrogate_key("channel"),
    ]
    warehouse.write(
        "fact_movement",
        movements.select("txn_id", "side", *dimension_keys, "amount", "amount_sgd"),
    )


def build_monthly_overview(warehouse: Warehouse) -> DataFrame:
    """Join the movement facts to their dimensions and aggregate by month, currency, channel and side."""
    daily_totals = (
        warehouse.read("fact_movement")
        .groupBy("date_key", "currency_key", "channel_key", "side")
        .agg(
            F.count("*").alias("legs"),
            F.count("amount_sgd").alias("converted"),
            F.sum("amount_sgd").alias("sgd"),
        )
    )
    return (
        daily_totals.join(warehouse.read("dim_date"), "date_key")
        .join(warehouse.read("dim_currency"), "currency_key")
        .join(warehouse.read("dim_channel"), "channel_key")
        .groupBy("month_start", "currency", "channel", "side")
        .agg(
            F.sum("legs").alias("leg_count"),
            (F.sum("legs") - F.sum("converted")).alias("unconverted_legs"),
            total("sgd").alias("total_sgd"),
        )
    )


def _build_monthly_activity_fact(movements: DataFrame) -> DataFrame:
    grouped = movements.groupBy(
        F.trunc("txn_date", "month").alias("month_start"), "account_id", "currency"
    )
    activity = grouped.agg(
        *_date_range_aggregates("txn_date", "txn_date"), F.count("*").alias("legs")
    )
    return activity.select(
        *_date_keys("month_start"), _account_key(), _surrogate_key("currency"), "*"
    ).drop("month_start")


def _date_range_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]


def _build_date_dimension(
    currency_usage: DataFrame, rate_sheets: DataFrame
) -> DataFrame:
    date_bounds = currency_usage.select(
        F.explode(F.array(F.trunc("first_date", "month"), "last_date")).alias(
            "calendar_date"
        )
    )
    return date_spine_from_column(
        date_bounds.union(rate_sheets.select("rate_date")), "calendar_date"
    ).select(
        *_date_keys("calendar_date"),
        "calendar_date",
        F.trunc("calendar_date", "month").alias("month_start"),
        F.quarter("calendar_date").alias("calendar_quarter"),
        F.year("calendar_date").alias("calendar_year"),
        F.dayname("calendar_date").alias("weekday_name"),
        (F.weekday("calendar_date") >= 5).alias("is_weekend"),
    )


def _build_account_dimension(currency_usage: DataFrame) -> DataFrame:
    return currency_usage.groupBy(_account_key(), "account_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("currency", F.struct(-F.col("legs"), "currency")).alias(
            "main_currency"
        ),
    )


def _build_currency_dimension(
    currency_usage: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    currencies = currency_usage.select("currency", F.lit(False).alias("priced")).union(
        daily_prices.select("currency", F.lit(True))
    )
    is_main = F.col("currency").isin(*MAIN_CURRENCIES).alias("is_main")
    return currencies.groupBy(_surrogate_key("currency"), "currency", is_main).agg(
        F.max("priced").alias("has_prices")
    )


def _date_keys(date_col: str) -> list[Column]:
    """Return the date and month keys. Date keys are epoch days, which are contiguous and split into even ranges."""
    return [
        F.unix_date(date_col).alias("date_key"),
        (F.year(date_col) * 100 + F.month(date_col)).alias("month_key"),
    ]


def _account_key() -> Column:
    return F.coalesce("account_id", F.lit(UNKNOWN_ACCOUNT_KEY)).alias("account_key")


def _surrogate_key(column: str) -> Column:
    return F.xxhash64(column).alias(f"{column}_key")
