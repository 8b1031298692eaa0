"""Input loaders and helpers shared across queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfx.operators.conversion import to_currency
from tallyfx.operators.rates import build_file_sheets, build_rate_lookup
from tallyfx.operators.skew import broadcast_if_small
from tallyfx.operators.validation import filter_accepted, fill_missing_amounts
from tallyfx.sinks.folders import materialize
from tallyfx.sinks.lake import Lake
from tallyfx.sources.inputs import InputReader


def load_sgd_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted ledger rows with uppercase currency codes, converted to SGD using the daily rate files."""
    inputs = InputReader(spark, data_dir)
    return to_currency(
        filter_accepted(inputs.ledger()), build_rate_lookup(inputs.landings())
    )


def load_sgd_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_sgd_postings``, but include rejected and undated rows, converting their amounts where possible."""
    inputs = InputReader(spark, data_dir)
    return to_currency(
        fill_missing_amounts(inputs.ledger()), build_rate_lookup(inputs.landings())
    )


def materialize_rate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily rate sheets so repeated conversions parse them only once, and broadcast them if small."""
    return broadcast_if_small(
        materialize(build_file_sheets(InputReader(spark, data_dir).landings()))
    )


def received_before(cutoff_date: date) -> Column:
    """Return a predicate matching ledger rows received before the start of ``cutoff_date``."""
    return F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")


def make_catalog_table_name(lake: Lake) -> str:
    """Derive a catalog table name from the lake's directory name. It is only as unique as that name."""
    return lake.root.rpartition("/")[2].replace("-", "_")
