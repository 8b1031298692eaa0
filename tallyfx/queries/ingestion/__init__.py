"""Ingestion of ledger rows and rate documents: validation, CSV deliveries, the bronze table and the rate directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfx.operators import deliveries, validation
from tallyfx.operators.rates import get_latest_landings
from tallyfx.plans import hand_over, medallion, rate_files
from tallyfx.queries.shared import make_catalog_table_name
from tallyfx.sinks.lake import Lake
from tallyfx.sources.inputs import InputReader
from tallyfx.sources.ledger_csv import write_delivery_lines
from tallyfx.sources.rate_folder import write_files


def validate_ledger(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Split the raw ledger into accepted, rejected and undated CSV directories, and return the staged rows."""
    lake = Lake.fresh(spark, "validation")
    hand_over.stage_ledger_by_status(
        InputReader(spark, data_dir).ledger(), lake, run_date
    )
    return hand_over.read_staged_ledger(lake).drop("received_at")


def ingest_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV lines as files with the declared schema, keeping corrupt records and their raw text."""
    lake = Lake.fresh(spark, "ingestion")
    write_delivery_lines(
        InputReader(spark, data_dir).csv_lines(), lake.folder("deliveries")
    )
    return medallion.ingest(lake.folder("deliveries"), lake).drop("kind")


def load_bronze_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted rows into the bronze table, reload its latest partition, and read the table through the catalog."""
    ledger = InputReader(spark, data_dir).ledger()
    lake = Lake.fresh(spark, "bronze")
    hand_over.stage_ledger_by_status(ledger, lake)
    hand_over.load_bronze(lake, make_catalog_table_name(lake))
    partition_dates = (
        datetime.strptime(partition, "year=%Y/month=%m/day=%d").date()
        for partition in lake.bronze.stored_partitions()
    )
    if latest_date := max(partition_dates, default=None):
        hand_over.stage_ledger_by_status(ledger, lake, latest_date)
        hand_over.load_bronze(lake, make_catalog_table_name(lake), latest_date)
    return spark.table(make_catalog_table_name(lake)).drop("received_at")


def land_rate_files(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Land the provider's latest response for each date as a raw JSON file, and return the landed files."""
    lake = Lake.fresh(spark, "landing")
    rate_files.land_latest_files(
        InputReader(spark, data_dir).landings(), lake, start, end
    )
    return rate_files.read_landed_files(lake)


def load_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily rate documents into a long-format table of date, currency, base and rate."""
    lake = Lake.fresh(spark, "rates")
    write_files(
        get_latest_landings(InputReader(spark, data_dir).landings()), lake.rate_folder
    )
    return rate_files.load_history(lake).read()


def csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold from CSV deliveries and rate files, and return the gold monthly SGD totals."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.fresh(spark, "layers")
    write_delivery_lines(inputs.csv_lines(), lake.folder("deliveries"))
    write_files(get_latest_landings(inputs.landings()), lake.rate_folder)
    medallion.MedallionPipeline(lake).build(
        lake.folder("deliveries"), lake.rate_folder, make_catalog_table_name(lake)
    )
    return spark.table(f"{make_catalog_table_name(lake)}_gold")


def audit_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered ledger file for header changes, corrupt records and duplicate delivery."""
    return deliveries.audit_files(InputReader(spark, data_dir).csv_lines())


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ledger column's missing values before filling, after filling and after validation."""
    return validation.build_missing_value_profile(InputReader(spark, data_dir).ledger())


def standardize_ledger_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed value-date formats, compute the days to settlement and add a display label."""
    return validation.standardize_dates(InputReader(spark, data_dir).ledger())
