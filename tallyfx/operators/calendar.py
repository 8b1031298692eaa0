"""Date spines for reports that must include days with no activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine_from_column(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the minimum through the maximum of ``date_col``, keeping the column name."""
    return df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days")).select(
        F.explode("days").alias(date_col)
    )


def date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    return spark.tvf.explode(F.sequence(F.lit(start_date), F.lit(end_date))).toDF(
        date_col
    )
