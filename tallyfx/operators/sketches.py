"""Bounded-size summaries of unbounded data: distinct account counts, quantiles, heavy hitters and audit samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.dates import month_start
from tallyfx.functions.rows import evaluate_once
from tallyfx.functions.text import description_of
from tallyfx.operators.calendar import date_spine_from_column
from tallyfx.operators.conversion import unpivot_sides
from tallyfx.operators.validation import add_validation_status

DAILY_ACTIVITY_SCHEMA = "txn_date DATE, txn_count BIGINT, accounts BINARY"

# 2^14 HyperLogLog registers: 16 KB a day, with a standard error of 0.8%.
_HLL_PRECISION = 14
_BUCKETS_PER_FREQUENT_ITEM = 32


def summarize_daily_activity(postings: DataFrame) -> DataFrame:
    """Compute each date's posting count and a mergeable HyperLogLog sketch of its account IDs."""
    return (
        postings.filter(F.col("account_id").isNotNull())
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("account_id", _HLL_PRECISION).alias("accounts"),
        )
    )


def estimate_active_accounts(activity: DataFrame, days: int = 30) -> DataFrame:
    """Estimate active accounts on each date in the summaries' range and over the trailing ``days`` ending on it."""
    date_spine = date_spine_from_column(activity, "txn_date").toDF("as_of_date")
    is_same_day = F.col("txn_date") == F.col("as_of_date")
    estimates = (
        activity.withColumn(
            "as_of_date",
            F.explode(F.sequence("txn_date", F.date_add("txn_date", days - 1))),
        )
        .groupBy("as_of_date")
        .agg(
            F.sum(F.when(is_same_day, F.col("txn_count"))).alias("txn_count"),
            _estimate_distinct_count(F.when(is_same_day, F.col("accounts"))).alias(
                "active_1d"
            ),
            _estimate_distinct_count(F.col("accounts")).alias(f"active_{days}d"),
        )
    )
    return date_spine.join(estimates, "as_of_date", "left").fillna(0)


def estimate_amount_quantiles(
    postings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive SGD amounts per month and side, within ``rank_error``."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount_sgd", [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return (
        unpivot_sides(postings)
        .filter(F.col("amount_sgd") > 0)
        .groupBy(month_start(), "side")
        .agg(
            F.count("*").alias("amount_count"),
            *(
                quantiles[index].alias(f"p{percent}_sgd")
                for index, percent in enumerate(percents)
            ),
        )
    )


def find_frequent_descriptions(ledger: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return descriptions that occur in at least ``1 / one_in`` of the rows with a description, with their counts.

    The first pass counts rows in a fixed number of hash buckets. A frequent description always falls in a frequent
    bucket, of which there are at most ``one_in``, so the second pass counts only the descriptions in those buckets.
    Most of the long tail is never shuffled, and the counts are exact.
    """
    descriptions = ledger.filter(F.col("details").isNotNull()).select(
        evaluate_once(description_of(F.col("details"))).alias("description")
    )
    bucket = F.pmod(
        F.xxhash64("description"), F.lit(one_in * _BUCKETS_PER_FREQUENT_ITEM)
    )
    descriptions = descriptions.withColumn("bucket", bucket)
    counts = descriptions.groupBy("bucket").count().toArrow().to_pydict()
    total_rows = sum(counts["count"])
    frequent_buckets = [
        str(bucket_id)
        for bucket_id, count in zip(counts["bucket"], counts["count"])
        if count * one_in >= total_rows
    ]
    return (
        descriptions.filter(
            f"bucket IN ({', '.join(frequent_buckets)})"
            if frequent_buckets
            else "false"
        )
        .groupBy("description")
        .agg(F.count("*").alias("estimated_count"))
        .filter(F.col("estimated_count") * one_in >= total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def draw_stratified_sample(
    ledger: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a sample stratified by month and validation status, with a sampling weight for each row.

    Rows with the lowest ``txn_id`` hashes are selected, so the sample depends only on the data and the seed. Spark
    applies the limit within each task before the shuffle, so a full stratum is never collected in one task.
    """
    stratum_keys = ["month_start", "status"]
    population = add_validation_status(
        ledger.filter(F.col("txn_date").isNotNull())
    ).select("txn_id", month_start(), "status")
    window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "txn_id"), "txn_id"
    )
    sample = population.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= per_stratum
    )
    sizes = population.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))
    return sample.join(sizes, stratum_keys).select(
        "txn_id", *stratum_keys, "stratum_rows", weight.alias("weight")
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    """Estimate the merged sketches' cardinality. The self-union forces an order-independent, register-only estimate."""
    merged = F.hll_union_agg(sketches)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
