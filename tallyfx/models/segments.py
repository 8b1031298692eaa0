"""Account segmentation by activity, volume and foreign currency usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.money import side_total
from tallyfx.operators.accounts import filter_has_account
from tallyfx.operators.conversion import extract_legs
from tallyfx.schemas import REPORTING_CURRENCY
from tallyfx.sinks.folders import materialize


def account_activity(postings: DataFrame) -> DataFrame:
    """Aggregate converted legs per account: leg count, gross SGD volume by side and foreign currency share."""
    return (
        extract_legs(filter_has_account(postings))
        .filter(F.col("amount_sgd").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("leg_count"),
            side_total("deposit", F.abs("amount_sgd")).alias("gross_deposits_sgd"),
            side_total("withdrawal", F.abs("amount_sgd")).alias(
                "gross_withdrawals_sgd"
            ),
            F.avg((F.col("currency") != REPORTING_CURRENCY).cast("double")).alias(
                "foreign_share"
            ),
        )
    )


def segment(activity: DataFrame, num_segments: int = 6, num_runs: int = 3) -> DataFrame:
    """Add each account's ``segment`` using k-means on standardized features, keeping the lowest-cost run."""
    activity = materialize(activity)
    if activity.isEmpty():
        return activity.withColumn("segment", F.lit(0))
    features = F.array(
        *map(F.log1p, ("leg_count", "gross_deposits_sgd", "gross_withdrawals_sgd")),
        "foreign_share"
    )
    raw_df = activity.withColumn("figures", array_to_vector(features))
    scaled_df = (
        StandardScaler(inputCol="figures", outputCol="features", withMean=True)
        .fit(raw_df)
        .transform(raw_df)
    )
    kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01, predictionCol="segment")
    models = (kmeans.setSeed(seed).fit(scaled_df) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*activity.columns, "segment")
