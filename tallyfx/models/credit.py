"""Loan default probability model, based on the requested amount and the applicant's recent ledger history."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.money import fill_missing_amount, nan_to_null
from tallyfx.sinks.folders import cached


def train(histories: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on applications with a known outcome and save it to a new path."""
    labelled_df = histories.filter(F.col("defaulted").isin(0, 1))
    features = _feature_exprs()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(
                labelCol="defaulted",
                family="binomial",
                regParam=0.02,
                maxIter=50,
                tol=1e-4,
            ),
        ]
    )
    with cached(
        labelled_df.withColumns(features).select("defaulted", *features)
    ) as train_df:
        if train_df.isEmpty():
            raise ValueError("no application with a known outcome to learn from")
        pipeline.fit(train_df).save(model_path)


def score(histories: DataFrame, model_path: str) -> DataFrame:
    """Add each application's ``default_probability`` using the saved model. The outcome is not a model input."""
    scored_df = PipelineModel.load(model_path).transform(
        histories.withColumns(_feature_exprs())
    )
    return scored_df.select(
        *histories.columns,
        vector_to_array("probability")[1].alias("default_probability")
    )


def _feature_exprs() -> dict[str, Column]:
    """Return the feature expressions. Amounts become logs or bounded ratios so large accounts don't dominate."""
    txn_count = F.col("txn_count")
    loan_amount = fill_missing_amount("amount_sgd")
    income = F.abs("deposits_sgd")
    spending = F.abs("withdrawals_sgd")
    return {
        "no_history": (txn_count == 0).cast("double"),
        "no_amount": nan_to_null("amount_sgd").isNull().cast("double"),
        "activity": F.log1p(txn_count),
        "income": F.log1p(income),
        "loan_to_income": F.abs(loan_amount) / (F.abs(loan_amount) + income + 1),
        "overspending": (spending - income) / (spending + income + 1),
        "foreign_share": F.col("foreign_count") / (txn_count + 1),
        "overdrawn_share": F.col("overdrawn_count") / (txn_count + 1),
        "balance": F.asinh(fill_missing_amount("last_balance") / 1000),
    }
