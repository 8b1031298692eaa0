"""Classifier for spending and income categories, trained on manually labelled postings."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfx.functions.money import fill_missing_amount
from tallyfx.operators.payees import with_channels
from tallyfx.schemas import SIDES
from tallyfx.sinks.folders import ScratchFolder

_LETTER_WORD = r"\b[\p{L}\p{M}]+\b"


def get_unanimous_labels(annotations: DataFrame) -> DataFrame:
    """Return the ``category`` of each posting on which all annotators agree."""
    label_bounds = annotations.groupBy("txn_id").agg(
        F.min("category").alias("category"), F.max("category").alias("other")
    )
    return label_bounds.filter(F.col("category") == F.col("other")).drop("other")


def train(labelled_df: DataFrame, model_path: str, num_features: int = 2**15) -> None:
    """Fit naive Bayes on postings with a ``category`` and save it to a new path. Feature hashing bounds its size."""
    with ScratchFolder(labelled_df.sparkSession) as scratch:
        train_df = scratch.save(_with_terms(labelled_df).select("category", "terms"))
        if train_df.isEmpty():
            raise ValueError("no labelled posting to learn from")
        label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
            train_df
        )
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            NaiveBayes(smoothing=0.05, rawPredictionCol="", probabilityCol=""),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labelsArray[0],
            ),
        ]
        Pipeline(stages=stages).fit(label_indexer.transform(train_df)).save(model_path)


def predict(ledger: DataFrame, model_path: str) -> DataFrame:
    """Add each posting's ``predicted_category`` using the saved model."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_terms(ledger))
        .select(*ledger.columns, "predicted_category")
    )


def _with_terms(ledger: DataFrame) -> DataFrame:
    """Add ``terms``: the channel, counterparty kind, transaction direction and each word prefixed with that kind."""
    direction = F.concat_ws(
        "/",
        "channel",
        *(F.signum(fill_missing_amount(f"{side}_amt")).cast("int") for side in SIDES),
    )
    words = F.regexp_extract_all("remainder", F.lit(_LETTER_WORD), 0)
    prefixed_words = F.transform(words, lambda word: F.concat_ws(":", "kind", word))
    return with_channels(ledger).withColumn(
        "terms", F.concat(F.array("channel", "kind", direction), prefixed_words)
    )
