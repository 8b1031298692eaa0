"""Tests for model accuracy on held-out data and for data leakage."""

import random
from datetime import date
from pathlib import Path

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from tallyfx.models import anomalies, categories, currency_guess, demand
from tallyfx.queries import learning
from tallyfx.queries.shared import load_sgd_postings
from tallyfx.sources.inputs import InputReader
from tests.support.comparison import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    count_parquet_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.conditions import LARGE_DATA_CONF, configured
from tests.support.rows import (
    make_timestamp,
    deposit,
    make_df,
    make_sgd_ledger,
    ledger,
    make_posting,
    withdrawal,
)


@pytest.fixture(scope="module")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


def test_loan_default_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = learning.loan_default_model(spark, data_dir).toPandas()
    assert scored.default_probability.between(0, 1).all()
    defaulted_probs, repaid_probs = (
        scored.default_probability[scored.defaulted == outcome].to_numpy()
        for outcome in (1, 0)
    )
    assert numpy.greater.outer(defaulted_probs, repaid_probs).mean() >= 0.70
    assert numpy.concatenate([defaulted_probs, repaid_probs]).mean() == pytest.approx(
        scored.defaulted.mean(), abs=0.10
    )


def test_predicted_categories_match_held_out_labels(spark, data_dir):
    predictions = learning.categorize_transactions(spark, data_dir).toPandas()
    unanimous_labels_sql = """
        SELECT txn_id, min(category) AS category FROM txn_categories GROUP BY txn_id HAVING count(DISTINCT category) = 1
    """
    labels = run_sql(unanimous_labels_sql, data_dir).to_pandas()
    held_out = predictions[predictions.label_use == "test"].merge(
        labels, validate="one_to_one"
    )
    assert predictions.predicted_category.isin(labels.category).all()
    assert (held_out.predicted_category == held_out.category).mean() >= 0.75


def make_data_dir_with_table(
    data_dir: str, output_dir: Path, table_name: str, df
) -> str:
    """Create a data directory that replaces one table with `df` and symlinks the rest."""
    df.write.parquet(str(output_dir / f"{table_name}.parquet"))
    for table_path in Path(data_dir).glob("*.parquet"):
        if table_path.stem != table_name:
            (output_dir / table_path.name).symlink_to(table_path)
    return str(output_dir)


def test_held_out_labels_do_not_leak_into_default_probabilities(
    spark, data_dir, tmp_path
):
    outcome = F.when(
        F.col("applied_on") < learning.LABELS_BEFORE, F.col("defaulted")
    ).otherwise(1 - F.col("defaulted"))
    flipped_df = (
        InputReader(spark, data_dir).applications().withColumn("defaulted", outcome)
    )
    input_dirs = data_dir, make_data_dir_with_table(
        data_dir, tmp_path, "loan_applications", flipped_df
    )
    assert_same_rows(
        *(
            learning.loan_default_model(spark, input_dir).drop("defaulted")
            for input_dir in input_dirs
        )
    )


def test_held_out_labels_do_not_leak_into_predicted_categories(
    spark, data_root, tmp_path
):
    reader = InputReader(spark, str(data_root / "sf0.001"))
    category = F.when(
        F.col("txn_date") < learning.LABELS_BEFORE, F.col("category")
    ).otherwise("made up")
    annotations_df = (
        reader.judgements()
        .join(reader.ledger(), "txn_id", "left")
        .select("txn_id", category.alias("category"))
    )
    input_dirs = reader.folder, make_data_dir_with_table(
        reader.folder, tmp_path, "txn_categories", annotations_df
    )
    assert_same_rows(
        *(
            learning.categorize_transactions(spark, input_dir).drop("label_use")
            for input_dir in input_dirs
        )
    )


def test_posting_is_labelled_only_when_annotations_are_unanimous():
    annotations = [
        (1, "rent"),
        (1, "rent"),
        (1, None),
        (2, "rent"),
        (2, "cash"),
        (3, None),
    ]
    assert collect_sorted_rows(
        categories.get_unanimous_labels(
            make_df("txn_id BIGINT, category STRING", annotations)
        )
    ) == [(1, "rent")]


def test_category_prediction_is_case_insensitive_and_handles_missing_text(tmp_path):
    train_df = ledger(
        *(withdrawal(1.0, details=f"CARD {word}") for word in ("CAFÉ", "CLINIC"))
    )
    categories.train(
        train_df.withColumn("category", F.lower("details")), str(tmp_path / "model")
    )
    test_df = ledger(
        withdrawal(1.0, details="Card Café"),
        withdrawal(1.0, details="qr pay clinic"),
        make_posting(),
    )
    predictions = collect_sorted_rows(
        categories.predict(test_df, str(tmp_path / "model")),
        "txn_id",
        "predicted_category",
    )
    assert predictions[:2] == [(1, "card café"), (2, "card clinic")]
    assert predictions[2][1] is not None


def test_suggested_currencies_match_held_out_codes_without_leakage(spark, data_dir):
    ledger_df = InputReader(spark, data_dir).ledger()
    cutoff_date = date(2025, 6, 1)
    suggestions = currency_guess.suggest_currencies(ledger_df, cutoff_date).toArrow()
    actual_codes_sql = """
        SELECT txn_id, upper(withdrawal_currency) AS withdrawal, upper(deposit_currency) AS deposit FROM ledger_entries
    """
    actual_codes = (
        run_sql(actual_codes_sql, data_dir)
        .to_pandas()
        .melt("txn_id", var_name="side", value_name="code")
    )
    joined = suggestions.to_pandas().merge(actual_codes)
    assert joined.confidence.between(0, 1).all()
    assert (joined.suggested_currency == joined.code)[
        joined.kind == "test"
    ].mean() >= 0.70

    code = F.col("withdrawal_currency")
    modified_code = F.when(
        (F.col("txn_date") >= cutoff_date) & (code == "SGD"), "INR"
    ).otherwise(code)
    assert_same_rows(
        currency_guess.suggest_currencies(
            ledger_df.withColumn("withdrawal_currency", modified_code), cutoff_date
        ),
        suggestions,
    )


def test_accounts_form_six_compact_clusters_assigned_by_nearest_centroid(
    spark, data_dir
):
    accounts = learning.segment_accounts(spark, data_dir).toPandas()
    features = numpy.log1p(
        accounts[["leg_count", "gross_deposits_sgd", "gross_withdrawals_sgd"]]
    )
    features["foreign_share"] = accounts.foreign_share
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(accounts.segment).mean()
    squared_distances = pandas.DataFrame(
        {
            segment: ((features - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )

    assert list(centroids.index) == list(range(6))
    assert (squared_distances.idxmin(axis=1) == accounts.segment).mean() >= 0.95
    assert (
        squared_distances.to_numpy()[accounts.index, accounts.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_demand_forecast_beats_trailing_mean_baseline_without_leakage(spark, data_dir):
    start_date, end_date = learning.LAST_MONTH
    demand_df = demand.daily_demand(load_sgd_postings(spark, data_dir))
    forecast = demand.forecast(demand_df, start_date, end_date).toArrow()
    recent_df = demand_df.where(
        F.datediff(F.lit(start_date), "demand_date").between(1, 28)
    )
    trailing_means = dict(
        recent_df.groupBy("currency").agg(F.sum("demand") / 28).collect()
    )
    forecast_pdf = forecast.to_pandas()

    assert len(forecast_pdf) == 150 and (forecast_pdf.forecast_sgd >= 0).all()
    baseline_error = (
        (forecast_pdf.actual_sgd - forecast_pdf.currency.map(trailing_means))
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.actual_sgd - forecast_pdf.forecast_sgd
    ).abs().sum() <= 0.95 * baseline_error
    history_only_forecast = demand.forecast(
        demand_df.where(F.col("demand_date") < start_date), start_date, end_date
    )
    assert_same_rows(
        history_only_forecast.drop("actual_sgd"), forecast.drop_columns("actual_sgd")
    )


def test_each_anomaly_type_scores_above_normal_postings_and_reports_its_reason():
    rng = random.Random(0)

    def make_baseline_posting(**overrides):
        defaults = withdrawal(
            rng.uniform(20, 30), on=1 + 7 * rng.randrange(50), details="CARD GROCER"
        )
        return {**defaults, **overrides}

    anomalies_by_reason = {
        "amount": make_baseline_posting(withdrawal_amt=9000.0),
        "currency": make_baseline_posting(
            withdrawal_currency="USD", withdrawal_amt=12.0
        ),
        "payee": make_baseline_posting(details="CARD CASINO"),
        "timing": make_baseline_posting(received_at=make_timestamp(1, 3)),
    }
    normal_postings = (
        make_baseline_posting(account_id=account_id)
        for account_id in (1, 2, 3)
        for _ in range(200)
    )
    scores = anomalies.score(
        make_sgd_ledger(
            *anomalies_by_reason.values(),
            *normal_postings,
            make_posting(account_id=None),
        )
    ).toPandas()

    assert len(scores) == 605 and numpy.isfinite(scores.anomaly_score).all()
    top_scores = (
        scores[scores.account_id.notna()]
        .nlargest(4, "anomaly_score")
        .sort_values("txn_id")
    )
    assert list(zip(top_scores.txn_id, top_scores.main_reason)) == list(
        enumerate(anomalies_by_reason, 1)
    )


@pytest.fixture
def varied_postings():
    """Generate 3,000 skewed postings: a third in one account, a third with a null account, the rest in 200 others."""
    rng = random.Random(0)

    def make_random_posting():
        return rng.choice([withdrawal, deposit])(
            rng.choice([0.0, 5.0, rng.uniform(1, 900)]),
            rng.choice(["SGD", "USD", "XXX"]),
            account_id=rng.choice([1, None, rng.randrange(2, 202)]),
            details=rng.choice(
                [
                    None,
                    "CARD GROCER",
                    "CARD GROCER",
                    "CARD " + "".join(rng.sample("ABCDEF", 6)),
                ]
            ),
            received_at=make_timestamp(1, rng.randrange(24)),
        )

    return make_sgd_ledger(*(make_random_posting() for _ in range(3000)))


def test_anomaly_scoring_materializes_and_shuffles_postings_once(
    spark, varied_postings
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(anomalies.score(varied_postings))
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        count_parquet_rows(list_data_files(checkpoint_dir) - files_before)
        < 1.25 * varied_postings.count()
    )


def test_salting_skewed_accounts_preserves_anomaly_scores(spark, varied_postings):
    expected = anomalies.score(varied_postings).toArrow()
    with configured(spark, LARGE_DATA_CONF):
        salted_df = anomalies.score(varied_postings)
        assert "_salt" in get_physical_plan(salted_df)
        assert_same_rows(salted_df, expected)


def test_every_ledger_row_has_anomaly_score_regardless_of_status(spark, data_dir):
    scores = learning.learn_anomaly_scores(spark, data_dir).toPandas()
    assert (
        len(scores) == InputReader(spark, data_dir).ledger().count()
        and numpy.isfinite(scores.anomaly_score).all()
    )
    assert set(scores.status) == {"accepted", "rejected", "undated"}
