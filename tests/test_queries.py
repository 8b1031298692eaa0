"""End-to-end tests for every registered query, compared with its reference SQL in DuckDB where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow
import pytest

from tallyfx.queries.registry import QUERIES
from tallyfx.queries.statements import load_sql_statement
from tests.support.awkward import write_edge_case_tables
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.conditions import LARGE_DATA_CONF, configured

# Unique key columns for queries with no SQL equivalent. Their values are covered by the operator tests.
QUERY_KEY_COLUMNS = {
    "approx_active_accounts": ["as_of_date"],
    "approx_amount_quantiles": ["month_start", "side"],
    "audit_sample": ["txn_id"],
    "categorize_transactions": ["txn_id"],
    "forecast_currency_demand": ["currency", "demand_date"],
    "learn_anomaly_scores": ["txn_id"],
    "loan_default_model": ["application_id"],
    "payee_spending": ["payee_kind", "payee"],
    "realized_fx_gains": ["account_id", "currency"],
    "resolve_payee_names": ["txn_id"],
    "segment_accounts": ["account_id"],
    "stream_dedup_rate_messages": ["payload"],
    "suggest_missing_currency": ["txn_id", "side"],
    "transfer_account_rank": ["account_id"],
}


@pytest.fixture(scope="module", params=["given", "awkward"])
def tables(request, data_root, tmp_path_factory) -> tuple[str, dict[str, str]]:
    """Return a data directory and the Spark config overrides to use with it."""
    if request.param == "given":
        return str(data_root / "sf0.001"), {}
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir), {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }


@pytest.fixture(scope="module")
def results(request, spark, tables) -> Iterator[dict[str, Future[pyarrow.Table]]]:
    """Yield a future per selected query. Queries run concurrently because one alone would leave most cores idle."""
    data_dir, conf = tables

    def run_query(name: str) -> pyarrow.Table:
        session = spark.newSession()
        with configured(session, conf):
            return QUERIES[name](session, data_dir).toArrow()

    selected_names = (
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERY_KEY_COLUMNS]
)
def test_query_matches_reference_sql(name, tables, results):
    expected = run_sql(load_sql_statement(QUERIES[name]), tables[0])
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERY_KEY_COLUMNS)
def test_query_without_reference_sql_has_one_row_per_key(name, results):
    result = results[name].result()
    assert (
        result.group_by(QUERY_KEY_COLUMNS[name]).aggregate([]).num_rows
        == result.num_rows
        > 0
    )
