"""Tests for transfer pairing, and for the graph algorithms against pure Python reference implementations."""

import random
from collections import Counter
from unittest import mock

import pytest

from tallyfx.operators import transfers
from tallyfx.schemas import LOAN_APPLICATIONS_SCHEMA
from tallyfx.sinks.folders import ScratchFolder
from tests.support.comparison import collect_sorted_rows
from tests.support.rows import day, deposit, make_df, make_sgd_ledger, withdrawal

TRANSFERS_SCHEMA = "payer_id BIGINT, payee_id BIGINT, sent_on DATE, credited_on DATE"


@pytest.fixture
def links() -> list[tuple]:
    """Return graph edges: a hub with a third of all transfers, a shuffled chain and some disconnected components."""
    rng = random.Random(0)
    chain = rng.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, rng.randrange(50)) for _ in range(90)),
        (3, 50),
        (201, 200),
        (200, 201),
    ]
    edges += [tuple(rng.sample(range(70), 2)) for _ in range(100)]
    return [(*edge, day(rng.randint(1, 9)), day(rng.randint(1, 9))) for edge in edges]


def test_pairs_transfer_legs_by_reference_using_first_leg_per_side():
    postings_df = make_sgd_ledger(
        withdrawal(5.0, "USD", details="TRF TO ANN REF A1, REF B2"),
        deposit(9.5, on=2, details="TRF FROM BO REF A1", account_id=2),
        deposit(7.0, details="TRF FROM BO REF A1", account_id=3),
        deposit(1.0, details="TRF FROM BO REF a1"),
        withdrawal(1.0, details="TRF TO ANN REF - REF C3"),
        withdrawal(-1.0, details="TRF TO ANN REF D4"),
    )
    assert collect_sorted_rows(transfers.pair_transfer_legs(postings_df)) == [
        ("A1", "matched", 1, 1, day(1), 10.0, 2, 2, day(2), 9.5),
        ("a1", "in_only", None, None, None, None, 4, 1, day(1), 1.0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_reference_connected_components(links):
    components, degrees = {}, Counter(
        vertex for pair in {frozenset(edge[:2]) for edge in links} for vertex in pair
    )
    for payer, payee, *_ in links:
        merged = components.get(payer, {payer}) | components.get(payee, {payee})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (account, min(component), len(component), degrees[account])
        for account, component in components.items()
    )
    assert (
        collect_sorted_rows(
            transfers.find_account_clusters(make_df(TRANSFERS_SCHEMA, links))
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_matches_reference_power_iteration(links):
    out_degrees = Counter(edge[0] for edge in links)
    in_degrees = Counter(edge[1] for edge in links)
    scores = dict.fromkeys(out_degrees | in_degrees, 1 / len(out_degrees | in_degrees))
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_degrees[account]
        )
        next_scores = dict.fromkeys(scores, (0.15 + 0.85 * dangling_mass) / len(scores))
        for payer, payee, *_ in links:
            next_scores[payee] += 0.85 * scores[payer] / out_degrees[payer]
        scores = next_scores
    expected = [
        (
            account,
            pytest.approx(scores[account], rel=1e-9),
            in_degrees[account],
            out_degrees[account],
        )
        for account in sorted(scores)
    ]
    assert (
        collect_sorted_rows(
            transfers.compute_account_pagerank(make_df(TRANSFERS_SCHEMA, links))
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_trace_defaults_matches_reference_edge_relaxation(links):
    loans = [
        (50, 6, 1),
        (50, 4, 1),
        (50, 1, 0),
        (999, 2, 1),
        (None, 1, 1),
        (120, 1, None),
    ]
    earliest_arrival = {50: day(4), 999: day(2)}
    for _ in links:
        for payer, payee, sent_on, credited_on in links:
            if payer in earliest_arrival and earliest_arrival[payer] <= sent_on:
                earliest_arrival[payee] = min(
                    earliest_arrival.get(payee, day(99)), max(sent_on, credited_on)
                )
    applications_df = make_df(
        LOAN_APPLICATIONS_SCHEMA,
        [
            (0, account, day(day_number), 1.0, outcome)
            for account, day_number, outcome in loans
        ],
    )
    expected = sorted(
        (account, account in (50, 999), date)
        for account, date in earliest_arrival.items()
    )
    assert (
        collect_sorted_rows(
            transfers.trace_defaults(make_df(TRANSFERS_SCHEMA, links), applications_df)
        )
        == expected
    )


def test_trace_defaults_converges_quickly_on_long_chain_and_respects_time_order():
    chain_edges = [
        (account, account + 1, day(account // 10), day(account // 10))
        for account in range(700)
    ]
    chain_edges[600] = (600, 601, day(0), day(0))
    unrelated_edges = [
        (1000 + n, n, day(n // 10 - days_back), day(n // 10 - days_back))
        for n in range(700)
        for days_back in (0, 5)
    ]
    applications_df = make_df(LOAN_APPLICATIONS_SCHEMA, [(0, 0, day(0), 1.0, 1)])
    with mock.patch.object(
        ScratchFolder, "save", autospec=True, side_effect=ScratchFolder.save
    ) as save_spy:
        traced_df = transfers.trace_defaults(
            make_df(TRANSFERS_SCHEMA, chain_edges + unrelated_edges), applications_df
        )
    assert collect_sorted_rows(traced_df, "account_id", "reached_on") == [
        (0, day(0)),
        *(edge[1:3] for edge in chain_edges[:600]),
    ]
    assert save_spy.call_count < 40
