"""Tests for jobs that update stored tables, including recovery from mid-run crashes."""

import pytest

from tallyfx.operators.controls import reconcile_control_totals
from tallyfx.operators.rates import build_rate_lookup
from tallyfx.plans.changes import (
    LedgerReplica,
    MonthlyAccountTotals,
    release_corrected_rows,
)
from tallyfx.plans.histories import BalanceHistory, RateHistory
from tallyfx.plans.normalization import normalize, run_day, apply_resolved_corrections
from tallyfx.plans.restatement import Restatement
from tallyfx.plans.retention import RetentionManager
from tests.support.comparison import (
    list_data_files,
    count_parquet_rows,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.conditions import Stopped, run_with_simulated_crashes, stopping_after
from tests.support.rows import (
    make_timestamp,
    make_change_record,
    changes,
    day,
    deposit,
    make_rate_document,
    landings,
    ledger,
    messages,
    make_posting,
    make_constant_rate_sheets,
)


def test_restates_only_dates_with_replaced_rate_file(lake):
    landings_df = landings(
        *(
            (day_number, make_rate_document(day_number, SGD=2))
            for day_number in (1, 2, 3)
        ),
        (2, make_rate_document(2, SGD=3)),
        (3, ""),
    )
    restatement = Restatement(lake)
    restatement.fill(
        ledger(*(deposit(1.0, "USD", day_number) for day_number in (1, 2, 3))),
        landings_df.filter("landing_id <= 3"),
    )
    unaffected_files = list_data_files(
        f"{restatement.processed.path}/txn_date={day(1)}"
    )
    run_with_simulated_crashes(lambda: restatement.restate(landings_df))

    audit_trail = collect_sorted_rows(
        restatement.trail.read(), "txn_id", "old_deposit_sgd", "new_deposit_sgd"
    )
    assert audit_trail == [(2, 2.0, 3.0), (3, 2.0, None)]
    assert collect_sorted_rows(
        restatement.processed.read(), "txn_id", "deposit_sgd"
    ) == [(1, 2.0), (2, 3.0), (3, None)]
    assert unaffected_files and unaffected_files < list_data_files(
        restatement.processed.path
    )
    assert restatement.restate(landings_df) == []


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(lake):
    replica = LedgerReplica(lake)
    replica.load(ledger(deposit(1.0), deposit(2.0), deposit(3.0, on=100)))
    unaffected_files = list_data_files(f"{replica.table.path}/period=202404")
    newer_changes_df = changes(
        make_change_record(1, "U", 1, 9, deposit(10.0, on=40)),
        make_change_record(2, "D", 2, 9),
        make_change_record(3, "D", 8, 9),
    )
    stale_changes = [
        make_change_record(change_id, "U", txn_id, 5, deposit(-1.0))
        for change_id, txn_id in {4: 1, 5: 2, 6: 8, 7: 9}.items()
    ]
    run_with_simulated_crashes(lambda: replica.merge(newer_changes_df))
    replica.merge(changes(*stale_changes, *stale_changes))

    assert collect_sorted_rows(
        replica.read(), "txn_id", "deposit_amt", "last_change_id"
    ) == [(1, 10, 1), (3, 3, None), (9, -1, 7)]
    files_before_replay = list_data_files(replica.table.path)
    replica.merge(newer_changes_df)
    assert (
        unaffected_files
        and unaffected_files
        < files_before_replay
        == list_data_files(replica.table.path)
    )


def test_monthly_totals_update_when_posting_account_month_or_validity_changes(lake):
    totals = MonthlyAccountTotals(lake, make_constant_rate_sheets())
    totals.load(
        ledger(
            deposit(1.0),
            deposit(2.0, on=40),
            deposit(4.0, None, on=40),
            deposit(8.0, account_id=2, on=40),
        )
    )
    changes_df = changes(
        make_change_record(1, "U", 1, 1, deposit(1.0, account_id=2, on=40)),
        make_change_record(2, "U", 2, 1, deposit(2.0, None, on=40)),
        make_change_record(3, "U", 3, 1, deposit(4.0, "USD", on=40)),
    )
    run_with_simulated_crashes(lambda: totals.merge(changes_df))
    assert collect_sorted_rows(totals.table.read()) == [
        (1, day(32), 1, 0.0, 8.0),
        (2, day(32), 2, 0.0, 9.0),
    ]


def test_each_quarantined_row_has_one_outcome_and_is_released_at_most_once(lake):
    processed_table = normalize(
        ledger(*[deposit(1.0, None)] * 4, deposit(5.0, on=2)),
        make_constant_rate_sheets(),
        lake,
        "SGD",
    )
    corrections_df = changes(
        make_change_record(1, "U", 1, 1, deposit(1.0, "usd", on=2)),
        make_change_record(2, "D", 2, 1),
        make_change_record(3, "U", 3, 2, deposit(1.0, "USD", on=None)),
        make_change_record(4, "U", 3, 1, deposit(1.0, "USD")),
    )
    outcomes_table = run_with_simulated_crashes(
        lambda: release_corrected_rows(
            corrections_df, make_constant_rate_sheets(), lake
        )
    )

    assert collect_sorted_rows(
        outcomes_table.read(), "txn_id", "outcome", "change_id", "deposit_sgd"
    ) == [
        (1, "released", 1, 2.0),
        (2, "deleted", 2, None),
        (3, "still_invalid", 3, None),
        (4, "waiting", None, None),
    ]
    assert collect_sorted_rows(processed_table.read(), "txn_id", "deposit_sgd") == [
        (1, 2.0),
        (5, 5.0),
    ]
    assert collect_sorted_values(lake.quarantine.read(), "txn_id") == [3, 4]


def test_rate_history_merges_late_messages_in_event_time_order(lake):
    history = RateHistory(lake)
    first_message = (1, make_timestamp(1, 8), make_rate_document(1, EUR=2))
    history.merge(
        messages(
            first_message, (2, make_timestamp(1, 12), make_rate_document(1, EUR="2.0"))
        ),
        0,
    )
    late_messages_df = messages(
        (3, make_timestamp(1, 10), make_rate_document(1)),
        (4, make_timestamp(1, 12), make_rate_document(1, EUR=3)),
        first_message,
    )
    run_with_simulated_crashes(lambda: history.merge(late_messages_df, 1))
    assert collect_sorted_rows(
        history.table.read(), "currency", "version_no", "rate", "valid_from", "valid_to"
    ) == [
        ("EUR", 1, 2.0, make_timestamp(1, 8), make_timestamp(1, 10)),
        ("EUR", 2, 2.0, make_timestamp(1, 12), make_timestamp(1, 12)),
        ("EUR", 3, 3.0, make_timestamp(1, 12), None),
        ("USD", 1, 1.0, make_timestamp(1, 8), None),
    ]


def make_ledger_with_balances(*rows: tuple[int, int, float]):
    return ledger(
        *(
            make_posting(day_number, txn_id=txn_id, balance_amt=balance)
            for txn_id, day_number, balance in rows
        )
    )


def test_late_rows_split_replace_and_merge_existing_balance_periods(lake):
    history = BalanceHistory(lake)
    history.merge(
        make_ledger_with_balances(
            (10, 1, 5.0), (30, 3, 5.0), (50, 5, 7.0), (60, 6, 5.0)
        )
    )
    run_with_simulated_crashes(
        lambda: history.merge(
            make_ledger_with_balances((20, 2, 9.0), (51, 5, 5.0), (59, 6, 1.0))
        )
    )
    assert collect_sorted_rows(history.table.read()) == [
        (1, day(1), day(2), 5.0, False),
        (1, day(2), day(3), 9.0, False),
        (1, day(3), None, 5.0, True),
    ]


def test_balance_merge_extends_period_from_earlier_month_without_rewriting_older_periods(
    lake,
):
    history = BalanceHistory(lake)
    history.merge(
        make_ledger_with_balances((1, 1, 1.0), (2, 9, 5.0), (3, 61, 7.0), (4, 100, 8.0))
    )
    january_files = list_data_files(f"{history.table.path}/period=202401")
    history.merge(make_ledger_with_balances((5, 61, 5.0)))

    periods = collect_sorted_rows(history.table.read(), "valid_from", "valid_to")
    assert periods == [(day(1), day(9)), (day(9), day(100)), (day(100), None)]
    assert january_files and january_files < list_data_files(history.table.path)


def test_date_published_without_landing_id_is_restated_only_if_rates_differ(lake):
    landings_df = landings(
        (1, make_rate_document(1, SGD=2)),
        (2, make_rate_document(2, SGD=2)),
        (3, ""),
        (2, make_rate_document(2, SGD=3)),
        (4, make_rate_document(4)),
    )
    normalize(
        ledger(*(deposit(1.0, "USD", day_number) for day_number in (1, 2, 3))),
        build_rate_lookup(landings_df.filter("landing_id <= 3")),
        lake,
        "SGD",
    )
    assert Restatement(lake).restate(landings_df) == [day(2)]
    assert collect_sorted_values(lake.processed("SGD").read(), "deposit_sgd") == [
        None,
        2.0,
        3.0,
    ]


def test_reprocessing_keeps_released_rows_and_does_not_requarantine_resolved_rows(lake):
    ledger_df = ledger(deposit(1.0, None), deposit(2.0, None), deposit(5.0, on=2))
    normalize(ledger_df, make_constant_rate_sheets(), lake, "SGD")
    release_corrected_rows(
        changes(
            make_change_record(1, "U", 1, 3, deposit(1.0, on=2)),
            make_change_record(2, "D", 2, 3),
        ),
        make_constant_rate_sheets(),
        lake,
    )
    for reprocess in (
        lambda: run_day(ledger_df, day(2), lake, lake.rate_folder, "SGD"),
        lambda: run_day(ledger_df, day(1), lake, lake.rate_folder, "SGD"),
        lambda: normalize(ledger_df, make_constant_rate_sheets(), lake, "SGD"),
    ):
        assert collect_sorted_rows(reprocess().read(), "txn_id", "txn_date") == [
            (1, day(2)),
            (3, day(2)),
        ]
        assert lake.quarantine.read().isEmpty()
    totals_df = reconcile_control_totals(
        apply_resolved_corrections(ledger_df, lake),
        lake.processed("SGD").read(),
        lake.quarantine.read(),
    )
    assert collect_sorted_values(totals_df, "verdict") == ["balanced"]


def test_single_row_change_has_bounded_write_amplification(lake):
    ledger_df = ledger(
        *(
            deposit(1.0, on=1 + n % 60, account_id=n % 47, balance_amt=float(n))
            for n in range(1000)
        )
    )
    replica = LedgerReplica(lake)
    totals = MonthlyAccountTotals(lake, make_constant_rate_sheets())
    history = BalanceHistory(lake)
    for load in (replica.load, totals.load, history.merge):
        load(ledger_df)
    update_df = changes(make_change_record(1, "U", 1, 70, deposit(9.0, on=40)))
    late_posting_df = make_ledger_with_balances((5000, 5, -1.0))
    for merge, batch_df, max_rows_written in (
        (replica.merge, update_df, 2),
        (totals.merge, update_df, 6),
        (history.merge, late_posting_df, 4),
    ):
        files_before_merge = list_data_files(lake.root)
        merge(batch_df)
        assert (
            files_before_merge < list_data_files(lake.root)
            and count_parquet_rows(list_data_files(lake.root) - files_before_merge)
            <= max_rows_written
        )


def test_erasure_deletes_all_rows_of_expired_accounts_only(lake):
    expired_rows = deposit(1.0), deposit(1.0, None, on=2), make_posting(None)
    retained_rows = deposit(1.0, account_id=2), deposit(1.0, None, 40, account_id=2)
    retained_rows += make_posting(None, account_id=2), make_posting(None, account_id=3)
    retention = RetentionManager(lake)
    retention.fill(
        ledger(*expired_rows, *retained_rows, deposit(1.0, on=3, account_id=None)),
        make_constant_rate_sheets(),
    )
    with stopping_after(2), pytest.raises(Stopped):
        retention.erase(day(40))
    report_df = retention.erase(day(40)).filter("layer = 'bronze'")
    assert collect_sorted_rows(report_df) == [("bronze", "2024-01", 3, 2, 1)]
    remaining_accounts = {
        layer: collect_sorted_values(table.read(), "account_id")
        for layer, table in retention.layers.items()
    }
    assert {layer: ids for layer, ids in remaining_accounts.items() if ids} == {
        "gold": [2],
        "quarantine": [2, 2, 3],
        "silver": [None, 2],
        "bronze": [None, 2],
    }

    files_before_rerun = list_data_files(lake.root)
    assert not any(collect_sorted_values(retention.erase(day(40)), "accounts_erased"))
    assert list_data_files(lake.root) == files_before_rerun
    with pytest.raises(RuntimeError, match="left in .*quarantine/_staged"):
        retention.erase(day(41))
