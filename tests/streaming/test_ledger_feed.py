"""Tests for ledger feed consumers, including joins with the rate topic."""

from tallyfx.plans import rate_files
from tallyfx.schemas import (
    LEDGER_ENTRIES_SCHEMA,
    RATE_FILES_SCHEMA,
    RATE_MESSAGES_SCHEMA,
)
from tallyfx.sources.feeds import FileFeed
from tallyfx.sources.ledger_csv import stream_deliveries
from tallyfx.streaming.deliveries import DeliveryImport
from tallyfx.streaming.following import RateRestatementJob
from tallyfx.streaming.joined import OpeningRateJoin, land_and_convert
from tallyfx.streaming.ledger_feed import (
    AccountBalances,
    DailyTotals,
    LedgerNormalizer,
    WithdrawalBursts,
)
from tallyfx.streaming.rate_topic import RateLanding
from tests.support.comparison import (
    list_data_files,
    count_parquet_rows,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.support.conditions import run_with_simulated_crashes
from tests.support.rows import (
    make_timestamp,
    day,
    deposit,
    make_rate_document,
    landings,
    ledger,
    messages,
    make_posting,
    make_constant_rate_sheets,
    withdrawal,
)


def test_normalizer_appends_exactly_once_across_on_demand_and_scheduled_runs(
    spark, lake
):
    job = LedgerNormalizer(lake, make_constant_rate_sheets())
    feed = FileFeed(spark, lake.folder("feed"), LEDGER_ENTRIES_SCHEMA)
    feed.deliver(
        ledger(deposit(2.0), deposit(1.0, None), make_posting(None)).repartition(2)
    )
    job.run(feed.stream(max_files_per_batch=1))
    query = job.start(feed.stream(), every="1 second")
    feed.deliver(ledger(deposit(4.0, txn_id=9)))
    query.processAllAvailable()
    query.stop()

    assert collect_sorted_rows(job.result(), "txn_id", "normalized_deposit") == [
        (1, 1.0),
        (9, 2.0),
    ]
    assert collect_sorted_values(job.quarantine.read(), "status") == [
        "rejected",
        "undated",
    ]


def test_late_row_updates_totals_for_its_txn_date_exactly_once(lake, consume):
    first_batch = ledger(deposit(1.0), deposit(2.0, on=300))
    second_batch = ledger(
        deposit(4.0, received_at=make_timestamp(301)),
        deposit(1.0, None),
        deposit(1.0, "XXX"),
        make_posting(None),
    )
    totals_df = consume(
        DailyTotals(lake, make_constant_rate_sheets()), (first_batch, second_batch)
    )
    assert collect_sorted_rows(totals_df) == [
        (day(1), 3, 1, 1, 0.0, 5.0),
        (day(300), 1, 0, 0, 0.0, 2.0),
    ]


def test_late_row_updates_account_totals_but_preserves_latest_balance(lake, consume):
    first_batch = ledger(
        deposit(1.0, on=5, balance_amt=50.0), deposit(1.0, account_id=2)
    )
    second_batch = ledger(
        deposit(2.0, on=4, balance_amt=40.0, txn_id=8), withdrawal(3.0, on=6, txn_id=9)
    )
    balances_df = consume(
        AccountBalances(lake, make_constant_rate_sheets()), (first_batch, second_batch)
    )
    assert collect_sorted_rows(balances_df) == [
        (1, 3, 3.0, 3.0, 50.0, day(5), 1),
        (2, 1, 0.0, 1.0, None, None, None),
    ]


def test_withdrawal_burst_is_detected_across_batches_and_midnight(lake, consume):
    first_batch = ledger(
        *[withdrawal(1.0, received_at=make_timestamp(31, 23, 30))] * 4,
        withdrawal(1.0, received_at=make_timestamp(90)),
    )
    second_batch = ledger(
        withdrawal(1.0, "USD", received_at=make_timestamp(32, 0, 0)),
        withdrawal(1.0, received_at=make_timestamp(32, 0, 30)),
    )
    alerts_df = consume(
        WithdrawalBursts(lake, make_constant_rate_sheets()), (first_batch, second_batch)
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, make_timestamp(31, 23, 15), 5, 6.0),
        (1, make_timestamp(31, 23, 30), 5, 6.0),
    ]


def test_postings_join_opening_rates_regardless_of_arrival_order(lake, consume):
    ledger_batches = ledger(
        *(deposit(1.0, "USD", day_number) for day_number in (1, 2, 3))
    ), ledger(deposit(1.0, "USD", 4, txn_id=4))
    first_rate_batch = messages(
        (1, make_timestamp(2, 9), make_rate_document(2, SGD=9)),
        (2, make_timestamp(4), make_rate_document(4, SGD=4)),
    )
    second_rate_batch = messages(
        (3, make_timestamp(1), make_rate_document(1, SGD=1)),
        (4, make_timestamp(2, 8), make_rate_document(2, SGD=2)),
        (5, make_timestamp(4), make_rate_document(3, SGD=9)),
    )
    joined_df = consume(
        OpeningRateJoin(lake), ledger_batches, (first_rate_batch, second_rate_batch)
    )
    assert collect_sorted_rows(
        joined_df, "txn_id", "status", "message_id", "deposit_sgd"
    ) == [
        (1, "released", 3, 1.0),
        (2, "released", 4, 2.0),
        (3, "waiting", None, None),
        (4, "released", 2, 4.0),
    ]


def test_land_and_convert_resumes_without_reprocessing_messages(spark, lake):
    topic = FileFeed(spark, lake.folder("topic"), RATE_MESSAGES_SCHEMA)
    landing_job = RateLanding(lake, lake.rate_folder)
    topic.deliver(messages((7, make_timestamp(1), make_rate_document(1, SGD=3))))
    landing_job.run(topic.stream())
    files_before = list_data_files(landing_job.documents.path)
    processed = land_and_convert(
        topic.stream(), ledger(deposit(1.0, "usd"), deposit(1.0, on=2)), lake
    )

    assert collect_sorted_rows(
        processed.read(), "txn_id", "message_id", "deposit_sgd"
    ) == [(1, 7, 3.0), (2, None, None)]
    assert list_data_files(landing_job.documents.path) == files_before


def test_running_stream_uses_rate_file_landed_after_start(spark, lake):
    job = DailyTotals(lake, lake.rate_folder)
    feed = FileFeed(spark, lake.folder("feed"), LEDGER_ENTRIES_SCHEMA)
    feed.deliver(ledger(deposit(1.0, "USD")))
    query = job.start(feed.stream(), every="1 second")
    query.processAllAvailable()
    rate_files.land_latest_files(landings((2, make_rate_document(2, SGD=3))), lake)
    feed.deliver(ledger(deposit(1.0, "USD", on=2)))
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(
        job.result(), "txn_date", "unconverted_count", "deposits_sgd"
    ) == [(day(1), 1, 0), (day(2), 0, 3)]


def test_single_account_batch_writes_one_row(spark, lake):
    job = AccountBalances(lake, make_constant_rate_sheets())
    feed = FileFeed(spark, lake.folder("feed"), LEDGER_ENTRIES_SCHEMA)
    feed.deliver(
        ledger(*(deposit(1.0, account_id=account_id) for account_id in range(200)))
    )
    job.run(feed.stream())
    files_before = list_data_files(job.table.path)
    feed.deliver(ledger(deposit(1.0)))
    job.run(feed.stream())
    assert count_parquet_rows(list_data_files(job.table.path) - files_before) == 1


def test_rows_are_restated_only_when_latest_rate_file_for_their_date_changes(
    lake, consume
):
    ledger_batches = ledger(
        *(deposit(1.0, "USD", day_number) for day_number in (1, 2, 3)),
        make_posting(None),
    ), ledger(deposit(2.0, "USD", 2, txn_id=9))
    rate_files_df = landings(
        (1, make_rate_document(1, SGD=9)),
        (1, make_rate_document(1, SGD=2)),
        (3, make_rate_document(3, SGD=4)),
        (2, make_rate_document(2, SGD=3)),
        (3, ""),
    )
    first_rate_batch = rate_files_df.filter("landing_id IN (2, 3)")
    job = RateRestatementJob(lake)
    result_df = consume(
        job,
        ledger_batches,
        (first_rate_batch, rate_files_df.exceptAll(first_rate_batch)),
    )
    assert collect_sorted_rows(
        result_df,
        "txn_id",
        "stored_in",
        "first_deposit_sgd",
        "converted_in",
        "landing_id",
        "deposit_sgd",
    ) == [
        (1, 1, 2.0, 1, 2, 2.0),
        (2, 1, None, 2, 4, 3.0),
        (3, 1, 4.0, 2, 5, None),
        (9, 2, 6.0, 2, 4, 6.0),
    ]
    assert collect_sorted_values(job.quarantine.read(), "status") == ["undated"]


def test_new_rate_file_triggers_micro_batch_without_new_ledger_rows(spark, lake):
    ledger_feed = FileFeed(spark, lake.folder("rows"), LEDGER_ENTRIES_SCHEMA)
    rate_feed = FileFeed(spark, lake.folder("files"), RATE_FILES_SCHEMA)
    ledger_feed.deliver(ledger(deposit(1.0, "USD")))
    rate_feed.deliver(landings())
    job = RateRestatementJob(lake)
    query = job.start(ledger_feed.stream(), rate_feed.stream(), every="1 second")
    query.processAllAvailable()
    rate_feed.deliver(landings((1, make_rate_document(1, SGD=2))))
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(job.result(), "first_deposit_sgd", "deposit_sgd") == [
        (None, 2.0)
    ]


def test_import_deduplicates_file_redelivered_under_new_name(spark, lake, tmp_path):
    job = DeliveryImport(lake)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, txn_ids in {
        "first.csv": (1, 2, 2, ""),
        "again.csv": (1, 2, 2, ""),
        "overlapping.csv": (2, 3),
    }.items():
        # Synthetic CSV records.
        (inbox / name).write_text(
            "".join(f"{txn_id},1,2024-01-01,{name},,,5,USD,,,\n" for txn_id in txn_ids)
        )
        run_with_simulated_crashes(
            lambda: job.run(stream_deliveries(spark, str(inbox)))
        )
    assert collect_sorted_rows(job.ledger.read(), "txn_id", "details") == [
        (1, "first.csv"),
        (2, "first.csv"),
        (3, "overlapping.csv"),
    ]
    assert (
        collect_sorted_values(job.quarantine.read(), "status")
        == ["repeated"] * 5 + ["unnumbered"] * 2
    )
