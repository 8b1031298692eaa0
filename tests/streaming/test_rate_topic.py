"""Tests for rate topic consumers, using synthetic late, duplicate and malformed messages."""

from datetime import timedelta
from pathlib import Path

import pytest

from tallyfx.operators.quotes import FEED_HOURS_SCHEMA, outages
from tallyfx.streaming.rate_topic import (
    DocumentDeduplicator,
    FeedOutages,
    JumpAlerts,
    RateBars,
    RateLanding,
)
from tests.support.comparison import collect_sorted_rows, collect_sorted_values
from tests.support.rows import (
    make_timestamp,
    day,
    make_rate_document,
    make_df,
    messages,
)


def make_rate_message(
    message_id: int, day_number: int, hour: int, usd_price: float
) -> tuple:
    return (
        message_id,
        make_timestamp(day_number, hour),
        make_rate_document(day_number, SGD=usd_price),
    )


def test_stale_or_malformed_message_does_not_overwrite_landed_document(lake, consume):
    job = RateLanding(lake, lake.rate_folder)
    first_batch = messages(
        make_rate_message(1, 1, 12, 1.0),
        (2, make_timestamp(2), make_rate_document(2, SGD=2, EUR=1)),
    )
    second_batch = messages(
        make_rate_message(3, 1, 8, 9.0),
        (4, make_timestamp(1, 20), '{"base": "US'),
        (5, make_timestamp(8), make_rate_document(2, SGD=3)),
    )
    landed_df = consume(job, (first_batch, second_batch)).filter("currency != base")

    assert collect_sorted_rows(landed_df, "rate_date", "rate", "message_id") == [
        (day(1), 1.0, 1),
        (day(2), 3.0, 5),
    ]
    assert collect_sorted_values(job.unreadable.read(), "message_id") == [4]
    assert Path(lake.rate_folder, "2024-01-02.json").read_text() == make_rate_document(
        2, SGD=3
    )


def test_documents_are_deduplicated_regardless_of_lateness(lake, consume):
    payload = make_rate_document(1, SGD=2)
    first_batch = messages((1, make_timestamp(1), payload))
    second_batch = messages(
        (2, make_timestamp(300), payload),
        (3, make_timestamp(-300), f"{payload} "),
        (4, make_timestamp(1), None),
    )
    assert collect_sorted_values(
        consume(DocumentDeduplicator(lake), (first_batch, second_batch)), "message_id"
    ) == [1, 3]


def test_daily_ohlc_bars_count_each_live_message_once(lake, consume):
    first_batch = messages(
        make_rate_message(1, 1, 12, 2.0), make_rate_message(2, 9, 12, 7.0)
    )
    second_batch = messages(
        make_rate_message(1, 1, 12, 2.0),
        make_rate_message(3, 1, 8, 3.0),
        make_rate_message(4, 1, 9, 1.0),
        (5, make_timestamp(2), make_rate_document(1, SGD=99)),
    )
    assert collect_sorted_rows(
        consume(RateBars(lake), (first_batch, second_batch))
    ) == [
        (day(1), "USD", 3.0, 3.0, 1.0, 2.0, 3),
        (day(9), "USD", 7.0, 7.0, 7.0, 7.0, 1),
    ]


def test_late_quotes_retract_existing_alert_and_raise_new_alerts(lake, consume):
    first_batch = messages(
        make_rate_message(1, 1, 12, 100.0),
        make_rate_message(2, 40, 12, 108.0),
        make_rate_message(3, 70, 12, 108.0),
    )
    second_batch = messages(
        make_rate_message(4, 2, 12, 104.0), make_rate_message(5, 50, 12, 200.0)
    )
    alerts_df = consume(JumpAlerts(lake), (first_batch, second_batch))
    assert collect_sorted_rows(
        alerts_df, "message_id", "previous_message_id", "previous_price"
    ) == [(3, 5, 200.0), (5, 2, 108.0)]


def test_late_message_splits_existing_outage(lake, consume):
    malformed_messages = [
        (10, make_timestamp(1, 0), "?"),
        (11, make_timestamp(1, 12, 1), "?"),
        (12, make_timestamp(2), None),
        (13, make_timestamp(3, 0), "?"),
    ]
    first_batch = messages(
        make_rate_message(1, 1, 0, 1.0),
        make_rate_message(2, 3, 0, 1.0),
        *malformed_messages,
    )
    second_batch = messages(make_rate_message(3, 1, 12, 1.0), *malformed_messages)
    assert collect_sorted_rows(
        consume(FeedOutages(lake), (first_batch, second_batch))
    ) == [(make_timestamp(1, 12), make_timestamp(3, 0), 36 * 3600, 2)]


def test_outage_threshold_below_hourly_granularity_is_rejected():
    with pytest.raises(ValueError, match="shorter than an hour"):
        outages(make_df(FEED_HOURS_SCHEMA, []), timedelta(minutes=59))
