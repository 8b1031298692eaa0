"""Tests for the ledger CSV, rate directory and feed sources. The corrupt lines and files are synthetic test data."""

from datetime import UTC
from pathlib import Path

import pytest

from tallyfx.sources import feeds, ledger_csv, rate_folder
from tests.support.comparison import collect_sorted_rows, collect_sorted_values
from tests.support.conditions import configured
from tests.support.rows import make_timestamp, day, make_rate_document, make_df

VALID_CSV_LINE = "7,42,2024-01-05,SHOP,405.0,06-01-2024,10.5,USD,,,99.5"


def deliver(spark, input_dir: Path, *lines: str, line_end: str = "\n"):
    (input_dir / "delivery.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return ledger_csv.read_deliveries(spark, str(input_dir))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_casts_fields_and_skips_headers_and_empty_lines(
    spark, tmp_path, line_end
):
    parsed_df = deliver(
        spark,
        tmp_path,
        ledger_csv.HEADER,
        VALID_CSV_LINE,
        "",
        ledger_csv.HEADER,
        line_end=line_end,
    )
    assert collect_sorted_rows(parsed_df) == [
        (7, 42, day(5), "SHOP", 405, day(6), 10.5, "USD", None, None, 99.5, None)
    ]


def test_csv_reader_preserves_quoted_text_and_parses_null_markers(spark, tmp_path):
    parsed_df = deliver(
        spark, tmp_path, '1,NA,N/A," a, ""b"" \\",NaN,soon,null,NULL,,usd ,-1e2'
    )
    assert collect_sorted_rows(parsed_df) == [
        (
            1,
            None,
            None,
            ' a, "b" \\',
            None,
            None,
            None,
            None,
            None,
            "usd ",
            -100.0,
            None,
        )
    ]


def test_corrupt_records_keep_raw_text_with_other_columns_null(spark, tmp_path):
    corruptions = {
        "SHOP": "SHOP, INC",
        ",99.5": "",
        "10.5": "$10.5",
        "2024-01-05": "2024-02-30",
        "405.0": "4.5",
        "42": "4.2",
    }
    lines = [
        VALID_CSV_LINE.replace(valid, invalid) for valid, invalid in corruptions.items()
    ]
    assert collect_sorted_rows(deliver(spark, tmp_path, *lines)) == [
        (*[None] * 11, line) for line in sorted(lines)
    ]


def test_rate_files_round_trip_unchanged(spark, tmp_path):
    bodies = {day(1): '{\r\n "base": "€"\n}\n', day(2): ""}
    rate_dir = str(tmp_path / "rate files")
    files_df = make_df(
        "file_name STRING, body STRING",
        [(f"{date}.json", body) for date, body in bodies.items()],
    )
    rate_folder.write_files(files_df, rate_dir)
    assert (
        dict(
            collect_sorted_rows(
                rate_folder.read_files_including_empty(spark, rate_dir),
                "rate_date",
                "body",
            )
        )
        == bodies
    )


def test_write_files_prevents_path_traversal(tmp_path):
    files_df = make_df(
        "file_name STRING, body STRING",
        [("../escaped.json", "x"), ("..", "x"), ("/absolute", "x")],
    )
    rate_folder.write_files(files_df, str(tmp_path / "rates"))
    assert [path.name for path in tmp_path.iterdir()] == ["rates"]
    assert len(list((tmp_path / "rates").iterdir())) == 3


def test_read_sheets_reads_only_date_named_files(spark, tmp_path):
    for name in (
        "2024-01-01.json",
        "2024-01-02.json",
        "latest.json",
        "2024-01-03.json.tmp",
    ):
        (tmp_path / name).write_text(make_rate_document(9, SGD=1.3))
    assert collect_sorted_values(
        rate_folder.read_sheets(spark, str(tmp_path)), "rate_date"
    ) == [day(1), day(2)]
    assert len(rate_folder.read_sheets(spark, str(tmp_path), day(2)).inputFiles()) == 1
    assert rate_folder.read_sheets(spark, str(tmp_path), day(3)).isEmpty()


def test_kafka_messages_have_partition_offset_ids_and_utc_timestamps(spark):
    sent_at = make_timestamp(1).replace(tzinfo=UTC)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Singapore"}):
        schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
        messages_df = feeds.messages_from_records(
            make_df(schema, [(0, 5, sent_at, b"a"), (1, 5, sent_at, None)])
        )
        assert collect_sorted_rows(messages_df) == [
            (5, make_timestamp(1), "a"),
            (2**48 + 5, make_timestamp(1), None),
        ]


@pytest.mark.parametrize(
    "kind, values",
    [
        ("BIGINT", [1, 2, 2, 50, 99]),
        ("BIGINT", [-(2**63), 0, 2**63 - 1]),
        ("BIGINT", [4, 4]),
        ("BIGINT", []),
        ("TIMESTAMP_NTZ", [make_timestamp(1), make_timestamp(2), make_timestamp(300)]),
    ],
)
def test_split_into_ranges_covers_every_row_once_in_order(kind, values):
    range_dfs = feeds.split_into_ranges(
        make_df(f"value {kind}", zip(values)), "value", 3
    )
    assert [
        value
        for range_df in range_dfs
        for value in collect_sorted_values(range_df, "value")
    ] == values
