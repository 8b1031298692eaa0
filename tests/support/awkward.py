"""Generate a small dataset covering edge cases in the input tables. All data, including its defects, is synthetic.

The ledger is skewed: one account and one date each hold a third of the rows. One row is duplicated hundreds of times,
and every optional field has some missing values.
"""

import csv
import io
import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet

from tallyfx import schemas
from tallyfx.sources.ledger_csv import HEADER
from tests.support.rows import NAN, make_arrow_table

SCHEMAS = {
    "ledger_entries": schemas.LEDGER_ENTRIES_SCHEMA,
    "ledger_csv_lines": schemas.LEDGER_CSV_LINES_SCHEMA,
    "ledger_changes": schemas.LEDGER_CHANGES_SCHEMA,
    "rate_files": schemas.RATE_FILES_SCHEMA,
    "rate_messages": schemas.RATE_MESSAGES_SCHEMA,
    "loan_applications": schemas.LOAN_APPLICATIONS_SCHEMA,
    "txn_categories": schemas.TXN_CATEGORIES_SCHEMA,
}

_BUSY_ACCOUNT, _BUSY_DAY = 7, date(2024, 12, 1)
_RENT_DATES = [_BUSY_DAY, *(date(2025, month, 1) for month in (1, 2, 3))]
_DATES = [
    date(2024, 7, 31),
    date(2024, 11, 30),
    *_RENT_DATES,
    *(date(2025, 6, day) for day in (25, 26, 27)),
]
_RATES = {"EUR": 0.93, "GBP": 0.79, "INR": 83.2, "JPY": 151.0, "SGD": 1.34, "USD": 1}
_CURRENCY_CODES = [
    *["SGD"] * 6,
    *["USD"] * 6,
    "EUR",
    "GBP",
    "INR",
    "JPY",
    "usd",
    "SGD ",
    "XXX",
    "€",
    "",
    None,
]
_TEXTS = [
    "CARD CORNER BAKERY #12",
    "  card  Corner   BAKERY ",
    "LATE FEE, late-fee; overdue INVOICE",
    'CAFÉ "Zoë" \\ back\\slash',
    "REFUND 退款 订单",
    "first line\nsecond line\r\nthird",
    "word " * 700 + "café",
    "NULL",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all input tables as Parquet, using a fixed seed for reproducibility."""
    rng = random.Random(0)
    ledger = _generate_ledger(rng)
    labels = ["groceries", "transfer", "rent", None]
    tables = {
        "ledger_entries": ledger,
        "ledger_csv_lines": _generate_csv_lines(rng),
        "ledger_changes": _generate_changes(rng, ledger),
        "rate_files": _generate_landing_files(rng),
        "rate_messages": _messages(rng),
        "loan_applications": [
            _generate_application(rng, application_id) for application_id in range(150)
        ],
        "txn_categories": [
            (rng.choice(ledger)["txn_id"], rng.choice(labels)) for _ in range(400)
        ],
    }
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _random_account_id(rng: random.Random) -> int | None:
    return rng.choices([_BUSY_ACCOUNT, rng.randrange(-3, 60), None], [33, 64, 3])[0]


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    return datetime.combine(
        day, time(rng.choice([0, 9, 10, 23]), rng.choice([0, 15, 59]))
    )


def _generate_posting(rng: random.Random) -> dict:
    value_date = rng.choice(_DATES)
    row = {
        "account_id": _random_account_id(rng),
        "txn_date": rng.choices([_BUSY_DAY, rng.choice(_DATES), None], [25, 72, 3])[0],
        "details": rng.choice(_TEXTS),
        "chq_no": rng.choice([None, None, NAN, 5.5, float(rng.randrange(4))]),
        "value_date": rng.choice(
            [
                str(value_date),
                f"{value_date:%d-%m-%Y}",
                "30-02-2025",
                f" {value_date}",
                "soon",
                None,
            ]
        ),
        "balance_amt": rng.choices(
            [round(rng.uniform(-300, 900), 2), 0.0, NAN, None], [85, 5, 5, 5]
        )[0],
    }
    for side in rng.choice(
        [["withdrawal"], ["withdrawal"], ["deposit"], schemas.SIDES, []]
    ):
        amount = round(rng.lognormvariate(3, 1.5), 2)
        row[f"{side}_amt"] = rng.choices([amount, -amount, 0.0, NAN], [85, 5, 5, 5])[0]
        row[f"{side}_currency"] = rng.choice(_CURRENCY_CODES)
        if rng.random() < 0.4:
            row["details"] = (
                f"TRF {'TO' if side == 'withdrawal' else 'FROM'} SOMEONE REF T{rng.randrange(120)}."
            )
    return row


def _generate_ledger(rng: random.Random) -> list[dict]:
    rent_template = {
        "account_id": _BUSY_ACCOUNT,
        "details": "GIRO RENT",
        "withdrawal_currency": "USD",
    }
    rent_rows = [
        {
            **rent_template,
            "txn_date": day,
            "withdrawal_amt": rng.randrange(100, 200) / 4,
        }
        for day in _RENT_DATES * 25
    ]
    rows = [
        *(_generate_posting(rng) for _ in range(900)),
        *rent_rows,
        *[rent_rows[0]] * 200,
    ]
    txn_ids = rng.sample(range(-(2**40), 2**40), len(rows))
    lags = (timedelta(rng.choice([0, 0, 0, 0, 1, 40, -1])) for _ in rows)
    return [
        {
            **row,
            "txn_id": txn_id,
            "received_at": _random_timestamp(rng, (row["txn_date"] or _BUSY_DAY) + lag),
        }
        for row, txn_id, lag in zip(rows, txn_ids, lags)
    ]


def _generate_changes(rng: random.Random, ledger: list[dict]) -> list[dict]:
    txn_ids = [row["txn_id"] for row in ledger[:200]] + list(range(20))
    rows = []
    for change_id in range(300):
        op = rng.choice("IUUUDd")
        changed_at = _random_timestamp(rng, _BUSY_DAY)
        fields = {} if op == "D" else _generate_posting(rng)
        rows.append(
            {
                **fields,
                "change_id": change_id,
                "op": op,
                "txn_id": rng.choice(txn_ids),
                "changed_at": changed_at,
            }
        )
    return rows + rows[::9]


def _generate_rate_document(rng: random.Random, day: date) -> str:
    base = rng.choice(["USD", "USD", "SGD"])
    rates = {
        code: round(rate / _RATES[base] * rng.choice([1, 1, 1.002, 1.25]), 5)
        for code, rate in _RATES.items()
    }
    currency_to_corrupt = rng.choice(list(rates))
    rates[currency_to_corrupt] = rng.choice(
        [
            None,
            0,
            -1.5,
            "n/a",
            str(rates[currency_to_corrupt]),
            True,
            [1],
            rates[currency_to_corrupt],
        ]
    )
    rates.pop(rng.choice([base, "JPY", "none"]), None)
    document_date = rng.choices([str(day), "2025-02-30", None], [90, 5, 5])[0]
    payload = json.dumps({"base": base, "date": document_date, "rates": rates})
    malformed_payloads = [
        "",
        payload[:-1],
        f"{payload} more",
        f"[{payload}]",
        '{"base": 1, "rates": {}}',
        '{"base": "USD", "rates": []}',
    ]
    return payload if rng.random() < 0.85 else rng.choice(malformed_payloads)


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    files = [
        (f"{day}.json", day) for day in _DATES[1:] for _ in range(rng.randint(1, 3))
    ]
    files += [
        (name, _BUSY_DAY)
        for name in (
            "latest.json",
            "2025-02-30.json",
            "2024-07-31.JSON",
            "../2024-07-31.json",
        )
    ]
    return [
        (
            landing_id,
            name,
            datetime(2025, 7, rng.randint(1, 2)),
            _generate_rate_document(rng, day).replace(", ", ",\n  "),
        )
        for landing_id, (name, day) in enumerate(files)
    ]


def _messages(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id in range(300):
        day = rng.choice([_BUSY_DAY, *rng.sample(_DATES[:-1], 2)])
        sent_at = _random_timestamp(rng, day + timedelta(rng.choice([0, 0, 0, 0, 3])))
        rows.append(
            (
                message_id,
                sent_at,
                _generate_rate_document(rng, day) if rng.random() < 0.97 else None,
            )
        )
    republished_rows = [
        (1000 + message_id, sent_at, payload)
        for message_id, sent_at, payload in rows[::10]
    ]
    return rows + republished_rows + rows[::7]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def generate_line(txn_id: int) -> str:
        row = {"txn_id": txn_id, **_generate_posting(rng)}
        fields = [row.get(name) for name in schemas.POSTING_COLUMNS]
        buffer = io.StringIO()
        null_marker = rng.choice(["", "NA", "null"])
        csv.writer(buffer).writerow(
            null_marker if field in (None, NAN) else field for field in fields
        )
        line = " ".join(buffer.getvalue().splitlines())
        return rng.choices(
            [line, line[:25], f"{line},extra", f"x{line}", "", HEADER],
            [85, 3, 3, 3, 3, 3],
        )[0]

    large_file_lines = [HEADER, *map(generate_line, range(200))]
    small_file_lines = list(map(generate_line, range(200, 220)))
    files = {
        "a.csv": large_file_lines,
        "b.csv": small_file_lines,
        "c.csv": large_file_lines,
        "d.csv": small_file_lines[::-1],
        "gaps.csv": large_file_lines,
    }
    numbered_lines = [
        (name, 1 + position * (3 if name == "gaps.csv" else 1), line)
        for name, lines in files.items()
        for position, line in enumerate(lines)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


def _generate_application(rng: random.Random, application_id: int) -> tuple:
    application_date = rng.choice(_DATES) + timedelta(rng.choice([0, 1, 2, 180, 181]))
    return (
        application_id,
        _random_account_id(rng),
        application_date,
        rng.choice([500.0, 9000.0, NAN, None]),
        rng.choice([0, 0, 1, None]),
    )
