"""Builders for small synthetic inputs. Tests specify only the fields they need."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfx import schemas
from tallyfx.operators.conversion import to_currency
from tallyfx.operators.validation import filter_accepted

NAN = float("nan")

# Units per USD, so 1 USD = 2 SGD and 1 EUR = 4 SGD.
RATES = {"USD": 1.0, "SGD": 2.0, "EUR": 0.5}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(number)


def make_timestamp(number: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a timestamp for the given day number, defaulting to noon."""
    return datetime.combine(day(number), time(hour, minute))


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pyarrow.Table:
    """Build an Arrow table from tuples or mappings using a Spark DDL schema. Missing mapping keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    # The active session is the last one to create a DataFrame, so it may belong to a stream or another test.
    return SparkSession.builder.getOrCreate().createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def evaluate_expression(
    expression: Column, values: Iterable, data_type: str = "STRING"
) -> list:
    """Evaluate an expression on a ``value`` column holding the given values and return the results."""
    return [
        result
        for (result,) in make_df(f"value {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def withdrawal(
    amount: float | None,
    currency: str | None = "SGD",
    on: int | None = 1,
    **fields: object,
) -> dict:
    return make_posting(
        on, withdrawal_amt=amount, withdrawal_currency=currency, **fields
    )


def deposit(
    amount: float | None,
    currency: str | None = "SGD",
    on: int | None = 1,
    **fields: object,
) -> dict:
    return make_posting(on, deposit_amt=amount, deposit_currency=currency, **fields)


def make_posting(on: int | None = 1, **fields: object) -> dict:
    """Build a ledger row that defaults to account 1, received at noon on its transaction date."""
    return {
        "account_id": 1,
        "txn_date": None if on is None else day(on),
        "received_at": make_timestamp(on or 1),
        **fields,
    }


def ledger(*rows: dict) -> DataFrame:
    """Build a raw ledger DataFrame, defaulting ``txn_id`` to each row's 1-based position."""
    return make_df(
        schemas.LEDGER_ENTRIES_SCHEMA,
        ({"txn_id": txn_id, **row} for txn_id, row in enumerate(rows, 1)),
    )


def make_rate_sheets(
    rates_by_day: Mapping[int, Mapping[str, float]], base: str = "USD"
) -> DataFrame:
    rows = (
        (day(day_number), base, {base: 1.0, **rates})
        for day_number, rates in rates_by_day.items()
    )
    return make_df(schemas.RATE_SHEET_SCHEMA, rows)


def make_constant_rate_sheets() -> DataFrame:
    """Build rate sheets with ``RATES`` for every day of 2024."""
    return make_rate_sheets(dict.fromkeys(range(1, 367), RATES))


def make_sgd_ledger(*rows: dict) -> DataFrame:
    """Build a ledger of the accepted rows, converted to SGD using ``RATES``."""
    return to_currency(filter_accepted(ledger(*rows)), make_constant_rate_sheets())


def make_rate_document(on: int, base: str = "USD", **rates: object) -> str:
    return json.dumps({"base": base, "date": str(day(on)), "rates": rates})


def landings(*files: tuple[int | str, str]) -> DataFrame:
    """Build a rate files DataFrame from (day number or file name, body) pairs, given in arrival order."""
    names = (
        name if isinstance(name, str) else f"{day(name)}.json" for name, _ in files
    )
    rows = (
        (landing_id, name, make_timestamp(landing_id), body)
        for landing_id, (name, (_, body)) in enumerate(zip(names, files), 1)
    )
    return make_df(schemas.RATE_FILES_SCHEMA, rows)


def messages(*rows: tuple[int, datetime, str | None]) -> DataFrame:
    return make_df(schemas.RATE_MESSAGES_SCHEMA, rows)


def make_change_record(
    change_id: int, op: str, txn_id: int, change_day: int, row: Mapping | None = None
) -> dict:
    return {
        **(row or {}),
        "change_id": change_id,
        "op": op,
        "txn_id": txn_id,
        "changed_at": make_timestamp(change_day),
    }


def changes(*rows: dict) -> DataFrame:
    return make_df(schemas.LEDGER_CHANGES_SCHEMA, rows)
