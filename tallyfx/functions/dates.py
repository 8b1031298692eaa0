"""Strict date parsing and calendar arithmetic. The parsers never raise on malformed input."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE = r"\A\d\d-\d\d-(?!0000)\d{4}\z"
LABEL_FORMAT = "dd.MM.yy"


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a strict ``dd-MM-yyyy`` date, returning null for invalid input."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DAY_FIRST_DATE), iso_text.try_cast("date"))


def ledger_date(text: Column) -> Column:
    """Parse a date in either ledger format (``dd-MM-yyyy`` or ``yyyy-MM-dd``), returning null for invalid input."""
    return F.when(text.substr(3, 1) == "-", parse_day_first_date(text)).otherwise(
        iso_date(text)
    )


def date_label(day: Column | str) -> Column:
    """Format a date in the short form used on statements, such as ``09.03.24``."""
    return F.date_format(day, LABEL_FORMAT)


def month_start(day: Column | str = "txn_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates, from the month of ``start`` to the month of ``end`` inclusive."""
    return F.sequence(
        F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")
    )


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Build a predicate matching ``column`` against ``days`` that pushes down to the Parquet scan. Never null."""
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    literals = [f"DATE'{day.isoformat()}'" for day in days]
    range_predicate = f"`{column}` IS NOT NULL AND `{column}` >= {literals[0]} AND `{column}` <= {literals[-1]}"
    has_gaps = (days[-1] - days[0]).days >= len(days)
    return F.expr(
        f"{range_predicate} AND `{column}` IN ({', '.join(literals)})"
        if has_gaps
        else range_predicate
    )


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
