"""Column expressions for monetary amounts, totals and daily exchange rate lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfx.schemas import REPORTING_CURRENCY


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since both represent a missing value."""
    return F.nanvl(number, F.lit(None).cast("double"))


def fill_missing_amount(amount: Column | str) -> Column:
    """Replace a null or NaN amount with 0."""
    return F.coalesce(F.nanvl(amount, F.lit(0.0)), F.lit(0.0))


def total(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def side_total(side: str, amount: Column) -> Column:
    """Sum the amounts of a group's transaction legs on the given side."""
    return total(F.when(F.col("side") == side, amount))


def whole_number(number: Column) -> Column:
    """Cast a float to bigint if it has no fractional part, returning null otherwise."""
    return F.when(number == F.rint(number), number.try_cast("bigint"))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero.

    Falls back to a slower decimal cast only when floating-point precision could affect the result.
    """
    rounded = F.rint(amount * 100)
    is_float_safe = (F.abs(amount * 100 - rounded) < 0.25) & (F.abs(amount) < 1e12)
    return F.when(is_float_safe, rounded.cast("bigint")).otherwise(
        (amount.cast("decimal(26, 2)") * 100).cast("bigint")
    )


def get_rate(currency: Column, rates: Column | str = "rates") -> Column:
    """Return units of ``currency`` per unit of the base currency, or null if it is not in the rate map."""
    return F.try_element_at(rates, currency)


def cross_rate(
    currency: Column,
    target: Column | str = REPORTING_CURRENCY,
    rates: Column | str = "rates",
) -> Column:
    """Return units of ``target`` per unit of ``currency`` for any base currency, or null if either rate is missing."""
    return F.try_divide(get_rate(F.lit(target), rates), get_rate(currency, rates))


def preserve_zero_amount(amount: Column, converted_amount: Column) -> Column:
    """Return the converted amount, or 0 if the original amount is 0, even when no rate is available."""
    return F.when(amount == 0, 0.0).otherwise(converted_amount)
