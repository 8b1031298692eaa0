"""Parsing of rate documents such as ``{"base": "USD", "date": "2024-03-09", "rates": {"SGD": 1.31}}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfx.functions.dates import iso_date

FILE_SUFFIX = ".json"

# Rates are declared as strings so that one malformed value doesn't invalidate the rest. The base is a variant
# so that a numeric value isn't mistaken for a currency code.
DOCUMENT_SCHEMA = "STRUCT<base: VARIANT, date: STRING, rates: MAP<STRING, STRING>>"

# Spark's cast also accepts Java literals such as 1.5f and 0x1p3, which are not valid numbers in a rate document.
_JAVA_NUMBER_MARKS = "[dDfFxX]"


def parse_document(text: Column) -> Column:
    """Parse a rate document with ``DOCUMENT_SCHEMA``, for use with the other functions in this module.

    Spark's JSON reader stops after the first value and ignores trailing content. To detect it, the text is parsed both
    as the only element of an array and as a field of an object. Only a single complete JSON value passes both checks.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.from_json(
        F.when(
            is_single_value,
            F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}')),
        ),
        f"document {DOCUMENT_SCHEMA}, complete BOOLEAN, fault STRING",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "fault",
        },
    )


def is_valid_document(parsed: Column) -> Column:
    """Check whether the input was a complete JSON object with a string base and a rates object. Never null."""
    return (
        parsed["complete"].isNotNull()
        & parsed["fault"].isNull()
        & parsed["document"]["rates"].isNotNull()
        & F.schema_of_variant(parsed["document"]["base"]).eqNullSafe("STRING")
    )


def get_base_currency(parsed: Column) -> Column:
    """Return the base currency that the document's rates are quoted against."""
    return parsed["document"]["base"].cast("string")


def get_document_date(parsed: Column) -> Column:
    """Return the document's ``date`` field as a string."""
    return parsed["document"]["date"]


def get_rate_entries(parsed: Column) -> Column:
    """Return the rates as (key, value) string entries, keeping the last entry for duplicate currency codes."""
    rates = parsed["document"]["rates"]
    entries = F.map_entries(rates)
    codes = F.map_keys(rates)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(codes, index + 2, F.size(codes)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(codes)) == F.size(codes), entries).otherwise(
        deduplicated
    )


def is_usable(text: Column) -> Column:
    """Check whether a rate string parses to a positive finite number. Never null."""
    return _is_positive_finite(_parse_double(text)).eqNullSafe(True)


def build_rate_map(entries: Column, base: Column) -> Column:
    """Build a map from currency code to rate, dropping invalid rates. The base currency always maps to 1."""
    parsed_rates = F.transform(
        entries, lambda entry: _rate_entry(entry["key"], _parse_double(entry["value"]))
    )
    quote_rates = F.filter(
        parsed_rates,
        lambda entry: _is_positive_finite(entry["value"]) & (entry["key"] != base),
    )
    return F.when(
        base.isNotNull(),
        F.map_from_entries(
            F.concat(F.array(_rate_entry(base, F.lit(1.0))), quote_rates)
        ),
    )


def date_in_name(file_name: Column) -> Column:
    """Parse the date from a file name of the exact form ``yyyy-MM-dd.json``, returning null otherwise."""
    stem = file_name.substr(1, 10)
    return F.when(file_name == F.concat(stem, F.lit(FILE_SUFFIX)), iso_date(stem))


def rate_file_name(day: Column) -> Column:
    """Return the rate file name for a date."""
    return F.concat(day.cast("string"), F.lit(FILE_SUFFIX))


def _parse_double(text: Column) -> Column:
    return F.when(~text.rlike(_JAVA_NUMBER_MARKS), text.try_cast("double"))


def _is_positive_finite(number: Column) -> Column:
    return (number > 0) & (number < float("inf"))


def _rate_entry(code: Column, rate: Column) -> Column:
    return F.struct(code.alias("key"), rate.alias("value"))
