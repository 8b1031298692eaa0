"""Normalization and tokenization of free-text posting descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel prefixes that the bank's systems add to posting descriptions.
CHANNELS = (
    "atm cash",
    "balance enquiry",
    "card",
    "card check",
    "cheque",
    "fx deal",
    "giro",
    "giro salary",
    "interest credit",
    "inward",
    "late fee",
    "online",
    "payout",
    "qr pay",
    "refund",
    "service fee",
    "settlement",
    "trf from",
    "trf to",
)
OTHER_CHANNEL = "other"

_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def description_of(details: Column) -> Column:
    """Lowercase the text, collapse repeated spaces and trim leading and trailing spaces."""
    single_spaced = F.when(
        details.contains("  "), F.regexp_replace(details, " {2,}", " ")
    ).otherwise(details)
    return F.lower(F.trim(single_spaced))


def words_of(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters, marks and decimal digits, without normalizing them."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def extract_channel(description: Column) -> Column:
    """Extract the transaction channel from the first one or two words of a posting's description."""
    bigram, unigram = (F.substring_index(description, " ", count) for count in (2, 1))
    return (
        F.when(bigram.isin(*CHANNELS), bigram)
        .when(unigram.isin(*CHANNELS), unigram)
        .otherwise(OTHER_CHANNEL)
    )


def strip_channel_prefix(description: Column, channel: Column) -> Column:
    """Remove the channel prefix from a description, leaving the counterparty and any trailing notes."""
    return F.when(channel == OTHER_CHANNEL, description).otherwise(
        F.substr(description, F.length(channel) + 2)
    )
