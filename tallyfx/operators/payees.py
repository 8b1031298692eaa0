"""Payee entity resolution: map a counterparty's spelling variants to one canonical name using only the ledger.

Matching runs on distinct spellings and uses blocking keys (word prefixes, character prefixes, single-character
deletions). Each key keeps only its most frequent spelling, so no pairwise comparison is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.functions.money import total
from tallyfx.functions.text import (
    strip_channel_prefix,
    extract_channel,
    description_of,
    words_of,
)
from tallyfx.operators.skew import lookup_join, salted_join
from tallyfx.sinks.folders import ScratchFolder, materialize

SHOP, BANK, PARTY = "shop", "bank", "party"
UNKNOWN_PAYEE = "(unknown)"

# Counterparty kind for each channel. Unlisted channels default to PARTY (a person or firm).
PAYEE_KIND_BY_CHANNEL = {
    "atm cash": "cash machine",
    "balance enquiry": BANK,
    "card": SHOP,
    "card check": BANK,
    "fx deal": BANK,
    "giro": "biller",
    "giro salary": "employer",
    "interest credit": BANK,
    "late fee": BANK,
    "online": SHOP,
    "qr pay": SHOP,
    "refund": SHOP,
    "service fee": BANK,
}

# Matches the suffix after a name, starting at a branch number, a document number or a line break.
_NOTE_SUFFIX_PATTERN = r"(?s)(\n| #| ((ref|invoice|batch) )?\S*\d).*"


def with_channels(postings: DataFrame) -> DataFrame:
    """Split each posting's description into ``channel`` and ``remainder``, and add the counterparty ``kind``."""
    description = F.col("_description")
    channel = F.col("channel")
    kind_map = F.map_from_arrays(
        F.lit(list(PAYEE_KIND_BY_CHANNEL)), F.lit(list(PAYEE_KIND_BY_CHANNEL.values()))
    )
    return (
        postings.withColumn(
            "_description", F.coalesce(description_of(F.col("details")), F.lit(""))
        )
        .withColumn("channel", extract_channel(description))
        .withColumn("remainder", strip_channel_prefix(description, channel))
        .withColumn(
            "kind", F.coalesce(F.try_element_at(kind_map, channel), F.lit(PARTY))
        )
        .drop("_description")
    )


def with_payees(ledger: DataFrame, max_typo_ratio: float = 0.02) -> DataFrame:
    """Add ``payee_kind`` and ``payee`` to each posting. ``payee`` is null if the description contains no name.

    Trailing notes are stripped. A name is treated as a typo of one that differs by a character if its row count is at
    most ``max_typo_ratio`` times that name's. Truncated shop names are completed. All frequency thresholds are
    relative, so scaling up the same data gives the same result.

    The ledger is scanned twice instead of materialized, and isn't shuffled as long as the spellings can be broadcast.
    """
    spelling = F.when(F.col("kind") == BANK, BANK).otherwise(
        F.regexp_replace("remainder", _NOTE_SUFFIX_PATTERN, "")
    )
    postings = with_channels(ledger).select(
        *ledger.columns, "kind", spelling.alias("spelling")
    )
    cleaning_steps = (
        _strip_notes,
        lambda counts: _correct_typos(counts, max_typo_ratio),
        _complete_truncated_names,
    )
    with ScratchFolder(ledger.sparkSession) as scratch:
        names = scratch.save(
            postings.groupBy("kind", "spelling")
            .agg(F.count("*").alias("rows"))
            .withColumn("name", F.array_join(words_of("spelling"), " "))
        ).filter(F.col("name") != "")
        for find_corrections in cleaning_steps:
            counts = scratch.save(
                names.groupBy("kind", "name").agg(F.sum("rows").alias("rows"))
            )
            keyed = names.withColumn("name_key", _key("name"))
            joined = salted_join(
                keyed, find_corrections(counts), ["name_key"], ["spelling"], "left"
            )
            names = scratch.save(
                joined.withColumn("name", F.coalesce("better", "name")).select(
                    *names.columns
                )
            )
        payees = materialize(
            names.select(
                _key("spelling").alias("_spelling"), F.upper("name").alias("payee")
            )
        )
    resolved = lookup_join(
        postings.withColumn("_spelling", _key("spelling")),
        payees,
        ["_spelling"],
        ["txn_id"],
        "left",
    )
    return resolved.select(*ledger.columns, F.col("kind").alias("payee_kind"), "payee")


def spending_by_payee(withdrawals: DataFrame) -> DataFrame:
    """Aggregate SGD spending per payee across all accounts, from withdrawals with resolved payees.

    Payments without a payee are grouped under ``(unknown)``, and those without a rate are counted as unconverted.
    """
    return (
        withdrawals.fillna(UNKNOWN_PAYEE, ["payee"])
        .groupBy("payee_kind", "payee")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(F.isnull("withdrawal_sgd")).alias("unconverted_count"),
            F.count_distinct("account_id").alias("account_count"),
            total("withdrawal_sgd").alias("spent_sgd"),
        )
    )


def _key(name: Column | str) -> Column:
    """Hash ``kind`` and a name into a join key, so that long strings aren't shuffled with every exploded row."""
    return F.xxhash64("kind", name)


def _strip_notes(counts: DataFrame) -> DataFrame:
    """Truncate each name before its first note marker, a word that usually follows a more frequent complete name.

    Occurrences in the middle of a note are ignored, as they don't indicate whether the word starts one.
    """
    keyed = counts.withColumn("name_key", _key("name"))
    tokens = (
        keyed.select("*", F.posexplode(F.split("name", " ")).alias("position", "word"))
        .filter(F.col("position") > 0)
        .withColumn("head_key", _key(F.expr("substring_index(name, ' ', position)")))
        .drop("kind", "name")
    )
    prefix_counts = keyed.select(
        F.col("name_key").alias("head_key"), F.col("rows").alias("head_rows")
    )
    follows_name = F.col("head_rows") > F.col("rows")
    preceding_window = (
        Window.partitionBy("name_key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    note_markers = (
        salted_join(tokens, prefix_counts, ["head_key"], ["name_key"], "left")
        .withColumn("inside_note", F.count_if(follows_name).over(preceding_window) > 0)
        .filter(follows_name | ~F.col("inside_note"))
        .groupBy("word")
        .agg((2 * F.count_if(follows_name) > F.count("*")).alias("opens_note"))
        .filter("opens_note")
    )
    marker_tokens = salted_join(
        tokens, note_markers, ["word"], ["name_key"], "left_semi"
    )
    note_starts = marker_tokens.groupBy("name_key").agg(
        F.min("position").alias("position")
    )
    return keyed.join(note_starts, "name_key").selectExpr(
        "name_key", "substring_index(name, ' ', position) AS better"
    )


def _complete_truncated_names(counts: DataFrame) -> DataFrame:
    """Map each truncated shop name to its most frequent completion that is not itself a prefix of another name."""
    shops = counts.filter(F.col("kind") == SHOP).withColumn("name_key", _key("name"))

    def explode_prefixes(names: DataFrame) -> DataFrame:
        lengths = names.withColumn(
            "length", F.explode(F.sequence(F.lit(0), F.length("name") - 1))
        )
        return lengths.withColumn("name_key", _key(F.left("name", F.col("length"))))

    full_names = shops.join(
        explode_prefixes(shops).select("name_key").distinct(), "name_key", "left_anti"
    )
    most_frequent = F.max(F.struct("rows", _key("name").alias("key")))["key"].alias(
        "better_key"
    )
    matches = (
        explode_prefixes(full_names)
        .groupBy("name_key")
        .agg(most_frequent)
        .join(shops, "name_key", "left_semi")
    )
    return matches.join(
        shops.selectExpr("name_key AS better_key", "name AS better"), "better_key"
    ).drop("better_key")


def _correct_typos(counts: DataFrame, max_ratio: float) -> DataFrame:
    """Map each name to a much more frequent one that matches after deleting at most one character from each."""

    def explode_deletions(names: DataFrame) -> DataFrame:
        positions = names.withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.length("name") + 1))
        )
        return positions.withColumn(
            "shortened", _key(F.overlay("name", F.lit(""), "position", 1))
        )

    # Both filters are implied by the matching rule, so they prune candidates without changing the result.
    frequent = counts.filter(
        F.col("rows") * max_ratio >= counts.agg(F.min("rows")).scalar()
    )
    candidates = counts.filter(
        F.length("name") <= frequent.agg(F.max(F.length("name")) + 1).scalar()
    )
    lookup = (
        explode_deletions(frequent)
        .groupBy("shortened")
        .agg(F.max(F.struct("rows", "name")).alias("common"))
    )
    return (
        explode_deletions(candidates)
        .join(lookup, "shortened")
        .filter(F.col("common.rows") * max_ratio >= F.col("rows"))
        .groupBy(_key("name").alias("name_key"))
        .agg(F.max("common")["name"].alias("better"))
    )
