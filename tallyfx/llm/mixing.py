"""Weighted source mixing with a cap on epochs per source.

Target sizes come from capped water-filling: each source is allocated its weight times a common level, allocations
above the epoch limit are clamped, and the level rises until the excess is redistributed to the other sources. Each full
epoch includes all of a source's documents. For the remaining fractional epoch, documents are sampled in a seeded
random order, stopping where the cumulative size is closest to the target.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.llm.corpus import unwrap_rows, sanitize_text, wrap_rows
from tallyfx.llm.words import WORD_PATTERN
from tallyfx.operators.skew import lookup_join, add_global_row_number
from tallyfx.sinks.folders import ScratchFolder, materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix. ``weights`` has a ``weight`` for each ``source``.

    The total target is ``budget`` times the corpus word count, or less if all sources are clamped. Each source ends up
    within half a document of its target. The result depends on the seed but not on the partitioning.

    All rows are returned, with these columns added or replaced: ``size``, the word count; the source's ``source_size``
    and ``target``; ``repeats``; and ``taken``, which is size times repeats. Null texts have size 0. A null source is
    treated as its own source. Sources without a positive weight are not sampled, and multiple weights for a source are
    summed. Rows are not deduplicated, and rows with the same ID and text are sampled equally often.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    wrapped_df = wrap_rows(docs, key=_source_key(), size=word_count, draw=sampling_hash)
    with ScratchFolder(docs.sparkSession) as scratch:
        sizes_df = scratch.save(wrapped_df.drop("row"))
        source_weights_df = (
            weights.filter("weight > 0")
            .groupBy(_source_key().alias("key"))
            .agg(F.sum("weight").alias("weight"))
        )
        sources_df = (
            sizes_df.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights_df, "key", "left")
        )
        sources_df = _with_target_sizes(
            scratch.save(sources_df.fillna({"weight": 0})), budget, max_epochs
        )
        cutoffs_df = materialize(_with_sampling_cutoffs(sources_df, sizes_df))

    repeats = F.col("epochs") + (F.col("draw") <= F.col("cut")).cast("long")
    size_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    wrapped_df = lookup_join(wrapped_df, cutoffs_df, ["key"], ["draw"])
    return unwrap_rows(
        wrapped_df, **size_cols, repeats=repeats, taken=repeats * F.col("size")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, numbering the copies from 1 in ``epoch``."""
    wrapped_df = wrap_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    sampled_df = plan_mix(wrapped_df, weights, budget, max_epochs, seed).filter(
        "repeats > 0"
    )
    return unwrap_rows(sampled_df, epoch=F.explode(F.sequence(F.lit(1), "repeats")))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked_df = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked_df.select(
        "source",
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _with_target_sizes(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute targets by clamping and redistributing until none exceeds its cap. Runs one aggregation per iteration."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight").cast("double")
    level = 0.0
    while True:
        is_clamped = cap <= weight * level
        corpus_size, clamped_size, unclamped_weight = sources_df.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_clamped, cap))),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if (
            not unclamped_weight
            or (next_level := (budget * corpus_size - clamped_size) / unclamped_weight)
            <= level
        ):
            return sources_df.select(
                "key", "source_size", F.least(cap, weight * level).alias("target")
            )
        level = next_level


def _with_sampling_cutoffs(sources_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and ``cut``, the largest sampling hash in its fractional epoch.

    The hashes of the n documents are bucketed into about sqrt(n) ranges. Running totals over the ranges locate the one
    where the quota is reached, and only that range's documents are sorted, so no task processes an entire source.
    """
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sources_df = sources_df.withColumns(
        {"epochs": epochs, "quota": F.col("target") - epochs * F.col("source_size")}
    )
    low_bits = 63 - math.isqrt(sizes_df.count()).bit_length()
    bucketed_df = sizes_df.withColumn("range", F.shiftright("draw", low_bits))

    def with_exclusive_prefix_sum(
        df: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        totals_df = df.groupBy(*keys, order_col).agg(F.sum("size").alias("size"))
        return totals_df.withColumn(
            "before",
            F.sum("size").over(Window.partitionBy("key").orderBy(order_col))
            - F.col("size"),
        )

    ranges_df = with_exclusive_prefix_sum(bucketed_df, ["key"], "range").join(
        sources_df, "key"
    )
    remaining_quota = F.col("quota") - F.col("before")
    cutoff_ranges_df = ranges_df.filter(
        (remaining_quota > 0) & (remaining_quota <= F.col("size"))
    ).select("key", "range", remaining_quota.alias("quota"))
    hashes_df = with_exclusive_prefix_sum(
        bucketed_df.join(cutoff_ranges_df, ["key", "range"]), ["key", "quota"], "draw"
    )
    cutoff = F.coalesce(
        F.max(F.when(F.col("size") <= 2 * remaining_quota, F.col("draw"))),
        F.min("draw") - 1,
    )
    return (
        sources_df.join(
            hashes_df.groupBy("key").agg(cutoff.alias("cut")), "key", "left"
        )
        .fillna({"cut": -1})
        .drop("quota")
    )
