"""Skew-resistant joins and ordered scans that stay parallel when one key holds a large share of all rows.

Most operators avoid skew by pre-aggregating to one row per key and day. These helpers are for the rest, which need
individual rows in order. A small sample is used to detect hot keys and choose their split points. It only affects
partitioning: every row is processed, and the result does not depend on the sample.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfx.sinks.folders import cached, materialize

BROADCAST_BYTES_SETTING = "spark.tallyfx.maxBroadcastBytes"
BLOCK_ROWS_SETTING = "spark.tallyfx.minBlockRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 64 * 2**20, BLOCK_ROWS_SETTING: 50_000}

_SAMPLES_PER_BLOCK = 32
_BLOCKS_PER_PARTITION = 4

AggregateSpec = tuple[Callable[[Column], Column], Column]
"""An aggregate function whose partial results can be merged (``F.sum``, ``F.min`` or ``F.max``) and its input."""


class _HotKeys(NamedTuple):
    """One summary row per hot key hash, with the key's block count in ``_parts``."""

    summaries: DataFrame
    most_parts: int

    def attach(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left join each row to its key's summary. The summary columns are null unless the key is hot."""
        hashed = df.withColumn("_key", F.xxhash64(*keys))
        return hashed.join(F.broadcast(self.summaries), "_key", "left").drop("_key")


def broadcast_if_small(
    lookup: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the lookup's measured size is within the limit; otherwise return it unchanged.

    ``size_proxy`` is measured instead when given. It must be at least as large, and cheaper to scan.
    """
    return (
        F.broadcast(lookup)
        if is_broadcastable(lookup if size_proxy is None else size_proxy)
        else lookup
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, serialized as JSON, is within the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= _get_int_setting(df.sparkSession, BROADCAST_BYTES_SETTING)


class OrderedBlocks:
    """Computes ordered windows per key, splitting hot keys into consecutive blocks that are scanned in parallel.

    Windows are evaluated within a block. State from other blocks takes only a few rows per block, and the block count
    scales with the number of shuffle partitions rather than the data size, so that state can be broadcast.

    The order columns must be non-null. Tied rows stay in the same block, in no particular order.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        sorted_samples = F.sort_array(F.collect_list(F.struct(*order)))
        split_points = F.filter(
            sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0
        )
        hot_keys = _detect_hot_keys(df, keys, order, _cuts=split_points)
        self.is_split = hot_keys is not None
        self.rows = self._number_blocks(df, hot_keys) if self.is_split else df
        self.block_keys = [*self.keys, "_block"] if self.is_split else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of one block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """The ordered window over a split key's blocks, for a DataFrame with one row per block."""
        return Window.partitionBy(*self.keys).orderBy("_block")

    def running(self, df: DataFrame, **aggs: AggregateSpec) -> DataFrame:
        """Add running aggregates per key, from the first row through the current row."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        block_cols = {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value) in aggs.items()
        }
        return self._combine(df, aggs, block_cols, (Window.unboundedPreceding, -1))

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's value per key, null on the last row. The value must be non-decreasing in sort order."""
        block_cols = {name: F.lead(value).over(self.window)}
        return self._combine(
            df, {name: (F.min, value)}, block_cols, (1, Window.unboundedFollowing)
        )

    def overall(self, df: DataFrame, **aggs: AggregateSpec) -> DataFrame:
        """Add aggregates computed over all rows of each key."""
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_cols = {
            name: agg_fn(value).over(full_window)
            for name, (agg_fn, value) in aggs.items()
        }
        if not self.is_split:
            return df.withColumns(block_cols)
        cross_block_aggs = self._carry(
            df, aggs, (Window.unboundedPreceding, Window.unboundedFollowing)
        )
        joined = self._attach(df.withColumns(block_cols), cross_block_aggs)
        return joined.withColumns(
            {name: F.coalesce(f"_carried.{name}", name) for name in aggs}
        ).drop("_carried")

    def looking_back(
        self, lookback: int, build_cols: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add window columns that read at most ``lookback`` rows before the current row."""
        if not self.is_split:
            return self.rows.withColumns(build_cols(self.window))
        df = self.rows.withColumn("_own", F.lit(True))
        overlap = self._lead_in(lookback).withColumn("_own", F.lit(False))
        return (
            df.unionByName(overlap)
            .withColumns(build_cols(self.window))
            .filter("_own")
            .drop("_own", "_hot", "_block")
        )

    def _number_blocks(self, df: DataFrame, hot_keys: _HotKeys) -> DataFrame:
        """Assign each row a block index by binary search: the number of its key's split points at or before it.

        Filter on ``_hot``. A predicate on ``_block`` would be pushed down through the search, tripling at each step.
        """
        indexed = hot_keys.attach(df, self.keys).withColumns(
            {"_hot": F.col("_cuts").isNotNull(), "_block": F.lit(0)}
        )
        for power in reversed(range(hot_keys.most_parts.bit_length())):
            candidate = F.col("_block") + 2**power
            should_advance = F.get("_cuts", candidate - 1) <= F.struct(*self.order)
            indexed = indexed.withColumn(
                "_block", F.when(should_advance, candidate).otherwise(F.col("_block"))
            )
        return indexed.drop("_parts", "_cuts")

    def _carry(
        self,
        df: DataFrame,
        aggs: dict[str, AggregateSpec],
        block_range: tuple[int, int],
    ) -> DataFrame:
        """Return one row per hot key block, with aggregates over the given range of that key's blocks."""
        per_block = (
            df.filter("_hot")
            .groupBy(*self.block_keys)
            .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        )
        window = self.across_blocks.rowsBetween(*block_range)
        cross_block_cols = (
            agg_fn(F.col(name)).over(window).alias(name)
            for name, (agg_fn, _) in aggs.items()
        )
        return per_block.select(
            F.struct(*self.block_keys, *cross_block_cols).alias("_carried")
        )

    def _attach(self, df: DataFrame, cross_block_aggs: DataFrame) -> DataFrame:
        join_conditions = (
            F.col(key).eqNullSafe(F.col(f"_carried.{key}")) for key in self.block_keys
        )
        return df.join(
            F.broadcast(cross_block_aggs), reduce(and_, join_conditions), "left"
        )

    def _combine(
        self,
        df: DataFrame,
        aggs: dict[str, AggregateSpec],
        block_cols: dict[str, Column],
        block_range: tuple[int, int],
    ) -> DataFrame:
        windowed = df.withColumns(block_cols)
        if not self.is_split:
            return windowed
        merged = {
            name: _merge_aggregates(spec[0], F.col(name), F.col(f"_carried.{name}"))
            for name, spec in aggs.items()
        }
        return (
            self._attach(windowed, self._carry(df, aggs, block_range))
            .withColumns(merged)
            .drop("_carried")
        )

    def _lead_in(self, lookback: int) -> DataFrame:
        """Return copies of the ``lookback`` rows that precede each block, assigned to that block."""
        columns = [name for name in self.rows.columns if name != "_block"]
        reverse_window = Window.partitionBy(*self.block_keys).orderBy(
            *(F.desc(name) for name in self.order)
        )
        block_tails = (
            self.rows.filter("_hot")
            .withColumn("_from_end", F.row_number().over(reverse_window))
            .filter(F.col("_from_end") <= lookback)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        preceding = F.collect_list(F.struct(*columns)).over(
            key_window.rowsBetween(-lookback, -1)
        )
        is_block_start = F.lag("_block").over(key_window) != F.col("_block")
        return (
            block_tails.select(
                "_block",
                preceding.alias("_preceding"),
                is_block_start.alias("_opens_block"),
            )
            .filter("_opens_block")
            .select("_block", F.inline("_preceding"))
        )


class KeySalter:
    """Salts hot join keys to distribute their rows across tasks, replicating lookup rows for each salt value."""

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._hot = _detect_hot_keys(facts, keys)
        self.join_keys = self.keys if self._hot is None else [*self.keys, "_salt"]

    def spread(self, facts: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Salt hot keys by hashing ``salt_cols``, which should vary within a key. Deterministic across task retries."""
        return self._salted(facts, F.pmod(F.xxhash64(*salt_cols), self._parts()))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        return self._salted(lookup, F.explode(F.sequence(F.lit(0), self._parts() - 1)))

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join the facts to the lookup on the salted keys. Supports inner, left, semi and anti joins."""
        return (
            self.spread(facts, salt_cols)
            .join(self.repeat(lookup), self.join_keys, how)
            .drop("_salt")
        )

    @staticmethod
    def _parts() -> Column:
        return F.coalesce("_parts", F.lit(1))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return df
        return self._hot.attach(df, self.keys).withColumn("_salt", salt).drop("_parts")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts (many rows per key) to a lookup (few rows per key), salting the hot keys."""
    return KeySalter(facts, keys).join(facts, lookup, salt_cols, how)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a stored lookup, using a broadcast join if it is small enough and a salted join otherwise."""
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_cols, how)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Return the hot key rows (None if no key is hot) and the remaining rows. No key appears in both."""
    hot_keys = _detect_hot_keys(df, keys)
    if hot_keys is None:
        return None, df
    flagged = hot_keys.attach(df, keys)
    is_hot = F.col("_parts").isNotNull()
    return flagged.filter(is_hot).drop("_parts"), flagged.filter(~is_hot).drop("_parts")


def add_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given order, without moving all rows to a single partition.

    Rows are numbered within each partition of a distributed sort, then offset by the sizes of the earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    # The generated ID holds the row's position in its lower 33 bits and the partition ID in the upper bits.
    partition_id = F.shiftright("_id", 33).cast("int")
    position = F.col("_id") % 2**33
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return sorted_df.withColumn(output_col, offset_array[partition_id] + position).drop(
        "_id"
    )


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = (), **aggs: Column
) -> _HotKeys | None:
    """Return the keys that span more than one block, with aggregates over their sampled rows, or None if none do.

    The sample is drawn in one scan and downsampled to a fixed number of rows per shuffle partition. This bounds the
    result so it can be collected, which ensures that later reads and task retries all see the same keys.
    """
    spark = df.sparkSession
    fraction = min(
        1.0, _SAMPLES_PER_BLOCK / _get_int_setting(spark, BLOCK_ROWS_SETTING)
    )
    target_size = (
        _SAMPLES_PER_BLOCK
        * _BLOCKS_PER_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sample = (
        df.select(*keys, *extra_cols)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("_key"), *extra_cols)
    )
    with cached(sample):
        sample_size = sample.count()
        if sample_size <= _SAMPLES_PER_BLOCK:
            return None
        num_blocks = F.ceil(F.count("*") / _SAMPLES_PER_BLOCK).alias("_parts")
        hot_keys = (
            sample.sample(min(1.0, target_size / sample_size), seed=1)
            .groupBy("_key")
            .agg(num_blocks, *(agg.alias(name) for name, agg in aggs.items()))
            .filter(F.col("_parts") > 1)
        )
        arrow_table = hot_keys.toArrow()
    if not arrow_table.num_rows:
        return None
    return _HotKeys(
        spark.createDataFrame(arrow_table, hot_keys.schema),
        max(arrow_table["_parts"].to_pylist()),
    )


def _merge_aggregates(
    agg_fn: Callable[[Column], Column], block_value: Column, cross_block_value: Column
) -> Column:
    if agg_fn is F.sum:
        return F.coalesce(
            block_value + cross_block_value, block_value, cross_block_value
        )
    return {F.min: F.least, F.max: F.greatest}[agg_fn](block_value, cross_block_value)


def _get_int_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))
