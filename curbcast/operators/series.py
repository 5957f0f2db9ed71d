"""Keyed time series on a regular grid, partitioned into overlapping blocks.

A window partitioned only by key would put that key's entire history into one task. Instead, a
series is split into *blocks* of a fixed number of buckets, and each block also gets a copy of the
buckets just before it, its *history*. Gap filling, lags, rolling statistics and smoothing all run
within ``(key, block)``, share one shuffle, and have bounded groups regardless of series length.
``drop_block_overlap`` removes the copied rows at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbcast.columns import HOUR, HOURLY_PICKUPS, PICKUPS, REGION, TIME
from curbcast.functions.clock import (
    QUARTER_HOUR,
    floor_hour,
    floor_time,
    time_to_slot,
    slot_to_time,
    floor_divide,
)
from curbcast.operators.joins import task_count

SLOT = "slot"
BLOCK = "block"
IS_HISTORY = "is_history"
RECORDED = "recorded"


@dataclass(frozen=True)
class Series:
    """Column names and grid settings for a time series.

    ``zero_fill`` replaces missing and zero counts, which keeps percentage errors finite.
    Set it to 0 to keep the zeros.
    """

    key: str = REGION
    time: str = TIME
    value: str = PICKUPS
    minutes: int = QUARTER_HOUR
    zero_fill: int = 10
    block_slots: int = 16_384

    def slot(self) -> Column:
        return time_to_slot(self.time, self.minutes)

    def start(self, slot: Column | str = SLOT) -> Column:
        return slot_to_time(slot, self.minutes)

    def filled(self, count: Column) -> Column:
        return F.when(count != 0, count).otherwise(self.zero_fill)

    def in_block_order(self) -> WindowSpec:
        return Window.partitionBy(self.key, BLOCK).orderBy(SLOT)


DEMAND = Series()


def count_by_bucket(
    events: DataFrame, series: Series = DEMAND, *extra_keys: str
) -> DataFrame:
    """Count events by key, time bucket and ``extra_keys``, dropping those with a null key or time.

    Counts are combined map-side, so only bucket totals are shuffled.
    """
    return (
        _drop_null_key_or_time(events, series)
        .select(
            series.key,
            floor_time(series.time, series.minutes).alias(series.time),
            *extra_keys,
        )
        .groupBy(series.key, series.time, *extra_keys)
        .agg(F.count("*").alias(series.value))
    )


def aggregate_hourly(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum pickups per key and clock hour, with the number of ``buckets`` that were summed."""
    return (
        counts.withColumn(HOUR, floor_hour(TIME))
        .groupBy(*keys, HOUR)
        .agg(F.sum(PICKUPS).alias(HOURLY_PICKUPS), F.count("*").alias("buckets"))
    )


def spans(counts: DataFrame, *extra_aggs: Column, series: Series = DEMAND) -> DataFrame:
    """Return each key's ``first_slot`` and ``last_slot``, plus any extra aggregates."""
    return (
        _drop_null_key_or_time(counts, series)
        .groupBy(series.key)
        .agg(
            time_to_slot(F.min(series.time), series.minutes).alias("first_slot"),
            time_to_slot(F.max(series.time), series.minutes).alias("last_slot"),
            *extra_aggs,
        )
    )


def split_into_blocks(
    df: DataFrame, series: Series = DEMAND, history: int = 0
) -> DataFrame:
    """Split a gap-free series into blocks, keeping all its columns."""
    return _repartition_by_block(
        _assign_overlapping_blocks(df, series, history), series
    )


def build_gap_filled_blocks(
    counts: DataFrame, series: Series = DEMAND, history: int = 0
) -> DataFrame:
    """Split counts into blocks, filling the gaps between each key's first and last bucket.

    ``recorded`` holds the original count, or null if missing. In the value column, missing and
    zero counts are replaced with ``series.zero_fill``.
    """
    observed = counts.select(
        series.key, series.time, F.col(series.value).alias(RECORDED)
    )
    with_boundaries = _assign_overlapping_blocks(observed, series, history).unionByName(
        _build_block_boundaries(counts, series, history), allowMissingColumns=True
    )

    # Expand each row up to the next row's slot. Boundary rows sort first, so they are dropped
    # when the same slot has an observed count.
    window = Window.partitionBy(series.key, BLOCK).orderBy(SLOT, RECORDED)
    slots_to_next = F.coalesce(F.lead(SLOT).over(window) - F.col(SLOT), F.lit(1))
    offsets = F.expr("explode(IF(_reach = 1, array(0L), sequence(0L, _reach - 1)))")
    filled = (
        _repartition_by_block(with_boundaries, series)
        .withColumn("_reach", slots_to_next)
        .filter(F.col("_reach") > 0)
        .withColumn("_step", offsets)
    )
    slot = F.col(SLOT) + F.col("_step")
    recorded = F.when(F.col("_step") == 0, F.col(RECORDED))
    return filled.select(
        series.key,
        BLOCK,
        slot.alias(SLOT),
        (slot < F.col(BLOCK) * _block_size(series, history)).alias(IS_HISTORY),
        recorded.alias(RECORDED),
        series.filled(recorded).alias(series.value),
    )


def drop_block_overlap(blocks: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Drop the duplicated history rows and add each bucket's start time."""
    return blocks.filter(~F.col(IS_HISTORY)).withColumn(series.time, series.start())


def fill_gaps(counts: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Return key, time, ``recorded`` and the filled value for every bucket in each key's span."""
    filled = drop_block_overlap(build_gap_filled_blocks(counts, series), series)
    return filled.select(series.key, series.time, RECORDED, series.value)


def build_hourly_history(counts: DataFrame) -> DataFrame:
    """Aggregate each region's gap-filled series to hourly totals.

    No hour spans two blocks, so aggregating within blocks needs no extra shuffle.
    """
    return aggregate_hourly(
        drop_block_overlap(build_gap_filled_blocks(counts)), REGION, BLOCK
    ).drop(BLOCK)


def block_range() -> Column:
    """Return an aggregate expression listing a key's block ids, for ``join_per_key``."""
    return F.sequence(F.min(BLOCK), F.max(BLOCK)).alias("blocks")


def join_per_key(
    blocks: DataFrame, per_key_df: DataFrame, series: Series = DEMAND
) -> DataFrame:
    """Join one row per key, aggregated with ``block_range``, to all rows of that key.

    The row is replicated to each block, so the series is not reshuffled or partitioned by key alone.
    """
    per_block_df = per_key_df.withColumn(BLOCK, F.explode("blocks")).drop("blocks")
    return blocks.join(per_block_df, [series.key, BLOCK])


def get_latest_rows(
    counts: DataFrame, limit: int, series: Series = DEMAND
) -> DataFrame:
    """Return each key's latest ``limit`` rows. Spark also applies the limit before the shuffle."""
    newest_first = Window.partitionBy(series.key).orderBy(F.desc(series.time))
    ranked = counts.withColumn("_age", F.dense_rank().over(newest_first))
    return ranked.filter(F.col("_age") <= limit).drop("_age").distinct()


def _drop_null_key_or_time(df: DataFrame, series: Series) -> DataFrame:
    return df.filter(F.col(series.key).isNotNull() & F.col(series.time).isNotNull())


def _block_size(series: Series, history: int) -> int:
    return max(series.block_slots, history)


def _repartition_by_block(df: DataFrame, series: Series) -> DataFrame:
    # A downstream join would push this filter into only one branch of the plan, which would
    # prevent the branches from reusing the shuffle.
    df = df.filter(F.col(BLOCK).isNotNull())
    return df.repartition(task_count(df.sparkSession), series.key, BLOCK)


def _assign_overlapping_blocks(
    df: DataFrame, series: Series, history: int
) -> DataFrame:
    """Assign each row to its block, and copy it to the next block if needed there as history."""
    size = _block_size(series, history)
    flag_sql = f"explode(IF({SLOT} % {size} >= {size - history}, array(false, true), array(false)))"
    return (
        _drop_null_key_or_time(df, series)
        .withColumn(SLOT, series.slot())
        .drop(series.time)
        .withColumn(IS_HISTORY, F.expr(flag_sql) if history else F.lit(False))
        .withColumn(BLOCK, floor_divide(SLOT, size) + F.col(IS_HISTORY).cast("long"))
    )


def _build_block_boundaries(
    counts: DataFrame, series: Series, history: int
) -> DataFrame:
    """Build boundary rows at each block's first and last bucket, so empty ranges are filled too."""
    size = _block_size(series, history)
    block_ids = F.sequence(
        floor_divide("first_slot", size), floor_divide("last_slot", size)
    )
    start_slot = F.greatest("first_slot", F.col(BLOCK) * size - history)
    end_slot = F.least("last_slot", F.col(BLOCK) * size + (size - 1))
    return (
        spans(counts, series=series)
        .withColumn(BLOCK, F.explode(block_ids))
        .select(series.key, BLOCK, F.explode(F.array(start_slot, end_slot)).alias(SLOT))
    )
