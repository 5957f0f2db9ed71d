"""Running aggregates and ranking that avoid moving an entire key or table into one partition."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbcast.sources.scratch import materialize

# A segment holds 2^13 consecutive positions of one key.
SEGMENT_BITS = 13

# monotonically_increasing_id stores the row number within a partition in its lowest 33 bits.
_ROW_BITS = 33


def with_previous_non_null(
    df: DataFrame, output_col: str, keys: Sequence[str], position: Column, value: Column
) -> DataFrame:
    """Add the key's last non-null ``value`` at a lower integer position, or null if none exists."""
    latest = F.max_by(value, F.when(value.isNotNull(), position))
    last = partial(F.last, ignorenulls=True)
    return _with_preceding_aggregate(
        df, output_col, keys, position, value, last, F.coalesce, total=latest
    )


def with_preceding_max(
    df: DataFrame, output_col: str, keys: Sequence[str], position: Column, value: Column
) -> DataFrame:
    """Add the key's maximum ``value`` at lower integer positions, or null if none exists."""
    return _with_preceding_aggregate(
        df, output_col, keys, position, value, F.max, F.greatest
    )


def with_preceding_count(
    df: DataFrame, output_col: str, keys: Sequence[str], position: Column
) -> DataFrame:
    """Add the count of rows with the same key and a lower integer position."""

    def add_counts(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _with_preceding_aggregate(
        df, output_col, keys, position, F.lit(1), F.sum, add_counts
    )


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    position: Column,
    value: Column,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    total: Column | None = None,
) -> DataFrame:
    """Add a running aggregate in two stages: within each segment, and over a key's segment totals.

    Pass ``total`` to compute the segment total when ``agg_fn`` depends on row order. Rows with a
    null key or position cannot be ordered and are dropped.
    """
    total = agg_fn(value) if total is None else total
    segment_keys = [*keys, "_segment"]
    # Filter nulls here so both stages reuse one shuffle. The join would push this filter down to
    # only one side.
    segmented_df = (
        df.withColumn("_segment", F.shiftright(position, SEGMENT_BITS))
        .filter(reduce(and_, map(F.isnotnull, segment_keys)))
        .repartition(*segment_keys)
    )

    def preceding_window(
        partition_cols: Sequence[str], order_col: Column | str
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    totals = segmented_df.groupBy(*segment_keys).agg(total.alias("_total"))
    prior_segments = totals.select(
        *segment_keys,
        agg_fn("_total").over(preceding_window(keys, "_segment")).alias("_far"),
    )
    within_segment = segmented_df.withColumn(
        "_near", agg_fn(value).over(preceding_window(segment_keys, position))
    )
    combined = combine_fn(F.col("_near"), F.col("_far"))
    return within_segment.join(prior_segments, segment_keys, "left").select(
        *df.columns, combined.alias(output_col)
    )


def backfill(
    df: DataFrame, column: str, keys: Sequence[str], position: Column
) -> DataFrame:
    """Fill nulls in ``column`` with the key's next non-null value and add a ``backfilled`` flag."""
    value, next_value = F.col(column), F.col("_next")
    updates = {
        column: F.coalesce(value, next_value),
        "backfilled": value.isNull() & next_value.isNotNull(),
    }
    return (
        with_previous_non_null(df, "_next", keys, -position, value)
        .withColumns(updates)
        .drop("_next")
    )


def with_rank(df: DataFrame, output_col: str, *order_cols: Column | str) -> DataFrame:
    """Add a global row number starting at 1, ordered by ``order_cols``.

    The sort is range-partitioned, and only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_col, offset + F.col("_id") % 2**_ROW_BITS + 1
    ).drop("_id")
