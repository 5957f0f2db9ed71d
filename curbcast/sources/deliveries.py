"""Split a table into deliveries, the batches in which its rows arrived."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbcast.columns import SOURCE_FILE
from curbcast.functions.clock import month_start
from curbcast.sources.scratch import materialize
from curbcast.sources.stored import IdempotencyKey, StoredTable


def split_deliveries(
    df: DataFrame, delivery_col: Column
) -> Iterator[tuple[IdempotencyKey, DataFrame]]:
    """Yield each delivery's key and rows, fetching delivery names lazily in code point order."""
    for (source,) in _iter_sorted_names(df, delivery_col):
        yield IdempotencyKey(source), df.filter(delivery_col == source)


def iter_new_deliveries(
    trips: DataFrame, table: StoredTable, aggregate: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[IdempotencyKey, DataFrame]]:
    """Yield the key and aggregated rows of each delivery not yet ingested into ``table``.

    All new deliveries are aggregated in one scan. The result is sorted by delivery and
    materialized, so reading one delivery can skip the others' data.
    """
    delivery_col = F.col(SOURCE_FILE)
    new_trips = trips.filter(~delivery_col.isin(table.sources()))
    aggregated = aggregate(new_trips)
    aggregated = materialize(
        aggregated.orderBy(delivery_col, *aggregated.drop(SOURCE_FILE).columns)
    )
    for (source,) in _iter_sorted_names(new_trips, delivery_col):
        yield IdempotencyKey(source), aggregated.filter(delivery_col == source).drop(
            SOURCE_FILE
        )


def iter_monthly_deliveries(
    df: DataFrame, time_col: str
) -> Iterator[tuple[IdempotencyKey, DataFrame]]:
    """Yield each calendar month's key and rows, oldest first. The range filter is pushed down."""
    for (month,) in _iter_sorted_names(df, month_start(time_col)):
        start, end = (
            F.add_months(F.lit(month), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        in_month = (F.col(time_col) >= start) & (F.col(time_col) < end)
        yield IdempotencyKey(f"{month.year:04}-{month.month:02}"), df.filter(in_month)


def _iter_sorted_names(df: DataFrame, delivery_col: Column) -> Iterator[Row]:
    return (
        df.select(delivery_col.alias("name"))
        .distinct()
        .orderBy("name")
        .toLocalIterator()
    )
