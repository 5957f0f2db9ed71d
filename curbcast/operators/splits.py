"""Split feature rows into train and test sets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import SPLIT
from curbcast.functions.clock import wall_clock
from curbcast.operators.series import DEMAND, Series

TRAIN, TEST = "train", "test"
TRAIN_MONTHS = (1, 2)
TEST_MONTHS = (3,)
CUTOFF = datetime(2016, 3, 1)


def split_by_month(
    df: DataFrame,
    train_months: Sequence[int] = TRAIN_MONTHS,
    test_months: Sequence[int] = TEST_MONTHS,
) -> DataFrame:
    """Add ``split`` based on ``month``, regardless of year, and drop rows from other months."""
    month = F.col("month")
    split = F.when(month.isin(*train_months), TRAIN).otherwise(TEST)
    return df.filter(month.isin(*train_months, *test_months)).withColumn(SPLIT, split)


def split_at_cutoff(
    df: DataFrame, cutoff: datetime = CUTOFF, series: Series = DEMAND
) -> DataFrame:
    """Add ``split``: 'train' strictly before the cutoff, and 'test' at or after it."""
    is_before_cutoff = F.col(series.time) < wall_clock(cutoff)
    return df.withColumn(SPLIT, F.when(is_before_cutoff, TRAIN).otherwise(TEST))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col(SPLIT) == split)


def count_split_rows(
    df: DataFrame, *extra_aggs: Column, series: Series = DEMAND
) -> DataFrame:
    """Return each key's ``train_rows`` and ``test_rows`` counts, plus any extra aggregates."""
    counts = [
        F.count_if(F.col(SPLIT) == split).alias(f"{split}_rows")
        for split in (TRAIN, TEST)
    ]
    return df.groupBy(series.key).agg(*counts, *extra_aggs)
