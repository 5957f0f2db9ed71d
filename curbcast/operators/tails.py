"""Compute features from only the most recent rows of a series.

A key's *tail* is the trailing window of counts that all its current and future features depend on.
Taking the tail of the union of an old tail and new counts gives the updated tail, regardless of
arrival order. Incremental and streaming jobs can therefore use tails as bounded state.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import LEVEL
from curbcast.operators.features import (
    WINDOWS,
    build_feature_rows,
    required_history_rows,
    window_lags,
    with_lags,
    with_rolling,
)
from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.series import (
    DEMAND,
    SLOT,
    Series,
    get_latest_rows,
    drop_block_overlap,
    build_gap_filled_blocks,
)
from curbcast.operators.smoothing import with_levels

# Fixed smoothing factor for incremental and streaming jobs, which cannot tune on the full series.
LIVE_ALPHA = 0.55


def series_tails(
    counts: DataFrame, alpha: float = LIVE_ALPHA, series: Series = DEMAND
) -> DataFrame:
    """Return each key's tail, with the same key, time and value columns as ``counts``."""
    series_df = counts.select(series.key, series.time, series.value)
    return get_latest_rows(series_df, required_history_rows(alpha) + 1, series)


def build_incremental_features(
    tails: DataFrame,
    counts: DataFrame,
    causal: bool = False,
    alpha: float = LIVE_ALPHA,
    series: Series = DEMAND,
) -> DataFrame:
    """Append new counts to ``tails`` and return the feature rows after each key's tail."""
    history = _trim_to_lookback(tails, alpha, series)
    features = build_feature_rows(
        history.unionByName(counts.select(history.columns)), series, causal, alpha
    )
    end_times = tails.groupBy(series.key).agg(F.max(series.time).alias("_end"))
    is_new = F.col("_end").isNull() | (F.col(series.time) > F.col("_end"))
    return (
        features.join(broadcast_if_small(end_times), series.key, "left")
        .filter(is_new)
        .drop("_end")
    )


def build_latest_features(
    tails: DataFrame, alpha: float = LIVE_ALPHA, series: Series = DEMAND
) -> DataFrame:
    """Build the standard features for each key's latest bucket, null where history is too short.

    Lags cover the longest rolling window, so a forecast can continue from this row alone.
    """
    blocks = build_gap_filled_blocks(
        _trim_to_lookback(tails, alpha, series), series, required_history_rows(alpha)
    )
    features = with_levels(
        with_lags(blocks, window_lags(), series), {LEVEL: alpha}, series
    )
    return with_rolling(
        get_latest_rows(drop_block_overlap(features, series), 1, series),
        WINDOWS,
        series,
    )


def _trim_to_lookback(tails: DataFrame, alpha: float, series: Series) -> DataFrame:
    """Collapse counts older than the lookback into one null bucket to avoid filling long gaps."""
    min_slot = F.max(SLOT).over(Window.partitionBy(series.key)) - required_history_rows(
        alpha
    )
    return tails.withColumn(SLOT, series.slot()).select(
        series.key,
        series.start(F.greatest(SLOT, min_slot)).alias(series.time),
        F.when(F.col(SLOT) >= min_slot, F.col(series.value)).alias(series.value),
    )
