"""Lag, rolling, smoothed and calendar features for keyed time series.

There are two modes. In *standard* mode, rolling statistics and the smoothed level include the
current row and therefore leak the target, so model errors measure fit rather than forecast
accuracy. In *causal* mode, every feature is known before its time bucket begins.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import LEVEL
from curbcast.functions.clock import month_number, month_start, time_to_slot
from curbcast.operators.series import (
    DEMAND,
    RECORDED,
    Series,
    split_into_blocks,
    join_per_key,
    drop_block_overlap,
    build_gap_filled_blocks,
)
from curbcast.operators.smoothing import (
    ALPHAS,
    score_alphas,
    select_best_alphas,
    memory,
    with_levels,
)
from curbcast.operators.splits import CUTOFF, split_at_cutoff

LAGS = (1, 2, 3, 4)
WINDOWS = (3, 6)

# Number of rows at the start of a series for which the longest window is incomplete.
WARM_UP = max(WINDOWS) - 1

LAG_FEATURES = tuple(f"lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = tuple(
    f"rolling_{stat}_{size}" for size in WINDOWS for stat in ("mean", "std")
)
WINDOW_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES)
MODEL_FEATURES = (LEVEL, "day_of_week", *WINDOW_FEATURES)


def required_history_rows(alpha: float | None = None) -> int:
    """Return the lookback in rows needed for ``alpha``, or for all candidate alphas if omitted."""
    return max(memory(alpha or min(ALPHAS)), max(WINDOWS))


def with_lags(
    blocks: DataFrame, lags: Iterable[int] = LAGS, series: Series = DEMAND
) -> DataFrame:
    """Add ``lag_k``, the value k rows earlier. Blocks must include at least k rows of history."""
    window = series.in_block_order()
    return blocks.withColumns(
        {
            f"lag_{lag}": F.lag(series.value, lag).over(window).cast("double")
            for lag in lags
        }
    )


def window_lags(causal: bool = False) -> range:
    """Return the lags needed to compute all ``WINDOW_FEATURES``."""
    return range(1, WARM_UP + (2 if causal else 1))


def with_rolling(
    df: DataFrame,
    sizes: Sequence[int] = WINDOWS,
    series: Series = DEMAND,
    causal: bool = False,
) -> DataFrame:
    """Add ``rolling_mean_n`` and ``rolling_std_n`` (sample stddev), null until n rows exist.

    Both are computed directly from the ``lag_k`` columns, which ``df`` must contain. Unlike a
    sliding window frame, this stays within whole-stage codegen.
    """
    terms = [] if causal else [f"double(`{series.value}`)"]
    terms += [f"lag_{lag}" for lag in range(1, max(sizes) + 1)]
    means, stddevs = {}, {}
    for size in sizes:
        mean = f"rolling_mean_{size}"
        sum_squares = " + ".join(
            f"({term} - {mean}) * ({term} - {mean})" for term in terms[:size]
        )
        means[mean] = F.expr(f"({' + '.join(terms[:size])}) / {size}")
        stddevs[f"rolling_std_{size}"] = F.expr(
            f"sqrt(try_divide({sum_squares}, {size - 1}))"
        )
    return df.withColumns(means).withColumns(stddevs)


def drop_warm_up(lagged_df: DataFrame, causal: bool = False) -> DataFrame:
    """Drop the leading rows of each series that lack enough history for all window features."""
    return lagged_df.filter(
        " AND ".join(f"lag_{lag} IS NOT NULL" for lag in window_lags(causal))
    )


def with_calendar(df: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Add ``day_of_week`` (Monday = 0) and ``month``."""
    day = F.col(series.time).cast("date")
    return df.withColumns({"day_of_week": F.weekday(day), "month": F.month(day)})


def build_smoothed_series(counts: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Gap-fill and smooth each key's series using its ``best_alpha``, dropping single-row keys."""
    blocks = build_gap_filled_blocks(counts, series, required_history_rows()).drop(
        RECORDED
    )
    tuned_df = join_per_key(
        blocks, select_best_alphas(score_alphas(blocks, series), series), series
    )
    df = drop_block_overlap(
        with_levels(tuned_df, {LEVEL: "best_alpha"}, series), series
    )
    return df.select(
        series.key, series.time, series.value, LEVEL, "best_alpha", "best_mape"
    )


def build_window_features(counts: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Build only the lag and rolling features of the gap-filled series, excluding warm-up rows."""
    lagged_df = with_lags(
        build_gap_filled_blocks(counts, series, WARM_UP), window_lags(), series
    )
    df = with_rolling(
        drop_warm_up(drop_block_overlap(lagged_df, series)), WINDOWS, series
    )
    return df.select(series.key, series.time, series.value, *WINDOW_FEATURES)


def build_feature_rows(
    counts: DataFrame,
    series: Series = DEMAND,
    causal: bool = False,
    alpha: float | None = None,
    tune_until: datetime | None = None,
) -> DataFrame:
    """Build all features of the gap-filled series, excluding warm-up rows.

    If ``alpha`` is omitted, the smoothing factor is tuned per key on rows before ``tune_until``,
    and keys with fewer than two such rows are dropped.
    """
    blocks = build_gap_filled_blocks(counts, series, required_history_rows(alpha)).drop(
        RECORDED
    )
    df = with_lags(blocks, window_lags(causal), series)
    if alpha is None:
        best_alphas = select_best_alphas(
            score_alphas(blocks, series, ALPHAS, causal, tune_until), series
        )
        df = join_per_key(df, best_alphas.drop("best_mape"), series)
    df = with_levels(df, {LEVEL: alpha or "best_alpha"}, series, causal)
    return _finalize_features(df, series, causal)


def build_causal_features(
    counts: DataFrame, series: Series = DEMAND, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build causal features split at ``cutoff``, tuning smoothing factors on earlier rows only."""
    df = build_feature_rows(counts, series, causal=True, tune_until=cutoff)
    return split_at_cutoff(df.drop("month"), cutoff, series)


def build_features_from_smoothed(
    smoothed_df: DataFrame, series: Series = DEMAND
) -> DataFrame:
    """Build standard features from a series that is already gap-filled and smoothed."""
    df = smoothed_df.select(series.key, series.time, series.value, LEVEL)
    return _finalize_features(
        with_lags(split_into_blocks(df, series, WARM_UP), window_lags(), series), series
    )


def count_feature_rows_in_months(
    months: Sequence[int], series: Series = DEMAND
) -> Column:
    """Count the feature rows from ``first_slot`` to ``last_slot`` that fall in the given months.

    Excludes warm-up rows. The count uses date arithmetic, without generating the rows.
    """
    first = F.col("first_slot") + WARM_UP
    end = F.col("last_slot") + 1
    first_time = series.start("first_slot")
    last_time = series.start("last_slot")

    def date_to_slot(day: Column) -> Column:
        return time_to_slot(day.cast("timestamp_ntz"), series.minutes)

    def add_month_count(total: Column, offset: Column) -> Column:
        start = F.add_months(month_start(first_time), offset)
        stop = date_to_slot(F.add_months(start, 1))
        overlap = F.least(end, stop) - F.greatest(first, date_to_slot(start))
        return total + F.when(
            F.month(start).isin(*months) & (overlap > 0), overlap
        ).otherwise(0)

    month_offsets = F.sequence(
        F.lit(0), month_number(last_time) - month_number(first_time)
    )
    return F.aggregate(month_offsets, F.lit(0).cast("long"), add_month_count)


def _finalize_features(
    lagged_df: DataFrame, series: Series, causal: bool = False
) -> DataFrame:
    df = with_rolling(
        drop_warm_up(drop_block_overlap(lagged_df, series), causal),
        WINDOWS,
        series,
        causal,
    )
    return with_calendar(df, series).select(
        series.key,
        series.time,
        series.value,
        LEVEL,
        "day_of_week",
        "month",
        *WINDOW_FEATURES,
    )
