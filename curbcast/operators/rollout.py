"""Forecasts beyond the last count, in which each prediction stands in for the next count.

The steps of one region depend on each other, but regions do not. So a region is one row, holding
its models and its latest features, and a task advances all rows of an Arrow batch together.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from curbcast.columns import LEVEL, PICKUPS, PREDICTION, REGION, SEASONAL_TREND, TIME
from curbcast.functions.clock import QUARTER_HOUR
from curbcast.operators.features import LAGS, WINDOWS, window_lags
from curbcast.operators.seasonal import make_seasonal_output
from curbcast.operators.tails import LIVE_ALPHA
from curbcast.operators.trees import Forest

_SCHEMA = f"""
    {REGION} BIGINT, step_no INT, {TIME} TIMESTAMP_NTZ, {SEASONAL_TREND} DOUBLE, {PREDICTION} DOUBLE
"""
_HISTORY_COLUMNS = [PICKUPS, *(f"lag_{lag}" for lag in window_lags())]


def forecast_ahead(
    latest: DataFrame, pairs: DataFrame, steps: int, alpha: float = LIVE_ALPHA
) -> DataFrame:
    """Forecast ``steps`` quarter hours from ``latest_features``, with causal features.

    Regions that lack a model, or the counts to fill the longest window, are left out.
    """

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _advance(pa.Table.from_batches([batch]), steps, alpha)

    # Trees take far more memory than their files suggest; the hint rules out broadcasting them.
    states = (
        latest.select(REGION, TIME, LEVEL, *_HISTORY_COLUMNS)
        .dropna()
        .hint("shuffle_hash")
    )
    return states.join(pairs, REGION).mapInArrow(forecast, _SCHEMA)


def _advance(regions: pa.Table, steps: int, alpha: float) -> pa.RecordBatch:
    count = regions.num_rows
    step_numbers = np.arange(1, steps + 1, dtype=np.int32)
    times = regions[TIME].to_numpy()[:, None] + step_numbers * np.timedelta64(
        QUARTER_HOUR, "m"
    )
    weekdays = pd.DatetimeIndex(times.ravel()).dayofweek.to_numpy().reshape(times.shape)
    hourly = make_seasonal_output()
    seasonal = np.array(
        [
            hourly(regions.slice(row, 1), pa.table({TIME: times[row]}))
            for row in range(count)
        ]
    )

    forest = Forest(regions)
    recent = np.column_stack(
        [regions[name].to_numpy().astype(float) for name in _HISTORY_COLUMNS]
    )
    level = regions[LEVEL].to_numpy()
    predictions = np.empty(times.shape)
    for step in range(steps):
        features = {f"lag_{lag}": recent[:, lag - 1] for lag in LAGS} | {
            LEVEL: level,
            "day_of_week": weekdays[:, step],
            SEASONAL_TREND: seasonal[:, step],
        }
        for size in WINDOWS:
            features[f"rolling_mean_{size}"] = recent[:, :size].mean(axis=1)
            features[f"rolling_std_{size}"] = recent[:, :size].std(axis=1, ddof=1)
        leaves = forest.leaf_values(forest.matrix(features, count), forest.owners)
        predicted = forest.base_scores + np.bincount(forest.owners, leaves, count)
        predictions[:, step] = predicted
        recent = np.column_stack([predicted, recent[:, :-1]])
        level = alpha * predicted + (1 - alpha) * level

    return pa.record_batch(
        {
            REGION: regions[REGION].to_numpy().repeat(steps),
            "step_no": np.tile(step_numbers, count),
            TIME: times.ravel(),
            SEASONAL_TREND: seasonal.ravel(),
            PREDICTION: predictions.ravel(),
        }
    )
