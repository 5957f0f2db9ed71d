"""An hourly model per key: a piecewise-linear trend plus Fourier seasonality.

The model and its priors follow Taylor and Letham, "Forecasting at Scale" (2018). It is linear in
its coefficients, so fitting needs only the cross products of its inputs. These are computed per
block of hours and summed, so the solver reads one small matrix per block instead of the history.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.columns import HOUR, HOURLY_PICKUPS, REGION, TIME
from curbcast.operators.joins import task_count
from curbcast.operators.models import (
    OutputFn,
    apply_models,
    cogroup_by_block,
    build_keyed_row,
    build_keyed_schema,
    used_blocks,
)
from curbcast.operators.series import BLOCK, DEMAND, Series
from curbcast.sources import schemas

# Seasonal cycles as (period in days, number of harmonics).
Cycles = Sequence[tuple[float, int]]
DAILY_AND_WEEKLY: Cycles = ((1.0, 4), (7.0, 3))
WITH_24_DAY_CYCLE: Cycles = (*DAILY_AND_WEEKLY, (24.0, 10))

# Individual Fourier terms as (period in days, harmonic).
Terms = Sequence[tuple[float, int]]

# Trend changepoints are evenly spaced over the early part of the history.
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior scales, for values divided by their maximum and a history of length 1. Slope changes have
# a Laplace prior, which keeps most of them at zero; the other priors are normal.
LINEAR_TREND_PRIOR = 5.0
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0

# A cycle observed for fewer than two periods is confounded with the trend and extrapolates badly.
# It gets the tightest prior in this range that raises the training error by at most 10%. As the
# history grows through MIN_OBSERVED_PERIODS, that prior widens smoothly to SEASONALITY_PRIOR.
SHORT_HISTORY_PRIOR_BOUNDS = (0.02, 10_000.0)
MAX_ERROR_RATIO = 1.1
MIN_OBSERVED_PERIODS = (2.0, 2.5)

# A short history also makes the trend unreliable. Below this span the trend priors shrink
# proportionally, and a poor fit loosens the seasonality priors progressively less.
TREND_DAYS = 14

HOURLY = replace(DEMAND, time=HOUR, value=HOURLY_PICKUPS, minutes=60)

_IRLS_ITERATIONS = 40
_BISECTION_ITERATIONS = 10
_DAY = np.timedelta64(1, "D")
_KNOTS = CHANGEPOINT_RANGE * np.arange(1, CHANGEPOINTS + 1) / CHANGEPOINTS


def fit_seasonal(
    hourly_df: DataFrame,
    keys: Sequence[str] = (REGION,),
    cycles: Cycles = WITH_24_DAY_CYCLE,
    series: Series = HOURLY,
) -> DataFrame:
    """Fit one model per key, returned with the ``schemas.SEASONAL_MODEL`` schema."""
    time_col, value_col = series.time, series.value
    terms = [
        (period, harmonic)
        for period, order in cycles
        for harmonic in range(1, order + 1)
    ]
    model_schema = to_arrow_schema(StructType.fromDDL(schemas.SEASONAL_MODEL))

    def compute_cross_products(block: pa.Table, stats: pa.Table) -> pa.Table:
        block = block.sort_by(time_col)
        span, mean, scale = (
            stats[name][0].as_py() for name in ("span", "mean", "scale")
        )
        days = _days_since_origin(stats, block, time_col)
        target = (block[value_col].to_numpy() - mean) / scale
        augmented = np.column_stack([_build_design_matrix(days, span, terms), target])
        return stats.append_column(
            "products", pa.array([(augmented.T @ augmented).ravel()])
        )

    def fit_model(partials: pa.Table) -> pa.Table:
        products = np.stack(partials.sort_by(BLOCK)["products"].to_numpy()).sum(axis=0)
        (stats,) = (
            partials.select(["origin", "span", "mean", "scale"]).slice(0, 1).to_pylist()
        )
        dim = int(np.sqrt(len(products)))
        weights = _fit_weights(products.reshape(dim, dim), stats["span"], terms)
        model = pa.Table.from_pylist(
            [_unscale_weights(weights, terms, **stats)], model_schema
        )
        return build_keyed_row(
            partials, keys, dict(zip(model.column_names, model.columns))
        )

    hourly_df = hourly_df.select(*keys, time_col, value_col)
    span_hours = (F.max(time_col) - F.min(time_col)).cast("long") / 3600
    key_stats = hourly_df.groupBy(*keys).agg(
        F.min(time_col).alias("origin"),
        (F.greatest(span_hours, F.lit(1.0)) / 24).alias("span"),
        F.avg(value_col).alias("mean"),
        F.greatest(F.max(F.abs(value_col)), F.lit(1.0)).alias("scale"),
        used_blocks(series=series),
    )
    partial_ddl = f"""
        {BLOCK} BIGINT, origin TIMESTAMP_NTZ, span DOUBLE, mean DOUBLE, scale DOUBLE,
        products ARRAY<DOUBLE>
    """
    return (
        cogroup_by_block(hourly_df, key_stats, keys, series)
        .applyInArrow(
            compute_cross_products, build_keyed_schema(hourly_df, keys, partial_ddl)
        )
        .repartition(task_count(hourly_df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(
            fit_model, build_keyed_schema(hourly_df, keys, schemas.SEASONAL_MODEL)
        )
    )


def make_seasonal_output(time_col: str = TIME) -> OutputFn:
    """Return a function that evaluates the model at each row's time, truncated to the hour."""
    trend_fn = _make_trend_output(time_col)
    cycles_fn = _make_cycles_output(time_col, np.isfinite)
    return lambda model, rows: trend_fn(model, rows) + cycles_fn(model, rows)


def with_components(
    hourly_df: DataFrame, models: DataFrame, keys: Sequence[str] = (REGION,)
) -> DataFrame:
    """Add the ``trend``, ``daily``, ``weekly`` and ``other_cycles`` components, and their sum."""
    components = {
        "trend": _make_trend_output(HOUR),
        "daily": _make_cycles_output(HOUR, lambda periods: periods == 1),
        "weekly": _make_cycles_output(HOUR, lambda periods: periods == 7),
        "other_cycles": _make_cycles_output(
            HOUR, lambda periods: (periods != 1) & (periods != 7)
        ),
    }
    components_df = apply_models(hourly_df, models, keys, components, HOURLY)
    return components_df.withColumn("yhat", F.expr(" + ".join(components)))


def _make_trend_output(time_col: str) -> OutputFn:
    def predict_trend(model: pa.Table, rows: pa.Table) -> np.ndarray:
        days, inverse = np.unique(
            _days_since_origin(model, rows, time_col), return_inverse=True
        )
        at_day, slope_change = _fields(model, "changepoints", "at_day", "slope_change")
        linear = model["intercept"][0].as_py() + model["slope"][0].as_py() * days
        return (linear + np.maximum(days[:, None] - at_day, 0) @ slope_change)[inverse]

    return predict_trend


def _make_cycles_output(
    time_col: str, period_mask: Callable[[np.ndarray], np.ndarray]
) -> OutputFn:
    def predict_cycles(model: pa.Table, rows: pa.Table) -> np.ndarray:
        days, inverse = np.unique(
            _days_since_origin(model, rows, time_col), return_inverse=True
        )
        fields = _fields(
            model, "terms", "period_days", "harmonic", "sin_weight", "cos_weight"
        )
        periods, harmonics, sin_weights, cos_weights = (
            field[period_mask(fields[0])] for field in fields
        )
        angles = 2 * np.pi * harmonics * days[:, None] / periods
        return (np.sin(angles) @ sin_weights + np.cos(angles) @ cos_weights)[inverse]

    return predict_cycles


def _fields(model: pa.Table, column: str, *names: str) -> list[np.ndarray]:
    entries = model[column][0].values
    return [entries.field(name).to_numpy(zero_copy_only=False) for name in names]


def _days_since_origin(model: pa.Table, rows: pa.Table, time_col: str) -> np.ndarray:
    hours = rows[time_col].to_numpy().astype("datetime64[h]")
    return (hours - model["origin"].to_numpy()[0]) / _DAY


def _build_design_matrix(days: np.ndarray, span: float, terms: Terms) -> np.ndarray:
    """Build the design matrix: intercept, slope, changepoint hinges, sines, then cosines."""
    elapsed = days[:, None] / span
    angles = (
        2
        * np.pi
        * days[:, None]
        * np.array([harmonic / period for period, harmonic in terms])
    )
    hinges = np.maximum(elapsed - _KNOTS, 0)
    return np.hstack(
        [np.ones_like(elapsed), elapsed, hinges, np.sin(angles), np.cos(angles)]
    )


def _fit_weights(products: np.ndarray, span: float, terms: Terms) -> np.ndarray:
    """Fit with the tightest prior on under-observed cycles that stays within the error limit."""
    fit = partial(_solve_map_weights, products, span, terms)
    lower, upper = SHORT_HISTORY_PRIOR_BOUNDS
    shortfall = max(0.0, 1 - products[0, 0] / (24 * TREND_DAYS))
    upper *= (lower / upper) ** shortfall
    best = fit(upper)
    max_error = (
        MAX_ERROR_RATIO**2 * _squared_error(products, best)
        + shortfall * products[-1, -1]
    )
    if _squared_error(products, tightest_fit := fit(lower)) <= max_error:
        return tightest_fit
    for _ in range(_BISECTION_ITERATIONS):
        prior = np.sqrt(lower * upper)
        if _squared_error(products, weights := fit(prior)) <= max_error:
            best, upper = weights, prior
        else:
            lower = prior
    return best


def _squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    augmented = np.append(weights, -1)
    return augmented @ products @ augmented


def _solve_map_weights(
    products: np.ndarray, span: float, terms: Terms, unproven: float
) -> np.ndarray:
    """Compute the maximum a posteriori (MAP) weights by iteratively reweighted ridge regression.

    ``unproven`` is the prior scale for cycles with too few observed periods.
    """
    xtx = products[:-1, :-1]
    xty = products[:-1, -1]
    yty = products[-1, -1]
    num_hours = xtx[0, 0]
    coverage = np.interp(
        [span / period for period, _ in terms], MIN_OBSERVED_PERIODS, (0, 1)
    )
    cycle_priors = list(unproven ** (1 - coverage) * SEASONALITY_PRIOR**coverage)
    trend_factor = min(1.0, span / TREND_DAYS)
    change_prior = trend_factor * CHANGEPOINT_PRIOR
    scales = (
        [LINEAR_TREND_PRIOR, trend_factor * LINEAR_TREND_PRIOR]
        + [change_prior] * CHANGEPOINTS
        + cycle_priors * 2
    )
    # A cycle with a very wide prior needs equally wide priors on the other weights to offset it.
    variances = np.square(np.maximum(scales, unproven - SEASONALITY_PRIOR))
    hinges = slice(2, 2 + CHANGEPOINTS)
    noise_variance = yty / num_hours
    for _ in range(_IRLS_ITERATIONS):
        penalty = max(noise_variance, 1e-12 * num_hours) / variances
        weights = np.linalg.solve(xtx + np.diag(penalty), xty)
        variances[hinges] = change_prior * np.maximum(np.abs(weights[hinges]), 1e-9)
        # An underdetermined fit can have zero residuals, which give no estimate of the noise.
        if num_hours > len(weights):
            noise_variance = _squared_error(products, weights) / num_hours
    return weights


def _unscale_weights(
    weights: np.ndarray,
    terms: Terms,
    origin: datetime,
    span: float,
    mean: float,
    scale: float,
) -> dict:
    """Undo the scaling, so that the saved model is in units of pickups and days."""
    linear, slope_changes, sin_weights, cos_weights = np.split(
        weights * scale, np.cumsum([2, CHANGEPOINTS, len(terms)])
    )
    return {
        "origin": origin,
        "intercept": linear[0] + mean,
        "slope": linear[1] / span,
        "changepoints": list(zip(_KNOTS * span, slope_changes / span)),
        "terms": [
            (*term, *pair) for term, *pair in zip(terms, sin_weights, cos_weights)
        ],
    }
