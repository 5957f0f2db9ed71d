"""Exponential smoothing and per-key selection of the smoothing factor.

The level starts at a series' first value and is updated as ``a * y + (1 - a) * level``. Spark has
no window function for a recurrence, so each block computes it in pandas. Blocks are independent
because weights decay exponentially: values more than ``memory(a)`` rows back contribute less than
double precision can represent.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from curbcast.functions.clock import first_slot_at_or_after
from curbcast.functions.errors import MAPE_EPSILON
from curbcast.operators.series import (
    BLOCK,
    DEMAND,
    IS_HISTORY,
    SLOT,
    Series,
    block_range,
)

# Candidate smoothing factors: 0.05, 0.10, ..., 0.55.
ALPHAS = tuple(step / 20 for step in range(1, 12))

# Scores within this tolerance are tied, so floating-point noise cannot affect the selection.
TIE_TOLERANCE = 1e-12

# A count has up to 63 bits, and a double has 53 bits of precision.
_DECAY_BITS = 63 + 53


def memory(alpha: float) -> int:
    """Return the lookback a block needs: the number of earlier rows that can affect a level."""
    if not 0 < alpha <= 1:
        raise ValueError(f"a smoothing factor lies in (0, 1], not at {alpha}")
    return 1 if alpha == 1 else 1 + math.ceil(-_DECAY_BITS / math.log2(1 - alpha))


# The lookback needed to support every candidate smoothing factor.
MAX_LOOKBACK = memory(min(ALPHAS))


def with_levels(
    blocks: DataFrame,
    alphas: Mapping[str, float | str],
    series: Series = DEMAND,
    causal: bool = False,
) -> DataFrame:
    """Add one level column per entry of ``alphas``, and drop the blocks' history rows.

    Each alpha is a number or the name of a column that is constant per key. With ``causal``,
    levels are lagged by one row.
    """
    value_col = series.value

    def smooth_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(SLOT)
        values = block[value_col].to_numpy().astype(float)
        for name, alpha in alphas.items():
            factor = block[alpha][0].as_py() if isinstance(alpha, str) else alpha
            levels = _compute_ewma(values, factor)
            # Clip so that rounding error cannot push the weighted mean outside the observed range.
            levels = levels.clip(
                np.minimum.accumulate(values), np.maximum.accumulate(values)
            )
            levels = np.append(np.nan, levels[:-1]) if causal else levels
            block = block.append_column(name, pa.array(levels, from_pandas=True))
        return block.filter(~block[IS_HISTORY].to_numpy())

    schema = StructType(
        [*blocks.schema, *(StructField(name, DoubleType()) for name in alphas)]
    )
    return blocks.groupBy(series.key, BLOCK).applyInArrow(smooth_block, schema)


def score_alphas(
    blocks: DataFrame,
    series: Series = DEMAND,
    alphas: Sequence[float] = ALPHAS,
    causal: bool = False,
    until: datetime | None = None,
) -> DataFrame:
    """Score every alpha per key, excluding the key's first row, and flag the best one.

    ``mape`` compares each value with the level at the same row, or at the previous row with
    ``causal``. Rows from ``until`` on are held out from selection and reported in ``later_rows``
    and ``later_mape``. Keys with no rows to score are dropped.
    """
    key_col = series.key
    value_col = series.value
    factors = sorted(alphas)
    cutoff_slot = first_slot_at_or_after(until, series.minutes) if until else math.inf

    def sum_errors(block: pa.Table) -> pa.Table:
        block = block.sort_by(SLOT)
        values = block[value_col].to_numpy().astype(float)
        levels = np.array([_compute_ewma(values, alpha) for alpha in factors])
        actuals = values[1:]
        fitted = levels[:, :-1] if causal else levels[:, 1:]
        errors = np.abs(actuals - fitted) / np.maximum(np.abs(actuals), MAPE_EPSILON)
        in_block = ~block[IS_HISTORY].to_numpy()[1:]
        is_holdout = block[SLOT].to_numpy()[1:] >= cutoff_slot
        sums = block.select([key_col, BLOCK]).take([0] * len(factors))
        sums = sums.append_column("alpha", pa.array(factors, pa.float64()))
        for period, mask in (
            ("fitted", in_block & ~is_holdout),
            ("later", in_block & is_holdout),
        ):
            sums = sums.append_column(
                f"{period}_rows", pa.array([mask.sum()] * len(factors))
            )
            sums = sums.append_column(f"{period}_error", pa.array(errors @ mask))
        return sums

    schema = f"""
        `{key_col}` {blocks.schema[key_col].dataType.simpleString()}, {BLOCK} BIGINT, alpha DOUBLE,
        fitted_rows BIGINT, fitted_error DOUBLE, later_rows BIGINT, later_error DOUBLE
    """
    projected = blocks.select(key_col, BLOCK, SLOT, IS_HISTORY, value_col)
    scores = (
        projected.groupBy(key_col, BLOCK)
        .applyInArrow(sum_errors, schema)
        .repartition(key_col)
        .groupBy(key_col, "alpha")
        .agg(
            F.try_divide(F.sum("fitted_error"), F.sum("fitted_rows")).alias("mape"),
            F.sum("later_rows").alias("later_rows"),
            F.try_divide(F.sum("later_error"), F.sum("later_rows")).alias("later_mape"),
            block_range(),
        )
        .where(F.col("mape").isNotNull())
    )
    window = Window.partitionBy(key_col)
    flagged = scores.withColumn(
        "_tied", F.col("mape") <= F.min("mape").over(window) + TIE_TOLERANCE
    )
    best_alpha = F.min(F.when(F.col("_tied"), F.col("alpha"))).over(window)
    return flagged.withColumn("is_best", F.col("alpha") == best_alpha).drop("_tied")


def select_best_alphas(scores: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Return each key's ``best_alpha`` and ``best_mape``, for use with ``join_per_key``."""
    return scores.where("is_best").select(
        series.key,
        F.col("alpha").alias("best_alpha"),
        F.col("mape").alias("best_mape"),
        "blocks",
    )


def _compute_ewma(values: np.ndarray, alpha: float) -> np.ndarray:
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
