"""Per-key ridge regression in a single aggregation.

Means and covariances are aggregated map-side, reducing each key to its sufficient statistics
before the normal equations are solved.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    *extra_aggs: Column,
    where: Column,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a model per key, returning ``train_rows``, ``intercept`` and ``weight_1`` to ``weight_n``.

    Minimises the squared error on rows matching ``where``, plus ``penalty`` times the squared
    weights. The intercept is not penalised. ``extra_aggs`` are computed over all of a key's rows.
    """
    dim = len(features)
    input_cols = (*features, target)

    @F.arrow_udf("ARRAY<DOUBLE>")
    def solve(scatters: pa.Array) -> pa.Array:
        scatter = (
            scatters.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim, dim + 1)
        )
        weights = np.linalg.solve(
            scatter[:, :, :-1] + penalty * np.eye(dim), scatter[:, :, -1:]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, weights.size + 1, dim), weights.ravel()
        )

    train_cols = {name: F.when(where, F.col(name)) for name in input_cols}
    pairs = [sorted((row, column)) for row in features for column in input_cols]
    moments = df.groupBy(key).agg(
        F.count_if(where).alias("train_rows"),
        F.array(*[F.regr_sxy(train_cols[a], train_cols[b]) for a, b in pairs]).alias(
            "_scatter"
        ),
        *[F.avg(train_cols[name]).alias(name) for name in input_cols],
        *extra_aggs,
    )
    return (
        moments.filter(F.col("train_rows") > 0)
        .withColumn("_weights", solve("_scatter"))
        .withColumns(
            {f"weight_{index + 1}": F.col("_weights")[index] for index in range(dim)}
        )
        .withColumn("intercept", F.col(target) - _weighted_sum(features))
        .drop("_scatter", "_weights", *input_cols)
    )


def ridge_prediction(features: Sequence[str]) -> Column:
    """Return the prediction expression for rows already joined with their key's model."""
    return F.col("intercept") + _weighted_sum(features)


def _weighted_sum(features: Sequence[str]) -> Column:
    return sum(
        F.col(f"weight_{n}") * F.col(name) for n, name in enumerate(features, start=1)
    )
