"""Statistical aggregates that are exact for constant columns.

Spark merges partial means in floating point, so a constant column's mean can be off in the last
bit and its variance slightly above zero. Comparing min and max detects this case.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(column: str) -> Column:
    return F.expr(f"IF(min({column}) < max({column}), avg({column}), min({column}))")


def variance(column: str) -> Column:
    """Return the population variance, or 0 for constant or empty input."""
    return F.expr(f"IF(min({column}) < max({column}), var_pop({column}), 0D)")


def correlation(x: str, y: str, least_spread: float) -> Column:
    """Return the Pearson correlation of two SQL expressions, which must be null in the same rows.

    The result is null if either has a range below ``least_spread``, where ``corr`` could raise.
    """
    both_vary = f"least(max({x}) - min({x}), max({y}) - min({y})) >= {least_spread}"
    corr_expr = f"covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(f"IF({both_vary}, {corr_expr}, NULL)")
