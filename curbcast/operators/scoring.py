"""Join forecasts with actuals and aggregate error metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import HOUR, HOURLY_PICKUPS, PICKUPS, PREDICTION, REGION
from curbcast.functions.errors import absolute_error, percentage_error
from curbcast.operators.series import aggregate_hourly


def score_predictions(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``test_rows``, ``mae``, ``mape`` and the lag-1 baseline's ``lag_mape`` per key."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("test_rows"),
        F.avg(absolute_error(PICKUPS, PREDICTION)).alias("mae"),
        F.avg(percentage_error(PICKUPS, PREDICTION)).alias("mape"),
        F.avg(percentage_error(PICKUPS, "lag_1")).alias("lag_mape"),
    )


def compute_mae_by_region(predictions: DataFrame, count_col: str) -> DataFrame:
    """Compute each region's row count (as ``count_col``), ``mae`` and lag-1 baseline ``lag_mae``."""
    return predictions.groupBy(REGION).agg(
        F.count("*").alias(count_col),
        F.avg(absolute_error(PICKUPS, PREDICTION)).alias("mae"),
        F.avg(absolute_error(PICKUPS, "lag_1")).alias("lag_mae"),
    )


def macro_mape(scores: DataFrame) -> float | None:
    """Return the unweighted mean of per-key MAPE, so small and large regions count equally."""
    return scores.agg(F.avg("mape")).first()[0]


def latest_forecasts(issued: DataFrame) -> DataFrame:
    """Return the latest forecast per region and hour. A null ``yhat`` retracts earlier ones."""
    return issued.groupBy(REGION, HOUR).agg(
        F.max_by("yhat", "issued_at").alias("yhat"),
        F.max("issued_at").alias("issued_at"),
    )


def join_forecasts_with_actuals(issued: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner join each hourly ``actual`` with its latest forecast ``yhat``, unless retracted."""
    actuals = aggregate_hourly(counts, REGION).withColumnRenamed(
        HOURLY_PICKUPS, "actual"
    )
    active_forecasts = latest_forecasts(issued).filter(F.col("yhat").isNotNull())
    return actuals.join(active_forecasts, [REGION, HOUR]).select(
        REGION, HOUR, "actual", "yhat"
    )
