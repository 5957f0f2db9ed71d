"""Simple baseline forecasts for benchmarking the trained models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, REGION
from curbcast.functions.clock import first_slot_at_or_after
from curbcast.functions.errors import absolute_error, percentage_error
from curbcast.operators.features import LAG_FEATURES, LAGS, with_lags
from curbcast.operators.linear import fit_ridge, ridge_prediction
from curbcast.operators.series import (
    SLOT,
    block_range,
    join_per_key,
    drop_block_overlap,
    build_gap_filled_blocks,
)
from curbcast.operators.smoothing import MAX_LOOKBACK, score_alphas
from curbcast.operators.splits import CUTOFF
from curbcast.sources.tables import read_table

# Lag of the count that each naive forecast repeats, in 15-minute buckets.
NAIVE_LAGS = {"previous": 1, "yesterday": 96, "last_week": 672}


def baseline_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for naive forecasts lagged by 15 minutes, one day and one week."""
    counts = read_table(spark, data_dir, "region_demand")
    blocks = build_gap_filled_blocks(counts, history=max(NAIVE_LAGS.values()))

    def score_baseline(name: str, lag: int) -> Column:
        forecast_col = f"lag_{lag}"
        return F.struct(
            F.lit(name).alias("baseline"),
            F.count(forecast_col).alias("scored_rows"),
            F.avg(absolute_error(PICKUPS, forecast_col)).alias("mae"),
            F.avg(percentage_error(PICKUPS, forecast_col)).alias("mape"),
        )

    return (
        drop_block_overlap(with_lags(blocks, NAIVE_LAGS.values()))
        .filter(F.col(SLOT) >= first_slot_at_or_after(CUTOFF))
        .groupBy(REGION)
        .agg(
            F.array(
                *[score_baseline(*baseline) for baseline in NAIVE_LAGS.items()]
            ).alias("scores")
        )
        .select(REGION, F.inline("scores"))
        .filter(F.col("scored_rows") > 0)
    )


def one_step_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate one-step-ahead smoothing, tuning alpha before the cutoff and scoring after it."""
    counts = read_table(spark, data_dir, "region_demand")
    blocks = build_gap_filled_blocks(counts, history=MAX_LOOKBACK)
    return (
        score_alphas(blocks, causal=True, until=CUTOFF)
        .filter("is_best")
        .select(
            REGION,
            "alpha",
            F.col("mape").alias("train_mape"),
            F.col("later_rows").alias("test_rows"),
            F.col("later_mape").alias("test_mape"),
        )
    )


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on four lag features per region and report its test error."""
    blocks = build_gap_filled_blocks(
        read_table(spark, data_dir, "region_demand"), history=max(LAGS)
    )
    features = drop_block_overlap(with_lags(blocks)).dropna(subset=LAG_FEATURES)
    is_test = F.col(SLOT) >= first_slot_at_or_after(CUTOFF)
    models = fit_ridge(
        features, REGION, LAG_FEATURES, PICKUPS, block_range(), where=~is_test
    )
    test_error = F.when(
        is_test, percentage_error(PICKUPS, ridge_prediction(LAG_FEATURES))
    )
    return (
        join_per_key(features, models)
        .groupBy(REGION, "intercept", *[f"weight_{lag}" for lag in LAGS], "train_rows")
        .agg(
            F.count_if(is_test).alias("test_rows"), F.avg(test_error).alias("test_mape")
        )
    )
