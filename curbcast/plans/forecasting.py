"""One-step-ahead (15-minute) forecasts from models trained on causal features."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, PREDICTION, REGION, SEASONAL_TREND, TIME
from curbcast.operators.hybrid import CAUSAL, MIN_FORECAST_ROWS, RESIDUAL, Hybrid
from curbcast.operators.pooled import (
    fit_pooled,
    load_pooled,
    predict_pooled,
    save_pooled,
)
from curbcast.operators.splits import TEST, TRAIN, filter_split, count_split_rows
from curbcast.operators.tree_params import UNTUNED_PARAMS
from curbcast.plans.feature_sets import causal_feature_sets
from curbcast.sources.model_store import ModelStore
from curbcast.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def forecast_test_rows(
    features: DataFrame, hybrid: Hybrid, models_path: str
) -> DataFrame:
    """Fit and save models for regions with enough history, then predict their test rows."""
    has_enough_rows = (F.col("train_rows") >= MIN_FORECAST_ROWS) & (
        F.col("test_rows") > 0
    )
    split_counts = (
        count_split_rows(features)
        .filter(has_enough_rows)
        .withColumnRenamed("train_rows", "row_count")
    )
    region_params = split_counts.withColumns(UNTUNED_PARAMS.columns())
    store = ModelStore(features.sparkSession, models_path)
    store.replace(
        replace(hybrid, packed=True).fit(filter_split(features, TRAIN), region_params)
    )
    return hybrid.predict(filter_split(features, TEST), store.pairs(as_stored=True))


def forecast_causal_hybrid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast with tree models that use the seasonal prediction as a feature."""
    features = materialize(causal_feature_sets(spark, data_dir))
    forecasts = forecast_test_rows(
        features, CAUSAL, output or create_scratch_folder(spark, "models")
    )
    return forecasts.select(REGION, TIME, PICKUPS, "lag_1", SEASONAL_TREND, PREDICTION)


def forecast_residual_hybrid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast with a seasonal baseline plus a tree-based residual correction."""
    features = materialize(causal_feature_sets(spark, data_dir))
    forecasts = forecast_test_rows(
        features, RESIDUAL, output or create_scratch_folder(spark, "models")
    )
    return forecasts.select(
        REGION, TIME, PICKUPS, "lag_1", "baseline", "correction", PREDICTION
    )


def fit_pooled_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload one pooled model, then forecast all regions regardless of history.

    If the train set is empty, logs a warning and returns an empty DataFrame without saving a model.
    """
    features = materialize(causal_feature_sets(spark, data_dir))
    train_df = filter_split(features, TRAIN)
    test_df = filter_split(features, TEST)
    if train_df.isEmpty():
        log.warning(
            "no train rows: no model is saved, and %d rows get no forecast",
            test_df.count(),
        )
        return test_df.select(
            REGION, TIME, PICKUPS, "lag_1", F.lit(0.0).alias(PREDICTION)
        ).limit(0)
    model_path = output or create_scratch_folder(spark, "pooled")
    save_pooled(spark, fit_pooled(train_df), model_path)
    forecasts = predict_pooled(test_df, load_pooled(spark, model_path))
    return forecasts.select(REGION, TIME, PICKUPS, "lag_1", PREDICTION)
