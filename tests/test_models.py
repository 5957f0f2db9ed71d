"""Tests for fitting and applying the seasonal, tree and linear models."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from curbcast.columns import HOUR, HOURLY_PICKUPS, PICKUPS, PREDICTION, REGION, TIME
from curbcast.operators import pooled
from curbcast.operators.boosting import fit_trees
from curbcast.operators.features import MODEL_FEATURES
from curbcast.operators.models import apply_models
from curbcast.operators.seasonal import HOURLY, fit_seasonal, make_seasonal_output
from curbcast.operators.series import Series
from curbcast.operators.tree_growing import NODES_AT_ONCE, fit_boosted_trees
from curbcast.operators.tree_params import TreeParams
from curbcast.operators.trees import tree_prediction
from curbcast.plans.baselines import fit_linear_baseline
from curbcast.plans.evaluation import forecast_next_day
from curbcast.plans.serving_errors import forecast_horizon_errors
from curbcast.session import configured
from curbcast.sources.local import create_local_df
from curbcast.sources.model_store import load_pairs
from curbcast.sources.scratch import materialize
from curbcast.sources.tables import read_table
from tests import brute_force
from tests.support import (
    QUARTER_HOUR,
    parse_timestamp,
    to_pandas,
    collect_sorted_tuples,
)


def _fit_predict(
    matrix: np.ndarray, target: np.ndarray, params: TreeParams
) -> np.ndarray:
    columns = {f"x{index}": column for index, column in enumerate(matrix.T)}
    sampling_keys = np.random.default_rng(0).integers(
        2**64, size=len(target), dtype=np.uint64
    )
    model = fit_boosted_trees(
        matrix, target, sampling_keys, list(columns), params, max_bins=256, seed=42
    )
    return tree_prediction(pa.table(model), pa.table(columns))


def _make_hourly_df(spark, **values_by_region):
    rows = [
        (region, parse_timestamp("2016-01-01") + timedelta(hours=hour), float(value))
        for region, values in values_by_region.items()
        for hour, value in enumerate(values)
    ]
    return create_local_df(
        spark, rows, f"region STRING, {HOUR} TIMESTAMP_NTZ, {HOURLY_PICKUPS} DOUBLE"
    )


def _with_yhat(hourly_df, models_df):
    scored_df = apply_models(
        hourly_df, models_df, [REGION], {"yhat": make_seasonal_output(HOUR)}, HOURLY
    )
    return to_pandas(scored_df, REGION, HOUR)


def _make_step_data(spark, lengths: dict[int, int]):
    """Build training data for each region with a target that is a step function of x."""
    rows = [
        (
            region,
            parse_timestamp("2016-01-01") + n * QUARTER_HOUR,
            float(n % 8),
            region + 10.0 * (n % 8 // 2),
        )
        for region, length in lengths.items()
        for n in range(length)
    ]
    return create_local_df(
        spark, rows, f"region BIGINT, {TIME} TIMESTAMP_NTZ, x DOUBLE, y DOUBLE"
    )


def _make_settings_df(spark, regions: list[int], params: TreeParams):
    regions_df = create_local_df(
        spark, [(region,) for region in regions], "region BIGINT"
    )
    return regions_df.withColumns(params.columns() | {"features": F.lit(["x"])})


def _series_with_models(spark, data_dir: str, min_rows: int):
    counts = collect_sorted_tuples(read_table(spark, data_dir, "region_demand"))
    for model in load_pairs(spark, data_dir).toArrow().to_pylist():
        if any(row[0] == model[REGION] for row in counts):
            series = brute_force.build_regular_series(counts, model[REGION])
            if len(series) >= min_rows:
                yield series, model


def test_stump_matches_manual_calculation():
    stump_params = TreeParams(n_estimators=1, learning_rate=1.0, max_depth=1)
    predictions = _fit_predict(
        np.array([[0.0], [0], [1], [1]]), np.array([2.0, 2, 8, 8]), stump_params
    )
    assert list(predictions) == [3, 3, 7, 7]


@pytest.mark.parametrize(
    "params",
    [
        TreeParams(n_estimators=5, max_depth=3),
        TreeParams(n_estimators=2, max_depth=40, reg_lambda=0.5),
        TreeParams(n_estimators=4, max_depth=4, min_child_weight=7.0, gamma=3.0),
        TreeParams(n_estimators=4, max_depth=3, reg_lambda=6.0, reg_alpha=2.5),
    ],
)
def test_boosting_matches_exhaustive_search(params):
    rng = np.random.default_rng(3)
    matrix = np.column_stack(
        [rng.normal(size=120), rng.integers(0, 5, 120), np.ones(120)]
    )
    target = 5 * np.sin(2 * matrix[:, 0]) + matrix[:, 1] ** 2 + rng.normal(size=120)
    expected = brute_force.fit_exact_boosting(matrix, target, params)
    np.testing.assert_allclose(
        _fit_predict(matrix, target, params), expected, atol=1e-9
    )


@pytest.mark.parametrize("rows", [1, 2, 50])
def test_boosting_handles_tiny_samples_without_regularization(rows):
    params = TreeParams(
        n_estimators=30, subsample=0.1, colsample_bytree=0.1, reg_lambda=0.0
    )
    matrix = np.random.default_rng(rows).normal(size=(rows, 3))
    predictions = _fit_predict(matrix, matrix[:, 0], params)
    assert np.isfinite(predictions).all()
    assert np.array_equal(predictions, _fit_predict(matrix, matrix[:, 0], params))


def test_model_is_independent_of_other_keys_and_row_order(spark):
    params = TreeParams(n_estimators=5, subsample=0.6)
    single_model_df = fit_trees(
        _make_step_data(spark, {1: 60}),
        _make_settings_df(spark, [1], params),
        target="y",
    )
    shuffled_df = _make_step_data(spark, {1: 60, 2: 30, 3: 9}).orderBy(F.rand(1))
    all_models = fit_trees(
        shuffled_df, _make_settings_df(spark, [1, 2, 4], params), target="y"
    ).collect()
    assert sorted(model.region for model in all_models) == [1, 2]
    assert single_model_df.first() in all_models


def _make_noisy_data(spark, lengths: dict[int, int]):
    """Build training data for each region with a target that needs many splits on x, u and v."""
    df = _make_step_data(spark, lengths)
    for name in ("x", "u", "v"):
        df = df.withColumn(name, F.xxhash64(TIME, F.lit(name)) / 2.0**63)
    return materialize(df.withColumn("y", F.expr("900 * x + 800 * u + 700 * v")))


def test_splitting_key_into_blocks_produces_identical_model(spark):
    train_df = _make_noisy_data(spark, {1: 8_200, 2: 80, 3: 3_500})
    deep_params = TreeParams(
        2, 0.4, 14, 0.9, 0.7, 2.0, gamma=0.5, reg_lambda=0.01, reg_alpha=0.1
    )
    settings_df = _make_settings_df(spark, [1, 2], deep_params).union(
        _make_settings_df(spark, [3], TreeParams(3, 0.3, 1))
    )
    settings_df = settings_df.withColumn("features", F.lit(["x", "u", "v"]))
    unsplit_df = fit_trees(train_df, settings_df, target="y")
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        blockwise_df = materialize(
            fit_trees(train_df, settings_df, target="y", task_rows=3_000)
        )
    assert collect_sorted_tuples(blockwise_df) == collect_sorted_tuples(unsplit_df)
    assert len(collect_sorted_tuples(unsplit_df)[0][2][0]) > 8 * NODES_AT_ONCE


def test_high_gamma_prevents_splits_at_any_input_size(spark):
    train_df = _make_step_data(spark, {1: 8_192, 2: 8_200})
    params = TreeParams(2, max_depth=14, gamma=1e12)
    models_df = fit_trees(
        train_df, _make_settings_df(spark, [1, 2], params), target="y", task_rows=8_192
    )
    predictions_df = apply_models(
        train_df,
        models_df,
        [REGION],
        {PREDICTION: tree_prediction},
        Series(block_slots=50),
    )
    assert set(collect_sorted_tuples(predictions_df, REGION, PREDICTION)) == {
        (1, 16.0),
        (2, 17.0),
    }


@pytest.mark.parametrize("task_rows", [40, 100])
def test_models_sharing_input_respect_their_training_cutoffs(spark, task_rows):
    train_df = _make_step_data(spark, {1: 60})
    params = TreeParams(n_estimators=1, max_depth=2, subsample=0.7)
    cutoff = F.expr("TIMESTAMP_NTZ '2016-01-01' + first_rows * INTERVAL 15 MINUTES")
    settings_df = _make_settings_df(spark, [1], params).withColumn(
        "first_rows", F.explode(F.lit([0, 7, 50]))
    )
    keys = [REGION, "first_rows"]
    models_df = fit_trees(
        train_df,
        settings_df.withColumn("until", cutoff),
        keys,
        "y",
        task_rows=task_rows,
    )
    expected = [
        fit_trees(
            _make_step_data(spark, {1: n}), settings_df.limit(1), target="y"
        ).first()
        for n in (7, 50)
    ]
    assert [row[2:] for row in collect_sorted_tuples(models_df)] == [
        row[1:] for row in expected
    ]


@pytest.mark.parametrize("block_slots", [100, HOURLY.block_slots])
def test_forecast_recovers_synthetic_trend_and_seasonality(spark, block_slots):
    days = np.arange(67 * 24) / 24
    seasonality = 20 * np.sin(2 * np.pi * days) + 10 * np.cos(2 * np.pi * days / 7)
    expected = 100 + 0.5 * days + 2 * np.maximum(days - 30, 0) + seasonality
    observed = (expected + np.random.default_rng(4).normal(size=len(days)))[: 60 * 24]
    series = Series(
        time=HOUR, value=HOURLY_PICKUPS, minutes=60, block_slots=block_slots
    )
    forecasts = _with_yhat(
        _make_hourly_df(spark, a=expected),
        fit_seasonal(_make_hourly_df(spark, a=observed), series=series),
    )
    np.testing.assert_allclose(forecasts["yhat"], expected, rtol=0.015)


def test_forecast_is_stable_when_history_grows_by_one_hour(spark):
    days = np.arange(62 * 24) / 24
    seasonality = sum(20 * np.sin(2 * np.pi * days / period) for period in (1, 7, 8))
    values = 100 + seasonality + np.random.default_rng(4).normal(0, 5, len(days))
    lengths = [335, 336, 337, 338, 1151, 1152, 1153, 1154]
    models_df = fit_seasonal(
        _make_hourly_df(spark, **{str(n): values[:n] for n in lengths})
    )
    forecasts = _with_yhat(
        _make_hourly_df(spark, **{str(n): values for n in lengths}), models_df
    )
    forecasts = forecasts.pivot(index=HOUR, columns=REGION, values="yhat")
    for length in (335, 336, 337, 1151, 1152, 1153):
        assert (forecasts[str(length)] - forecasts[str(length + 1)])[
            : length + 12
        ].abs().max() < 2


def test_constant_and_short_histories_have_bounded_forecast_error(spark):
    models_df = fit_seasonal(
        _make_hourly_df(spark, flat=[40] * 400, one=[7], two=[3, 9], zero=[0] * 9)
    )
    extended_df = _make_hourly_df(
        spark, flat=[40] * 900, one=[7] * 9, two=[6] * 3, zero=[0] * 99
    )
    forecasts = _with_yhat(extended_df, models_df)
    max_error = (
        (forecasts["yhat"] - forecasts[HOURLY_PICKUPS])
        .abs()
        .groupby(forecasts[REGION])
        .max()
    )
    assert max_error[["flat", "one", "zero"]].max() < 1e-9
    assert max_error["two"] < 10


def test_pooled_fit_distributes_all_rows_across_bounded_partitions(spark, monkeypatch):
    feature_columns = [
        (F.col("id") % (n + 2)).alias(name) for n, name in enumerate(MODEL_FEATURES)
    ]
    train_df = spark.range(0, 2000, 1, 1).select(
        *feature_columns, (F.col("id") % 13).alias(PICKUPS)
    )
    partition_sizes = []
    original_fit = GBTRegressor.fit

    def spy_fit(estimator, df):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    monkeypatch.setattr(pooled, "TASK_ROWS", 150, raising=False)
    pooled.fit_pooled(train_df, TreeParams(n_estimators=1, max_depth=1))
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 150
