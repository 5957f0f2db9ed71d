"""Test trained models against held-out data and approximations against exact results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from curbcast.columns import PICKUPS, PREDICTION, REGION, SPLIT, TIME
from curbcast.operators.pooled import fit_pooled, predict_pooled
from curbcast.operators.tree_params import TreeParams
from curbcast.plans import forecasting
from curbcast.plans.feature_sets import causal_feature_sets
from curbcast.plans.feature_sets_sql import BUILD_FEATURE_SETS, CAUSAL_FEATURE_SETS
from curbcast.plans.monitoring import forecast_error_bands
from curbcast.plans.series_views_sql import HOURLY_DEMAND
from curbcast.plans.serving_errors import measure_target_leakage
from curbcast.plans.training_sql import RESOLVE_TREE_PARAMS
from curbcast.plans.trip_reports import trip_measure_quantiles
from curbcast.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_count_rows,
    run_sql,
    to_pandas,
    collect_sorted_tuples,
    write_tables,
)

KEY = [REGION, TIME]


def _query_expected(data_dir: str, query: str) -> pd.DataFrame:
    df = run_sql(data_dir, query).to_pandas().sort_values(KEY, ignore_index=True)
    for split in ("train", "test"):
        df[f"{split}_rows"] = (df[SPLIT] == split).groupby(df[REGION]).transform("sum")
    return df


def _absolute_errors(df: pd.DataFrame, prediction_col: str = PREDICTION) -> pd.Series:
    assert np.isfinite(df[prediction_col]).all()
    return (df[PICKUPS] - df[prediction_col]).abs()


def _assert_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, *extra_columns: str
) -> None:
    columns = [*KEY, PICKUPS, *extra_columns]
    assert len(actual)
    expected = expected.reset_index(drop=True)
    pd.testing.assert_frame_equal(actual[columns], expected[columns], check_dtype=False)


def _assert_beats_naive_baseline(df: pd.DataFrame) -> None:
    assert _absolute_errors(df).mean() < _absolute_errors(df, "lag_1").mean()
    assert (_absolute_errors(df) < _absolute_errors(df, "lag_1")).mean() > 0.5


@pytest.fixture(scope="module")
def trainable(medium_data) -> pd.DataFrame:
    params_df = run_sql(medium_data, RESOLVE_TREE_PARAMS).to_pandas()
    features_df = _query_expected(medium_data, BUILD_FEATURE_SETS).merge(
        params_df, on=REGION
    )
    return features_df.query("train_rows > 0 and test_rows > 0 and status != 'invalid'")


@pytest.fixture(scope="module")
def causal(small_data) -> pd.DataFrame:
    return _query_expected(small_data, CAUSAL_FEATURE_SETS)


def test_served_mape_far_exceeds_reported_mape(spark, small_data):
    actual = to_pandas(measure_target_leakage(spark, small_data), REGION)
    test_df = _query_expected(small_data, BUILD_FEATURE_SETS).query(
        "train_rows > 0 and split == 'test'"
    )
    assert list(actual["test_rows"]) == list(test_df.groupby(REGION).size())
    assert actual["served_mape"].mean() > 3 * actual["reported_mape"].mean()


def test_causal_hybrid_beats_naive_baseline(spark, small_data, causal):
    actual = to_pandas(forecasting.forecast_causal_hybrid(spark, small_data), *KEY)
    _assert_rows(
        actual, causal.query("split == 'test' and train_rows >= 1344"), "lag_1"
    )
    _assert_beats_naive_baseline(actual)


def test_residual_correction_improves_on_baseline(spark, small_data, causal):
    actual = to_pandas(forecasting.forecast_residual_hybrid(spark, small_data), *KEY)
    _assert_rows(
        actual, causal.query("split == 'test' and train_rows >= 1344"), "lag_1"
    )
    _assert_beats_naive_baseline(actual)
    assert actual[PREDICTION].equals(actual["baseline"] + actual["correction"])
    assert _absolute_errors(actual).mean() < _absolute_errors(actual, "baseline").mean()


def test_pooled_model_logs_and_returns_empty_without_training_rows(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path, region_demand=make_count_rows(1, "2016-02-29 23:00", range(1, 10))
    )
    assert forecasting.fit_pooled_trees(spark, data_dir).isEmpty()
    assert "3 rows get no forecast" in caplog.text


def test_pooled_model_forecasts_every_region(spark, small_data, causal):
    actual = to_pandas(forecasting.fit_pooled_trees(spark, small_data), *KEY)
    _assert_rows(actual, causal.query("split == 'test'"), "lag_1")
    _assert_beats_naive_baseline(actual)


def test_pooled_model_does_not_depend_on_partitioning(spark, medium_data):
    features_df = materialize(causal_feature_sets(spark, medium_data))
    params = TreeParams(n_estimators=2, max_depth=3)
    models = [
        fit_pooled(features_df.repartition(n_partitions), params)
        for n_partitions in (2, 7)
    ]
    assert_same_rows(*[predict_pooled(features_df, model) for model in models])
