"""Tests that batched training of small models keeps each model independent."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, REGION, TIME
from curbcast.functions.clock import slot_to_time
from curbcast.operators import boosting, tree_growing
from curbcast.operators.tree_growing import FitInput, fit_boosted_trees, boost_all
from curbcast.operators.tree_params import TreeParams

PARAMS = [
    TreeParams(7, 0.05, 6),
    TreeParams(3, 0.3, 1),
    TreeParams(4, 0.3, 14, reg_lambda=0.0),
    TreeParams(5, 0.2, 4, 0.6, 0.5, gamma=0.4, reg_alpha=0.3),
    TreeParams(6, 0.1, 3, 0.9, 0.7, 5.0, reg_lambda=4.0),
    TreeParams(2, gamma=1e12),
]


@pytest.mark.parametrize("kept_cuts", [2**21, 5_000])
def test_batched_fits_match_individual_fits(monkeypatch, kept_cuts):
    rng, fit_inputs = np.random.default_rng(0), []
    for num_rows, feature_names in (
        (1, "abc"),
        (9, "abc"),
        (300, "ab"),
        (700, "xyz"),
        (2_500, "abc"),
    ):
        matrix = rng.normal(size=(num_rows, len(feature_names))).round(2)
        target = num_rows * (matrix[:, 0] ** 2 + rng.normal(size=num_rows))
        sampling_keys = rng.integers(2**64, size=num_rows, dtype=np.uint64)
        fit_inputs += [
            FitInput(matrix, target, sampling_keys, list(feature_names), params)
            for params in PARAMS
        ]
    expected = [fit_boosted_trees(*fit_input, 64, 42) for fit_input in fit_inputs]
    monkeypatch.setattr(tree_growing, "_KEPT_CUTS", kept_cuts)
    assert boost_all(fit_inputs, 64, 42) == expected


def test_models_are_fitted_in_bounded_batches(spark, monkeypatch):
    region = F.nullif(F.col("id") % 1_000, F.lit(0)).alias(REGION)
    value_cols = slot_to_time("id").alias(TIME), (F.col("id") % 1_000).alias(PICKUPS)
    train_df = spark.range(10_000).select(region, "id", *value_cols)
    settings_df = spark.range(1_000).select(region, F.lit(["id"]).alias("features"))
    call_count = spark.sparkContext.accumulator(0)

    def boost_all_spy(fit_inputs, *args):
        call_count.add(1)
        assert len(fit_inputs) <= 20
        return boost_all(fit_inputs, *args)

    monkeypatch.setattr(boosting, "boost_all", boost_all_spy)
    monkeypatch.setattr(boosting, "GROUP_ROWS", 200)
    models = boosting.fit_trees(
        train_df, settings_df.withColumns(TreeParams(1).columns())
    ).collect()
    assert {row.region: row.base_score for row in models} == {
        n or None: n for n in range(1_000)
    }
    assert len(models) == 1_000 and call_count.value < 500


def test_task_count_scales_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(boosting, "GROUP_MODELS", 4)
    regions_df = spark.range(400).toDF(REGION)
    train_df = regions_df.withColumns(
        {TIME: slot_to_time(REGION), PICKUPS: F.col(REGION)}
    )
    settings_df = regions_df.withColumns(
        TreeParams(1).columns() | {"features": F.lit([REGION])}
    )
    tasks = (
        boosting.fit_trees(train_df, settings_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(task["count"] for task in tasks) == 400 and len(tasks) > 90
