"""Tests that packing trees preserves predictions and reduces storage size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, PREDICTION, REGION, TIME
from curbcast.functions.clock import slot_to_time
from curbcast.operators.boosting import fit_trees
from curbcast.operators.models import apply_models
from curbcast.operators.tree_params import TreeParams
from curbcast.operators.trees import tree_prediction
from tests.support import collect_sorted_tuples


def _make_training_inputs(spark, params: TreeParams):
    region = (F.col("id") % 3 == 0).cast("long").alias(REGION)
    columns = slot_to_time("id").alias(TIME), (F.xxhash64("id") % 99).alias(PICKUPS)
    settings_df = spark.range(2).toDF(REGION).withColumns(params.columns())
    train_df = spark.range(900).select(region, "id", *columns)
    return train_df, settings_df.withColumn("features", F.lit(["id"]))


@pytest.mark.parametrize("task_rows", [400, 600])
def test_packed_and_unpacked_predictions_match(spark, task_rows):
    train_df, settings_df = _make_training_inputs(spark, TreeParams(1, max_depth=1))
    packed, unpacked = (
        collect_sorted_tuples(
            apply_models(train_df, models_df, [REGION], {PREDICTION: tree_prediction})
        )
        for models_df in (
            fit_trees(train_df, settings_df, task_rows=task_rows, packed=True),
            fit_trees(train_df, settings_df),
        )
    )
    assert packed == unpacked and len(unpacked) == 900


def test_packed_trees_use_compact_binary_column(spark):
    inputs = _make_training_inputs(spark, TreeParams())
    packed, unpacked = (
        fit_trees(*inputs, packed=use_packed).toArrow()["trees"]
        for use_packed in (True, False)
    )
    assert packed.type == pa.binary() and packed.nbytes < unpacked.nbytes / 3
