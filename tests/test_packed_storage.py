"""Tests that saved trees stay packed from training to prediction and remain readable as nodes."""

import pytest
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, REGION
from curbcast.functions.names import TREES
from curbcast.operators.trees import is_packed, convert_tree_format
from curbcast.sources import schemas
from curbcast.sources.local import create_local_df
from curbcast.sources.model_store import ModelStore
from curbcast.sources.registry import Registry
from tests.support import (
    parse_timestamp,
    make_count_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def stumps(spark):
    tree = [("lag_1", 2.5, 1, 2, None), (*[None] * 4, -1.0), (*[None] * 4, 1.0)]
    models = [(region, region / 2, [tree] * region) for region in range(40)]
    return create_local_df(
        spark, models, f"region BIGINT, {schemas.TREE_MODEL}"
    ).coalesce(1)


@pytest.fixture
def one_region(tmp_path) -> str:
    """Write tables for one region with 19 train rows and 6 test rows after warm-up."""
    return write_tables(
        tmp_path / "data",
        region_demand=make_count_rows(1, "2016-02-29 18:00", [3, 9, 20] * 10),
        tuned_params=[(1, 1, "{'n_estimators': 30}")],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_store_converts_new_trees_to_existing_format(spark, stumps, tmp_path, packed):
    store = ModelStore(spark, str(tmp_path), shards=1)
    store.replace(convert_tree_format(stumps.filter("region < 20"), packed))
    store.save(convert_tree_format(stumps.filter("region >= 20"), not packed))
    assert is_packed(store.load(TREES, as_stored=True)) == packed
    assert collect_sorted_tuples(store.load(TREES)) == collect_sorted_tuples(stumps)


@pytest.mark.parametrize("packed", [False, True])
def test_registry_round_trips_mixed_tree_formats(spark, stumps, tmp_path, packed):
    seasonal_df = create_local_df(
        spark,
        [(parse_timestamp("2016-01-01"), 0.0, 0.0, [], [])],
        schemas.SEASONAL_MODEL,
    )
    registry = Registry(spark, str(tmp_path))
    pairs_df = stumps.crossJoin(seasonal_df)
    for training_id, use_packed in enumerate((packed, not packed)):
        batch_df = convert_tree_format(
            pairs_df.filter(F.col(REGION) % 2 == training_id), use_packed
        )
        registry.register_pairs(batch_df.withColumn("training_id", F.lit(training_id)))
    first_versions_df = stumps.selectExpr(
        REGION, "1L AS seasonal_version", "1L AS trees_version"
    )
    assert collect_sorted_tuples(
        registry.load_pairs(first_versions_df), *pairs_df.columns
    ) == collect_sorted_tuples(pairs_df)
