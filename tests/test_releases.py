"""Tests for model versioning, rollbacks, preprocessor logging and selective retraining."""

import pytest
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.operators.regions import Regions
from curbcast.operators.scaling import Scaler
from curbcast.plans import registration
from curbcast.plans.releases import roll_back_models
from curbcast.plans.retraining import run_retraining
from curbcast.sources.local import create_local_df
from curbcast.sources.model_store import ModelStore, load_pairs
from curbcast.sources.registry import Registry
from curbcast.sources.stored import publish
from tests.support import (
    parse_timestamp,
    make_count_rows,
    stopping_before_commit,
    collect_sorted_tuples,
    write_tables,
)

VERSIONS_SCHEMA = "region BIGINT, seasonal_version BIGINT, trees_version BIGINT"


@pytest.fixture
def two_regions(tmp_path) -> str:
    """Write tables for two regions whose models predict 20.

    Demand is 30 for both in February. In March, region 1 stays at 30 and region 2 drops to 20.
    """
    counts = {1: [30] * 12, 2: [30] * 8 + [20] * 4}
    return write_tables(
        tmp_path / "data",
        region_demand=[
            row
            for region in counts
            for row in make_count_rows(region, "2016-02-29 22:00", counts[region])
        ],
        seasonal_models=[
            (region, parse_timestamp("2016-01-01"), 0.0, 0.0, [], [])
            for region in counts
        ],
        tree_models=[(region, 20.0, []) for region in counts],
        model_versions=[("trees_region_2", 4, None, None, "FAILED_REGISTRATION", 0)],
    )


def test_underperforming_release_is_rolled_back(spark, two_regions, tmp_path):
    assert collect_sorted_tuples(
        roll_back_models(spark, two_regions, f"{tmp_path}/registry")
    ) == [
        (1, "recalibrated", 2, 2, 30.0, 0.0, True),
        (1, "saved", 1, 1, 20.0, pytest.approx(1 / 3), False),
        (2, "recalibrated", 2, 6, 30.0, 0.5, False),
        (2, "saved", 1, 5, 20.0, 0.0, True),
    ]
    registry = Registry(spark, f"{tmp_path}/registry")
    for unavailable_version in (4, 7):
        versions_df = create_local_df(
            spark, [(1, 1, 1), (2, 1, unavailable_version)], VERSIONS_SCHEMA
        )
        for method in (registry.load_pairs, registry.serve):
            with pytest.raises(
                LookupError, match=f"version {unavailable_version} of trees_region_2"
            ):
                method(versions_df)
    assert collect_sorted_tuples(registry.load_pairs(), REGION, "base_score") == [
        (1, 30.0),
        (2, 20.0),
    ]


def test_version_is_registered_once_and_survives_store_updates(
    spark, two_regions, tmp_path
):
    models_dir = f"{tmp_path}/models"
    pairs_df = load_pairs(spark, two_regions)
    store = ModelStore(spark, models_dir)
    registry = Registry(spark, f"{tmp_path}/registry")
    assert registration.register_store(spark, models_dir, registry.location) == 0
    assert registry.versions.version() == registry.runs.version() == 0
    store.replace(pairs_df, training_id=7)
    with stopping_before_commit("versions"):
        registration.register_store(spark, models_dir, registry.location)
    assert registration.register_store(spark, models_dir, registry.location) == 4
    store.save(pairs_df.filter("region = 2").withColumn("base_score", F.lit(99.0)))
    assert registration.register_store(spark, models_dir, registry.location) == 2
    assert collect_sorted_tuples(
        registry.load_pairs(registry.versions_of(7)), *pairs_df.columns
    ) == collect_sorted_tuples(pairs_df)


def test_registered_and_trained_model_predictions_match(spark, two_regions):
    actual_df = registration.register_trained_models(spark, two_regions)
    assert collect_sorted_tuples(
        actual_df, "model_name", "model_version", "test_rows", "mae", "lag_mae"
    ) == [
        ("seasonal_region_1", 1, 4, 0.0, 0.0),
        ("seasonal_region_2", 1, 4, 10.0, 2.5),
        ("trees_region_1", 1, 4, 0.0, 0.0),
        ("trees_region_2", 5, 4, 10.0, 2.5),
    ]
    assert len(set(collect_sorted_tuples(actual_df.dropna(), "artifact_uri"))) == 4


def test_logged_preprocessors_can_be_fetched_after_overwrite(spark, tmp_path):
    registry = Registry(spark, f"{tmp_path}/registry")
    logged = []
    for scale in (0.1, 1 / 3):
        preprocessors = Scaler(-74.0, 40.0, scale, 2.0), Regions(
            {5: (-73.9, 40 + scale)}, scale, 2.0
        )
        for name, preprocessor in zip(registration.PREPROCESSOR_SCHEMAS, preprocessors):
            publish(preprocessor.to_frame(spark), f"{tmp_path}/{name}")
        runs = registration.log_saved_preprocessors(
            spark, str(tmp_path), registry.location
        )
        logged.append((runs, preprocessors))
    for runs, (scaler, regions) in logged:
        assert Scaler.from_frame(registry.fetch(runs["scaler"])) == scaler
        assert Regions.from_frame(registry.fetch(runs["centres"])) == regions
    with pytest.raises(LookupError, match="unknown"):
        registry.fetch("unknown")


def test_retrains_only_regions_with_changed_data_or_parameters(spark, tmp_path):
    def retrain(
        name: str, counts: dict, depth: int, store_name: str = "models"
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / name,
            region_demand=[
                row
                for region in counts
                for row in make_count_rows(region, "2016-02-29 20:00", counts[region])
            ],
            tuned_params=[
                (region, region, f"{{'max_depth': {depth if region == 3 else 2}}}")
                for region in counts
            ],
        )
        input_paths = (
            f"{data_dir}/region_demand.parquet",
            f"{data_dir}/tuned_params.parquet",
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                run_retraining(spark, *input_paths, f"{tmp_path}/{store_name}")
            )
        ]

    values = [20 + step % 5 for step in range(24)]
    initial_counts = {
        1: values[:18],
        2: [*values[:9], None, *values[10:]],
        3: values,
        4: values[:16],
        5: [1],
    }
    updated_counts = dict.fromkeys((1, 2, 3, 4), values) | {5: [1]}
    assert (
        retrain("early", initial_counts, 2)
        == [("trained", 1)] * 3 + [("skipped", 0)] * 2
    )
    expected_actions = [
        ("kept", 1),
        ("trained", 2),
        ("trained", 2),
        ("trained", 1),
        ("skipped", 0),
    ]
    assert retrain("later", updated_counts, 3) == expected_actions
    assert retrain("again", updated_counts, 3) == [
        *(("kept", num_fits) for _, num_fits in expected_actions[:4]),
        ("skipped", 0),
    ]
    retrain("once", updated_counts, 3, "fresh")
    stored_models = [
        collect_sorted_tuples(load_pairs(spark, f"{tmp_path}/{name}"))
        for name in ("models", "fresh")
    ]
    assert stored_models[0] == stored_models[1]
