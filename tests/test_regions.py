"""Tests for coordinate scaling and for fitting, assigning and updating regions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.columns import LATITUDE, LONGITUDE, REGION
from curbcast.operators.cleaning import select_valid_pickups
from curbcast.operators.clustering import learn_regions
from curbcast.operators.regions import (
    MAX_INLINE_CENTRES,
    Regions,
    compute_region_stats,
    with_region,
)
from curbcast.operators.scaling import fit_scaler, standardize
from curbcast.plans.extraction import load_saved_regions
from curbcast.plans.region_upkeep import (
    compare_region_counts,
    fit_regions,
    match_regions,
    match_relearned_regions,
    update_centres,
    update_centres_by_delivery,
)
from curbcast.sources.local import create_local_df
from curbcast.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    stopping_before_commit,
    to_pandas,
    collect_sorted_tuples,
)

LOCATION_COLUMNS = [LONGITUDE, LATITUDE]
CENTRE_COLUMNS = ["centre_longitude", "centre_latitude"]


def _make_points_df(spark, points):
    return create_local_df(
        spark, np.asarray(points).tolist(), f"{LONGITUDE} DOUBLE, {LATITUDE} DOUBLE"
    )


def _fit_regions(pickups_df, k: int) -> Regions:
    return learn_regions(pickups_df, fit_scaler(pickups_df), [k], seed=42)[k]


def test_scaler_uses_population_stddev_and_handles_constant_column(spark):
    pickups_df = _make_points_df(
        spark, [(x, 40.7) for x in (4, 8, 6, 10, 2, 12, 10, 4)]
    )
    scaler = fit_scaler(pickups_df)
    assert (scaler.longitude_mean, scaler.longitude_scale) == pytest.approx(
        (7, 3.316625)
    )
    assert set(
        collect_sorted_tuples(standardize(pickups_df, scaler), "scaled_latitude")
    ) == {(0.0,)}


@pytest.mark.parametrize("count", [1, MAX_INLINE_CENTRES, MAX_INLINE_CENTRES + 1])
def test_assigns_nearest_centre_and_breaks_ties_by_lowest_region_id(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.integers(-6, 6, (count, 2)).astype(float)
    points = rng.integers(-8, 8, (200, 2)).astype(float)
    ids = 2**33 + np.arange(count)
    regions = Regions(dict(zip(ids[::-1].tolist(), centres[::-1].tolist())), 2.0, 0.5)
    actual = to_pandas(
        with_region(_make_points_df(spark, points), regions), *LOCATION_COLUMNS
    )
    distances = brute_force.squared_distances(
        actual[LOCATION_COLUMNS].values / (2, 0.5), centres / (2, 0.5)
    )
    assert list(actual[REGION]) == list(ids[distances.argmin(axis=1)])
    assert list(actual["squared_distance"]) == list(distances.min(axis=1))


def test_well_separated_clusters_get_distinct_regions(spark):
    centres = np.array([(-74.00, 40.65), (-73.90, 40.75), (-73.75, 40.82)])
    points = centres.repeat([900, 30, 5], axis=0)
    points += np.random.default_rng(1).normal(0, 1e-3, points.shape)
    regions = _fit_regions(_make_points_df(spark, points), 3)
    np.testing.assert_allclose(list(regions.centres.values()), centres, atol=2e-3)


def test_fewer_than_k_distinct_points_all_become_centres(spark):
    points = [(-74.0, 40.7), (-74.0, 40.70001), (-73.99999, 40.7), (-73.7, 40.85)]
    regions = _fit_regions(_make_points_df(spark, points * 7), 30)
    assert list(regions.centres.values()) == points


def test_clusters_smaller_than_grid_cell_are_split_near_kmeans_cost(spark):
    points = np.array([(-74.0, 40.65), (-73.75, 40.82)]).repeat(300, axis=0)
    points += np.random.default_rng(2).normal(0, 1e-4, points.shape)
    pickups_df = _make_points_df(spark, points)
    region_stats = compute_region_stats(pickups_df, _fit_regions(pickups_df, 10))
    cost = sum(stats.squared_distance for stats in region_stats.values())
    assert len(region_stats) == 10
    assert cost < 1.1 * brute_force.kmeans_cost(points / points.std(axis=0), 10)


@pytest.mark.parametrize(
    ("job", "counts"),
    [(fit_regions, [30]), (compare_region_counts, [10, 20, 30, 40, 50])],
)
def test_fitted_region_cost_is_close_to_full_kmeans(spark, small_data, job, counts):
    points = to_pandas(
        select_valid_pickups(read_table(spark, small_data, "trips")), *LOCATION_COLUMNS
    )[LOCATION_COLUMNS].values
    scale = points.std(axis=0)
    actual = to_pandas(job(spark, small_data), REGION)
    assert len(actual) == sum(counts)
    for k in counts:
        regions = actual[actual["k"] == k] if "k" in actual else actual
        distances = brute_force.squared_distances(
            points / scale, regions[CENTRE_COLUMNS].values / scale
        )
        labels = distances.argmin(axis=1)
        assert list(regions.sort_values(CENTRE_COLUMNS)[REGION]) == list(range(k))
        assert list(regions["trips"]) == list(np.bincount(labels, minlength=k))
        cluster_costs = np.bincount(labels, distances.min(axis=1))
        np.testing.assert_allclose(regions["squared_distance"], cluster_costs)
        assert regions["squared_distance"].sum() < 1.1 * brute_force.kmeans_cost(
            points / scale, k
        )


def test_new_region_matches_saved_region_with_largest_overlap(spark):
    saved_regions = Regions(
        {7: (0.0, 0.0), 4: (2.0, 0.0), 9: (10.0, 0.0), 8: (12.0, 0.0)}, 1.0, 1.0
    )
    new_regions = Regions({0: (1.0, 0.0), 1: (11.0, 0.0), 2: (99.0, 0.0)}, 1.0, 1.0)
    pickups_df = _make_points_df(spark, [(x, 0.0) for x in (0, 0, 0, 2, 10, 12)])
    assert collect_sorted_tuples(
        match_regions(pickups_df, new_regions, saved_regions)
    ) == [(0, 7, 4, 0.75), (1, 8, 2, 0.5)]


def test_matching_refitted_regions_preserves_trip_counts(spark, small_data):
    matched_df = match_relearned_regions(spark, small_data)
    fitted_df = fit_regions(spark, small_data)
    assert collect_sorted_tuples(matched_df, REGION, "trips") == collect_sorted_tuples(
        fitted_df, REGION, "trips"
    )


def test_centre_updates_resume_after_interruption(spark, small_data, tmp_path):
    trips_df = read_table(spark, small_data, "trips")
    initial_regions = load_saved_regions(spark, small_data)
    with stopping_before_commit("centres", after=1):
        update_centres(trips_df, initial_regions, f"{tmp_path}/centres")
    remaining_df = trips_df.where(F.col("source_file") > "trips_2016-01.csv")
    update_centres(remaining_df, initial_regions, f"{tmp_path}/centres")
    rerun_df = update_centres(trips_df, initial_regions, f"{tmp_path}/centres")
    assert_same_rows(rerun_df, update_centres_by_delivery(spark, small_data))
