from unittest import mock

import numpy as np
import pytest

from curbcast.llm import neighbours
from curbcast.llm.neighbours import (
    build_index,
    measure_recall,
    find_nearest_neighbours,
    search_index,
)
from curbcast.llm.small_world import build_layers, search
from curbcast.llm.tables import save
from curbcast.sources.local import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def generate_points(shape: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count, 48))
    if shape == "clusters":
        points = 0.1 * points + rng.normal(size=(30, 48))[rng.integers(30, size=count)]
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (count, 1))
    return points.astype(np.float32)


@pytest.mark.parametrize("shape", ["cloud", "clusters", "uneven lengths"])
def test_single_graph_meets_recall_target(shape):
    points = generate_points(shape, 3000)
    layers = build_layers(points, 16, 64)
    queries = points[::15]
    assert [len(layer) for layer in layers] == [3000, 187, 11]
    expected = np.argsort(-queries @ points.T)[:, :20]
    actual = search(points, layers, queries, 96)[:, :20]
    assert np.mean([np.isin(*pair).mean() for pair in zip(expected, actual)]) >= 0.9


def test_large_shard_meets_recall_target(spark):
    vectors_df = create_local_df(
        spark, enumerate(generate_points("cloud", 30_000).tolist()), VECTORS_SCHEMA
    )
    index_df = save(build_index(vectors_df, min_shards=1))
    assert index_df.count() == 1
    assert measure_recall(index_df, vectors_df.filter("vec_id % 300 = 0")) >= 0.95


def test_merges_neighbours_across_shards_and_blocks(spark):
    points = generate_points("cloud", 2000)
    points[::3] = points[0]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    )
    index_df = save(build_index(vectors_df, min_shards=3))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    with mock.patch.object(neighbours, "SHARD_VALUES", 48 * 40):
        actual = collect_sorted_tuples(search_index(index_df, queries_df))
        exact_df = search_index(index_df, queries_df, beam=None)
    points_f64, expected = points.astype(float), []
    for query_id in range(0, 2000, 20):
        order = np.argsort(
            -(points_f64 * points_f64[query_id]).sum(axis=1), kind="stable"
        )
        expected += [
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(order[order != query_id][:20], 1)
        ]
    assert collect_sorted_tuples(exact_df, "query_id", "rank", "vec_id") == expected
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [points_f64[q] @ points_f64[v] for q, _, v, _ in actual], 1e-12
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert (
        measure_recall(index_df, queries_df) == pytest.approx(recall) and recall >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, -5.0]),
        (3, [-(2.0**100), 0.0]),
        (4, [9.0]),
    ]
    rows = [*rows, *rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -(2.0**100)),
    ]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = create_local_df(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).isEmpty()
