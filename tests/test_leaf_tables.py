"""Test that leaf lookup tables give the same predictions as tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from curbcast.operators.tree_growing import fit_boosted_trees
from curbcast.operators.tree_params import TreeParams
from curbcast.operators.trees import Forest, tree_prediction


@pytest.mark.parametrize(
    "params", [TreeParams(20, max_depth=1), TreeParams(60), TreeParams(30, gamma=40.0)]
)
def test_large_batch_predictions_are_exact_without_tree_traversal(monkeypatch, params):
    rng = np.random.default_rng(0)
    features = 2.0 * rng.integers(20, size=(2_000, 3))
    target = features.sum(axis=1) + rng.normal(size=2_000)
    sampling_keys = np.zeros(2_000, np.uint64)
    model = pa.table(
        fit_boosted_trees(features, target, sampling_keys, list("abc"), params, 64, 42)
    )
    # Odd values fall exactly on split thresholds.
    values = rng.choice([*range(-1, 41), np.nan, np.inf, -np.inf], size=(3, 900))
    test_table = pa.table(dict(zip("abc", values)))
    forest = Forest(model)
    expected_leaf_sums = forest.leaf_values(
        forest.matrix(test_table, 900), np.arange(900)[:, None]
    ).sum(axis=1)
    monkeypatch.delattr(Forest, "leaf_values")
    assert np.array_equal(
        tree_prediction(model, test_table), forest.base_scores[0] + expected_leaf_sums
    )
