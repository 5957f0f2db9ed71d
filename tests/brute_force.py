"""Naive reference implementations that process one series or one row at a time."""

import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from curbcast.operators.tree_params import TreeParams
from tests.support import QUARTER_HOUR


def build_regular_series(
    rows: list[tuple], region: int, zero_fill: int = 10
) -> pd.Series:
    counts = pd.Series(
        {time: count for row_region, time, count in rows if row_region == region}
    )
    return counts.sort_index().asfreq("15min", fill_value=0).replace(0, zero_fill)


def levels(values, alpha: float) -> list[float]:
    result = []
    for value in values:
        result.append(
            alpha * value + (1 - alpha) * result[-1] if result else float(value)
        )
    return result


def compute_next_features(history: list[float], level: float) -> dict[str, float]:
    features = {"avg_pickups": level} | {
        f"lag_{lag}": history[-lag] for lag in (1, 2, 3, 4)
    }
    for size in (3, 6):
        features[f"rolling_mean_{size}"] = statistics.fmean(history[-size:])
        features[f"rolling_std_{size}"] = statistics.stdev(history[-size:])
    return features


def predict_seasonal(model: dict, time: datetime) -> float:
    days = (time.replace(minute=0) - model["origin"]) / timedelta(days=1)
    value = model["intercept"] + model["slope"] * days
    for changepoint in model["changepoints"]:
        value += changepoint["slope_change"] * max(0, days - changepoint["at_day"])
    for term in model["terms"]:
        angle = 2 * math.pi * term["harmonic"] * days / term["period_days"]
        value += term["sin_weight"] * math.sin(angle) + term["cos_weight"] * math.cos(
            angle
        )
    return value


def predict_trees(model: dict, features: dict[str, float]) -> float:
    value = model["base_score"]
    for tree in model["trees"]:
        node = tree[0]
        while node["feature"]:
            goes_left = features[node["feature"]] < node["threshold"]
            node = tree[node["left_node" if goes_left else "right_node"]]
        value += node["leaf_value"]
    return value


def forecast(series: pd.Series, model: dict, steps: int) -> list[tuple]:
    history = [float(value) for value in series]
    time = series.index[-1].to_pydatetime()
    level, rows = levels(history, 0.55)[-1], []
    for step in range(1, steps + 1):
        time += QUARTER_HOUR
        calendar = {
            "day_of_week": time.weekday(),
            "seasonal_trend": predict_seasonal(model, time),
        }
        prediction = predict_trees(
            model, compute_next_features(history, level) | calendar
        )
        rows.append(
            (model["region"], step, time, calendar["seasonal_trend"], prediction)
        )
        history.append(prediction)
        level = 0.55 * prediction + 0.45 * level
    return rows


def fit_exact_boosting(
    features: np.ndarray, target: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Return the fitted values of gradient boosting with an exhaustive split search."""

    def soft_threshold(residuals: np.ndarray) -> float:
        return math.copysign(
            max(abs(residuals.sum()) - params.reg_alpha, 0), residuals.sum()
        )

    def score(residuals: np.ndarray) -> float:
        return soft_threshold(residuals) ** 2 / (len(residuals) + params.reg_lambda)

    def grow_tree(rows: np.ndarray, residuals: np.ndarray, depth: int) -> np.ndarray:
        left_masks = [
            column < value for column in rows.T for value in np.unique(column)[1:]
        ]
        splits = [
            (score(residuals[left]) + score(residuals[~left]) - score(residuals), left)
            for left in left_masks
            if depth and min(left.sum(), (~left).sum()) >= params.min_child_weight
        ]
        gain, left = max(splits, key=lambda split: split[0], default=(0, None))
        values = np.full(
            len(rows), soft_threshold(residuals) / (len(rows) + params.reg_lambda)
        )
        if gain > params.gamma:
            for mask in (left, ~left):
                values[mask] = grow_tree(rows[mask], residuals[mask], depth - 1)
        return values

    fitted = np.full(len(target), target.mean())
    for _ in range(params.n_estimators):
        fitted += params.learning_rate * grow_tree(
            features, target - fitted, params.max_depth
        )
    return fitted


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def kmeans_cost(points: np.ndarray, k: int, n_init: int = 4) -> float:
    """Return the lowest cost over several runs of standard k-means++ on the raw points."""
    costs = []
    for seed in range(n_init):
        rng = np.random.default_rng(seed)
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(20):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def rank_error(values: np.ndarray, estimate: float, quantile: float) -> float:
    """Return the absolute rank error of a quantile estimate, which must occur in `values`."""
    (indices,) = np.nonzero(np.sort(values) == estimate)
    return np.abs(indices + 1 - quantile * len(values)).min()
