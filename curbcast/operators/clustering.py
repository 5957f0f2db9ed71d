"""K-means clustering of all pickups in a few scans.

Running k-means on raw trips would need one scan per iteration. Instead, Spark pre-aggregates them
map-side into weighted means of small grid cells, whose count is independent of the number of trips.
Multiple seeded restarts then run on the cells in parallel, and the lowest-cost fit is kept.

Pre-aggregation loses exactly the within-cell scatter (sum of squared deviations). If that is a
significant share of the total, the highest-scatter cells are subdivided and k-means is rerun.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import LATITUDE, LONGITUDE
from curbcast.functions.moments import mean, variance
from curbcast.operators.regions import Regions
from curbcast.operators.scaling import Scaler, standardize
from curbcast.sources.scratch import cached

NUM_RESTARTS = 8

# Resolution of the coarsest grid, in cells per unit of asinh(z-score). Cells widen away from the
# mean, and n points lie within sqrt(n) standard deviations, so even 10^15 points span fewer than
# 600 cells per axis.
CELLS_PER_UNIT = 16

# Each refinement splits a cell into SUBDIVISIONS x SUBDIVISIONS subcells. After MAX_REFINEMENTS,
# the cell size reaches the limit of double precision.
SUBDIVISIONS = 8
MAX_REFINEMENTS = 16
SCATTER_TOLERANCE = 0.05


def learn_regions(
    pickups: DataFrame, scaler: Scaler, k_values: Sequence[int], seed: int
) -> dict[int, Regions]:
    """Cluster pickups into k regions for each k in ``k_values``, sharing scans across the fits.

    If there are fewer distinct points than regions, each point becomes a centre. Regions are
    numbered from 0 by ascending longitude, then latitude. Raises ``ArithmeticError`` if the grid is
    still too coarse after ``MAX_REFINEMENTS``.
    """
    refinements: list[list[int]] = []
    while True:
        with cached(_aggregate_cells(pickups, scaler, refinements)) as cells:
            best_fits = _run_kmeans_restarts(cells, scaler, k_values, seed)
            scatter = cells.agg(F.sum("scatter")).first()[0] or 0.0
            min_cost = min((fit.cost for fit in best_fits.values()), default=0.0)
            if scatter <= SCATTER_TOLERANCE * min_cost:
                break
            if len(refinements) == MAX_REFINEMENTS:
                raise ArithmeticError(
                    "the pickups lie too close together to be told apart"
                )
            refinements.append(
                _select_cells_to_refine(cells, SCATTER_TOLERANCE * min_cost / 2)
            )
    return {
        k: _centres_to_regions(best_fits[k].centres if best_fits else [], scaler)
        for k in k_values
    }


def _select_cells_to_refine(cells: DataFrame, max_scatter: float) -> list[int]:
    """Select the fewest cells such that the remaining scatter totals at most ``max_scatter``."""
    candidates = cells.filter(F.col("scatter") > 0).select("scatter", "cell").toArrow()
    ordered = candidates.sort_by([("scatter", "ascending"), ("cell", "ascending")])
    return (
        ordered["cell"].filter(np.cumsum(ordered["scatter"]) > max_scatter).to_pylist()
    )


def _aggregate_cells(
    pickups: DataFrame, scaler: Scaler, refinements: list[list[int]]
) -> DataFrame:
    """Compute each grid cell's centroid, pickup count (``weight``) and scaled ``scatter``."""

    def cell_id(level: int) -> Column:
        resolution = float(CELLS_PER_UNIT * SUBDIVISIONS**level)
        return F.xxhash64(
            F.lit(level), *[F.floor(F.col(axis) * resolution) for axis in ("u", "v")]
        )

    grid_coords = {"u": F.asinh("scaled_longitude"), "v": F.asinh("scaled_latitude")}
    binned_df = (
        standardize(pickups, scaler)
        .withColumns(grid_coords)
        .withColumn("cell", cell_id(0))
    )
    for level, cells in enumerate(refinements, start=1):
        is_refined = F.expr(f"cell IN ({', '.join(map(str, cells))})")
        refined_cell = F.when(is_refined, cell_id(level)).otherwise(F.col("cell"))
        binned_df = binned_df.withColumn("cell", refined_cell)
    scaled_variance = (
        variance(LONGITUDE) / scaler.longitude_scale**2
        + variance(LATITUDE) / scaler.latitude_scale**2
    )
    return binned_df.groupBy("cell").agg(
        mean(LONGITUDE).alias(LONGITUDE),
        mean(LATITUDE).alias(LATITUDE),
        F.count("*").alias("weight"),
        (F.count("*") * scaled_variance).alias("scatter"),
    )


def _run_kmeans_restarts(
    cells: DataFrame, scaler: Scaler, k_values: Sequence[int], seed: int
) -> dict:
    """Run each (k, restart) pair as a separate group and return the lowest-cost fit per k."""
    origin = np.array([scaler.longitude_mean, scaler.latitude_mean])
    scale = np.array([scaler.longitude_scale, scaler.latitude_scale])

    def fit_kmeans(key: tuple, group: pa.Table) -> pa.Table:
        k, restart = (part.as_py() for part in key)
        group = group.sort_by("cell")
        coords = np.column_stack([group[LONGITUDE], group[LATITUDE]])
        cost = 0.0
        if len(coords) > k:
            points = (coords - origin) / scale
            weights = group["weight"].to_numpy().astype(float)
            seeds = _seed_centres(
                points, weights, k, np.random.default_rng([seed, k, restart])
            )
            centres, cost = _run_lloyd_iterations(points, weights, seeds)
            coords = origin + centres * scale
        return pa.table({"k": [k], "cost": [cost], "centres": [coords.tolist()]})

    restarts_df = cells.withColumn("k", F.explode(F.lit(list(k_values)))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.lit(NUM_RESTARTS)))
    )
    fits = (
        restarts_df.repartitionById(NUM_RESTARTS, "start")
        .groupBy("k", "start")
        .applyInArrow(fit_kmeans, "k BIGINT, cost DOUBLE, centres ARRAY<ARRAY<DOUBLE>>")
        .collect()
    )
    return {fit.k: fit for fit in sorted(fits, reverse=True)}


def _seed_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates and keeps the one with the lowest cost.
    """
    centre_indices = []
    min_sq_dists = np.full(len(points), np.inf)
    scores = weights
    while len(centre_indices) < k and scores.sum() > 0:
        candidates = rng.choice(
            len(points), size=3 + int(np.log(k)), p=scores / scores.sum()
        )
        dx, dy = (points[:, axis] - points[candidates, axis, None] for axis in (0, 1))
        candidate_sq_dists = np.minimum(min_sq_dists, dx * dx + dy * dy)
        best_index = (candidate_sq_dists @ weights).argmin()
        centre_indices.append(candidates[best_index])
        min_sq_dists = candidate_sq_dists[best_index]
        scores = weights * min_sq_dists
    return points[centre_indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run weighted Lloyd's algorithm until the cost stops decreasing. Return (centres, cost)."""
    min_cost = np.inf
    while True:
        scores = points @ centres.T
        scores -= 0.5 * (centres**2).sum(axis=1)
        labels = scores.argmax(axis=1)
        cost = float((weights @ (points - centres[labels]) ** 2).sum())
        if not cost < min_cost:
            return centres, cost
        min_cost = cost
        sizes = np.bincount(labels, weights, len(centres))
        sums = np.column_stack(
            [np.bincount(labels, weights * x, len(centres)) for x in points.T]
        )
        centres = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres
        )


def _centres_to_regions(centres: Sequence[Sequence[float]], scaler: Scaler) -> Regions:
    sorted_centres = sorted(map(tuple, centres))
    return Regions(
        dict(enumerate(sorted_centres)), scaler.longitude_scale, scaler.latitude_scale
    )
