"""Numerical routines for histogram-based gradient boosting with squared error loss.

Split gains and leaf values follow Chen and Guestrin (KDD 2016). With squared error every row has
weight 1, so a node's weight is its row count.

Training uses rows only through sums, and residuals are quantized so that those sums are exact. A
model is therefore independent of row order and of how rows are partitioned across tasks.

On a few thousand rows, NumPy's per-call overhead exceeds the computation itself. Small models are
therefore trained in batches that share each array operation, without affecting one another.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbcast.operators.tree_params import TreeParams

# Maximum number of a level's nodes per histogram chunk.
NODES_AT_ONCE = 256

# Target total row count for a batch of models that are trained together.
ROWS_AT_ONCE = 40_000

# Number of candidate splits scored per chunk, sized to fit the CPU cache, and the maximum number
# cached for reuse by the next level.
_SCORED_CUTS = 2**15
_KEPT_CUTS = 2**21

_LEAST_GAIN = 1e-6

# Keeps the score of an empty child finite when reg_lambda is 0.
_LEAST_RIDGE = 1e-3

# Feature values are rounded to this many significant bits. This bounds their cardinality and keeps
# floating-point noise from deciding a split.
_FEATURE_BITS = 17


class FitInput(NamedTuple):
    """One model's training input. ``lots`` holds a random 64-bit sampling key per row."""

    matrix: np.ndarray
    target: np.ndarray
    lots: np.ndarray
    names: Sequence[str]
    params: TreeParams


class Summary(NamedTuple):
    """Statistics over all training rows, required before growing the first tree.

    ``total`` holds partial sums of the target, and ``tallies`` holds each feature's value counts.
    """

    rows: int
    total: list[float]
    largest: float
    tallies: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, matrix: np.ndarray, target: np.ndarray) -> "Summary":
        mantissas, exponents = np.frexp(matrix.T)
        rounded = np.ldexp(
            np.rint(mantissas * 2**_FEATURE_BITS), exponents - _FEATURE_BITS
        )
        total = math.fsum(target.tolist())
        partial_sums = [total, math.fsum([*target.tolist(), -total])]
        value_counts = [np.unique(column, return_counts=True) for column in rounded]
        return cls(len(target), partial_sums, np.abs(target).max(), value_counts)

    def merged(self, other: "Summary") -> "Summary":
        value_counts = []
        for pair in zip(self.tallies, other.tallies):
            values, counts = map(np.concatenate, zip(*pair))
            values, inverse = np.unique(values, return_inverse=True)
            value_counts.append((values, np.bincount(inverse, counts)))
        max_abs_target = max(self.largest, other.largest)
        return Summary(
            self.rows + other.rows,
            self.total + other.total,
            max_abs_target,
            value_counts,
        )


class Splits(NamedTuple):
    """Selected splits, with each parent's index within its level and each child's entry total."""

    parents: np.ndarray
    cuts: np.ndarray
    right_is_smaller: np.ndarray
    smaller: np.ndarray
    larger: np.ndarray

    @classmethod
    def of_chunks(cls, chunks: Sequence[tuple[int, "Splits"]]) -> "Splits":
        reindexed = [
            splits._replace(parents=splits.parents + start) for start, splits in chunks
        ]
        return cls(*map(np.concatenate, zip(*reindexed)))


class Tree:
    """Per-node arrays of model index, highest bin code that goes left, children and entry total.

    There is one root per model. Both child pointers of a leaf point to itself. The deepest level
    starts at node ``first`` and lists the smaller child of each parent before all the larger ones.
    """

    def __init__(self, models: int = 1):
        self.owners = np.arange(models)
        self.cuts, self.children = np.zeros(models, np.intp), self.owners.repeat(2)
        self.totals = np.zeros(models, np.int64)
        self.first = self.depth = 0

    def split(self, splits: Splits) -> None:
        nodes = self.first + splits.parents
        level_start = len(self.cuts)
        new_nodes = np.arange(level_start, level_start + 2 * len(nodes))
        smaller_idx = 2 * nodes + splits.right_is_smaller
        self.cuts[nodes] = splits.cuts
        self.children[smaller_idx], self.children[smaller_idx ^ 1] = new_nodes.reshape(
            2, -1
        )
        self.owners = np.concatenate([self.owners, *[self.owners[nodes]] * 2])
        self.cuts = np.concatenate([self.cuts, np.zeros(len(new_nodes), np.intp)])
        self.children = np.concatenate([self.children, new_nodes.repeat(2)])
        self.totals = np.concatenate([self.totals, splits.smaller, splits.larger])
        self.first, self.depth = level_start, self.depth + 1


class Booster:
    """Vectorized training steps for a batch of models with the same number of features.

    *Codes* number a model's bins consecutively across features, with one array row per feature. A
    training row's *entry* packs its residual into the high bits of an integer and its weight into
    the low bits, so one pass sums both. A level's *totals* hold, per node and code, the sum of the
    entries left of that split. ``params`` and the other settings hold one value per model.
    """

    def __init__(
        self,
        summaries: Sequence[Summary],
        params: Sequence[TreeParams],
        max_bins: int,
        seed: int,
    ):
        self.params = TreeParams(*np.array(list(map(astuple, params)), float).T)
        self.seed = seed
        self.base_scores = [math.fsum(stats.total) / stats.rows for stats in summaries]
        self.weight_bits = np.array([stats.rows.bit_length() for stats in summaries])
        self.weight_mask = 2**self.weight_bits - 1
        # Residuals are clipped to the limit. The unit is the finest scale at which no sum overflows.
        self.limit = np.array(
            [2.0 ** (math.frexp(stats.largest)[1] + 1) for stats in summaries]
        )
        self.unit = np.ldexp(self.limit, self.weight_bits - 63)
        self.last_lot = np.array(
            [max(int(p.subsample * 2**64), 1) - 1 for p in params], np.uint64
        )
        self.edges = [
            [
                _compute_bin_edges(*value_counts, max_bins)
                for value_counts in stats.tallies
            ]
            for stats in summaries
        ]
        n_bins = np.array(
            [[len(edges) + 1 for edges in model_edges] for model_edges in self.edges]
        )
        self.first_codes = n_bins.cumsum(axis=1) - n_bins
        self.width = int(n_bins.sum(axis=1).max())
        self.feature_of = (self.first_codes[:, 1:, None] <= np.arange(self.width)).sum(
            axis=1
        )

    def codes(self, matrix: np.ndarray, model: int = 0) -> np.ndarray:
        bins = [
            edges.searchsorted(x, "right")
            for edges, x in zip(self.edges[model], matrix.T)
        ]
        codes = np.stack(bins) + self.first_codes[model, :, None]
        return codes.astype(np.min_scalar_type(-self.width - 2))

    def draw(self, iteration: int) -> tuple[np.uint64, np.ndarray | None]:
        """Draw one tree's sampling key multiplier and per-code feature mask (None if all used)."""
        rng = np.random.default_rng([self.seed, iteration])
        n_features = self.first_codes.shape[1]
        ranks = rng.permutation(n_features)
        n_sampled = (self.params.colsample_bytree * n_features).astype(int)
        feature_mask = (
            ranks[self.feature_of] < np.maximum(n_sampled, 1)[:, None]
            if n_sampled.min() < n_features
            else None
        )
        return np.uint64(rng.bit_generator.random_raw() | 1), feature_mask

    def entries(
        self,
        residuals: np.ndarray,
        sample_keys: np.ndarray,
        sizes: Sequence[int],
        multiplier: np.uint64,
    ) -> np.ndarray:
        """Pack row entries for the leading models, with row counts ``sizes``; 0 if not sampled."""

        def repeat_per_row(values: np.ndarray) -> np.ndarray:
            return values[: len(sizes)].repeat(sizes)

        limit = repeat_per_row(self.limit)
        scaled = repeat_per_row(np.ldexp(1 / self.unit, -self.weight_bits))
        scaled *= np.maximum(np.minimum(residuals, limit), -limit)
        entries = (
            np.rint(scaled, out=scaled).astype(np.int64)
            << repeat_per_row(self.weight_bits)
            | 1
        )
        if self.params.subsample.min() < 1:
            entries *= sample_keys * multiplier <= repeat_per_row(self.last_lot)
        return entries

    def can_grow(self, tree: Tree) -> np.ndarray:
        """Return whether ``max_depth`` allows each node in the deepest level to split."""
        return self.params.max_depth[tree.owners[tree.first :]] > tree.depth

    def histograms(
        self, codes: np.ndarray, entries: np.ndarray, row_nodes: np.ndarray, nodes: int
    ) -> np.ndarray:
        """Sum entries per node and code. ``row_nodes`` holds each row's zero-based node index."""
        histograms = np.zeros(nodes * self.width, np.int64)
        offsets = row_nodes * self.width
        for feature_codes in codes:
            np.add.at(histograms, offsets + feature_codes, entries)
        return histograms

    def level_histograms(
        self, tree: Tree, codes: np.ndarray, entries: np.ndarray, row_nodes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the splittable nodes' histograms in chunks, each with its offset among them."""
        nodes = tree.first + self.can_grow(tree).nonzero()[0]
        positions = np.full(len(tree.cuts), -1)
        positions[nodes] = np.arange(len(nodes))
        row_nodes = positions[row_nodes]
        for start in range(0, len(nodes), NODES_AT_ONCE):
            n_nodes = min(NODES_AT_ONCE, len(nodes) - start)
            rows = ((row_nodes >= start) & (row_nodes < start + n_nodes)).nonzero()[0]
            yield start, self.histograms(
                codes[:, rows], entries[rows], row_nodes[rows] - start, n_nodes
            )

    def totals(
        self,
        histograms: np.ndarray,
        model_ids: np.ndarray,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute cumulative bin sums per node and feature, modifying ``histograms`` in place.

        Subtracting each feature's total from the bin that follows it resets the running sum to 0.
        """
        offsets = (
            self.first_codes[model_ids]
            + self.width * np.arange(len(model_ids))[:, None]
        ).ravel()
        histograms[offsets[1:]] -= np.add.reduceat(histograms, offsets)[:-1]
        return histograms.cumsum(out=out).reshape(-1, self.width)

    def best_splits(
        self, totals: np.ndarray, model_ids: np.ndarray, feature_mask: np.ndarray | None
    ) -> Splits:
        """Return each node's best split, omitting those with too little gain or an empty child."""
        cuts, scores = self._best_cuts(totals, model_ids, feature_mask)
        split_score, parent_score = (scores * self.unit[model_ids] ** 2).astype(
            np.float32
        )
        min_gain = np.maximum(self.params.gamma, _LEAST_GAIN).astype(np.float32)[
            model_ids
        ]
        left_total = totals[np.arange(len(cuts)), cuts]
        node_total = totals[:, -1]
        n_left = left_total & self.weight_mask[model_ids]
        n_right = (node_total - left_total) & self.weight_mask[model_ids]
        parents = (
            (split_score > parent_score * (1 + _LEAST_GAIN) + min_gain)
            & (n_left * n_right > 0)
        ).nonzero()[0]
        smaller_total = np.where(
            right_is_smaller := n_right < n_left, node_total - left_total, left_total
        )[parents]
        return Splits(
            parents,
            cuts[parents],
            right_is_smaller[parents],
            smaller_total,
            node_total[parents] - smaller_total,
        )

    def values(self, model_ids: np.ndarray | int, totals: np.ndarray) -> np.ndarray:
        counts = totals & self.weight_mask[model_ids]
        params = self.params
        sums = _soft_threshold(
            (totals - counts) * self.unit[model_ids], params.reg_alpha[model_ids]
        )
        weights = np.maximum(counts + params.reg_lambda[model_ids], 1)
        return params.learning_rate[model_ids] * sums / weights

    def node_lists(
        self, trees: Sequence[Tree], feature_names: Sequence[Sequence[str]]
    ) -> Iterator[pa.Array]:
        """Yield each model's trees in their storage format, as Arrow lists of nodes."""
        tree_arrays = (
            (tree.owners, tree.cuts, tree.children, tree.totals) for tree in trees
        )
        model_ids, cuts, children, totals = map(np.concatenate, zip(*tree_arrays))
        tree_offsets = np.cumsum([0, *(len(tree.cuts) for tree in trees)])
        local_ids = np.empty_like(model_ids)
        for model, features in enumerate(feature_names):
            node_ids = (model_ids == model).nonzero()[0]
            list_offsets = np.unique(node_ids.searchsorted(tree_offsets))
            tree_ids = np.arange(len(list_offsets) - 1).repeat(np.diff(list_offsets))
            local_ids[node_ids] = np.arange(len(node_ids)) - list_offsets[tree_ids]
            left, right = (
                local_ids[children[2 * node_ids + side] + tree_offsets[tree_ids]]
                for side in (0, 1)
            )
            is_leaf = left == right
            is_split = left != right
            codes = cuts[node_ids]
            thresholds = np.concatenate(
                [np.append(edges, np.inf) for edges in self.edges[model]]
            )
            columns = self.feature_of[model][codes]
            values = self.values(model, totals[node_ids])
            node_fields = {
                "feature": pa.array(features).take(pa.array(columns, mask=is_leaf)),
                "threshold": pa.array(thresholds[codes], mask=is_leaf),
                "left_node": pa.array(left * is_split, pa.int32(), mask=is_leaf),
                "right_node": pa.array(right * is_split, pa.int32(), mask=is_leaf),
                "leaf_value": pa.array(np.where(is_leaf, values, 0), mask=is_split),
            }
            node_list = pa.StructArray.from_arrays(
                node_fields.values(), list(node_fields)
            )
            yield pa.ListArray.from_arrays(list_offsets, node_list)

    def _best_cuts(
        self, totals: np.ndarray, model_ids: np.ndarray, feature_mask: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best cut point and its split and unsplit scores, in ``unit ** 2``.

        Single precision is sufficient for choosing cut points.
        """
        params = self.params
        weight_masks = self.weight_mask.astype(np.int32)[model_ids, None]
        min_weight = np.where(params.min_child_weight > 1, params.min_child_weight, 0)
        reg_terms = (
            np.maximum(params.reg_lambda, _LEAST_RIDGE),
            params.reg_alpha / self.unit,
            min_weight,
        )
        reg_lambda, alpha, min_weight = np.array(reg_terms, np.float32)[
            :, model_ids, None
        ]
        has_l1 = alpha.any()
        has_min_weight = min_weight.any()
        chunk_size = _SCORED_CUTS // self.width + 1
        cuts = np.empty(len(model_ids), np.intp)
        node_scores = np.empty((2, len(model_ids)))
        for nodes in (
            slice(start, start + chunk_size)
            for start in range(0, len(model_ids), chunk_size)
        ):
            sums, counts = np.empty((2, 2, *totals[nodes].shape), np.float32)
            sums[0], weights = totals[nodes], totals[nodes].astype(np.int32)
            counts[0] = np.bitwise_and(weights, weight_masks[nodes], out=weights)
            for left, right in (sums, counts):
                np.subtract(left[:, -1:], left, out=right)
            if has_l1:
                sums = _soft_threshold(sums, alpha[nodes])
            if has_min_weight:
                meets_min_weight = np.minimum(*counts) >= min_weight[nodes]
            counts += reg_lambda[nodes]
            scores, right = np.divide(np.square(sums, out=sums), counts, out=sums)
            scores += right
            node_scores[1, nodes] = scores[:, -1]
            if has_min_weight:
                scores *= meets_min_weight
            if feature_mask is not None:
                scores *= feature_mask[model_ids[nodes]]
            cuts[nodes] = scores.argmax(axis=1)
            node_scores[0, nodes] = scores[np.arange(len(scores)), cuts[nodes]]
        return cuts, node_scores


def fit_boosted_trees(
    matrix: np.ndarray,
    target: np.ndarray,
    sample_keys: np.ndarray,
    feature_names: Sequence[str],
    params: TreeParams,
    max_bins: int,
    seed: int,
) -> dict[str, pa.Array]:
    """Fit trees sequentially to the residuals and return the model's columns."""
    return boost_all(
        [FitInput(matrix, target, sample_keys, feature_names, params)], max_bins, seed
    )[0]


def boost_all(
    fits: Sequence[FitInput], max_bins: int, seed: int
) -> list[dict[str, pa.Array]]:
    """Return the ``fit_boosted_trees`` result for each input, batching similar models together."""
    summaries = [Summary.of(fit.matrix, fit.target) for fit in fits]
    models = {}
    group_keys = [(len(fit.names), fit.params.min_child_weight > 1) for fit in fits]
    n_bins = [
        sum(min(len(values), max_bins) for values, _ in stats.tallies)
        for stats in summaries
    ]
    order = sorted(range(len(fits)), key=lambda i: (group_keys[i], n_bins[i]))
    with np.errstate():
        # With the default buffer size, NumPy would copy a node's settings for every cut point.
        np.setbufsize(256)
        for _, (*group,) in groupby(order, group_keys.__getitem__):
            n_batches = math.ceil(sum(summaries[i].rows for i in group) / ROWS_AT_ONCE)
            for batch in np.array_split(group, min(n_batches, len(group))):
                batch = sorted(batch, key=lambda i: -fits[i].params.n_estimators)
                batch_fits, batch_summaries = [fits[i] for i in batch], [
                    summaries[i] for i in batch
                ]
                booster = Booster(
                    batch_summaries, [fit.params for fit in batch_fits], max_bins, seed
                )
                models.update(zip(batch, _fit_batch(booster, batch_fits)))
    return [models[i] for i in range(len(fits))]


def _fit_batch(
    booster: Booster, fits: Sequence[FitInput]
) -> Iterator[dict[str, pa.Array]]:
    """Train a batch of models and yield each model's columns.

    ``fits`` must be sorted by descending ``n_estimators``, so the active rows are always a prefix.
    """
    matrices, targets, sample_keys, feature_names, params = zip(*fits)
    codes = np.hstack(
        [booster.codes(matrix, model) for model, matrix in enumerate(matrices)]
    )
    side_codes = np.stack([~codes, codes])
    sample_keys = np.concatenate(sample_keys)
    trees = []
    residuals = np.concatenate(list(map(np.subtract, targets, booster.base_scores)))
    for iteration in range(params[0].n_estimators):
        sizes = [len(fit.target) for fit in fits if fit.params.n_estimators > iteration]
        residuals = residuals[: sum(sizes)]
        sample_keys = sample_keys[: sum(sizes)]
        multiplier, feature_mask = booster.draw(iteration)
        entries = booster.entries(residuals, sample_keys, sizes, multiplier)
        tree, predictions = _grow_trees(
            booster, side_codes, entries, sizes, feature_mask
        )
        residuals -= predictions
        trees.append(tree)
    for base_score, nodes in zip(
        booster.base_scores, booster.node_lists(trees, feature_names)
    ):
        yield {
            "base_score": pa.array([base_score]),
            "trees": pa.ListArray.from_arrays([0, len(nodes)], nodes),
        }


def _grow_trees(
    booster: Booster,
    side_codes: np.ndarray,
    entries: np.ndarray,
    sizes: Sequence[int],
    feature_mask: np.ndarray | None,
) -> tuple[Tree, np.ndarray]:
    """Grow one tree per model from all its rows, and return the trees and each row's leaf value.

    Rows map to nodes through slots. The larger child reuses its parent's slot, so only the smaller
    child's rows are reassigned. ``side_codes`` stacks the bitwise-inverted and original codes, so
    a single greater-than comparison selects those rows on either side of a split.
    """
    tree = Tree(len(sizes))
    codes = side_codes[1]
    all_rows = np.arange(len(entries))
    row_slots = tree.owners.repeat(sizes)
    slot_nodes = tree.owners.copy()
    model_ids = slots = active_nodes = tree.owners
    histograms = booster.histograms(
        codes[:, : len(row_slots)], entries, row_slots, len(sizes)
    )
    totals = booster.totals(histograms, model_ids)
    tree.totals[:] = totals[:, -1]
    splits = booster.best_splits(totals, model_ids, feature_mask)
    while n_splits := len(parents := splits.parents):
        tree.split(splits._replace(parents=active_nodes[parents]))
        parent_slots = slots[active_nodes[parents]]
        split_ids = np.arange(n_splits)
        side = splits.right_is_smaller
        code_rows, slot_splits = np.zeros((2, len(slot_nodes)), np.intp)
        code_rows[parent_slots] = (
            side * len(codes) + booster.feature_of[model_ids[parents], splits.cuts]
        )
        bounds = np.full(len(slot_nodes), booster.width, codes.dtype)
        bounds[parent_slots], slot_splits[parent_slots] = (
            np.where(side, splits.cuts, ~splits.cuts - 1),
            split_ids,
        )
        flat_idx = (code_rows * codes.shape[1]).take(row_slots, mode="wrap")
        flat_idx += all_rows
        rows = (
            side_codes.take(flat_idx, mode="wrap") > bounds.take(row_slots, mode="wrap")
        ).nonzero()[0]
        child_idx = slot_splits.take(row_slots.take(rows))
        row_slots[rows], slots = child_idx + len(slot_nodes), np.concatenate(
            [split_ids + len(slot_nodes), parent_slots]
        )
        slot_nodes[parent_slots] = tree.first + n_splits + split_ids
        slot_nodes = np.concatenate([slot_nodes, tree.first + split_ids])

        can_grow = booster.can_grow(tree)
        if not len(active_nodes := can_grow.nonzero()[0]):
            break
        model_ids = tree.owners[tree.first + active_nodes]
        n_pairs = len(active_nodes) // 2
        if totals is not None and len(active_nodes) * booster.width <= _KEPT_CUTS:
            if n_pairs < n_splits:
                is_active = can_grow[child_idx]
                rows = rows[is_active]
                child_idx = (can_grow.cumsum() - 1)[child_idx[is_active]]
            # Histogram subtraction: scan only the smaller child; its sibling is parent minus child.
            child_codes = codes.take(rows, axis=1, mode="wrap")
            histograms = booster.histograms(
                child_codes, entries[rows], child_idx, n_pairs
            )
            parent_totals = totals
            totals = np.empty((len(active_nodes), booster.width), np.int64)
            booster.totals(
                histograms, model_ids[:n_pairs], out=totals[:n_pairs].ravel()
            )
            parent_totals.take(
                parents[active_nodes[:n_pairs]],
                axis=0,
                out=totals[n_pairs:],
                mode="wrap",
            )
            totals[n_pairs:] -= totals[:n_pairs]
            splits = booster.best_splits(totals, model_ids, feature_mask)
        else:
            totals, chunks = None, []
            for start, histograms in booster.level_histograms(
                tree, codes, entries, slot_nodes[row_slots]
            ):
                chunk_models = model_ids[start : start + NODES_AT_ONCE]
                chunk_splits = booster.best_splits(
                    booster.totals(histograms, chunk_models), chunk_models, feature_mask
                )
                chunks.append((start, chunk_splits))
            splits = Splits.of_chunks(chunks)
    return tree, booster.values(tree.owners[slot_nodes], tree.totals[slot_nodes]).take(
        row_slots, mode="wrap"
    )


def _soft_threshold(sums: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    return sums - sums.clip(-alpha, alpha)


def _compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return edges for approximately equal-frequency bins, at midpoints between adjacent values."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    ranks = np.arange(1, max_bins) * (counts.sum() / max_bins)
    return np.unique(
        midpoints.take(np.searchsorted(counts.cumsum(), ranks), mode="clip")
    )
