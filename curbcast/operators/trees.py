"""Compute predictions, depth and feature usage for saved regression trees.

A model consists of a ``base_score`` and a list of ``trees``. A tree is a list of nodes, root first;
a split sends a row left if its feature value is strictly below the threshold. For storage or
transfer between stages, a model's trees may be packed into one binary value.
"""

from collections.abc import Iterator
from functools import reduce
from operator import ior

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.sources import schemas
from curbcast.sources.local import as_struct

# Number of (row, tree) pairs traversed per batch, sized to fit the CPU cache.
_TRAVERSAL_BATCH_SIZE = 16_000

# Maximum depth at which a 64-bit mask has one bit for every possible leaf position.
_TABLE_DEPTH = 6
_TABLE_LEAVES = 2**_TABLE_DEPTH

# Maximum lookup table size (thresholds times trees), and the maximum number of thresholds per row
# at which building the tables is worthwhile.
_TABLE_CELLS = 2**22
_THRESHOLDS_PER_ROW = 4

# An unpacked model can take megabytes, so each Arrow batch is converted in slices.
_MODEL_BATCH_SIZE = 16


class Forest:
    """The trees of a batch of models, flattened into arrays for vectorized traversal."""

    def __init__(self, models: pa.Table):
        per_model = _unpack_trees(models["trees"].combine_chunks())
        trees = per_model.flatten()
        nodes = trees.flatten()
        tree_sizes = trees.value_lengths().to_numpy()
        self.base_scores = models["base_score"].to_numpy()
        self.owners = np.repeat(
            np.arange(len(per_model)), per_model.value_lengths().to_numpy()
        )
        self.roots = np.cumsum(tree_sizes) - tree_sizes

        def read_field(name: str) -> np.ndarray:
            return pc.fill_null(nodes.field(name), 0).to_numpy()

        encoded = nodes.field("feature").dictionary_encode()
        self.features = encoded.dictionary.to_pylist()
        self._columns = encoded.indices.fill_null(0).to_numpy().astype(np.intp)
        self._thresholds = read_field("threshold")
        self._values = read_field("leaf_value")

        # Leaves point to themselves, so a traversal that reaches a leaf early stays there.
        is_split = encoded.is_valid().to_numpy(zero_copy_only=False)
        children = np.column_stack([read_field("left_node"), read_field("right_node")])
        children = children + np.repeat(self.roots, tree_sizes)[:, None]
        self._children = np.where(
            is_split[:, None], children, np.arange(len(nodes))[:, None]
        )
        self._depth = 0
        level = self.roots
        while len(level := self._children[level[is_split[level]]].ravel()):
            self._depth += 1

    def leaf_values(self, matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return leaf values, where the last axis of ``rows`` gives each tree's ``matrix`` row."""
        flat_matrix = matrix.ravel()
        offsets = rows * matrix.shape[1]
        children = self._children.ravel()
        node_ids = self.roots + np.zeros_like(rows)
        for _ in range(self._depth):
            goes_left = (
                flat_matrix[offsets + self._columns[node_ids]]
                < self._thresholds[node_ids]
            )
            node_ids = children[node_ids + node_ids + ~goes_left]
        return self._values[node_ids]

    def looked_up_sums(self, matrix: np.ndarray) -> np.ndarray | None:
        """Sum each row's leaf values via lookup tables, or return None to fall back to traversal.

        A split that sends a row right eliminates the leaves in its left subtree, and the first
        remaining leaf is the row's exit leaf (QuickScorer, Lucchese et al., SIGIR 2015). Each
        feature's table holds a bitmask of eliminated leaves per threshold interval and tree.
        """
        if not 0 < self._depth <= _TABLE_DEPTH or len(matrix) < 2 * _TABLE_LEAVES:
            return None
        n_trees = len(self.roots)
        level = self.roots
        splits = []
        left_masks = []
        tree_offsets = positions = np.arange(n_trees) * _TABLE_LEAVES
        values = np.zeros(n_trees * _TABLE_LEAVES)
        for depth in range(self._depth + 1):
            values[positions], is_split = (
                self._values[level],
                self._children[level, 0] != level,
            )
            level = level[is_split]
            positions = positions[is_split]
            child_width = _TABLE_LEAVES >> depth + 1
            splits.append((level, positions // _TABLE_LEAVES))
            left_masks.append(
                np.uint64(2**child_width - 1)
                << (positions % _TABLE_LEAVES).astype(np.uint64)
            )
            level = self._children[level].ravel()
            positions = (positions[:, None] + [0, child_width]).ravel()
        (node_ids, tree_ids), left_masks = np.hstack(splits), np.concatenate(left_masks)

        feature_masks = [
            self._columns[node_ids] == column for column in range(len(self.features))
        ]
        cuts = [
            np.unique(self._thresholds[node_ids[mask]], return_inverse=True)
            for mask in feature_masks
        ]
        n_thresholds = sum(len(edges) for edges, _ in cuts)
        if (
            n_thresholds * n_trees > _TABLE_CELLS
            or n_thresholds > _THRESHOLDS_PER_ROW * len(matrix)
        ):
            return None
        tables = []
        for mask, (edges, ranks), column in zip(feature_masks, cuts, matrix.T):
            table = np.zeros((len(edges) + 1, n_trees), np.uint64)
            np.bitwise_or.at(
                table.ravel(), (ranks + 1) * n_trees + tree_ids[mask], left_masks[mask]
            )
            tables.append(
                (np.bitwise_or.accumulate(table), edges.searchsorted(column, "right"))
            )

        sums = np.empty(len(matrix))
        batch_size = _TRAVERSAL_BATCH_SIZE // n_trees + 1
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(matrix), batch_size)
        ):
            eliminated = reduce(
                ior, (table.take(bins[rows], axis=0) for table, bins in tables)
            )
            leaves = tree_offsets - 1 + np.bitwise_count(eliminated ^ eliminated + 1)
            sums[rows] = values.take(leaves).sum(axis=1)
        return sums

    def matrix(self, columns, row_count: int) -> np.ndarray:
        """Build a matrix of the features the trees use from any object indexable by column name."""
        matrix = np.empty((row_count, len(self.features)))
        for index, name in enumerate(self.features):
            matrix[:, index] = columns[name]
        return matrix


def pack_trees(per_model: pa.Array) -> pa.Array:
    """Serialize each model's trees as a compressed Arrow IPC stream.

    Spark converts node lists one node at a time and uses about 70 bytes per node. Packed trees
    only need to be copied, which makes them cheap to shuffle and sort.
    """
    packed = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for index in range(len(per_model)):
        model = pa.table({"trees": per_model.slice(index, 1)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, model.schema, options=options) as stream:
            stream.write(model)
        packed.append(sink.getvalue().to_pybytes())
    return pa.array(packed, pa.binary())


def is_packed(models: DataFrame) -> bool:
    return ("trees", "binary") in models.dtypes


def convert_tree_format(models: DataFrame, packed: bool) -> DataFrame:
    """Convert the ``trees`` column, if present, to packed binary or to lists of nodes."""
    if "trees" not in models.columns or is_packed(models) == packed:
        return models

    @F.arrow_udf(
        "binary" if packed else as_struct(schemas.TREE_MODEL)["trees"].dataType
    )
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _MODEL_BATCH_SIZE):
                yield (pack_trees if packed else _unpack_trees)(
                    batch.slice(start, _MODEL_BATCH_SIZE)
                )

    return models.withColumn("trees", convert("trees"))


def _unpack_trees(per_model: pa.Array) -> pa.Array:
    if per_model.type not in (pa.binary(), pa.large_binary()):
        return per_model
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(model.as_buffer(), options=options) for model in per_model
    )
    return pa.concat_arrays([stream.read_next_batch()["trees"] for stream in streams])


def tree_prediction(model: pa.Table, rows: pa.Table) -> np.ndarray:
    """Return one model's raw prediction for each row, without clipping or rounding."""
    forest = Forest(model)
    matrix = forest.matrix(rows, rows.num_rows)
    if (sums := forest.looked_up_sums(matrix)) is not None:
        return forest.base_scores[0] + sums
    n_batches = 1 + rows.num_rows * len(forest.roots) // _TRAVERSAL_BATCH_SIZE
    sums = [
        forest.leaf_values(matrix, batch[:, None]).sum(axis=1)
        for batch in np.array_split(np.arange(rows.num_rows), n_batches)
    ]
    return forest.base_scores[0] + np.concatenate(sums)


def tree_depth(tree: Column) -> Column:
    """Return the number of splits on a tree's longest path, using breadth-first traversal."""

    def descend(state: Column, _: Column) -> Column:
        nodes = F.transform(state["level"], lambda node_id: tree[node_id])
        splits = F.filter(nodes, lambda node: node["feature"].isNotNull())
        children = F.transform(
            splits, lambda node: F.array(node["left_node"], node["right_node"])
        )
        next_state = F.struct(
            F.flatten(children).alias("level"), (state["depth"] + 1).alias("depth")
        )
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    initial_state = F.expr("struct(CAST(array(0) AS ARRAY<INT>) AS level, -1 AS depth)")
    return F.aggregate(tree, initial_state, descend)["depth"]


def compute_feature_usage(models: DataFrame) -> DataFrame:
    """Compute split, tree and root split counts and the share of splits per region and feature."""
    trees = models.select(REGION, F.posexplode("trees").alias("tree", "nodes"))
    splits = trees.select(
        REGION, "tree", F.posexplode("nodes.feature").alias("place", "feature")
    ).filter(F.col("feature").isNotNull())
    usage = splits.groupBy(REGION, "feature").agg(
        F.count("*").alias("splits"),
        F.count_distinct("tree").alias("trees_using"),
        F.count_if(F.col("place") == 0).alias("root_splits"),
    )
    total_splits = F.sum("splits").over(Window.partitionBy(REGION))
    return usage.withColumn("share", F.col("splits") / total_splits)
