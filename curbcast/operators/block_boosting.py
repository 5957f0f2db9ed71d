"""Distributed gradient boosting for keys with too many rows for a single task.

Uses the same algorithm as ``tree_growing`` and produces the same models, but splits each key's rows
into blocks and sums the block histograms in Spark. All keys train together, one tree level at a
time. Intermediate arrays are checkpointed to shared storage, so progress survives executor loss.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from curbcast.operators.models import (
    cogroup_by_block,
    build_keyed_row,
    build_keyed_schema,
)
from curbcast.operators.series import BLOCK, Series
from curbcast.operators.tree_growing import Booster, Splits, Summary, Tree
from curbcast.operators.tree_params import PARAM_NAMES, TreeParams
from curbcast.sources import schemas
from curbcast.sources.local import as_struct, create_local_df
from curbcast.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Builds the feature matrix, target and row-sampling hashes from rows and their key's settings.
ExampleBuilder = Callable[
    [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def boost_in_blocks(
    df: DataFrame,
    settings: DataFrame,
    keys: Sequence[str],
    build_examples: ExampleBuilder,
    max_bins: int,
    seed: int,
    series: Series,
) -> DataFrame:
    """Train one model per key and return them in the ``schemas.TREE_MODEL`` schema."""
    spark, keys = df.sparkSession, list(keys)

    def serialize_block(block: pa.Table, config: pa.Table) -> pa.Table:
        matrix, target, hashes = build_examples(block, config)
        payload = {
            "examples": (matrix, target, hashes),
            "summary": Summary.of(matrix, target),
        }
        return build_keyed_row(
            block,
            [*keys, BLOCK],
            {n: [cloudpickle.dumps(v)] for n, v in payload.items()},
        )

    def init_booster(rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        summary = reduce(
            Summary.merged, (row["summary"] for row in rows), first["summary"]
        )
        params = TreeParams(*(first[name] for name in PARAM_NAMES))
        yield first | {
            "booster": Booster([summary], [params], max_bins, seed),
            "tree": Tree(),
        }

    def encode_block(block: dict) -> Iterator[dict]:
        (matrix, target, hashes), booster = block["examples"], block["booster"]
        yield block | {
            "examples": (booster.codes(matrix), target - booster.base_scores[0], hashes)
        }

    schema = build_keyed_schema(
        df, keys, f"{BLOCK} BIGINT, examples BINARY, summary BINARY"
    )
    blocks = materialize(
        cogroup_by_block(df, settings, keys, series).applyInArrow(
            serialize_block, schema
        )
    )
    summaries = blocks.drop("examples").join(settings.select(*keys, *PARAM_NAMES), keys)
    roots = _map_groups(
        summaries, keys, init_booster, "n_estimators INT, booster BINARY, tree BINARY"
    )
    roots = materialize(roots)
    if roots.isEmpty():
        return create_local_df(
            spark, [], build_keyed_schema(df, keys, schemas.TREE_MODEL)
        )
    blocks = _map_rows(blocks.join(roots, keys), keys, encode_block, "examples BINARY")

    folder = create_scratch_folder(spark, "boosting")
    feature_names = settings.select(*keys, "features")
    nodes_type = as_struct(schemas.TREE_MODEL)[
        "trees"
    ].dataType.elementType.simpleString()
    for tree_index in range(roots.agg(F.max("n_estimators")).first()[0]):
        blocks.write.parquet(f"{folder}/blocks{tree_index % 2}", mode="overwrite")
        blocks = spark.read.schema(blocks.schema).parquet(
            f"{folder}/blocks{tree_index % 2}"
        )
        with scratch_scope():
            new_trees = _grow_trees(
                blocks,
                roots.where(F.col("n_estimators") > tree_index),
                keys,
                tree_index,
            )
            new_trees.write.parquet(f"{folder}/trees/number={tree_index}")
        new_trees = spark.read.schema(new_trees.schema).parquet(
            f"{folder}/trees/number={tree_index}"
        )
        blocks = _map_rows(
            blocks.join(new_trees, keys), keys, _update_residuals, "examples BINARY"
        )

    trees = (
        spark.read.schema(new_trees.schema)
        .parquet(f"{folder}/trees")
        .join(feature_names, keys)
    )
    records = _map_rows(
        trees,
        keys,
        _to_model_record,
        f"number INT, base_score DOUBLE, nodes {nodes_type}",
    )
    sorted_trees = F.sort_array(F.collect_list(F.struct("number", "nodes")))["nodes"]
    return records.groupBy(*keys, "base_score").agg(sorted_trees.alias("trees"))


def _grow_trees(
    blocks: DataFrame, trees: DataFrame, keys: list[str], tree_index: int
) -> DataFrame:
    """Grow one tree per key, processing each chunk of a level's nodes as a separate group."""

    def build_histograms(block: dict) -> Iterator[dict]:
        (codes, residuals, hashes), booster, tree = (
            block["examples"],
            block["booster"],
            block["tree"],
        )
        entries = booster.entries(
            residuals, hashes, [len(hashes)], booster.draw(tree_index)[0]
        )
        for chunk, histograms in booster.level_histograms(
            tree, codes, entries, _get_leaf_indices(block)
        ):
            indices = histograms.nonzero()[0]
            yield block | {
                "chunk": chunk,
                "counted": (len(histograms), indices, histograms[indices]),
            }

    def find_best_splits(rows: Iterator[dict]) -> Iterator[dict]:
        histograms = None
        for row in rows:
            size, indices, entries = row["counted"]
            histograms = np.zeros(size, np.int64) if histograms is None else histograms
            histograms[indices] += entries
        booster = row["booster"]
        model_indices = np.zeros(len(histograms) // booster.width, np.intp)
        totals = booster.totals(histograms, model_indices)
        splits = booster.best_splits(totals, model_indices, booster.draw(tree_index)[1])
        yield row | {"found": (splits, totals[:, -1])}

    def apply_splits(rows: Iterator[dict]) -> Iterator[dict]:
        rows = sorted(rows, key=lambda row: row["chunk"])
        booster = rows[0]["booster"]
        tree = rows[0]["tree"]
        if booster.can_grow(tree).any():
            tree.totals[tree.first :] = np.concatenate(
                [row["found"][1] for row in rows]
            )
            tree.split(
                Splits.of_chunks([(row["chunk"], row["found"][0]) for row in rows])
            )
        yield rows[0] | {"grows": bool(booster.can_grow(tree).any())}

    trees = trees.select(*keys, "booster", "tree", F.lit(True).alias("grows"))
    while not (active_trees := trees.where("grows")).isEmpty():
        counts = "chunk INT, booster BINARY, counted BINARY"
        counts = _map_rows(
            blocks.join(active_trees, keys), keys, build_histograms, counts
        )
        best_splits = _map_groups(
            counts, [*keys, "chunk"], find_best_splits, "found BINARY"
        )
        tree_ddl = "booster BINARY, tree BINARY, grows BOOLEAN"
        trees = materialize(
            _map_groups(
                trees.join(best_splits, keys, "left"), keys, apply_splits, tree_ddl
            )
        )
    return trees


def _get_leaf_indices(block: dict) -> np.ndarray:
    codes, tree = block["examples"][0], block["tree"]
    rows = np.arange(codes.shape[1])
    features = block["booster"].feature_of[0, tree.cuts]
    nodes = np.zeros_like(rows)
    for _ in range(tree.depth):
        nodes = tree.children[
            nodes + nodes + (codes[features[nodes], rows] > tree.cuts[nodes])
        ]
    return nodes


def _update_residuals(block: dict) -> Iterator[dict]:
    codes, residuals, hashes = block["examples"]
    predictions = block["booster"].values(0, block["tree"].totals)[
        _get_leaf_indices(block)
    ]
    yield block | {"examples": (codes, residuals - predictions, hashes)}


def _to_model_record(row: dict) -> Iterator[dict]:
    (trees,) = row["booster"].node_lists([row["tree"]], [row["features"]])
    yield row | {"base_score": row["booster"].base_scores[0], "nodes": trees[0].as_py()}


def _map_rows(df: DataFrame, keys: list[str], func: Callable, ddl: str) -> DataFrame:
    schema = build_keyed_schema(df, keys, ddl)
    arrow_func = _wrap_with_serialization(
        lambda rows: (result for row in rows for result in func(row)), schema
    )
    return df.mapInArrow(arrow_func, schema)


def _map_groups(df: DataFrame, keys: list[str], func: Callable, ddl: str) -> DataFrame:
    schema = build_keyed_schema(df, keys, ddl)
    return df.groupBy(*keys).applyInArrow(
        _wrap_with_serialization(func, schema), schema
    )


def _wrap_with_serialization(
    func: Callable[[Iterator[dict]], Iterator[dict]], schema
) -> Callable:
    """Adapt ``func`` to Arrow batches with pickled ``tree_growing`` objects in binary columns."""
    schema = to_arrow_schema(schema)

    def deserialize(row: dict) -> dict:
        return {
            n: pickle.loads(v) if isinstance(v, bytes) else v for n, v in row.items()
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(
            deserialize(row) for batch in batches for row in batch.to_pylist()
        ):
            binary_cols = [field.name for field in schema if field.type == pa.binary()]
            serialized = {name: cloudpickle.dumps(result[name]) for name in binary_cols}
            yield pa.RecordBatch.from_pylist([result | serialized], schema)

    return process_batches
