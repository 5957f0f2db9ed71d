"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Rows are hash-partitioned by id, so clusters and duplicate vectors cannot skew the shards. An index
is a table with one row of flat arrays per shard, and can be written and read like any other table.
Each block of queries is searched against every shard, and the per-shard results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm import batches as arrays
from curbcast.llm.small_world import (
    BATCH_SIZE,
    build_layers,
    search,
    unflatten_layers,
    scale_beam_width,
)
from curbcast.llm.tables import prepare_join_side, save
from curbcast.operators.joins import task_count

# Approximate maximum number of vector components per shard or query block.
SHARD_VALUES = 2**22

# Shorter vectors count as this many components, which also bounds the number of nodes per shard.
_LEAST_VALUES = 64

INDEX = (
    "dimensions INT, shard BIGINT, shards BIGINT, links INT, vectors ARRAY<DOUBLE>, "
    "neighbours ARRAY<INT>, vec_ids ARRAY<BIGINT>, id_offsets ARRAY<BIGINT>"
)


def build_index(
    vectors: DataFrame, links: int = 16, beam: int = 64, min_shards: int = 8
) -> DataFrame:
    """Index each row's ``embedding`` by its ``vec_id``, with ``links`` neighbours per node.

    Rows are skipped if the id is null or the vector is null, zero, or has a null or non-finite
    component. Identical vectors share a node, duplicate rows count once, and other columns are
    ignored. Vectors are only compared with others of the same dimension.
    """
    if links < 2:
        raise ValueError("a node needs two links at least")

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_index(shard, links, beam)

    sharded = _assign_partitions(_filter_valid_vectors(vectors), "shard", min_shards)
    sharded = sharded.repartition(
        task_count(vectors.sparkSession), "dimensions", "shard"
    )
    return sharded.groupBy("dimensions", "shard").applyInArrow(build_shard, INDEX)


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int | None = 96
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have the same schema as the indexed rows and never match their own id. Scores are
    double-precision inner products, with ties broken by the smaller id. A wider ``beam`` improves
    recall, and it scales up automatically in large shards to maintain recall as the table grows.
    With ``beam=None``, every node is scored and the result is exact.
    """
    keys = ["dimensions", "shard", "block"]
    n_partitions = task_count(index.sparkSession)
    query_blocks = save(_assign_partitions(_filter_valid_vectors(queries), "block", 1))
    block_counts = prepare_join_side(
        query_blocks.select("dimensions", "blocks").distinct()
    )
    shard_counts = prepare_join_side(index.select("dimensions", "shards").distinct())
    graphs = index.join(block_counts, "dimensions").withColumn(
        "block", _explode_range("blocks")
    )
    query_blocks = query_blocks.join(shard_counts, "dimensions").withColumn(
        "shard", _explode_range("shards")
    )
    graphs, query_blocks = (
        df.repartition(n_partitions, *keys).groupBy(*keys)
        for df in (graphs, query_blocks)
    )

    def search_block(graph: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        result_batches = (
            _search_shard(graph, block, k, beam) if len(graph) and len(block) else []
        )
        return pa.Table.from_batches(result_batches, schema)

    candidates = graphs.cogroup(query_blocks).applyInArrow(
        search_block, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Build a one-off index over ``vectors`` and return each query's top ``k`` neighbours."""
    return search_index(save(build_index(vectors)), queries, k)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 96
) -> float:
    """Return recall@k against an exact search, or 1 if there are no true neighbours."""
    approximate = search_index(index, queries, k, beam).withColumn("hit", F.lit(1))
    ground_truth = search_index(index, queries, k, None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[
        0
    ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    columns = F.col("vec_id").cast("long"), vector, F.size(vector)
    return (
        df.filter(is_valid).select(*columns).toDF("vec_id", "embedding", "dimensions")
    )


def _assign_partitions(
    df: DataFrame, partition_col: str, min_partitions: int
) -> DataFrame:
    """Add each row's hash partition id and the partition count for its vector dimension."""
    total_values = F.sum(F.greatest("dimensions", F.lit(_LEAST_VALUES)))
    n_partitions = F.greatest(
        F.ceil(total_values / SHARD_VALUES), F.lit(min_partitions)
    )
    partition_counts = prepare_join_side(
        df.groupBy("dimensions").agg(n_partitions.alias(f"{partition_col}s"))
    )
    partition_id = F.pmod(F.xxhash64("vec_id"), f"{partition_col}s")
    return df.join(partition_counts, "dimensions").withColumn(
        partition_col, partition_id
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale to avoid product overflow and cast to float32. Scaling preserves neighbour order."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _build_shard_index(shard: pa.Table, links: int, beam: int) -> pa.Table:
    vectors, node_idx = np.unique(
        _to_embedding_matrix(shard), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    node_idx = np.argsort(order)[node_idx]
    node_idx, ids = np.unique(
        np.column_stack([node_idx, shard["vec_id"].to_numpy()]), axis=0
    ).T
    layers = build_layers(_scale_to_float32(vectors), links, beam)
    flat_arrays = {
        "vectors": vectors.ravel(),
        "neighbours": np.concatenate([layer.ravel() for layer in layers]),
        "vec_ids": ids,
        "id_offsets": arrays.run_offsets(arrays.mark_run_starts(node_idx)),
    }
    return pa.table(
        {name: shard[name][:1] for name in ("dimensions", "shard", "shards")}
        | {"links": pa.array([links], pa.int32())}
        | {
            name: arrays.to_list_array(values, [0, len(values)])
            for name, values in flat_arrays.items()
        }
    )


def _search_shard(
    graph: pa.Table, block: pa.Table, k: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    flat_arrays = graph.select(
        ["vectors", "neighbours", "vec_ids", "id_offsets"]
    ).columns
    vectors, neighbours, ids, id_offsets = (
        column[0].values.to_numpy() for column in flat_arrays
    )
    vectors = vectors.reshape(len(id_offsets) - 1, -1)
    scaled_vectors = _scale_to_float32(vectors)
    id_counts = np.minimum(np.diff(id_offsets), k + 1)
    layers = unflatten_layers(neighbours, len(vectors), graph["links"][0].as_py())
    for start in range(0, len(block), BATCH_SIZE):
        query_batch = block[start : start + BATCH_SIZE]
        queries, query_ids = (
            _to_embedding_matrix(query_batch),
            query_batch["vec_id"].to_numpy(),
        )
        if beam is None:
            rankings = (
                np.lexsort((ids[id_offsets[:-1]], vectors @ -query))
                for query in queries
            )
            nodes = np.array([ranking[: k + 1].copy() for ranking in rankings])
        else:
            beam_width = scale_beam_width(max(beam, k + 1), len(scaled_vectors))
            nodes = search(
                scaled_vectors, layers, _scale_to_float32(queries, 1), beam_width
            )
        query_idx = np.nonzero(nodes >= 0)[0]
        node_idx = nodes[nodes >= 0]
        scores = (vectors[node_idx] * queries[query_idx]).sum(axis=1)
        # Ties are broken by the smaller id, so only a node's first k + 1 ids can make the top k.
        candidate_ids = ids[
            arrays.concat_ranges(id_offsets[node_idx], id_counts[node_idx])
        ]
        query_idx = np.repeat(query_idx, id_counts[node_idx])
        scores = np.repeat(scores, id_counts[node_idx])
        order = np.lexsort((candidate_ids, -scores, query_idx))
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        top_k = order[
            arrays.positions_in_runs(arrays.mark_run_starts(query_idx[order])) < k
        ]
        columns = [query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k]]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])
