"""Train gradient-boosted regression trees for all keys in parallel.

MLlib trains one model at a time and runs a Spark job per tree level, which would take days for
thousands of keys with hundreds of trees each. Instead, keys are distributed across the cluster and
each task runs histogram-based boosting on small batches of them. Keys too large for one task are
split into blocks whose histograms are summed. Both paths produce the same model.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from curbcast.columns import PICKUPS, REGION, TIME
from curbcast.operators.block_boosting import boost_in_blocks
from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.models import (
    OutputFn,
    append_outputs,
    build_keyed_row,
    build_keyed_schema,
)
from curbcast.operators.series import DEMAND, Series
from curbcast.operators.tree_growing import FitInput, boost_all
from curbcast.operators.tree_params import PARAM_NAMES, TreeParams
from curbcast.operators.trees import pack_trees
from curbcast.sources import schemas
from curbcast.sources.scratch import materialize

SEED = 42
MAX_BINS = 256

# Row limit for training a key in one task: 28 years of 15-minute buckets, or a few hundred MB.
TASK_ROWS = 1_000_000

# Target number of models per group. Groups hold fewer models if they reach the row target first.
GROUP_MODELS = 32
GROUP_ROWS = 250_000


def fit_trees(
    df: DataFrame,
    settings: DataFrame,
    keys: Sequence[str] = (REGION,),
    target: str = PICKUPS,
    derived: Mapping[str, OutputFn] | None = None,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    task_rows: int = TASK_ROWS,
    packed: bool = False,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Train one model (``schemas.TREE_MODEL``) for each key that has both rows and settings.

    ``settings`` has one row per key with the tree parameters and ``features``, an array of column
    names. ``derived`` computes extra columns for a key's rows from its settings row, which may
    contain another model.

    Models that differ only in key columns absent from ``df`` share one copy of the training rows.
    If ``settings`` has an ``until`` column, each model trains on rows before that time. Unless
    ``settings`` also provides ``row_count``, an upper bound on the number of shared rows, ``df`` is
    scanned twice and should be materialized.

    Set ``packed`` to encode inference-only models with ``pack_trees``. The ``passthrough`` columns
    of ``settings`` are output after the keys, which avoids a later join on the large tree data.
    """
    keys, join_keys = list(keys), shared_keys(df, keys)
    output_cols = [*keys, *passthrough]
    model_ddl = schemas.PACKED_TREE_MODEL if packed else schemas.TREE_MODEL
    schema = build_keyed_schema(settings, output_cols, model_ddl)
    empty_result = to_arrow_schema(schema).empty_table()

    def build_examples(
        group: pa.Table, config: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        group = append_outputs(config, group, derived or {})
        columns = [*config["features"][0].as_py(), target]
        *features, labels = (group[name].to_numpy().astype(float) for name in columns)
        return (
            np.column_stack(features),
            labels,
            group["_lot"].to_numpy().view(np.uint64),
        )

    def fit_batch(batch: list[tuple[pa.Table, FitInput]]) -> Iterator[pa.Table]:
        for (config, _), model in zip(
            batch, boost_all([fit_input for _, fit_input in batch], max_bins, seed)
        ):
            if packed:
                model["trees"] = pack_trees(model["trees"])
            yield build_keyed_row(config, output_cols, model)

    def fit_group(group: pa.Table, choices: pa.Table) -> pa.Table:
        batch, models = [], []
        for train_rows, config in _iter_model_inputs(
            group.combine_chunks(), choices, join_keys
        ):
            params = TreeParams(**config.select(PARAM_NAMES).to_pylist()[0])
            features = config["features"][0].as_py()
            batch.append(
                (
                    config,
                    FitInput(*build_examples(train_rows, config), features, params),
                )
            )
            if sum(len(fit_input.target) for _, fit_input in batch) >= GROUP_ROWS:
                batch, models = [], [*models, *fit_batch(batch)]
        return pa.concat_tables([*models, *fit_batch(batch)] or [empty_result])

    def fit_small_keys(small_keys_df: DataFrame) -> DataFrame:
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_groups = math.ceil(
            max(2 * cores, num_keys / GROUP_MODELS, (total_rows or 0) / GROUP_ROWS)
        )
        group_id = F.pmod(F.xxhash64(*join_keys), F.lit(num_groups)).cast("int")
        # Use one task per group. Hash partitioning would skew the tasks and leave cores idle.
        left, right = (
            side.toDF(*side.columns)
            .withColumn("_group", group_id)
            .repartitionById(num_groups, "_group")
            for side in (small_keys_df, settings)
        )
        return (
            left.groupBy("_group")
            .cogroup(right.groupBy("_group"))
            .applyInArrow(fit_group, schema)
        )

    df, sizes = df.withColumn("_lot", F.xxhash64(TIME)), settings
    if "row_count" not in settings.columns:
        sizes = df.groupBy(*join_keys).agg(F.count("*").alias("row_count"))
    num_keys, total_rows, max_rows = sizes.agg(
        F.count("*"), F.sum("row_count"), F.max("row_count")
    ).first()
    if (max_rows or 0) <= task_rows:
        return fit_small_keys(df)

    large_keys = broadcast_if_small(
        sizes.where(F.col("row_count") > task_rows).select(*join_keys)
    )
    models = fit_small_keys(df.join(large_keys, join_keys, "left_anti"))
    large_settings = materialize(settings.join(large_keys, join_keys, "left_semi"))
    series = Series(block_slots=min(task_rows, DEMAND.block_slots))
    replicated_df = replicate_rows_per_model(df, large_settings, keys)
    block_models = boost_in_blocks(
        replicated_df, large_settings, keys, build_examples, max_bins, seed, series
    )
    if packed:
        block_models = block_models.withColumn(
            "trees", F.arrow_udf(pack_trees, "binary")("trees")
        )
    return models.unionByName(
        block_models.join(large_settings.select(*output_cols), keys)
        if passthrough
        else block_models
    )


def shared_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [key for key in keys if key in df.columns]


def replicate_rows_per_model(
    df: DataFrame, settings: DataFrame, keys: Sequence[str], time: str = TIME
) -> DataFrame:
    """Return a copy of the training rows for each model in ``settings``, with all its ``keys``."""
    if "until" not in settings.columns:
        return df.join(settings.select(*keys), shared_keys(df, keys))
    replicated_df = df.join(settings.select(*keys, "until"), shared_keys(df, keys))
    return replicated_df.where(F.col(time) < F.col("until")).drop("until")


def _iter_model_inputs(
    group: pa.Table, choices: pa.Table, join_keys: list[str]
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the training rows and settings of each model in a group, skipping those with no rows."""

    def iter_keys(table: pa.Table) -> Iterator[tuple]:
        return zip(*(table[key].to_pylist() for key in join_keys))

    indexed = group.select(join_keys).append_column(
        "_row", pa.array(np.arange(group.num_rows))
    )
    grouped = indexed.group_by(join_keys, use_threads=False).aggregate(
        [("_row", "list")]
    )
    indices_by_key = dict(zip(iter_keys(grouped), grouped["_row_list"]))
    for index, key in enumerate(iter_keys(choices)):
        if key in indices_by_key:
            train_rows = group.take(indices_by_key[key].values).sort_by(TIME)
            config = choices.take([index])
            if "until" in config.column_names:
                train_rows = train_rows.filter(
                    pc.less(train_rows[TIME], config["until"][0])
                )
            if train_rows.num_rows:
                yield train_rows, config
