"""Apply per-key models to their matching rows.

Model tables grow with the number of keys, so they are never broadcast, and a join would duplicate
the entire model on every row. Instead, rows and models are cogrouped by key and time block, so each
group receives one copy of its model.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from curbcast.functions.clock import floor_divide
from curbcast.operators.joins import broadcast_if_small, task_count
from curbcast.operators.series import BLOCK, DEMAND, Series

# Takes a single-row model table and a table of input rows, and returns one value per input row.
OutputFn = Callable[[pa.Table, pa.Table], np.ndarray]

USED_BLOCKS = "used_blocks"


def append_outputs(
    model: pa.Table, table: pa.Table, outputs: Mapping[str, OutputFn]
) -> pa.Table:
    """Append output columns in order, so later outputs can depend on earlier ones."""
    for name, output_fn in outputs.items():
        values = output_fn(model, table) if table.num_rows else []
        table = table.append_column(name, pa.array(values, pa.float64()))
    return table


def used_blocks(condition: Column | bool = True, series: Series = DEMAND) -> Column:
    """Return an aggregate that collects the IDs of blocks with rows matching ``condition``."""
    return F.collect_set(F.when(F.lit(condition), _block_id(series))).alias(USED_BLOCKS)


def cogroup_by_block(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], series: Series = DEMAND
):
    """Cogroup each block of a key's rows with that key's row in ``per_key_df``.

    Unless ``per_key_df`` has a ``used_blocks`` column, ``df`` is scanned a second time to find the
    blocks, so it should be materialized or cheap to recompute.
    """
    group_cols = [*keys, BLOCK]
    num_partitions = task_count(df.sparkSession)
    blocks = df.withColumn(BLOCK, _block_id(series))
    if USED_BLOCKS in per_key_df.columns:
        per_block_df = per_key_df.withColumn(BLOCK, F.explode(USED_BLOCKS)).drop(
            USED_BLOCKS
        )
    else:
        per_block_df = broadcast_if_small(blocks.select(*group_cols).distinct()).join(
            per_key_df, list(keys)
        )
    sides = [
        side.toDF(*side.columns).repartition(num_partitions, *group_cols)
        for side in (blocks, per_block_df)
    ]
    return sides[0].groupBy(*group_cols).cogroup(sides[1].groupBy(*group_cols))


def apply_models(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, OutputFn],
    series: Series = DEMAND,
) -> DataFrame:
    """Add one column per output, dropping rows whose key has no model."""

    def apply_to_block(block: pa.Table, model: pa.Table) -> pa.Table:
        block = block.drop_columns(BLOCK)
        return append_outputs(
            model, block if model.num_rows else block.slice(0, 0), outputs
        )

    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in outputs)]
    )
    return cogroup_by_block(df, models, keys, series).applyInArrow(
        apply_to_block, schema
    )


def build_keyed_schema(df: DataFrame, keys: Sequence[str], ddl: str) -> StructType:
    """Build a schema from the key columns of ``df`` followed by the columns in a DDL string."""
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(ddl)])


def build_keyed_row(
    group: pa.Table, keys: Sequence[str], values: Mapping[str, pa.Array]
) -> pa.Table:
    """Build a single-row table from a group's keys and the given single-element columns."""
    return pa.table({**{key: group[key].slice(0, 1) for key in keys}, **values})


def _block_id(series: Series) -> Column:
    return floor_divide(series.slot(), series.block_slots)
