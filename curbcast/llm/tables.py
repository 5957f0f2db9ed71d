"""Intermediate tables in shared storage, which survive executor loss and have a known size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbcast.llm.memory import trim_native_heap, run_garbage_collection
from curbcast.session import configured
from curbcast.sources.scratch import create_scratch_folder, scratch_scope

BROADCAST_BYTES = 32 * 2**20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 64

# Delete shuffle files once their result is written. Rows may contain full texts, so read them and
# pass them to Python in small batches; the buffers would otherwise take hundreds of megabytes.
_WHILE_SAVING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def save(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/data"
    with configured(spark, _WHILE_SAVING):
        df.write.option("parquet.block.size", 2**24).parquet(path, compression="zstd")
    trim_native_heap(spark)
    return spark.read.schema(df.schema).parquet(path)


def save_narrow(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Save a narrow table, such as keys and flags, as one file per core.

    Shuffle partitions are sized for the full corpus and would otherwise produce many small files.
    """
    return save(_repartition_per_core(df), folder)


def save_and_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Save a narrow table and sum ``value`` over its rows in the same pass."""
    observation = Observation()
    total = F.sum(value.cast("long")).alias("total")
    saved = save(_repartition_per_core(df).observe(observation, total))
    return saved, observation.get["total"] or 0


def prepare_join_side(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Save one side of a join, adding a broadcast hint only if it fits in ``BROADCAST_BYTES``.

    ``extra_bytes`` is the size of a row beyond a few numeric columns. A larger side falls back to
    a shuffle join, with the same result.
    """
    saved, estimated_bytes = save_and_sum(df, F.lit(_ROW_BYTES) + extra_bytes)
    return F.broadcast(saved) if estimated_bytes <= BROADCAST_BYTES else saved


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Save the result of ``build``, then release its intermediate tables and memory."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope():
        result = save_narrow(build(), folder)
    run_garbage_collection(spark)
    return result


def _repartition_per_core(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
