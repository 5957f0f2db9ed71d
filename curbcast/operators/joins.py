"""Helpers for choosing join and shuffle strategies based on measured data size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.scratch import cached, materialize

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Evaluate a narrow join input once and add a broadcast hint if it is small enough.

    Adaptive query execution (AQE) would also choose a broadcast, but only after shuffling the large
    side. Inputs without the hint use a shuffle join, where AQE splits skewed keys.
    """
    with cached(df):
        head = df.limit(max_rows + 1).toArrow()
        if head.num_rows > max_rows or head.nbytes > BROADCAST_BYTES:
            return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage that shuffles little data.

    AQE sizes partitions by shuffle bytes and would coalesce such a stage into too few tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
