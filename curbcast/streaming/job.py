"""Base classes and helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import REGION
from curbcast.sources.files import Journal
from curbcast.sources.model_store import NUM_SHARDS
from curbcast.sources.stored import IdempotencyKey, StoredTable, shard_expr


class TableJob(ABC):
    """A streaming job that updates stored tables after each micro-batch.

    On restart, Spark replays an unfinished batch with the same rows and batch ID. Tables record
    the batch IDs they have committed, so every row is applied exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def take(self, batch: DataFrame, batch_key: IdempotencyKey) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.take(
                    batch, IdempotencyKey("stream", batch_id)
                )
            )
            .option("checkpointLocation", f"{self.folder}/progress")
        )

    def run_available(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        run_available_now(self.writer(*streams))
        return self.read()

    def table(self, name: str, schema: str, **table_options) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, **table_options)


class ShardedJob(TableJob):
    """A job whose state is sharded by region, so a batch only processes the shards it affects.

    The number of ``shards`` is fixed on the first run.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = NUM_SHARDS):
        super().__init__(spark, folder)
        layout = Journal(spark, f"{folder}/_layout")
        if not layout.latest()[0]:
            layout.write(1, {"shards": shards})
        self.shards = layout.latest()[1]["shards"]

    def sharded_table(self, name: str, schema: str) -> StoredTable:
        return self.table(name, schema, partition=shard_expr(REGION, self.shards))


def run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()
