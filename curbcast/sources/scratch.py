"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curbcast.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list | None] = ContextVar("scratch folders", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
        )
    return (checkpoint_dir or tempfile.gettempdir()).rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint folder is set, which MLlib needs to truncate lineage as it iterates."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the ``scratch_scope`` or application exits."""
    folder = f"{get_shared_folder(spark)}/curbcast-{label}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if (tracked_folders := _scoped_folders.get()) is None:
        file_system.deleteOnExit(path)
    else:
        tracked_folders.append((file_system, path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so streams do not accumulate them."""
    tracked_folders = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, path in tracked_folders:
            file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputing a reused result."""
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
