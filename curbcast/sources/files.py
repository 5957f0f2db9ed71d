"""Helpers for small metadata files stored with the data, on any file system configured in Spark."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same journal version."""


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def split_location(spark: SparkSession, location: str) -> tuple[str, str]:
    """Split a location into its parent folder and base name. A root is its own parent."""
    file_system, path = hadoop_path(spark, location)
    path = file_system.makeQualified(path)
    return (path.getParent() or path).toString(), path.getName()


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.isFile(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    file_system, path = hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, path = hadoop_path(spark, f"{folder}/*")
    return [child.getPath().getName() for child in file_system.globStatus(path) or []]


class Journal:
    """An append-only log of versioned JSON records in a folder. The highest version is current.

    Each record is committed with an atomic rename, so readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._file_system, self._folder = hadoop_path(spark, folder)
        self._number, self._content = 0, b"null"

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest ``(version, record)``, or ``(0, None)`` if the journal is empty.

        The folder is listed only once, so streaming jobs do not slow down as records accumulate.
        """
        version = self._number or self._highest_listed()
        while version and self._file_system.exists(self._path(version + 1)):
            version += 1
        if version != self._number:
            with closing(self._file_system.open(self._path(version))) as stream:
                self._number, self._content = version, stream.readAllBytes()
        return self._number, json.loads(self._content)

    def write(self, version: int, record: dict) -> None:
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        target_path = self._path(version)
        content = json.dumps(record, indent=1).encode()
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{target_path.toString()} was written by someone else"
            )
        self._number, self._content = version, content

    def _path(self, version: int):
        return self._folder.suffix(f"/{version:012d}.json")

    def _highest_listed(self) -> int:
        record_files = self._file_system.globStatus(self._folder.suffix("/*.json"))
        return (
            int(record_files[-1].getPath().getName().removesuffix(".json"))
            if record_files
            else 0
        )
