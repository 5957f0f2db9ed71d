"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before writing, so a concurrent reader or an
interrupted job can end up with a partial table. Here every write goes to a new subfolder, and a
small commit record then lists the subfolders that make up the table::

    location/data/<id>/part-*.parquet
    location/_commits/000000000002.json

Nothing is ever deleted, so a reader that started on the previous snapshot can finish. A table
supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcast.sources.files import Journal, list_child_names
from curbcast.sources.local import create_local_df
from curbcast.sources.scratch import cached

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_PARTITION = "part"
_UNPARTITIONED = ""

# Tiered compaction threshold: once a partition has this many folders in a tier, they are merged
# into one folder of the next tier. The folder count thus grows logarithmically with appends.
TIER_FOLDERS = 16


class IdempotencyKey(NamedTuple):
    """Identifies a write so that a table applies it only once.

    A stream numbers its batches in ascending order; a file needs only its name.
    """

    source: str
    number: int = 0


@dataclass
class _Commit:
    file_format: str
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    def names(self, partitions: Iterable[str] | None = None) -> list[str]:
        partition_keys = self.folders if partitions is None else partitions
        return [name for key in partition_keys for name in self.folders.get(key, [])]


class StoredTable:
    """A Parquet or CSV table with atomic replace, append and merge.

    ``schema`` is used for the empty DataFrame that ``read`` returns before the first write.
    ``partition`` is an integer expression over the table's columns; a merge rewrites only the
    affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        *,
        file_format: str = "parquet",
        partition: Column | None = None,
        write_options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._schema = schema
        self._file_format = file_format
        self._partition = partition
        self._write_options = write_options or {}
        self._journal = Journal(spark, f"{self.location}/_commits")

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._current()[0]

    def note(self) -> dict:
        """Return the metadata saved by the last ``replace``."""
        return self._current()[1].note

    def has_taken(self, idempotency_key: IdempotencyKey | None) -> bool:
        if idempotency_key is None:
            return False
        return (
            self._current()[1].deliveries.get(idempotency_key.source, -1)
            >= idempotency_key.number
        )

    def sources(self) -> list[str]:
        """Return the source names of the idempotency keys committed so far."""
        return list(self._current()[1].deliveries)

    def partitions(self) -> list[str]:
        return list(self._current()[1].folders)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current data folder paths, for tools that read the files directly."""
        return [
            f"{self.location}/{name}" for name in self._current()[1].names(partitions)
        ]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or interrupted writes, for a retention job to remove.

        Call this only while no write is in progress, since its folder would also appear orphaned.
        """
        referenced = {name.split("/")[1] for name in self._current()[1].names()}
        all_folders = list_child_names(self.spark, f"{self.location}/data")
        return [
            f"{self.location}/data/{name}"
            for name in all_folders
            if name not in referenced
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        _, commit = self._current()
        if commit.schema is None and self._schema is None:
            raise FileNotFoundError(f"no complete table at {self.location}")
        schema = StructType.fromJson(commit.schema) if commit.schema else self._schema
        folder_names = commit.names(partitions)
        if not folder_names:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(
            [f"{self.location}/{name}" for name in folder_names],
            commit.file_format,
            schema,
            **_format_options(commit.file_format),
        )

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        return self.read(self._partitions_of(df))

    def replace(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        note: dict | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        if self.has_taken(idempotency_key):
            return 0
        version, commit = self._current()
        commit.folders, row_count = self._write(df)
        commit.note = note or {}
        self._commit(version, commit, df.schema, idempotency_key)
        return row_count

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        if self.has_taken(idempotency_key):
            return
        version, commit = self._current()
        retained = {
            key: names for key, names in commit.folders.items() if key not in partitions
        }
        written, _ = self._write(df)
        commit.folders = {
            key: retained.get(key, []) + written.get(key, [])
            for key in retained | written
        }
        self._commit(version, commit, df.schema, idempotency_key)

    def replace_split(
        self, df: DataFrame, partition_col: str, partitions: Sequence[str]
    ) -> dict[str, int]:
        """Overwrite the table, partitioned by ``partition_col``; return row counts by partition.

        ``read_input`` can read each partition at ``location/<partition>``.
        """
        version, commit = self._current()
        observation = Observation()
        count_exprs = [
            F.count_if(F.col(partition_col) == value).alias(value)
            for value in partitions
        ]
        name = self._save(
            df.observe(observation, *count_exprs).write.partitionBy(partition_col)
        )
        commit.folders = {value: [] for value in partitions} | self._partition_folders(
            name
        )
        self._commit(version, commit, df.drop(partition_col).schema, None)
        return observation.get

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> int:
        """Append ``df`` and return its row count. Only tier compaction rewrites existing rows."""
        if self.has_taken(idempotency_key):
            return 0
        version, commit = self._current()
        written, row_count = self._write(df)
        if row_count:
            for key, names in written.items():
                commit.folders.setdefault(key, []).extend(names)
            self._gather_full_tiers(commit, df.schema)
        if row_count or idempotency_key:
            self._commit(version, commit, df.schema, idempotency_key)
        return row_count

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append only the rows whose keys are not already in the table."""
        return self.append(
            df.join(self.read(), list(keys), "left_anti").select(df.columns)
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(their existing rows, updates)``.

        ``updates`` must match the table's schema and grain, since they are written unchanged when
        the table is empty.
        """
        if self.has_taken(idempotency_key):
            return
        if not self.partitions():
            self.replace_partitions(updates, [], idempotency_key)
            return
        with cached(updates):
            affected_partitions = self._partitions_of(updates)
            merged = merge_fn(self.read(affected_partitions), updates).select(
                updates.columns
            )
            self.replace_partitions(merged, affected_partitions, idempotency_key)

    def fold(
        self,
        updates: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Merge by aggregating the union of the existing rows and ``updates``."""

        def union_and_aggregate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return aggregate_fn(existing.unionByName(incoming))

        if self.partitions() == [_UNPARTITIONED]:
            self.replace_partitions(
                union_and_aggregate(self.read(), updates),
                [_UNPARTITIONED],
                idempotency_key,
            )
        else:
            self.merge(updates, union_and_aggregate, idempotency_key)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows that have the same keys."""

        def replace_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            incoming_keys = incoming.select(*keys).distinct()
            return existing.join(incoming_keys, list(keys), "left_anti").unionByName(
                incoming
            )

        self.merge(df, replace_by_key, idempotency_key)

    def compact(self) -> None:
        """Rewrite the table into fewer files, for use after many small appends."""
        self.replace(self.read(), note=self.note())

    def _current(self) -> tuple[int, _Commit]:
        version, record = self._journal.latest()
        return version, _Commit(**record) if record else _Commit(self._file_format)

    def _commit(
        self,
        version: int,
        commit: _Commit,
        schema: StructType,
        idempotency_key: IdempotencyKey | None,
    ) -> None:
        commit.file_format = self._file_format
        commit.schema = schema.jsonValue()
        if idempotency_key:
            commit.deliveries[idempotency_key.source] = idempotency_key.number
        self._journal.write(version + 1, asdict(commit))

    def _partitions_of(self, df: DataFrame) -> list[str]:
        if self._partition is None:
            return [_UNPARTITIONED]
        return [str(key) for (key,) in df.select(self._partition).distinct().collect()]

    def _gather_full_tiers(
        self, commit: _Commit, schema: StructType, tier: int = 0
    ) -> None:
        to_compact = {}
        for key, names in commit.folders.items():
            tier_folders = [name for name in names if name.startswith(f"data/{tier}-")]
            if len(tier_folders) >= TIER_FOLDERS:
                to_compact[key] = tier_folders
        if to_compact:
            paths = [
                f"{self.location}/{name}"
                for names in to_compact.values()
                for name in names
            ]
            options = _format_options(self._file_format)
            df = self.spark.read.load(paths, self._file_format, schema, **options)
            compacted, _ = self._write(df, tier + 1)
            for key, names in to_compact.items():
                retained = [name for name in commit.folders[key] if name not in names]
                commit.folders[key] = retained + compacted.get(key, [])
            self._gather_full_tiers(commit, schema, tier + 1)

    def _write(self, df: DataFrame, tier: int = 0) -> tuple[dict[str, list[str]], int]:
        """Write ``df`` without committing; return the folders by partition and the row count."""
        observation = Observation()
        count_expr = F.count("*").alias("rows")
        if self._partition is None:
            folders = {
                _UNPARTITIONED: [
                    self._save(df.observe(observation, count_expr).write, tier)
                ]
            }
        else:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            rebalanced = df.withColumn(_PARTITION, self._partition).hint(
                "rebalance", _PARTITION
            )
            name = self._save(
                rebalanced.observe(observation, count_expr).write.partitionBy(
                    _PARTITION
                ),
                tier,
            )
            folders = self._partition_folders(name)
        return folders, observation.get["rows"]

    def _partition_folders(self, name: str) -> dict[str, list[str]]:
        children = list_child_names(self.spark, f"{self.location}/{name}")
        return {
            child.split("=")[1]: [f"{name}/{child}"]
            for child in children
            if "=" in child
        }

    def _save(self, writer: DataFrameWriter, tier: int = 0) -> str:
        name = f"data/{tier}-{uuid.uuid4().hex}"
        options = _format_options(self._file_format) | self._write_options
        writer.options(**options).save(f"{self.location}/{name}", self._file_format)
        return name


def shard_expr(key: str, shards: int) -> Column:
    """Return a hash partition expression that spreads keys evenly, each key to a single shard."""
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(shards))


def publish(df: DataFrame, location: str, file_format: str = "parquet") -> DataFrame:
    """Atomically overwrite the table at ``location`` and read it back."""
    table = StoredTable(df.sparkSession, location, file_format=file_format)
    table.replace(df)
    return table.read()


def _format_options(file_format: str) -> dict[str, str]:
    return CSV_OPTIONS if file_format == "csv" else {}
