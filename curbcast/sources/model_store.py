"""Regional models saved in one Parquet table."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.functions.names import MODEL_KINDS, SEASONAL, TREES, model_name
from curbcast.operators.trees import is_packed, convert_tree_format
from curbcast.sources import schemas
from curbcast.sources.local import as_struct
from curbcast.sources.stored import IdempotencyKey, StoredTable, shard_expr
from curbcast.sources.tables import read_table

PAYLOAD_SCHEMAS = {SEASONAL: schemas.SEASONAL_MODEL, TREES: schemas.TREE_MODEL}
_TYPES = {
    kind: f"STRUCT<model_name STRING, {payload}>"
    for kind, payload in PAYLOAD_SCHEMAS.items()
}
_PACKED_TYPES = _TYPES | {
    TREES: f"STRUCT<model_name STRING, {schemas.PACKED_TREE_MODEL}>"
}
_SCHEMA = f"{REGION} BIGINT, training_id BIGINT, " + ", ".join(
    map(" ".join, _TYPES.items())
)

# Keep row groups small: a row can hold megabytes of trees, and Spark decodes up to a whole row
# group at a time.
WRITE_OPTIONS = {"parquet.block.row.count.limit": "32"}

NUM_SHARDS = 32


def new_training_id() -> int:
    """Return a unique, increasing training id based on the current time."""
    return time.time_ns()


def model_columns(kind: str) -> list[str]:
    return as_struct(PAYLOAD_SCHEMAS[kind]).names


class ModelStore:
    """A sharded table with one row per region and a nullable, named model of each kind.

    Storing both models in one row commits the pair atomically and saves readers a join of very
    large rows. Saving a region rewrites only its shard; the store's first write fixes the number
    of ``shards``. Each row records the ``training_id`` that last wrote it.

    Trees are stored packed if they were passed to ``replace`` packed. Reads return them as node
    lists either way; callers that only predict or copy can set ``as_stored`` to skip conversion.
    """

    def __init__(self, spark: SparkSession, location: str, shards: int = NUM_SHARDS):
        self._shards = StoredTable(spark, location).note().get("shards", shards)
        self.shard = shard_expr(REGION, self._shards)
        self._table = StoredTable(
            spark, location, _SCHEMA, partition=self.shard, write_options=WRITE_OPTIONS
        )

    def exists(self) -> bool:
        return "shards" in self._table.note()

    def replace(
        self,
        models: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        training_id: int | None = None,
    ) -> None:
        """Overwrite the store with ``models``, which may have the columns of one or both kinds."""
        storage_df = _to_storage_format(models, training_id, is_packed(models))
        self._table.replace(storage_df, idempotency_key, {"shards": self._shards})

    def save(
        self,
        models: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        training_id: int | None = None,
    ) -> None:
        """Upsert ``models``, keeping the stored models of all other regions and kinds."""

        def merge_models(existing: DataFrame, updates: DataFrame) -> DataFrame:
            columns = ["training_id", *MODEL_KINDS]
            merged_cols = [
                F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in columns
            ]
            return (
                existing.alias("old")
                .join(updates.alias("new"), REGION, "full")
                .select(REGION, *merged_cols)
            )

        if self.exists():
            packed = is_packed(self.load(TREES, as_stored=True))
            self._table.merge(
                _to_storage_format(models, training_id, packed),
                merge_models,
                idempotency_key,
            )
        else:
            self.replace(models, idempotency_key, training_id)

    def load(self, kind: str, as_stored: bool = False) -> DataFrame:
        """Load the models of the given kind, omitting regions that have none."""
        return _select_models(self._table.read(), [kind], as_stored).drop("training_id")

    def pairs(
        self, regions: DataFrame | None = None, as_stored: bool = False
    ) -> DataFrame:
        """Load complete model pairs, optionally for just ``regions``, reading only their shards."""
        return self.trained_pairs(regions, as_stored).drop("training_id")

    def trained_pairs(
        self, regions: DataFrame | None = None, as_stored: bool = False
    ) -> DataFrame:
        """Return the same rows as ``pairs``, including their ``training_id``."""
        if regions is None:
            return _select_models(self._table.read(), MODEL_KINDS, as_stored)
        storage_df = self._table.read_for(regions).join(regions, REGION, "left_semi")
        return _select_models(storage_df, MODEL_KINDS, as_stored)

    def trainings(self) -> DataFrame:
        return self._table.read().select(REGION, "training_id")

    def latest_training(self) -> int | None:
        return self.trainings().agg(F.max("training_id")).first()[0]


def load_models(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Load one kind of model from a model store or from a folder of the standard tables."""
    store = ModelStore(spark, location)
    if store.exists():
        return store.load(kind)
    return read_table(
        spark, location, "seasonal_models" if kind == SEASONAL else "tree_models"
    )


def load_pairs(
    spark: SparkSession,
    location: str,
    regions: DataFrame | None = None,
    as_stored: bool = False,
) -> DataFrame:
    """Load both models, matched by region so that a missing model cannot misalign the pairs.

    If ``regions`` is given, a model store reads only their shards.
    """
    store = ModelStore(spark, location)
    if store.exists():
        return store.pairs(regions, as_stored)
    return load_models(spark, location, SEASONAL).join(
        load_models(spark, location, TREES), REGION
    )


def _select_models(
    storage_df: DataFrame, kinds: Sequence[str], as_stored: bool
) -> DataFrame:
    has_all_kinds = " AND ".join(f"{kind}.model_name IS NOT NULL" for kind in kinds)
    fields = [f"{kind}.{name}" for kind in kinds for name in model_columns(kind)]
    models = storage_df.filter(has_all_kinds).select(REGION, "training_id", *fields)
    return models if as_stored else convert_tree_format(models, packed=False)


def _to_storage_format(
    models: DataFrame, training_id: int | None, packed: bool
) -> DataFrame:
    models, types = convert_tree_format(models, packed), (
        _PACKED_TYPES if packed else _TYPES
    )

    def build_model_struct(kind: str) -> Column:
        fields = model_columns(kind)
        has_fields = set(fields) <= set(models.columns)
        value = (
            F.struct(model_name(F.lit(kind), REGION), *fields)
            if has_fields
            else F.lit(None)
        )
        return value.cast(types[kind]).alias(kind)

    training_id_col = (
        F.lit(training_id or new_training_id()).cast("long").alias("training_id")
    )
    return models.select(
        F.col(REGION).cast("long"),
        training_id_col,
        *map(build_model_struct, MODEL_KINDS),
    )
