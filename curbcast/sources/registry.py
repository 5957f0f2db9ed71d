"""The model registry and the run log.

    versions, runs        append-only tables
    models/<kind>         the model of each version, append-only
    artifacts/<run id>    artifacts logged by other runs, written once
    in_service            each region's deployed pair of versions

The registry stores a copy of everything it references, so retraining never changes a version.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.functions.names import (
    MODEL_KINDS,
    TREES,
    extract_model_kind,
    model_name,
    extract_region,
    stable_id,
)
from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.ordering import with_preceding_count
from curbcast.operators.trees import is_packed, convert_tree_format
from curbcast.sources import schemas
from curbcast.sources.local import as_struct
from curbcast.sources.model_store import PAYLOAD_SCHEMAS, WRITE_OPTIONS, model_columns
from curbcast.sources.scratch import cached, materialize
from curbcast.sources.stored import IdempotencyKey, StoredTable

READY = "READY"
FINISHED = "FINISHED"
ACTIVE = "active"

PAIR_VERSIONS = tuple(f"{kind}_version" for kind in MODEL_KINDS)

_VERSIONS_SCHEMA = f"{schemas.MODEL_VERSIONS}, training_id BIGINT"
_DEPLOYED_VERSIONS_SCHEMA = (
    "region BIGINT, seasonal_version BIGINT, trees_version BIGINT"
)
_RUNS_SCHEMA = f"""
    {schemas.TRACKING_RUNS}, training_id BIGINT, artifact_uri STRING,
    seasonal_version BIGINT, trees_version BIGINT
"""


class Registry:
    """Tracks model versions and runs. Ids are deterministic, so a retry adds only missing rows."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.versions = StoredTable(spark, f"{location}/versions", _VERSIONS_SCHEMA)
        self.runs = StoredTable(spark, f"{location}/runs", _RUNS_SCHEMA)
        self.in_service = StoredTable(
            spark, f"{location}/in_service", _DEPLOYED_VERSIONS_SCHEMA
        )

    def import_versions(self, versions: DataFrame) -> None:
        """Import the versions of an earlier registry. Only the first call has an effect."""
        self.versions.append(
            _conform_to_schema(versions, _VERSIONS_SCHEMA),
            IdempotencyKey("imported versions"),
        )

    def log_runs(self, runs: DataFrame) -> int:
        """Log new runs as finished and return the number added. Only ``run_id`` is required."""
        now = _now()
        finished_runs = runs.withColumns(
            {
                "status": F.lit(FINISHED),
                "lifecycle_stage": F.lit(ACTIVE),
                "start_time": now,
                "end_time": now,
            }
        )
        return self.runs.append_new(
            _conform_to_schema(finished_runs, _RUNS_SCHEMA), ["run_id"]
        )

    def register(self, models: DataFrame) -> int:
        """Create a version for each new (``training_id``, ``kind``, ``region``); return the count.

        Version numbers continue from each model name's latest version, in ``training_id`` order.
        Runs are written first, so a version never references a missing run.
        """
        candidates = models.withColumn(
            "model_name", model_name(F.col("kind"), REGION)
        ).withColumns(
            {
                "run_id": stable_id(F.lit("register"), "training_id", "model_name"),
                "run_name": F.concat(F.lit("register_"), "model_name"),
                "model_id": F.concat(
                    F.lit("m-"), stable_id("training_id", "model_name")
                ),
                "model_type": F.col("kind"),
            }
        )
        registered = self.versions.read()
        with cached(
            candidates.join(registered, ["model_name", "training_id"], "left_anti")
        ) as new_models:
            self.log_runs(new_models)
            latest_versions = registered.groupBy("model_name").agg(
                F.max("model_version").alias("newest")
            )
            ranked = with_preceding_count(
                new_models, "ahead", ["model_name"], F.col("training_id")
            )
            versions = ranked.join(latest_versions, "model_name", "left").withColumns(
                {
                    "model_version": F.zeroifnull("newest") + F.col("ahead") + 1,
                    "status": F.lit(READY),
                    "creation_timestamp": _now(),
                }
            )
            return self.versions.append(_conform_to_schema(versions, _VERSIONS_SCHEMA))

    def register_pairs(self, pairs: DataFrame) -> int:
        """Store both models of each (``training_id``, ``region``) and ``register`` them.

        Models are written first, so a version never references a missing model. ``pairs`` should
        be materialized. All trees are stored packed if the first registered ones were packed.
        """
        if (trees_table := self._models(TREES)).version():
            pairs = convert_tree_format(pairs, is_packed(trees_table.read()))
        keys = [F.col(name).cast("long") for name in ("training_id", REGION)]
        for kind in MODEL_KINDS:
            models = pairs.select(*keys, *model_columns(kind))
            self._models(kind).append_new(models, ["training_id", REGION])
        uri_parts = F.lit(f"{self.location}/models"), "kind", "training_id", REGION
        model_keys = pairs.select(
            *keys, F.explode(F.lit(list(MODEL_KINDS))).alias("kind")
        )
        uri = F.format_string("%s/%s#training_id=%d&region=%d", *uri_parts)
        return self.register(model_keys.withColumn("artifact_uri", uri))

    def versions_of(self, training_id: int) -> DataFrame:
        """Return each region's pair of model versions for the given training run."""
        versions = self.versions.read().filter(F.col("training_id") == training_id)
        version_cols = [
            F.max(
                F.when(extract_model_kind("model_name") == kind, F.col("model_version"))
            ).alias(name)
            for kind, name in zip(MODEL_KINDS, PAIR_VERSIONS)
        ]
        return versions.groupBy(extract_region("model_name").alias(REGION)).agg(
            *version_cols
        )

    def load(
        self, kind: str, requested: DataFrame, as_stored: bool = False
    ) -> DataFrame:
        """Load models of one kind by ``model_name`` and ``model_version``.

        Raises ``LookupError`` if a requested version is unknown or has no stored model. Trees are
        returned as node lists unless ``as_stored`` is set, which is sufficient for prediction.
        """
        storage_keys = self._places(kind, requested)
        min_id, max_id = storage_keys.agg(
            F.min("training_id"), F.max("training_id")
        ).first()
        stored_models = (
            self._models(kind)
            .read()
            .filter(F.col("training_id").between(min_id, max_id))
        )
        models = stored_models.join(
            broadcast_if_small(storage_keys), ["training_id", REGION]
        ).drop("training_id")
        return models if as_stored else convert_tree_format(models, packed=False)

    def load_pairs(
        self, versions: DataFrame | None = None, as_stored: bool = False
    ) -> DataFrame:
        """Load both models for each region's pair of versions, defaulting to the deployed ones."""
        versions = self.in_service.read() if versions is None else versions
        seasonal, trees = (
            self.load(kind, _select_model_keys(versions, kind), as_stored=True)
            .withColumnRenamed("model_version", f"{kind}_version")
            .drop("model_name")
            for kind in MODEL_KINDS
        )
        pairs = seasonal.join(trees, REGION)
        return pairs if as_stored else convert_tree_format(pairs, packed=False)

    def serve(self, versions: DataFrame) -> None:
        """Deploy or roll back to the given version pairs, switching both models atomically.

        Raises ``LookupError`` without deploying anything if a version has no stored model.
        """
        for kind in MODEL_KINDS:
            self._places(kind, _select_model_keys(versions, kind))
        self.in_service.upsert(
            _conform_to_schema(versions, _DEPLOYED_VERSIONS_SCHEMA), [REGION]
        )

    def artifact(self, run_id: str) -> StoredTable:
        """Return the table that stores a run's artifact."""
        return StoredTable(self.spark, f"{self.location}/artifacts/{run_id}")

    def fetch(self, run_id: str) -> DataFrame:
        """Read a run's artifact. Raises ``LookupError`` if the run is unknown or has none."""
        run_exists = not self.runs.read().filter(F.col("run_id") == run_id).isEmpty()
        if not run_exists or not self.artifact(run_id).version():
            raise LookupError(f"{self.location} holds no artifact of a run {run_id}")
        return self.artifact(run_id).read()

    def _models(self, kind: str) -> StoredTable:
        schema = f"training_id BIGINT, {REGION} BIGINT, {PAYLOAD_SCHEMAS[kind]}"
        location = f"{self.location}/models/{kind}"
        return StoredTable(self.spark, location, schema, write_options=WRITE_OPTIONS)

    def _places(self, kind: str, requested: DataFrame) -> DataFrame:
        """Resolve each requested version to its storage key (``training_id``, ``region``)."""
        version_keys = ["model_name", "model_version"]
        stored_models = (
            self._models(kind)
            .read()
            .withColumn("model_name", model_name(F.lit(kind), REGION))
        )
        available = self.versions.read().join(
            stored_models, ["model_name", "training_id"]
        )
        resolved = requested.select(*version_keys).join(available, version_keys, "left")
        resolved = materialize(resolved.select(*version_keys, "training_id", REGION))
        if missing := resolved.filter(F.col(REGION).isNull()).first():
            raise LookupError(
                f"version {missing[1]} of {missing[0]} holds no {kind} model"
            )
        return resolved


def _select_model_keys(versions: DataFrame, kind: str) -> DataFrame:
    name = model_name(F.lit(kind), REGION)
    return versions.select(
        name.alias("model_name"), F.col(f"{kind}_version").alias("model_version")
    )


def with_ready_version(df: DataFrame, versions: DataFrame, kind: str) -> DataFrame:
    """Add ``<kind>_version``: the latest ``READY`` version of the region's model, or null."""
    ready_by_model = versions.filter(F.col("status") == READY).groupBy("model_name")
    latest_versions = ready_by_model.agg(
        F.max("model_version").alias(f"{kind}_version")
    )
    keyed_df = df.withColumn("model_name", model_name(F.lit(kind), REGION))
    return keyed_df.join(latest_versions, "model_name", "left").drop("model_name")


def _now() -> Column:
    return F.unix_millis(F.current_timestamp())


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns, filling missing ones with null."""
    return df.select(
        [
            (F.col(field.name) if field.name in df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in as_struct(schema)
        ]
    )
