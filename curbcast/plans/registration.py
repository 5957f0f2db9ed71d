"""Pipeline stages that record models, preprocessors and scores in the registry."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.functions.names import MODEL_KINDS, stable_id
from curbcast.operators.hybrid import STANDARD
from curbcast.operators.model_files import (
    PREPROCESSOR_FILES,
    list_preprocessors,
    list_regional_models,
)
from curbcast.operators.regions import Regions, with_region
from curbcast.operators.run_metrics import parse_final_scores, format_metric_line
from curbcast.operators.scaling import Scaler
from curbcast.operators.scoring import compute_mae_by_region
from curbcast.operators.splits import TEST, filter_split
from curbcast.plans.evaluation import run_evaluation
from curbcast.plans.feature_sets import read_feature_sets, write_temp_feature_sets
from curbcast.plans.training import run_training
from curbcast.sources import schemas
from curbcast.sources.local import create_local_df
from curbcast.sources.model_store import ModelStore
from curbcast.sources.registry import Registry, with_ready_version
from curbcast.sources.scratch import cached, create_scratch_folder
from curbcast.sources.stored import IdempotencyKey, StoredTable, publish
from curbcast.sources.tables import read_input, read_table, table_path

log = logging.getLogger(__name__)

# Schemas of the preprocessors saved by the extraction stage, in PREPROCESSOR_FILES order.
PREPROCESSOR_SCHEMAS = {"scaler": schemas.SCALER, "centres": schemas.REGION_CENTRES}


def run_registration(spark: SparkSession, listing: str, registry: str) -> int:
    """Register each complete pair of model files in a listing and return the new version count.

    Files whose region lacks the other model kind are recorded at ``registry/unpaired`` instead.
    """
    with cached(
        list_regional_models(read_input(spark, listing, schemas.MODEL_FILES))
    ) as files:
        unpaired = StoredTable(spark, f"{registry}/unpaired")
        if unpaired_count := unpaired.replace(
            files.filter(~F.col("is_paired")).drop("is_paired")
        ):
            log.warning(
                "%d model files have no partner; see %s",
                unpaired_count,
                unpaired.location,
            )
        registered_count = Registry(spark, registry).register(files.filter("is_paired"))
    log.info("%d new model versions at %s", registered_count, registry)
    return registered_count


def register_store(spark: SparkSession, models: str, registry: str) -> int:
    """Register a model store's unregistered pairs, copying their models into the registry."""
    pairs = ModelStore(spark, models).trained_pairs(as_stored=True)
    registered_count = Registry(spark, registry).register_pairs(pairs)
    log.info("%d new model versions at %s", registered_count, registry)
    return registered_count


def log_saved_preprocessors(
    spark: SparkSession,
    preprocessor_dir: str,
    registry: str,
    training_id: int | None = None,
) -> dict[str, str]:
    """Log copies of the saved scaler and centres as separate runs and return the run IDs by name.

    Nothing is logged unless both ``scaler`` and ``centres`` exist under ``preprocessor_dir``.
    ``training_id`` defaults to a hash of their content, so the same pair is logged only once.
    Use ``Registry.fetch`` to load the logged artifacts.
    """
    store = Registry(spark, registry)
    preprocessors = {
        name: read_input(spark, f"{preprocessor_dir}/{name}", schema)
        for name, schema in PREPROCESSOR_SCHEMAS.items()
    }
    if training_id is None:
        digests = [
            df.agg(F.bit_xor(F.xxhash64("*"))).first()[0]
            for df in preprocessors.values()
        ]
        training_id = sum(filter(None, digests)) % 2**63
    artifact_rows = [
        (training_id, artifact) for artifact in PREPROCESSOR_FILES.values()
    ]
    artifacts = create_local_df(
        spark, artifact_rows, "training_id BIGINT, artifact STRING"
    )
    run_ids = dict(
        zip(
            PREPROCESSOR_SCHEMAS,
            (row[0] for row in artifacts.select(_artifact_run_id()).collect()),
        )
    )
    for name, run_id in run_ids.items():
        store.artifact(run_id).replace(preprocessors[name], IdempotencyKey("logged"))
        log.info("%s: run %s at %s", name, run_id, store.artifact(run_id).location)
    uri = F.concat(F.lit(f"{registry}/artifacts/"), _artifact_run_id())
    log_artifacts(artifacts.withColumn("artifact_uri", uri), registry)
    return run_ids


def run_labelling(
    spark: SparkSession,
    pickups_path: str,
    registry: str,
    scaler_run_id: str,
    centres_run_id: str,
    output: str,
) -> DataFrame:
    """Label pickups using logged preprocessors, publish them, and return trip counts per region."""
    store = Registry(spark, registry)
    scaler = Scaler.from_frame(store.fetch(scaler_run_id))
    centres = Regions.from_frame(store.fetch(centres_run_id)).centres
    regions = Regions(centres, scaler.longitude_scale, scaler.latitude_scale)
    labelled = with_region(read_input(spark, pickups_path, schemas.PICKUPS), regions)
    published = publish(labelled.drop("squared_distance"), output)
    trip_counts = published.groupBy(REGION).agg(F.count("*").alias("trips"))
    return regions.to_frame(spark).join(trip_counts, REGION, "left").fillna(0, "trips")


def run_preprocessor_logging(
    spark: SparkSession, listing: str, registry: str, trainings_dir: str = "trainings"
) -> DataFrame:
    """Log each training's scaler and clusterer as separate runs, only if both are present.

    Each run points to ``trainings_dir/<training_id>/<file>``. Returns the ``status`` of every
    preprocessor, which is also published at ``registry/preprocessors``.
    """
    is_complete = F.bool_and("is_present").over(Window.partitionBy("training_id"))
    status = (
        F.when(is_complete, "logged")
        .when(F.col("is_present"), "withheld")
        .otherwise("missing")
    )
    preprocessors = list_preprocessors(
        read_input(spark, listing, schemas.MODEL_FILES)
    ).select(
        "training_id", "artifact", status.alias("status"), "size_bytes", "file_name"
    )
    uri = F.concat_ws("/", F.lit(trainings_dir), "training_id", "file_name")
    is_logged = F.col("status") == "logged"
    with cached(preprocessors):
        log_artifacts(
            preprocessors.filter(is_logged).withColumn("artifact_uri", uri), registry
        )
        report = publish(preprocessors.drop("file_name"), f"{registry}/preprocessors")
    if (
        incomplete_count := report.filter(~is_logged)
        .select("training_id")
        .distinct()
        .count()
    ):
        log.warning(
            "%d trainings lack a preprocessor; see %s/preprocessors",
            incomplete_count,
            registry,
        )
    return report


def log_artifacts(artifacts: DataFrame, registry: str) -> int:
    """Log one run per (``training_id``, ``artifact``, ``artifact_uri``), without a model version."""
    runs = artifacts.select(
        _artifact_run_id().alias("run_id"),
        F.concat(F.lit("log_"), "artifact").alias("run_name"),
        F.col("artifact").alias("model_type"),
        "training_id",
        "artifact_uri",
    )
    return Registry(artifacts.sparkSession, registry).log_runs(runs)


def log_scores(scores: DataFrame, registry: str, evaluation_name: str) -> int:
    """Log one run per scored region, linked to its latest ready model versions.

    Logging is idempotent: each region is logged only once per ``evaluation_name``.
    """
    store = Registry(scores.sparkSession, registry)
    for kind in MODEL_KINDS:
        scores = with_ready_version(scores, store.versions.read(), kind)
    run_columns = {
        "run_id": stable_id(F.lit("score"), F.lit(evaluation_name), REGION),
        "run_name": F.concat(F.lit("Hybrid_Region_"), F.col(REGION).cast("string")),
        "model_type": F.lit("hybrid"),
        "metric_text": format_metric_line(F.col("mape")),
    }
    return store.log_runs(scores.withColumns(run_columns))


def register_region_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the listed models on top of existing versions and return the new versions and runs."""
    registry = initialize_registry(spark, data_dir)
    run_registration(spark, table_path(data_dir, "model_files"), registry.location)
    return _read_added_versions(registry).select(
        "model_name",
        "model_version",
        "training_id",
        REGION,
        "kind",
        "run_name",
        "run_id",
    )


def register_trained_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and register models, then reload each new version and return it with its test error."""
    feature_paths = write_temp_feature_sets(spark, data_dir)
    models = create_scratch_folder(spark, "models")
    run_training(spark, *feature_paths, table_path(data_dir, "tuned_params"), models)
    registry = initialize_registry(spark, data_dir, output)
    register_store(spark, models, registry.location)

    training_id = ModelStore(spark, models).latest_training()
    pairs = registry.load_pairs(registry.versions_of(training_id), as_stored=True)
    predictions = STANDARD.predict(
        filter_split(read_feature_sets(spark, *feature_paths), TEST), pairs
    )
    new_versions = _read_added_versions(registry).filter(
        F.col("training_id") == training_id
    )
    metadata_columns = [
        "model_name",
        "model_version",
        REGION,
        "kind",
        "run_id",
        "artifact_uri",
    ]
    scored = new_versions.join(compute_mae_by_region(predictions, "test_rows"), REGION)
    return scored.select(*metadata_columns, "test_rows", "mae", "lag_mae")


def log_preprocessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each training's scaler and clusterer, and return their statuses with the stored runs."""
    registry_path = create_scratch_folder(spark, "registry")
    report = run_preprocessor_logging(
        spark, table_path(data_dir, "model_files"), registry_path
    )
    runs = (
        Registry(spark, registry_path)
        .runs.read()
        .withColumnRenamed("model_type", "artifact")
    )
    join_keys = ["training_id", "artifact"]
    return report.join(
        runs.select(*join_keys, "run_name", "run_id", "artifact_uri"), join_keys, "left"
    )


def log_region_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the saved models' test scores and read them back from the run log."""
    registry = initialize_registry(spark, data_dir)
    feature_paths = write_temp_feature_sets(spark, data_dir)
    output = create_scratch_folder(spark, "evaluation")
    log_scores(
        run_evaluation(spark, *feature_paths, data_dir, output),
        registry.location,
        "saved models",
    )
    metadata_columns = ["run_name", "model_type"]
    version_columns = ["seasonal_version", "trees_version"]
    scores = parse_final_scores(
        registry.runs.read(), REGION, *metadata_columns, *version_columns
    )
    return scores.select(
        REGION, "run_id", *metadata_columns, "region_mape", *version_columns
    )


def initialize_registry(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> Registry:
    """Create a registry seeded with the model versions in ``data_dir``."""
    registry = Registry(spark, location or create_scratch_folder(spark, "registry"))
    registry.import_versions(read_table(spark, data_dir, "model_versions"))
    return registry


def _read_added_versions(registry: Registry) -> DataFrame:
    runs = registry.runs.read().withColumnRenamed("model_type", "kind")
    return registry.versions.read().join(runs, ["run_id", "training_id"])


def _artifact_run_id() -> Column:
    return stable_id(F.lit("log"), "training_id", "artifact")
