"""End-to-end pipeline entry point. Each stage reads upstream outputs from the working directory."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.functions.names import TREES
from curbcast.operators.regions import with_region
from curbcast.operators.splits import count_split_rows
from curbcast.parameters import DEFAULTS, Parameters, load_parameters
from curbcast.plans.evaluation import run_evaluation
from curbcast.plans.extraction import load_regions, run_extraction, run_refresh
from curbcast.plans.feature_sets import (
    read_feature_sets,
    run_features,
    get_feature_set_paths,
)
from curbcast.plans.ingestion import run_cleaning, run_ingestion
from curbcast.plans.registration import (
    log_saved_preprocessors,
    log_scores,
    register_store,
)
from curbcast.plans.stages import Stage, run_stages
from curbcast.plans.training import run_training
from curbcast.sources.model_store import ModelStore
from curbcast.sources.registry import Registry, with_ready_version
from curbcast.sources.scratch import create_scratch_folder
from curbcast.sources.stored import StoredTable
from curbcast.sources.tables import is_csv, table_path


def run_forecasting(
    spark: SparkSession,
    trips_path: str,
    tuned_params_path: str,
    folder: str,
    parameter_file: str | Path | None = None,
) -> dict[str, str]:
    """Run the pipeline from raw CSV or Parquet trips to registration and return stage statuses."""
    parameters = load_parameters(parameter_file)
    feature_paths = get_feature_set_paths(folder)
    models_path = f"{folder}/models"
    stages = [
        _build_ingestion_stage(spark, trips_path, folder, parameters),
        Stage(
            "extraction",
            partial(run_extraction, spark, f"{folder}/pickups", folder, parameter_file),
            settings=(parameters.region_count, parameters.seed, parameters.series),
        ),
        _features(spark, folder, parameters),
        Stage(
            "training",
            partial(
                run_training,
                spark,
                *feature_paths,
                tuned_params_path,
                models_path,
                parameters,
            ),
            inputs=[tuned_params_path],
            settings=(parameters.cutoff, parameters.seed),
        ),
        Stage(
            "evaluation",
            partial(run_evaluation, spark, *feature_paths, models_path, folder),
        ),
        Stage("registration", partial(_register_training, spark, folder)),
    ]
    return run_stages(spark, folder, stages)


def build_feature_stages(
    spark: SparkSession,
    trips_path: str,
    centres_path: str,
    folder: str,
    parameters: Parameters = DEFAULTS,
) -> list[Stage]:
    """Build the ingestion-to-features stages for ``run_stages``, reusing saved regions."""
    refresh_fn = partial(
        run_refresh, spark, f"{folder}/pickups", centres_path, folder, parameters.series
    )
    return [
        _build_ingestion_stage(spark, trips_path, folder, parameters),
        Stage(
            "extraction", refresh_fn, inputs=[centres_path], settings=parameters.series
        ),
        _features(spark, folder, parameters),
    ]


def summarize_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's centre, row counts, scores and model version for a completed run."""
    regions = load_regions(spark, f"{folder}/centres")
    pickups = StoredTable(spark, f"{folder}/pickups").read()
    trip_counts = (
        with_region(pickups, regions).groupBy(REGION).agg(F.count("*").alias("trips"))
    )
    split_counts = count_split_rows(
        read_feature_sets(spark, *get_feature_set_paths(folder))
    )
    scores = (
        StoredTable(spark, f"{folder}/scores").read().select(REGION, "mape", "lag_mape")
    )
    versions = Registry(spark, f"{folder}/registry").versions.read()
    return (
        regions.to_frame(spark)
        .select(REGION, "centre_longitude", "centre_latitude")
        .join(trip_counts, REGION, "left")
        .join(split_counts, REGION, "left")
        .fillna(0)
        .join(with_ready_version(scores, versions, TREES), REGION, "left")
        .withColumnRenamed("trees_version", "model_version")
    )


def forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the trips in ``data_dir`` and summarise the learned regions."""
    folder = create_scratch_folder(spark, "forecasting")
    trips_path = table_path(data_dir, "trips")
    tuned_params_path = table_path(data_dir, "tuned_params")
    run_forecasting(spark, trips_path, tuned_params_path, folder)
    return summarize_regions(spark, folder)


def _build_ingestion_stage(
    spark: SparkSession, trips_path: str, folder: str, parameters: Parameters
) -> Stage:
    ingest_fn = run_ingestion if is_csv(spark, trips_path) else run_cleaning
    run = partial(ingest_fn, spark, trips_path, folder, parameters.bounds)
    return Stage("ingestion", run, inputs=[trips_path], settings=parameters.bounds)


def _features(spark: SparkSession, folder: str, parameters: Parameters) -> Stage:
    def run() -> None:
        series_path = f"{folder}/series"
        features_path = f"{folder}/sets"
        run_features(
            spark,
            series_path,
            features_path,
            parameters,
            is_smoothed=True,
            file_format="parquet",
        )

    return Stage(
        "features", run, settings=(parameters.train_months, parameters.test_months)
    )


def _register_training(spark: SparkSession, folder: str) -> None:
    """Register the stored models and log their scores and preprocessors under one training ID."""
    models_path = f"{folder}/models"
    registry_path = f"{folder}/registry"
    training_id = ModelStore(spark, models_path).latest_training()
    register_store(spark, models_path, registry_path)
    log_scores(
        StoredTable(spark, f"{folder}/scores").read(),
        registry_path,
        f"training {training_id}",
    )
    log_saved_preprocessors(spark, folder, registry_path, training_id)
