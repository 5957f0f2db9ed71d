"""Deploy and roll back registered model versions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, PREDICTION, REGION
from curbcast.operators.hybrid import STANDARD
from curbcast.operators.scoring import score_predictions
from curbcast.operators.splits import TEST, TRAIN, filter_split, count_split_rows
from curbcast.plans.feature_sets import read_feature_sets, write_temp_feature_sets
from curbcast.plans.registration import initialize_registry
from curbcast.sources.model_store import load_pairs, new_training_id
from curbcast.sources.registry import PAIR_VERSIONS, Registry
from curbcast.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maximum MAPE increase before a rollback; allows for floating-point noise from summation order.
ROLLBACK_TOLERANCE = 1e-9


def release(registry: Registry, pairs: DataFrame, training_id: int) -> DataFrame:
    """Register model pairs as new versions, deploy them, and return those versions.

    Registration is idempotent for a given ``training_id``.
    """
    registry.register_pairs(pairs.withColumn("training_id", F.lit(training_id)))
    versions = materialize(registry.versions_of(training_id))
    registry.serve(versions)
    return versions


def score_versions(
    registry: Registry, versions: DataFrame, features: DataFrame
) -> DataFrame:
    """Return each region's version pair with its ``base_score`` and its ``mape`` on ``features``."""
    pairs = materialize(registry.load_pairs(versions))
    scores = score_predictions(STANDARD.predict(features, pairs), REGION).select(
        REGION, "mape"
    )
    return materialize(
        pairs.select(REGION, *PAIR_VERSIONS, "base_score").join(scores, REGION)
    )


def roll_back_regressions(
    registry: Registry, previous: DataFrame, current: DataFrame
) -> int:
    """Restore the previous release where MAPE regressed and return the number of regions affected."""
    compared = previous.join(
        current.select(REGION, F.col("mape").alias("current_mape")), REGION
    )
    rollback_versions = materialize(
        compared.filter(F.col("current_mape") - F.col("mape") > ROLLBACK_TOLERANCE)
    )
    if rollback_count := rollback_versions.count():
        registry.serve(rollback_versions)
        log.warning(
            "%d regions are rolled back; see %s",
            rollback_count,
            registry.in_service.location,
        )
    return rollback_count


def recalibrated(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Correct each model pair's bias by adding its mean residual on ``features`` to ``base_score``."""
    mean_residual = F.avg(F.col(PICKUPS) - F.col(PREDICTION)).alias("error")
    region_residuals = (
        STANDARD.predict(features, pairs).groupBy(REGION).agg(mean_residual)
    )
    adjusted_base_score = F.col("base_score") + F.col("error")
    return (
        pairs.join(region_residuals, REGION)
        .withColumn("base_score", adjusted_base_score)
        .drop("error")
    )


def run_recalibration(
    spark: SparkSession, train_path: str, test_path: str, models: str, registry: str
) -> DataFrame:
    """Release the saved model pairs, then their recalibrated versions, and roll back regressions.

    Returns both releases for each region that has train and test rows, with an ``in_service`` flag.
    """
    feature_sets = read_feature_sets(spark, train_path, test_path)
    store = Registry(spark, registry)
    scorable_regions = count_split_rows(feature_sets).filter(
        "train_rows > 0 AND test_rows > 0"
    )
    saved_pairs = materialize(
        load_pairs(spark, models).join(scorable_regions, REGION, "left_semi")
    )
    releases = [
        release(store, pairs, new_training_id())
        for pairs in (
            saved_pairs,
            materialize(recalibrated(saved_pairs, filter_split(feature_sets, TRAIN))),
        )
    ]
    previous, current = (
        score_versions(store, versions, filter_split(feature_sets, TEST))
        for versions in releases
    )
    roll_back_regressions(store, previous, current)

    scored_releases = previous.withColumn("release_name", F.lit("saved")).unionByName(
        current.withColumn("release_name", F.lit("recalibrated"))
    )
    deployed_versions = store.in_service.read().withColumn("in_service", F.lit(True))
    return (
        scored_releases.join(deployed_versions, [REGION, *PAIR_VERSIONS], "left")
        .fillna({"in_service": False})
        .select(
            REGION, "release_name", *PAIR_VERSIONS, "base_score", "mape", "in_service"
        )
    )


def roll_back_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release each region's saved and recalibrated models, and report which remain deployed."""
    registry = initialize_registry(spark, data_dir, output)
    return run_recalibration(
        spark, *write_temp_feature_sets(spark, data_dir), data_dir, registry.location
    )
