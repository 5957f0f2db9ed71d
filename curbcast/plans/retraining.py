"""Update a model store incrementally by retraining only the regions whose inputs have changed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LEVEL, PICKUPS, REGION, SPLIT, TIME
from curbcast.functions.clock import wall_clock
from curbcast.operators.features import WINDOW_FEATURES
from curbcast.operators.hybrid import STANDARD
from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.scoring import compute_mae_by_region
from curbcast.operators.splits import TRAIN, filter_split
from curbcast.operators.tree_params import PARAM_NAMES
from curbcast.parameters import DEFAULTS, Parameters
from curbcast.plans.feature_sets import (
    read_feature_sets,
    run_features,
    get_feature_set_paths,
)
from curbcast.plans.training import fit_pairs, publish_roster
from curbcast.sources import schemas
from curbcast.sources.model_store import ModelStore, new_training_id
from curbcast.sources.scratch import materialize
from curbcast.sources.stored import StoredTable, publish
from curbcast.sources.tables import read_input

log = logging.getLogger(__name__)

SKIPPED = "skipped"
KEPT = "kept"
TRAINED = "trained"

# Every earlier count slightly affects the smoothed level, so ignore differences up to this size.
LEVEL_TOLERANCE = 1e-6

_FINGERPRINT_SCHEMA = f"""
    {REGION} BIGINT, {TIME} TIMESTAMP_NTZ, digest BIGINT, {LEVEL} DOUBLE,
    training_id BIGINT, fits INT
"""


def run_retraining(
    spark: SparkSession,
    counts_path: str,
    tuned_params_path: str,
    models: str,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Retrain the regions whose data or parameters have changed since their stored models were fit.

    Input fingerprints are stored at ``models/basis`` and feature sets at ``models/sets``. Returns
    each region's ``action`` and cumulative ``fits`` count, also published at ``models/actions``.
    A region that can no longer be trained keeps any existing models.
    """
    run_features(
        spark, counts_path, f"{models}/sets", parameters, file_format="parquet"
    )
    feature_sets = read_feature_sets(spark, *get_feature_set_paths(models))
    store = ModelStore(spark, models)
    roster = publish_roster(feature_sets, tuned_params_path, models, parameters)
    trainable_regions = roster.filter(F.col("skipped_for").isNull())
    fingerprint_table = StoredTable(
        spark, f"{models}/basis", _FINGERPRINT_SCHEMA, partition=store.shard
    )
    stored_fingerprints = fingerprint_table.read()
    current_fingerprints = _compute_fingerprints(
        feature_sets, trainable_regions, parameters
    )

    # Ignore stale fingerprints whose models were never saved or have since been replaced.
    valid_fingerprints = stored_fingerprints.join(
        broadcast_if_small(store.trainings()), [REGION, "training_id"]
    )
    changed_regions = _find_changed_regions(
        valid_fingerprints, current_fingerprints
    ).withColumn("is_changed", F.lit(True))
    previous_fit_counts = stored_fingerprints.groupBy(REGION).agg(
        F.max("fits").alias("fits")
    )
    action = F.when(F.col("skipped_for").isNotNull(), SKIPPED).when(
        F.col("is_changed"), TRAINED
    )
    fit_count = F.zeroifnull("fits") + (action.eqNullSafe(TRAINED)).cast("int")
    actions = roster.join(changed_regions, REGION, "left").join(
        previous_fit_counts, REGION, "left"
    )
    actions = materialize(
        actions.withColumns({"action": action.otherwise(KEPT), "fits": fit_count})
    )

    regions_to_train = actions.filter(F.col("action") == TRAINED)
    if region_count := regions_to_train.count():
        training_id = new_training_id()
        regions = broadcast_if_small(regions_to_train.select(REGION, "fits"))
        pairs = fit_pairs(
            feature_sets.join(regions, REGION, "left_semi"),
            regions_to_train,
            parameters,
        )
        store.save(pairs, training_id=training_id)
        updated_fingerprints = current_fingerprints.join(regions, REGION).withColumn(
            "training_id", F.lit(training_id)
        )
        fingerprint_table.upsert(updated_fingerprints, [REGION])
    log.info("%d regions trained; see %s/actions", region_count, models)
    all_regions = (
        read_input(spark, counts_path, schemas.REGION_DEMAND).select(REGION).distinct()
    )
    report = all_regions.join(actions, REGION, "left").fillna(
        {"action": SKIPPED, "fits": 0}
    )
    return publish(report.select(REGION, "action", "fits"), f"{models}/actions")


def compute_train_errors(spark: SparkSession, models: str) -> DataFrame:
    """Return the latest ``run_retraining`` actions with each stored model pair's training errors."""
    actions = StoredTable(spark, f"{models}/actions").read()
    trainable_regions = actions.filter(F.col("action") != SKIPPED)
    pairs = (
        ModelStore(spark, models)
        .pairs(as_stored=True)
        .join(trainable_regions, REGION, "left_semi")
    )
    train_features = filter_split(
        read_feature_sets(spark, *get_feature_set_paths(models)), TRAIN
    )
    return actions.join(
        compute_mae_by_region(STANDARD.predict(train_features, pairs), "train_rows"),
        REGION,
        "left",
    )


def _compute_fingerprints(
    feature_sets: DataFrame, trainable_regions: DataFrame, parameters: Parameters
) -> DataFrame:
    """Return the smoothed level and a hash of all other fit inputs for each row used in training."""
    is_before_cutoff = F.col(TIME) < wall_clock(parameters.cutoff)
    settings_hash = F.xxhash64(*PARAM_NAMES, F.lit(parameters.seed)).alias("settings")
    digest = F.xxhash64("settings", SPLIT, is_before_cutoff, PICKUPS, *WINDOW_FEATURES)
    return (
        feature_sets.filter(is_before_cutoff | (F.col(SPLIT) == TRAIN))
        .join(
            broadcast_if_small(trainable_regions.select(REGION, settings_hash)), REGION
        )
        .select(REGION, TIME, digest.alias("digest"), LEVEL)
    )


def _find_changed_regions(
    stored_fingerprints: DataFrame, current_fingerprints: DataFrame
) -> DataFrame:
    joined = stored_fingerprints.alias("old").join(
        current_fingerprints.alias("new"), [REGION, TIME], "full"
    )
    level_changed = (
        F.abs(F.col(f"old.{LEVEL}") - F.col(f"new.{LEVEL}")) > LEVEL_TOLERANCE
    )
    return (
        joined.filter(~F.expr("old.digest <=> new.digest") | level_changed)
        .select(REGION)
        .distinct()
    )
