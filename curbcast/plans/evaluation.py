"""The evaluation stage and batch inference with saved models."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import (
    HOUR,
    PICKUPS,
    PREDICTION,
    REGION,
    SEASONAL_TREND,
    SPLIT,
    TIME,
)
from curbcast.functions.clock import (
    floor_hour,
    first_slot_at_or_after,
    time_to_slot,
    slot_to_time,
)
from curbcast.functions.names import MODEL_KINDS
from curbcast.operators.features import (
    WARM_UP,
    build_feature_rows,
    count_feature_rows_in_months,
)
from curbcast.operators.hybrid import STANDARD
from curbcast.operators.models import USED_BLOCKS, used_blocks
from curbcast.operators.ordering import with_rank
from curbcast.operators.rollout import forecast_ahead
from curbcast.operators.scoring import macro_mape, score_predictions
from curbcast.operators.seasonal import with_components
from curbcast.operators.series import spans
from curbcast.operators.splits import (
    CUTOFF,
    TEST,
    TEST_MONTHS,
    TRAIN_MONTHS,
    filter_split,
    count_split_rows,
)
from curbcast.operators.tails import build_latest_features, series_tails
from curbcast.plans.feature_sets import read_feature_sets, write_temp_feature_sets
from curbcast.sources.model_store import load_models, load_pairs
from curbcast.sources.scratch import materialize, create_scratch_folder
from curbcast.sources.stored import StoredTable, publish
from curbcast.sources.tables import read_table

log = logging.getLogger(__name__)

HOURS_AHEAD = 24
STEPS_AHEAD = 96


def run_evaluation(
    spark: SparkSession, train: str, test: str, models: str, output: str
) -> DataFrame:
    """Evaluate every region that has train rows, test rows and both models, and return the scores.

    Writes the scores to ``output/scores``, a CSV ranking by ascending MAPE to ``output/ranking``,
    and the ineligible regions with their skip reasons to ``output/skipped``.
    """
    feature_sets = read_feature_sets(spark, train, test)
    split_counts = count_split_rows(feature_sets, used_blocks(F.col(SPLIT) == TEST))
    eligibility = materialize(check_evaluation_eligibility(split_counts, models))
    skipped_table = StoredTable(spark, f"{output}/skipped")
    if skipped_count := skipped_table.replace(
        eligibility.select(REGION, "skipped_for").dropna()
    ):
        log.warning(
            "%d regions are not scored; see %s", skipped_count, skipped_table.location
        )

    eligible_regions = eligibility.filter(F.col("skipped_for").isNull())
    saved_pairs = load_pairs(spark, models, as_stored=True)
    eligible_pairs = saved_pairs.join(
        eligible_regions.select(REGION, USED_BLOCKS), REGION
    )
    predictions = STANDARD.predict(filter_split(feature_sets, TEST), eligible_pairs)
    observation = Observation()
    scores = score_predictions(predictions, REGION).observe(
        observation, F.avg("mape").alias("mape")
    )
    scores = publish(scores, f"{output}/scores")
    publish(
        scores.select(REGION, "mape").orderBy("mape", REGION),
        f"{output}/ranking",
        "csv",
    )
    log.info("mean MAPE over the scored regions: %s", observation.get["mape"])
    return scores


def check_evaluation_eligibility(split_counts: DataFrame, models: str) -> DataFrame:
    """Return row counts, model flags and any skip reason for each region with rows or a model."""
    eligibility = split_counts
    for kind in MODEL_KINDS:
        model_regions = load_models(split_counts.sparkSession, models, kind).select(
            REGION
        )
        eligibility = eligibility.join(
            model_regions.withColumn(f"has_{kind}", F.lit(True)), REGION, "full"
        )
    skip_reason = (
        F.when(F.col("train_rows") == 0, "no train rows")
        .when(F.col("test_rows") == 0, "no test rows")
        .when(~F.col("has_seasonal"), "no seasonal model")
        .when(~F.col("has_trees"), "no trees")
    )
    return eligibility.fillna(0).fillna(False).withColumn("skipped_for", skip_reason)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the test MAPE of their saved models and add the macro-averaged MAPE."""
    feature_paths = write_temp_feature_sets(spark, data_dir)
    output = create_scratch_folder(spark, "evaluation")
    scores = run_evaluation(spark, *feature_paths, data_dir, output).select(
        REGION, "test_rows", "mape"
    )
    average_mape = F.lit(macro_mape(scores)).cast("double")
    return with_rank(scores, "mape_rank", "mape", REGION).withColumn(
        "average_mape", average_mape
    )


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trainable and scorable regions, deriving row counts from their time ranges alone."""
    rows_before_cutoff = (
        F.least(F.col("last_slot") + 1, F.lit(first_slot_at_or_after(CUTOFF)))
        - F.col("first_slot")
        - WARM_UP
    )
    split_counts = spans(read_table(spark, data_dir, "region_demand")).select(
        REGION,
        count_feature_rows_in_months(TRAIN_MONTHS).alias("train_rows"),
        count_feature_rows_in_months(TEST_MONTHS).alias("test_rows"),
        F.greatest(rows_before_cutoff, F.lit(0)).alias("rows_before_cutoff"),
    )
    eligibility_flags = {
        "trainable": F.least("train_rows", "test_rows") > 0,
        "scorable": F.col("skipped_for").isNull(),
    }
    return (
        check_evaluation_eligibility(split_counts, data_dir)
        .withColumns(eligibility_flags)
        .drop("skipped_for")
    )


def predict_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved models' predictions for every feature row and return the written table."""
    features = materialize(
        build_feature_rows(read_table(spark, data_dir, "region_demand"))
    )
    predictions = STANDARD.predict(features, load_pairs(spark, data_dir))
    output_df = predictions.select(REGION, TIME, PICKUPS, SEASONAL_TREND, PREDICTION)
    return publish(output_df, create_scratch_folder(spark, "predictions"))


def predict_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved seasonal model's components for its observed hours and the next day."""
    counts = read_table(spark, data_dir, "region_demand")
    observed_hours = counts.select(REGION, floor_hour(TIME).alias(HOUR)).distinct()
    first_hour, last_hour = (
        slot_to_time(time_to_slot(F.max(TIME), 60) + n, 60) for n in (1, HOURS_AHEAD)
    )
    next_day = F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))
    future_hours = counts.groupBy(REGION).agg(next_day.alias(HOUR))
    hours = observed_hours.withColumn("is_future", F.lit(False)).unionByName(
        future_hours.withColumns({HOUR: F.explode(HOUR), "is_future": F.lit(True)})
    )
    return with_components(hours, read_table(spark, data_dir, "seasonal_models"))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast 96 steps of 15 minutes after each region's last observation."""
    tails = materialize(series_tails(read_table(spark, data_dir, "region_demand")))
    return forecast_ahead(
        build_latest_features(tails), load_pairs(spark, data_dir), STEPS_AHEAD
    )
