"""Model error under serving conditions, as opposed to offline evaluation.

The evaluation stage uses features that leak the target and only predicts one step ahead. A served
model has neither advantage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, REGION, TIME
from curbcast.operators.features import build_feature_rows
from curbcast.operators.hybrid import STANDARD
from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.rollout import forecast_ahead
from curbcast.operators.scoring import score_predictions
from curbcast.operators.series import DEMAND, spans
from curbcast.operators.splits import TEST, filter_split, split_by_month
from curbcast.operators.tails import build_latest_features, series_tails
from curbcast.plans.evaluation import STEPS_AHEAD
from curbcast.plans.feature_sets import read_feature_sets, write_temp_feature_sets
from curbcast.plans.training import run_training
from curbcast.sources.model_store import load_pairs
from curbcast.sources.scratch import materialize, create_scratch_folder
from curbcast.sources.tables import read_table, table_path


def measure_target_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train new models and compare each region's reported test error with its serving error.

    ``served_mape`` scores the same models using only data available before each bucket starts.
    ``lag_mape`` scores a naive baseline that repeats the previous count.
    """
    feature_paths = write_temp_feature_sets(spark, data_dir)
    model_dir = create_scratch_folder(spark, "models")
    run_training(spark, *feature_paths, table_path(data_dir, "tuned_params"), model_dir)
    model_pairs = load_pairs(spark, model_dir, as_stored=True)

    def score_test_split(features: DataFrame) -> DataFrame:
        predictions = STANDARD.predict(filter_split(features, TEST), model_pairs)
        return score_predictions(predictions, REGION)

    causal_features = build_feature_rows(
        read_table(spark, data_dir, "region_demand"), causal=True
    )
    serving_scores = score_test_split(
        materialize(filter_split(split_by_month(causal_features), TEST))
    )
    return (
        score_test_split(read_feature_sets(spark, *feature_paths))
        .withColumnRenamed("mape", "reported_mape")
        .join(serving_scores.select(REGION, F.col("mape").alias("served_mape")), REGION)
        .select(REGION, "test_rows", "reported_mape", "served_mape", "lag_mape")
    )


def compute_horizon_errors(
    counts: DataFrame, model_pairs: DataFrame, steps: int = STEPS_AHEAD
) -> DataFrame:
    """Hold out each region's last ``steps`` buckets, forecast them, and score each step.

    ``lag_mape`` scores a naive baseline that repeats the last count before the holdout period.
    """
    cutoffs = spans(counts).filter(F.col("last_slot") - steps >= F.col("first_slot"))
    cutoffs = materialize(
        cutoffs.select(REGION, DEMAND.start(F.col("last_slot") - steps).alias("cut"))
    )
    counts_with_cutoff = counts.join(broadcast_if_small(cutoffs), REGION)

    # The cutoff may fall in a gap, so add a placeholder row to make the history end at the cutoff.
    cutoff_rows = cutoffs.withColumnRenamed("cut", TIME)
    history = counts_with_cutoff.filter(F.col(TIME) <= F.col("cut")).unionByName(
        cutoff_rows, allowMissingColumns=True
    )
    latest_features = materialize(
        build_latest_features(materialize(series_tails(history)))
    )
    forecasts_with_actuals = (
        forecast_ahead(latest_features, model_pairs, steps)
        .join(
            counts_with_cutoff.filter(F.col(TIME) > F.col("cut")),
            [REGION, TIME],
            "left",
        )
        .withColumn(PICKUPS, DEMAND.filled(F.col(PICKUPS)))
        .join(latest_features.select(REGION, F.col(PICKUPS).alias("lag_1")), REGION)
    )
    return score_predictions(forecasts_with_actuals, "step_no").withColumnRenamed(
        "test_rows", "regions"
    )


def forecast_horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved models' error at each step of a one-day recursive forecast."""
    return compute_horizon_errors(
        read_table(spark, data_dir, "region_demand"), load_pairs(spark, data_dir)
    )
