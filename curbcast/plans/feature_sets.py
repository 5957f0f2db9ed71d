"""The feature stage: build the train and test sets from regional time series."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LEVEL, PICKUPS, REGION, SPLIT, TIME
from curbcast.functions.moments import correlation
from curbcast.operators.features import (
    MODEL_FEATURES,
    WINDOW_FEATURES,
    build_causal_features,
    build_feature_rows,
    build_features_from_smoothed,
    build_window_features,
)
from curbcast.operators.series import Series, count_by_bucket
from curbcast.operators.splits import TEST, TRAIN, filter_split, split_by_month
from curbcast.parameters import DEFAULTS, Parameters
from curbcast.sources import schemas
from curbcast.sources.scratch import create_scratch_folder
from curbcast.sources.stored import StoredTable
from curbcast.sources.tables import read_input, read_table, table_path

log = logging.getLogger(__name__)

# Treat a feature as constant if its range is below this; the variation is floating-point noise.
MIN_SPREAD = 1e-5


def run_features(
    spark: SparkSession,
    series_path: str,
    output: str,
    parameters: Parameters = DEFAULTS,
    *,
    is_smoothed: bool = False,
    file_format: str = "csv",
) -> dict[str, int]:
    """Write ``output/train`` and ``output/test`` in one operation and return their row counts.

    ``series_path`` points to raw counts, or to the extraction output if ``is_smoothed`` is set.
    """
    if is_smoothed:
        features = build_features_from_smoothed(
            read_input(spark, series_path, schemas.SMOOTHED_SERIES)
        )
    else:
        features = build_feature_rows(
            read_input(spark, series_path, schemas.REGION_DEMAND), parameters.series
        )
    feature_sets = split_by_month(
        features, parameters.train_months, parameters.test_months
    )
    table = StoredTable(spark, output, file_format=file_format)
    split_counts = table.replace_split(feature_sets, SPLIT, [TRAIN, TEST])
    log.info(
        "%d train rows and %d test rows at %s",
        split_counts[TRAIN],
        split_counts[TEST],
        output,
    )
    return split_counts


def read_feature_sets(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Read and union the train and test sets, labelling each row with its ``split``."""
    train_df, test_df = (
        read_input(spark, path, schemas.FEATURE_SET).withColumn(SPLIT, F.lit(split))
        for split, path in ((TRAIN, train_path), (TEST, test_path))
    )
    return train_df.unionByName(test_df).select(
        REGION, TIME, SPLIT, PICKUPS, LEVEL, "day_of_week", "month", *WINDOW_FEATURES
    )


def get_feature_set_paths(folder: str) -> tuple[str, str]:
    """Return the train and test set paths under a working directory."""
    return f"{folder}/sets/{TRAIN}", f"{folder}/sets/{TEST}"


def write_temp_feature_sets(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> tuple[str, str]:
    """Build features from the counts in ``data_dir`` and return the temporary train/test paths."""
    scratch_dir = create_scratch_folder(spark, "features")
    run_features(
        spark,
        table_path(data_dir, "region_demand"),
        scratch_dir,
        file_format=file_format,
    )
    return f"{scratch_dir}/{TRAIN}", f"{scratch_dir}/{TEST}"


def build_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard train and test sets to CSV and read them back."""
    return read_feature_sets(spark, *write_temp_feature_sets(spark, data_dir, "csv"))


def causal_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train and test features without target leakage."""
    features = build_causal_features(read_table(spark, data_dir, "region_demand"))
    return features.select(REGION, TIME, SPLIT, PICKUPS, *MODEL_FEATURES)


def build_event_features(
    events: DataFrame, key: str, time: str, minutes: int = 15
) -> DataFrame:
    """Compute counts, lags and rolling statistics per key and time bucket for any event log."""
    series = Series(key=key, time="bucket_start", value="event_count", minutes=minutes)
    event_times = events.select(
        key, F.col(time).cast("timestamp_ntz").alias(series.time)
    )
    return build_window_features(count_by_bucket(event_times, series), series)


def event_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window features per event type from the ``events`` table."""
    return build_event_features(
        read_table(spark, data_dir, "events"), key="event_type", time="ts"
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each standard feature with the pickup count on each region's train rows."""
    features = build_feature_rows(read_table(spark, data_dir, "region_demand"))
    correlations = [
        correlation(name, PICKUPS, MIN_SPREAD).alias(name) for name in MODEL_FEATURES
    ]
    return (
        filter_split(split_by_month(features), TRAIN)
        .groupBy(REGION)
        .agg(F.count("*").alias("train_rows"), *correlations)
        .unpivot([REGION, "train_rows"], MODEL_FEATURES, "feature", "correlation")
        .select(REGION, "feature", "train_rows", "correlation")
    )
