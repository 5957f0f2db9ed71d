"""Explicit schemas as DDL strings. This package never infers a schema from data."""

TRIPS = """
    source_file STRING, vendor_code STRING,
    tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ,
    passenger_count INT, trip_distance DOUBLE,
    pickup_longitude DOUBLE, pickup_latitude DOUBLE, store_and_fwd_flag STRING,
    dropoff_longitude DOUBLE, dropoff_latitude DOUBLE, payment_type INT, fare_amount DOUBLE
"""
TRIP_MEASURES = """
    tpep_pickup_datetime TIMESTAMP_NTZ, trip_distance DOUBLE,
    pickup_longitude DOUBLE, pickup_latitude DOUBLE,
    dropoff_longitude DOUBLE, dropoff_latitude DOUBLE, fare_amount DOUBLE
"""
TRIP_LINES = "file_name STRING, line_no BIGINT, line_text STRING"
PICKUPS = "tpep_pickup_datetime TIMESTAMP_NTZ, pickup_longitude DOUBLE, pickup_latitude DOUBLE"
EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"

SCALER = """
    longitude_mean DOUBLE, latitude_mean DOUBLE, longitude_scale DOUBLE, latitude_scale DOUBLE
"""
REGION_CENTRES = """
    region BIGINT, centre_longitude DOUBLE, centre_latitude DOUBLE,
    longitude_scale DOUBLE, latitude_scale DOUBLE
"""

REGION_DEMAND = (
    "region BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, total_pickups BIGINT"
)
SMOOTHED_SERIES = f"{REGION_DEMAND}, avg_pickups DOUBLE"
FEATURE_SET = """
    region BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, total_pickups BIGINT, avg_pickups DOUBLE,
    day_of_week INT, month INT, lag_1 DOUBLE, lag_2 DOUBLE, lag_3 DOUBLE, lag_4 DOUBLE,
    rolling_mean_3 DOUBLE, rolling_std_3 DOUBLE, rolling_mean_6 DOUBLE, rolling_std_6 DOUBLE
"""
ISSUED_FORECASTS = (
    "region BIGINT, ds TIMESTAMP_NTZ, yhat DOUBLE, issued_at TIMESTAMP_NTZ"
)

TUNED_PARAMS = "line_no BIGINT, region BIGINT, best_params STRING"
SEASONAL_MODEL = """
    origin TIMESTAMP_NTZ, intercept DOUBLE, slope DOUBLE,
    changepoints ARRAY<STRUCT<at_day: DOUBLE, slope_change: DOUBLE>>,
    terms ARRAY<STRUCT<period_days: DOUBLE, harmonic: INT, sin_weight: DOUBLE, cos_weight: DOUBLE>>
"""
TREE_MODEL = """
    base_score DOUBLE,
    trees ARRAY<ARRAY<STRUCT<
        feature: STRING, threshold: DOUBLE, left_node: INT, right_node: INT, leaf_value: DOUBLE>>>
"""
PACKED_TREE_MODEL = "base_score DOUBLE, trees BINARY"

MODEL_FILES = (
    "training_id BIGINT, file_name STRING, size_bytes BIGINT, saved_at TIMESTAMP_NTZ"
)
MODEL_VERSIONS = """
    model_name STRING, model_version BIGINT, run_id STRING, model_id STRING, status STRING,
    creation_timestamp BIGINT
"""
TRACKING_RUNS = """
    run_id STRING, run_name STRING, region BIGINT, model_type STRING, status STRING,
    lifecycle_stage STRING, start_time BIGINT, end_time BIGINT, metric_text STRING
"""

# The standard tables of a data folder, each stored there as NAME.parquet.
TABLES = {
    "trips": TRIPS,
    "trip_lines": TRIP_LINES,
    "events": EVENTS,
    "region_centres": REGION_CENTRES,
    "region_demand": REGION_DEMAND,
    "issued_forecasts": ISSUED_FORECASTS,
    "tuned_params": TUNED_PARAMS,
    "seasonal_models": f"region BIGINT, {SEASONAL_MODEL}",
    "tree_models": f"region BIGINT, {TREE_MODEL}",
    "model_files": MODEL_FILES,
    "model_versions": MODEL_VERSIONS,
    "tracking_runs": TRACKING_RUNS,
    "trip_feed": f"arrived_at TIMESTAMP_NTZ, {TRIP_MEASURES}",
    "demand_feed": f"{REGION_DEMAND}, arrived_at TIMESTAMP_NTZ",
}
