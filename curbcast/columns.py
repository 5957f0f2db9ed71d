"""Column names shared across modules."""

REGION = "region"
TIME = "tpep_pickup_datetime"
PICKUPS = "total_pickups"
LONGITUDE = "pickup_longitude"
LATITUDE = "pickup_latitude"
SOURCE_FILE = "source_file"
ARRIVED_AT = "arrived_at"

HOUR = "ds"
HOURLY_PICKUPS = "hourly_pickups"
LEVEL = "avg_pickups"
SEASONAL_TREND = "seasonal_trend"
PREDICTION = "prediction"
SPLIT = "split"
