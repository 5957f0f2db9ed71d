"""DuckDB reference queries for ``trip_reports``."""

from curbcast.plans.shared_sql import (
    IS_VALID_DISTANCE,
    IS_VALID_FARE,
    IN_AREA,
    IS_VALID,
    TRIP_COUNTS,
    VALID_TRIPS,
    build_series_cte,
)

AUDIT_TRIP_REJECTIONS = f"""
SELECT source_file, count(*) AS trips,
    count(*) FILTER (({IN_AREA.format("pickup")}) IS NOT true) AS bad_pickup,
    count(*) FILTER (({IN_AREA.format("dropoff")}) IS NOT true) AS bad_dropoff,
    count(*) FILTER (({IS_VALID_FARE}) IS NOT true) AS bad_fare,
    count(*) FILTER (({IS_VALID_DISTANCE}) IS NOT true) AS bad_distance,
    count(*) FILTER ({IS_VALID}) AS kept,
    count(*) FILTER ({IS_VALID} AND tpep_pickup_datetime IS NULL) AS kept_without_time
FROM trips GROUP BY source_file"""

PROFILE_TRIP_DELIVERIES = """
SELECT source_file, coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month,
    count(*) AS trips, count(*) - count(DISTINCT trip) AS repeated,
    count(*) FILTER (store_and_fwd_flag = 'Y') AS sent_late,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM trips trip GROUP BY source_file, pickup_month"""

STAGE_ROW_COUNTS = f"""
WITH {TRIP_COUNTS}, {build_series_cte("trip_counts")}
SELECT 'raw' AS stage, count(*) AS row_count FROM trips
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'timed', count(tpep_pickup_datetime) FROM valid
UNION ALL SELECT 'buckets', count(*) FROM trip_counts
UNION ALL SELECT 'series', count(*) FROM series SEMI JOIN (FROM series WHERE n = 2) USING (region)
UNION ALL SELECT 'features', count(*) FROM series WHERE n > 5
UNION ALL SELECT 'train', count(*) FROM series WHERE n > 5 AND month(t) <= 2
UNION ALL SELECT 'test', count(*) FROM series WHERE n > 5 AND month(t) = 3"""

PICKUP_DENSITY_GRID = f"""
WITH {VALID_TRIPS},
cells AS (
    SELECT floor(pickup_longitude * 200)::BIGINT AS cell_x,
        floor(pickup_latitude * 200)::BIGINT AS cell_y,
        hour(tpep_pickup_datetime)::INT AS hour_of_day, count(*) AS pickups
    FROM valid WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT *, pickups / sum(pickups) OVER (PARTITION BY hour_of_day) AS share FROM cells"""

PICKUP_HOTSPOTS = f"""
WITH {VALID_TRIPS},
cells AS (
    SELECT floor(pickup_longitude * 500)::BIGINT AS cell_x,
        floor(pickup_latitude * 500)::BIGINT AS cell_y,
        count(*) AS pickups, (SELECT count(*) FROM valid) AS valid_trips
    FROM valid GROUP BY cell_x, cell_y)
FROM cells WHERE pickups >= 0.001 * valid_trips"""
