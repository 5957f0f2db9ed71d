"""DuckDB SQL equivalents of the ``region_upkeep`` plans."""

from curbcast.plans.shared_sql import ASSIGNED_TRIPS, SQUARED_DISTANCE, VALID_TRIPS

_Z_SCORE = "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1)"

STANDARDIZE_PICKUPS = f"""
WITH {VALID_TRIPS}
SELECT tpep_pickup_datetime, pickup_longitude, pickup_latitude,
    {_Z_SCORE.format("pickup_longitude")} AS scaled_longitude,
    {_Z_SCORE.format("pickup_latitude")} AS scaled_latitude
FROM valid"""

ASSIGN_REGIONS = f"""
WITH {ASSIGNED_TRIPS}
SELECT tpep_pickup_datetime, pickup_longitude, pickup_latitude, region FROM assigned"""

_ITERATIONS = ",".join(f"""
joined_{step} AS (
    SELECT pickup_longitude, pickup_latitude, min(({SQUARED_DISTANCE}, region))[2] AS region
    FROM points, centres_{step - 1} GROUP BY ALL),
centres_{step} AS MATERIALIZED (
    SELECT region, coalesce(avg(pickup_longitude), any_value(centre_longitude)) AS centre_longitude,
        coalesce(avg(pickup_latitude), any_value(centre_latitude)) AS centre_latitude,
        longitude_scale, latitude_scale, count(pickup_longitude) AS trips
    FROM centres_{step - 1}
    LEFT JOIN (valid JOIN joined_{step} USING (pickup_longitude, pickup_latitude)) USING (region)
    GROUP BY region, longitude_scale, latitude_scale)""" for step in range(1, 11))

REFINE_REGION_CENTRES = f"""
WITH {VALID_TRIPS},
points AS (SELECT DISTINCT pickup_longitude, pickup_latitude FROM valid),
centres_0 AS (FROM region_centres), {_ITERATIONS}
SELECT region, centre_longitude, centre_latitude, trips FROM centres_10"""

REGION_DRIFT_BY_MONTH = f"""
WITH {ASSIGNED_TRIPS},
months AS (
    SELECT region, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
        avg(squared_distance) AS mean_squared_distance,
        avg(pickup_longitude) AS pickup_longitude, avg(pickup_latitude) AS pickup_latitude
    FROM assigned WHERE tpep_pickup_datetime IS NOT NULL GROUP BY region, pickup_month)
SELECT region, pickup_month, trips, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share,
    mean_squared_distance, sqrt({SQUARED_DISTANCE}) AS drift
FROM months JOIN region_centres USING (region)"""
