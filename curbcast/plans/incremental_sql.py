"""DuckDB SQL equivalents of the ``incremental`` plans, computed as a full refresh."""

from curbcast.plans.shared_sql import (
    ASSIGNED_TRIPS,
    FAST_LEVELS,
    SERIES,
    WINDOW_COLUMNS,
    build_window_cte,
)

MERGE_TRIP_DELIVERIES = f"""
WITH {ASSIGNED_TRIPS}
SELECT region, bucket AS tpep_pickup_datetime, count(*) AS total_pickups,
    count(DISTINCT source_file) AS deliveries, max(source_file) AS last_file
FROM assigned WHERE bucket IS NOT NULL GROUP BY region, bucket"""

EXTEND_FEATURE_TABLE = f"""
WITH RECURSIVE {SERIES}, {FAST_LEVELS}, {build_window_cte()}
SELECT w.region, t AS tpep_pickup_datetime, strftime(d.tpep_pickup_datetime, '%Y-%m') AS added_in,
    y AS total_pickups, avg_pickups, {WINDOW_COLUMNS}
FROM windowed w ASOF JOIN region_demand d ON d.region = w.region AND t <= d.tpep_pickup_datetime
WHERE n > 5"""
