"""DuckDB SQL equivalents of the ``extraction`` plans."""

from curbcast.plans.shared_sql import (
    TRIP_COUNTS,
    build_smoothing_ctes,
    build_series_cte,
)

REFRESH_REGION_SERIES = f"""
WITH RECURSIVE {TRIP_COUNTS}, {build_series_cte("trip_counts")}, {build_smoothing_ctes()}
SELECT region, t AS tpep_pickup_datetime, y AS total_pickups, avg_pickups, a AS best_alpha
FROM smoothed"""
