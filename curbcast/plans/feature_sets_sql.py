"""DuckDB SQL equivalents of the ``feature_sets`` plans."""

from curbcast.plans.shared_sql import (
    CUTOFF,
    FEATURE_SETS,
    SERIES,
    WINDOW_COLUMNS,
    build_smoothing_ctes,
    build_series_cte,
    build_window_cte,
)

BUILD_FEATURE_SETS = f"WITH RECURSIVE {SERIES}, {FEATURE_SETS} FROM feature_sets"

CAUSAL_FEATURE_SETS = f"""
WITH RECURSIVE {SERIES}, {build_smoothing_ctes("previous", f"t < {CUTOFF}")}, {build_window_cte(shift=1)}
SELECT region, tpep_pickup_datetime, if(t < {CUTOFF}, 'train', 'test') AS split, total_pickups,
    avg_pickups, day_of_week, {WINDOW_COLUMNS}
FROM windowed WHERE n > 6"""

EVENT_DEMAND_FEATURES = f"""
WITH event_counts AS (
    SELECT event_type AS region, time_bucket(INTERVAL 15 MINUTE, ts) AS tpep_pickup_datetime,
        count(*) AS total_pickups
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
{build_series_cte("event_counts")}, {build_window_cte("series")}
SELECT region AS event_type, t AS bucket_start, y AS event_count, {WINDOW_COLUMNS}
FROM windowed WHERE n > 5"""

FEATURE_TARGET_CORRELATION = f"""
WITH RECURSIVE {SERIES}, {FEATURE_SETS},
pairs AS (
    UNPIVOT (FROM feature_sets WHERE split = 'train')
    ON avg_pickups, day_of_week, {WINDOW_COLUMNS} INTO NAME feature VALUE x)
SELECT region, feature, count(*) AS train_rows,
    CASE WHEN least(max(x) - min(x), max(total_pickups) - min(total_pickups)) >= 1e-5
        THEN corr(x, total_pickups) END AS correlation
FROM pairs GROUP BY region, feature"""
