"""DuckDB SQL equivalents of the ``demand`` jobs' final results, computed over the full tables."""

from curbcast.plans.shared_sql import (
    FAST_LEVELS,
    SERIES,
    WINDOW_COLUMNS,
    build_predictions_cte,
    build_window_cte,
)

_LAST_ROWS = f"""{SERIES}, {FAST_LEVELS}, {build_window_cte()},
last_rows AS (FROM windowed QUALIFY n = max(n) OVER (PARTITION BY region))"""

STREAM_REGION_FEATURES = f"""
WITH RECURSIVE {_LAST_ROWS}
SELECT region, tpep_pickup_datetime, total_pickups, avg_pickups, {WINDOW_COLUMNS} FROM last_rows"""

STREAM_NEXT_FORECAST = f"""
WITH RECURSIVE {_LAST_ROWS},
next_rows AS (
    SELECT region, t + INTERVAL 15 MINUTE AS tpep_pickup_datetime, avg_pickups,
        isodow(t + INTERVAL 15 MINUTE) - 1 AS day_of_week,
        y AS lag_1, l.lag_1 AS lag_2, l.lag_2 AS lag_3, l.lag_3 AS lag_4,
        rolling_mean_3, rolling_std_3, rolling_mean_6, rolling_std_6
    FROM last_rows l WHERE n >= 6),
{build_predictions_cte("next_rows")}
SELECT region, tpep_pickup_datetime, seasonal_trend, prediction FROM predictions"""

STREAM_FEED_GAPS = f"""
WITH {SERIES},
absent AS (
    SELECT *, n - row_number() OVER (PARTITION BY region ORDER BY t) AS run
    FROM series WHERE recorded IS NULL)
SELECT region, min(t) AS first_missing, max(t) AS last_missing, count(*) AS buckets
FROM absent GROUP BY region, run"""
