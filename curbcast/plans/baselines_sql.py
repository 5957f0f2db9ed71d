"""DuckDB reference queries for ``baselines``."""

from curbcast.plans.shared_sql import CUTOFF, SERIES, build_smoothing_ctes

BASELINE_FORECAST_SCORES = f"""
WITH {SERIES},
wanted AS (
    SELECT region, n, y, unnest(['previous', 'yesterday', 'last_week']) AS baseline,
        unnest([1, 96, 672]) AS back
    FROM series WHERE t >= {CUTOFF})
SELECT w.region, baseline, count(*) AS scored_rows, avg(abs(w.y - e.y)) AS mae,
    avg(abs(w.y - e.y) / w.y) AS mape
FROM wanted w JOIN series e ON e.region = w.region AND e.n = w.n - back GROUP BY ALL"""

ONE_STEP_SMOOTHING = f"""
WITH RECURSIVE {SERIES}, {build_smoothing_ctes("previous", f"t < {CUTOFF}")},
errors AS (SELECT *, abs(y - avg_pickups) / y AS error, t >= {CUTOFF} AS is_test FROM smoothed)
SELECT region, a AS alpha, avg(error) FILTER (NOT is_test) AS train_mape,
    count(*) FILTER (is_test) AS test_rows, avg(error) FILTER (is_test) AS test_mape
FROM errors GROUP BY region, a"""
