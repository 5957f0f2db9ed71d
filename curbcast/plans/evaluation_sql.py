"""DuckDB SQL equivalents of the ``evaluation`` plans."""

from curbcast.plans.shared_sql import (
    CUTOFF,
    FEATURE_SETS,
    SERIES,
    build_predictions_cte,
    build_seasonal_cte,
)

EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {SERIES}, {FEATURE_SETS},
tested AS (
    FROM feature_sets
    WHERE split = 'test' AND region IN (SELECT region FROM feature_sets WHERE split = 'train')),
{build_predictions_cte("tested")},
regional AS (
    SELECT region, count(*) AS test_rows,
        avg(abs(total_pickups - prediction) / total_pickups) AS mape
    FROM predictions GROUP BY region)
SELECT *, row_number() OVER (ORDER BY mape, region) AS mape_rank, avg(mape) OVER () AS average_mape
FROM regional"""

PREDICT_SAVED_MODELS = f"""
WITH RECURSIVE {SERIES}, {FEATURE_SETS},
complete AS (FROM windowed WHERE n > 5), {build_predictions_cte("complete")}
SELECT region, tpep_pickup_datetime, total_pickups, seasonal_trend, prediction FROM predictions"""

TRAINING_ELIGIBILITY = f"""
WITH {SERIES},
regions AS (
    SELECT region FROM region_demand UNION SELECT region FROM seasonal_models
    UNION SELECT region FROM tree_models),
sizes AS (
    SELECT region, count(*) FILTER (n > 5 AND month(t) <= 2) AS train_rows,
        count(*) FILTER (n > 5 AND month(t) = 3) AS test_rows,
        count(*) FILTER (n > 5 AND t < {CUTOFF}) AS rows_before_cutoff,
        region IN (SELECT region FROM seasonal_models) AS has_seasonal,
        region IN (SELECT region FROM tree_models) AS has_trees
    FROM regions LEFT JOIN series USING (region) GROUP BY region)
SELECT *, train_rows > 0 AND test_rows > 0 AS trainable,
    trainable AND has_seasonal AND has_trees AS scorable
FROM sizes"""

PREDICT_SEASONAL = f"""
WITH observed AS (
    SELECT DISTINCT region, date_trunc('hour', tpep_pickup_datetime) AS ds FROM region_demand),
hours AS (
    SELECT region, ds, false AS is_future FROM observed
    UNION ALL
    SELECT region, max(ds) + to_hours(unnest(range(1, 25))), true FROM observed GROUP BY region),
{build_seasonal_cte("hours")}
FROM seasonal"""
