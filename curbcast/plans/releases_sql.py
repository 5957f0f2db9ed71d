"""DuckDB SQL equivalents of the ``releases`` plans."""

from curbcast.plans.shared_sql import FEATURE_SETS, SERIES, build_predictions_cte

_NEXT_VERSION = """step + coalesce((SELECT max(model_version) FROM model_versions
    WHERE model_name = '{0}_region_' || region), 0) AS {0}_version"""

ROLL_BACK_MODELS = f"""
WITH RECURSIVE {SERIES}, {FEATURE_SETS}, {build_predictions_cte("feature_sets")},
errors AS (
    SELECT region, total_pickups, total_pickups - prediction AS error,
        month(tpep_pickup_datetime) = 3 AS is_test
    FROM predictions),
shifts AS (SELECT region, avg(error) AS shift FROM errors WHERE NOT is_test GROUP BY region),
compared AS (
    SELECT region, shift, avg(abs(error) / total_pickups) AS before,
        avg(abs(error - shift) / total_pickups) AS after
    FROM errors JOIN shifts USING (region) WHERE is_test GROUP BY region, shift)
SELECT region, release_name, {_NEXT_VERSION.format("seasonal")}, {_NEXT_VERSION.format("trees")},
    base_score + if(step = 1, 0, shift) AS base_score, if(step = 1, before, after) AS mape,
    (after - before > 1e-9) = (step = 1) AS in_service
FROM compared JOIN tree_models USING (region),
    (VALUES (1, 'saved'), (2, 'recalibrated')) AS releases(step, release_name)"""
