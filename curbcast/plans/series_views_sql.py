"""DuckDB reference queries for ``series_views``."""

from curbcast.plans.shared_sql import LEVELS, SERIES, build_smoothing_ctes

FILL_SERIES_GAPS = f"""
WITH {SERIES}
SELECT region, t AS tpep_pickup_datetime, recorded IS NOT NULL AS present,
    coalesce(recorded, 0) AS recorded_pickups, y AS total_pickups
FROM series"""

HOURLY_DEMAND = f"""
WITH {SERIES}
SELECT region, date_trunc('hour', t) AS ds, sum(y)::BIGINT AS hourly_pickups, count(*) AS buckets
FROM series GROUP BY ALL"""

SMOOTH_DEMAND = f"""
WITH RECURSIVE {SERIES}, {LEVELS}
SELECT region, t AS tpep_pickup_datetime, y AS total_pickups,
    arg_min(s, a) AS slow_level, arg_max(s, a) AS fast_level
FROM levels GROUP BY ALL"""

SCORE_SMOOTHING_ALPHAS = f"""
WITH RECURSIVE {SERIES}, {build_smoothing_ctes()}
SELECT region, (scores.a * 20)::INT AS alpha_no, scores.a AS alpha, mape,
    scores.a = best.a AS is_best
FROM scores JOIN best USING (region)"""

REGION_SERIES_LOOKUP = f"""
WITH {SERIES}
SELECT region, t AS tpep_pickup_datetime, y AS total_pickups,
    coalesce(recorded, 0) = 0 AS substituted
FROM series WHERE region = (
    SELECT region FROM region_demand
    GROUP BY region ORDER BY sum(total_pickups) DESC, region LIMIT 1)"""

EXPORT_SERIES_BY_TIME = f"""
WITH {SERIES}
SELECT row_number() OVER (ORDER BY t, region) AS row_no, t AS tpep_pickup_datetime, region,
    y AS total_pickups
FROM series"""
