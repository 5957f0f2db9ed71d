"""DuckDB reference queries for ``series_reports``."""

from curbcast.plans.shared_sql import SERIES

_RAW_SERIES = f"{SERIES}, unfilled AS (SELECT region, t, n, coalesce(recorded, 0) AS c FROM series)"

SERIES_COVERAGE = f"""
WITH {SERIES},
empties AS (
    SELECT region, n - row_number() OVER (PARTITION BY region ORDER BY t) AS run
    FROM series WHERE coalesce(recorded, 0) = 0),
runs AS (SELECT region, count(*) AS length FROM empties GROUP BY region, run)
SELECT region, min(t) AS first_bucket, max(t) AS last_bucket, count(*) AS buckets,
    count(*) - count(recorded) AS absent, count(*) FILTER (recorded = 0) AS zeros,
    (SELECT coalesce(max(length), 0) FROM runs WHERE region = series.region) AS longest_empty_run,
    sum(recorded)::BIGINT AS pickups, (sum(y) - sum(recorded)) / sum(y) AS invented_share
FROM series GROUP BY region"""

WEEKLY_DEMAND_PROFILE = f"""
WITH {_RAW_SERIES}, means AS (SELECT region, avg(c) AS overall FROM unfilled GROUP BY region)
SELECT region, (isodow(t) - 1)::INT AS day_of_week, hour(t)::INT AS hour_of_day,
    count(*) AS buckets, avg(c) AS mean_pickups, max(c) AS max_pickups,
    avg(c) / nullif(overall, 0) AS relative_demand
FROM unfilled JOIN means USING (region) GROUP BY region, day_of_week, hour_of_day, overall"""

DEMAND_SPIKES = f"""
WITH {_RAW_SERIES},
sums AS (
    SELECT *, sum(c) OVER w AS total, sum(c::HUGEINT * c) OVER w AS squares FROM unfilled
    WINDOW w AS (PARTITION BY region ORDER BY t ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)),
spikes AS (
    SELECT *, n - row_number() OVER (PARTITION BY region ORDER BY t) AS run FROM sums
    WHERE n > 6 AND 6 * c > total
        AND 5 * (6 * c - total) * (6 * c - total) > 54 * (6 * squares - total * total))
SELECT region, min(t) AS first_bucket, max(t) AS last_bucket, count(*) AS buckets,
    max(c) AS peak_pickups, arg_min(total, t) / 6 AS baseline
FROM spikes GROUP BY region, run"""

STUCK_COUNTERS = f"""
WITH {_RAW_SERIES},
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY region, c ORDER BY t) AS run
    FROM unfilled WHERE c > 0)
SELECT region, min(t) AS first_bucket, max(t) AS last_bucket, count(*) AS buckets,
    c AS total_pickups
FROM runs GROUP BY region, c, run HAVING buckets >= 8"""

DEMAND_AUTOCORRELATION = f"""
WITH {SERIES},
wanted AS (SELECT region, n, y, unnest([1, 2, 3, 4, 96, 672]) AS lag_rows FROM series)
SELECT w.region, lag_rows, count(e.y) AS pairs, nullif(corr(w.y, e.y), 'NaN') AS correlation
FROM wanted w LEFT JOIN series e ON e.region = w.region AND e.n = w.n - lag_rows GROUP BY ALL"""

DEMAND_QUANTILES = f"""
WITH {_RAW_SERIES},
sorted AS (
    SELECT region, count(*) AS buckets, list(c ORDER BY c) AS v FROM unfilled GROUP BY region)
SELECT region, buckets, v[(50 * buckets + 99) // 100] AS p50, v[(90 * buckets + 99) // 100] AS p90,
    v[(99 * buckets + 99) // 100] AS p99, v[-1] AS max_pickups
FROM sorted"""

BUSIEST_REGIONS_BY_HOUR = """
WITH hours AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS ds, region,
        sum(total_pickups)::BIGINT AS pickups
    FROM region_demand GROUP BY ALL HAVING pickups > 0)
SELECT ds, row_number() OVER (PARTITION BY ds ORDER BY pickups DESC, region)::INT AS demand_rank,
    region, pickups, pickups / sum(pickups) OVER (PARTITION BY ds) AS share
FROM hours QUALIFY demand_rank <= 5"""
