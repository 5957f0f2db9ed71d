"""DuckDB SQL equivalent of the ``closing`` results."""

from curbcast.plans.shared_sql import ASSIGNED_TRIPS

STREAM_BUCKETS_BY_ARRIVAL = f"""
WITH trips AS (FROM trip_feed), {ASSIGNED_TRIPS},
placed AS (
    SELECT region, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS t,
        time_bucket(INTERVAL 15 MINUTE, arrived_at - INTERVAL 2 HOUR) AS frontier
    FROM assigned),
span AS (SELECT min(frontier) AS first, max(frontier) AS last FROM placed),
counted AS (
    SELECT region, t, t >= frontier AS is_timely FROM placed WHERE t IS NOT NULL
    UNION ALL
    SELECT region, unnest(range(first, last, INTERVAL 15 MINUTE)), NULL FROM region_centres, span)
SELECT region, t AS tpep_pickup_datetime, count(*) FILTER (is_timely) AS total_pickups,
    count(*) FILTER (NOT is_timely) AS late_trips, t < (SELECT last FROM span) AS is_closed
FROM counted GROUP BY region, t"""
