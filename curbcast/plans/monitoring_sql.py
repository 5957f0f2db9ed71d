"""DuckDB SQL equivalents of the ``monitoring`` plans."""

from curbcast.plans.shared_sql import CUTOFF, LATEST_FORECASTS, SCORED_HOURS

ATTACH_HOURLY_FORECAST = f"""
WITH {LATEST_FORECASTS}
SELECT d.region, tpep_pickup_datetime, total_pickups,
    first_value(yhat IGNORE NULLS) OVER (
        PARTITION BY d.region, tpep_pickup_datetime < {CUTOFF} ORDER BY tpep_pickup_datetime
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS seasonal_trend,
    yhat IS NULL AND seasonal_trend IS NOT NULL AS backfilled
FROM region_demand d
LEFT JOIN latest f ON f.region = d.region AND ds = date_trunc('hour', tpep_pickup_datetime)"""

SCORE_ISSUED_FORECASTS = f"""
WITH {SCORED_HOURS},
regional AS (
    SELECT region, count(*) AS scored_hours, count(*) FILTER (actual = 0) AS zero_hours,
        avg(abs(actual - yhat)) AS mae,
        avg(abs(actual - yhat) / greatest(actual, pow(2, -52))) AS mape
    FROM scored GROUP BY region)
SELECT *, row_number() OVER (ORDER BY mape, region) AS mape_rank FROM regional"""

DAILY_FORECAST_ACCURACY = f"""
WITH {SCORED_HOURS},
regional AS (
    SELECT ds::DATE AS forecast_date, region, count(*) AS n,
        avg(abs(actual - yhat) / actual) AS mape
    FROM scored WHERE actual > 0 GROUP BY ALL)
SELECT forecast_date, count(*) AS regions, sum(n)::BIGINT AS scored_hours, avg(mape) AS macro_mape,
    sum(mape * n) / sum(n) AS pooled_mape, first(region ORDER BY mape DESC, region) AS worst_region,
    max(mape) AS worst_mape
FROM regional GROUP BY forecast_date"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {SCORED_HOURS}
SELECT greatest(floor((epoch_us(ds) - epoch_us(issued_at)) / 36e8), -1)::BIGINT AS lead_hours,
    count(*) AS forecasts, avg(yhat - actual) AS bias, avg(abs(yhat - actual)) AS mae,
    avg(abs(yhat - actual) / actual) AS mape
FROM (SELECT DISTINCT * FROM issued_forecasts) JOIN actuals USING (region, ds)
WHERE yhat IS NOT NULL AND actual > 0 GROUP BY lead_hours"""
