"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries.

They define the expected results as simply as possible, using whole-series windows, recursion and
cross joins, and share no logic with the Spark code. Use them in a ``WITH RECURSIVE`` clause.
"""

IN_AREA = "{0}_latitude BETWEEN 40.60e0 AND 40.85e0 AND {0}_longitude BETWEEN -74.05e0 AND -73.70e0"
IS_VALID_FARE = "fare_amount BETWEEN 0.5e0 AND 81e0"
IS_VALID_DISTANCE = "trip_distance BETWEEN 0.25e0 AND 24.43e0"
IS_VALID = " AND ".join(
    [*map(IN_AREA.format, ("pickup", "dropoff")), IS_VALID_FARE, IS_VALID_DISTANCE]
)

VALID_TRIPS = f"valid AS (SELECT * FROM trips WHERE {IS_VALID})"

SQUARED_DISTANCE = """
    pow((pickup_longitude - centre_longitude) / longitude_scale, 2)
    + pow((pickup_latitude - centre_latitude) / latitude_scale, 2)"""

ASSIGNED_TRIPS = f"""{VALID_TRIPS},
nearest AS (
    SELECT *, {SQUARED_DISTANCE} AS squared_distance
    FROM (SELECT DISTINCT pickup_longitude, pickup_latitude FROM valid), region_centres
    QUALIFY row_number() OVER (
        PARTITION BY pickup_longitude, pickup_latitude ORDER BY squared_distance, region) = 1),
assigned AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS bucket
    FROM valid JOIN nearest USING (pickup_longitude, pickup_latitude))"""

TRIP_COUNTS = f"""{ASSIGNED_TRIPS},
trip_counts AS (
    SELECT region, bucket AS tpep_pickup_datetime, count(*) AS total_pickups
    FROM assigned WHERE bucket IS NOT NULL GROUP BY region, bucket)"""


def build_series_cte(counts_table: str) -> str:
    """Build the ``series`` CTE: region, time t, row number n, recorded count and imputed count y."""
    return f"""
grid AS (
    SELECT region, unnest(generate_series(
        min(tpep_pickup_datetime), max(tpep_pickup_datetime), INTERVAL 15 MINUTE)) AS t
    FROM {counts_table} GROUP BY region),
series AS MATERIALIZED (
    SELECT g.region, t, row_number() OVER (PARTITION BY g.region ORDER BY t) AS n,
        c.total_pickups AS recorded, coalesce(nullif(c.total_pickups, 0), 10) AS y
    FROM grid g LEFT JOIN {counts_table} c ON c.region = g.region AND c.tpep_pickup_datetime = t)"""


SERIES = build_series_cte("region_demand")
CUTOFF = "TIMESTAMP '2016-03-01'"
REGION_TIME_WINDOW = "WINDOW w AS (PARTITION BY region ORDER BY t)"

# The exponentially smoothed level s and the previous level, for each row and candidate alpha a.
LEVELS = """
levels AS (
    SELECT region, t, n, y, k / 20e0 AS a, y::DOUBLE AS s, NULL::DOUBLE AS previous
    FROM series, range(1, 12) factors(k) WHERE n = 1
    UNION ALL
    SELECT x.region, x.t, x.n, x.y, a, a * x.y + (1 - a) * s, s
    FROM levels l JOIN series x ON x.region = l.region AND x.n = l.n + 1)"""


def build_smoothing_ctes(level: str = "s", score_filter: str = "true") -> str:
    """Build CTEs for the ``scores`` per alpha, the ``best`` alpha and its ``smoothed`` series."""
    return f"""{LEVELS},
scores AS (
    SELECT region, a, avg(abs(y - {level}) / y) AS mape
    FROM levels WHERE n > 1 AND {score_filter} GROUP BY region, a),
best AS (
    SELECT region, min(a) AS a
    FROM (FROM scores QUALIFY mape <= min(mape) OVER (PARTITION BY region) + 1e-12)
    GROUP BY region),
smoothed AS (
    SELECT region, t, n, y, a, {level} AS avg_pickups FROM levels JOIN best USING (region, a))"""


FAST_LEVELS = f"""{LEVELS},
smoothed AS (SELECT region, t, n, y, a, s AS avg_pickups FROM levels WHERE a = 0.55e0)"""

WINDOW_COLUMNS = """
    lag_1, lag_2, lag_3, lag_4, rolling_mean_3, rolling_std_3, rolling_mean_6, rolling_std_6"""


def build_window_cte(source_table: str = "smoothed", shift: int = 0) -> str:
    """Build the ``windowed`` CTE: lags, plus rolling statistics ending ``shift`` rows back."""
    lags = [f"lag(y::DOUBLE, {k}) OVER w AS lag_{k}" for k in (1, 2, 3, 4)]
    rolling_stats = [
        f"""CASE WHEN n >= {size + shift} THEN {function}(y) OVER (
            w ROWS BETWEEN {size - 1 + shift} PRECEDING AND {shift} PRECEDING)
        END AS rolling_{name}_{size}"""
        for size in (3, 6)
        for name, function in (("mean", "avg"), ("std", "stddev_samp"))
    ]
    return f"""
windowed AS (
    SELECT *, t AS tpep_pickup_datetime, y AS total_pickups, (isodow(t) - 1)::INT AS day_of_week,
        month(t)::INT AS month, {", ".join(lags + rolling_stats)}
    FROM {source_table} {REGION_TIME_WINDOW})"""


# Requires a preceding ``series`` CTE.
FEATURE_SETS = f"""{build_smoothing_ctes()}, {build_window_cte()},
feature_sets AS (
    SELECT region, tpep_pickup_datetime, if(month = 3, 'test', 'train') AS split, total_pickups,
        avg_pickups, day_of_week, month, {WINDOW_COLUMNS}
    FROM windowed WHERE n > 5 AND month <= 3)"""


def build_seasonal_cte(hours_table: str) -> str:
    """Build the ``seasonal`` CTE, adding model components to ``hours_table`` (region, ds, ...)."""

    def sum_fourier_terms(period_condition: str) -> str:
        angle = "2 * pi() * x.harmonic * d / x.period_days"
        term = f"x.sin_weight * sin({angle}) + x.cos_weight * cos({angle})"
        return f"coalesce(list_sum([{term} FOR x IN terms IF x.period_days {period_condition}]), 0)"

    return f"""
seasonal AS (
    SELECT * EXCLUDE (origin, intercept, slope, changepoints, terms, d),
        intercept + slope * d + coalesce(list_sum(
            [x.slope_change * greatest(0, d - x.at_day) FOR x IN changepoints]), 0) AS trend,
        {sum_fourier_terms("= 1")} AS daily, {sum_fourier_terms("= 7")} AS weekly,
        {sum_fourier_terms("NOT IN (1, 7)")} AS other_cycles, trend + daily + weekly + other_cycles AS yhat
    FROM (
        SELECT *, (epoch_us(ds) - epoch_us(origin)) / 864e8 AS d
        FROM {hours_table} JOIN seasonal_models USING (region)))"""


NODES = """
nodes AS MATERIALIZED (
    SELECT region, tree_no, generate_subscripts(tree, 1) - 1 AS place,
        unnest(tree, recursive := true)
    FROM (SELECT region, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
        FROM tree_models))"""


def build_predictions_cte(features_table: str) -> str:
    """Build the ``predictions`` CTE, which applies the saved models to ``features_table``."""
    feature_names = (
        f"avg_pickups, day_of_week, seasonal_trend, {WINDOW_COLUMNS}".replace(
            ",", " "
        ).split()
    )
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in feature_names)
    return f"""
row_hours AS (SELECT DISTINCT region, date_trunc('hour', tpep_pickup_datetime) AS ds FROM {features_table}),
{build_seasonal_cte("row_hours")},
inputs AS MATERIALIZED (
    SELECT r.*, yhat AS seasonal_trend FROM {features_table} r JOIN seasonal s
    ON s.region = r.region AND ds = date_trunc('hour', tpep_pickup_datetime)),
{NODES},
walks AS (
    SELECT region, tpep_pickup_datetime, tree_no, place
    FROM inputs JOIN nodes USING (region) WHERE place = 0
    UNION ALL
    SELECT region, tpep_pickup_datetime, tree_no,
        if(CASE feature {when_clauses} END < threshold, left_node, right_node)
    FROM walks JOIN nodes USING (region, tree_no, place)
    JOIN inputs USING (region, tpep_pickup_datetime) WHERE feature IS NOT NULL),
leaves AS (
    SELECT region, tpep_pickup_datetime, sum(leaf_value) AS leaf_sum
    FROM walks JOIN nodes USING (region, tree_no, place) GROUP BY ALL),
predictions AS (
    SELECT inputs.*, base_score + coalesce(leaf_sum, 0) AS prediction
    FROM inputs JOIN tree_models USING (region)
    LEFT JOIN leaves USING (region, tpep_pickup_datetime))"""


LATEST_FORECASTS = """
latest AS (
    SELECT region, ds, yhat, issued_at FROM issued_forecasts
    QUALIFY row_number() OVER (PARTITION BY region, ds ORDER BY issued_at DESC) = 1)"""

SCORED_HOURS = f"""{LATEST_FORECASTS},
actuals AS (
    SELECT region, date_trunc('hour', tpep_pickup_datetime) AS ds, count(*) AS buckets,
        sum(total_pickups)::BIGINT AS actual
    FROM region_demand GROUP BY ALL),
scored AS (FROM actuals JOIN latest USING (region, ds) WHERE yhat IS NOT NULL)"""
