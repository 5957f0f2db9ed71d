"""DuckDB SQL equivalents of the ``model_reports`` plans."""

from curbcast.plans.shared_sql import NODES

MODEL_FILES = r"""
models AS (
    SELECT *, file_name[:-5] AS model_name, split_part(model_name, '_', 1) AS kind,
        try_cast(split_part(model_name, '_', 3) AS BIGINT) AS region
    FROM model_files
    WHERE regexp_full_match(file_name, '(seasonal|trees)_region_(0|[1-9]\d{0,17})\.bin'))"""

_RUN_SCORES = r"""
lines AS (SELECT run_id, unnest(string_split(metric_text, chr(10))) AS line FROM tracking_runs),
parsed AS (
    SELECT *, try_cast(split_part(line, ' ', 1) AS BIGINT) AS logged_at,
        try_cast(split_part(line, ' ', 2) AS DOUBLE) AS value,
        try_cast(split_part(line, ' ', 3) AS BIGINT) AS step,
        regexp_full_match(line, '[+-]?\d+ [+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? [+-]?\d+')
            AND isfinite(value) IS true AS is_good
    FROM lines WHERE line <> ''),
run_scores AS (
    SELECT run_id, count(DISTINCT (logged_at, value, step)) FILTER (is_good) AS points,
        count(*) FILTER (NOT is_good) AS bad_lines, max(step) FILTER (is_good) AS last_step,
        last(value ORDER BY step, logged_at, value) FILTER (is_good) AS region_mape
    FROM tracking_runs LEFT JOIN parsed USING (run_id) GROUP BY run_id)"""

STORE_MODEL_PAIRS = f"""
WITH RECURSIVE {NODES},
depths AS (
    SELECT region, tree_no, place, 0 AS depth FROM nodes WHERE place = 0
    UNION ALL
    SELECT region, tree_no, unnest([left_node, right_node]), depth + 1
    FROM depths JOIN nodes USING (region, tree_no, place) WHERE feature IS NOT NULL)
SELECT region, 'seasonal_region_' || region AS seasonal_name,
    'trees_region_' || region AS trees_name,
    len(changepoints)::INT AS changepoint_count, len(terms)::INT AS term_count,
    len(trees)::INT AS tree_count, len(flatten(trees)) AS node_count,
    (SELECT coalesce(max(depth), 0) FROM depths WHERE region = t.region) AS max_depth,
    intercept, base_score
FROM seasonal_models JOIN tree_models t USING (region)"""

TREE_FEATURE_USAGE = f"""
WITH {NODES}
SELECT region, feature, count(*) AS splits, count(DISTINCT tree_no) AS trees_using,
    count(*) FILTER (place = 0) AS root_splits,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM nodes WHERE feature IS NOT NULL GROUP BY region, feature"""

AUDIT_MODEL_FILES = f"""
WITH {MODEL_FILES},
expected AS (
    SELECT DISTINCT training_id, unnest(['scaler.bin', 'clusterer.bin']) AS file_name
    FROM model_files)
SELECT training_id, file_name, 'unpaired' AS problem, region
FROM models QUALIFY count(*) OVER (PARTITION BY training_id, region) = 1
UNION ALL
SELECT training_id, file_name, 'missing_preprocessor', NULL
FROM expected ANTI JOIN model_files USING (training_id, file_name)
UNION ALL
SELECT training_id, file_name, 'unknown_file', NULL
FROM model_files ANTI JOIN models USING (file_name) ANTI JOIN expected USING (file_name)"""

READ_RUN_METRICS = f"""
WITH {_RUN_SCORES}
SELECT run_id, region, model_type, points, bad_lines, last_step, region_mape
FROM tracking_runs JOIN run_scores USING (run_id)"""

LATEST_MODEL_VERSIONS = r"""
WITH names AS (
    SELECT model_name, count(*) AS versions,
        max(model_version) FILTER (status = 'READY') AS model_version,
        regexp_full_match(model_name, '(seasonal|trees)_region_\d{1,18}') AS is_regional
    FROM model_versions GROUP BY model_name)
SELECT model_name, if(is_regional, split_part(model_name, '_', 1), NULL) AS kind,
    if(is_regional, split_part(model_name, '_', 3), NULL)::BIGINT AS region,
    versions, model_version AS ready_version, run_id, r.status AS run_status
FROM names LEFT JOIN model_versions USING (model_name, model_version)
LEFT JOIN tracking_runs r USING (run_id)"""

COMPARE_MODEL_VERSIONS = f"""
WITH {_RUN_SCORES}
SELECT model_name, model_version, run_id, region_mape AS mape,
    lag(model_version) OVER w AS previous_version,
    region_mape - lag(region_mape) OVER w AS mape_change,
    row_number() OVER (
        PARTITION BY model_name ORDER BY region_mape, model_version DESC) = 1 AS is_best
FROM model_versions v JOIN tracking_runs r USING (run_id) JOIN run_scores USING (run_id)
WHERE v.status = 'READY' AND r.status = 'FINISHED' AND lifecycle_stage = 'active'
    AND region_mape IS NOT NULL
WINDOW w AS (PARTITION BY model_name ORDER BY model_version)"""
