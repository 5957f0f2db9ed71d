"""DuckDB SQL equivalents of the ``registration`` plans."""

from curbcast.plans.evaluation_sql import EVALUATE_SAVED_MODELS
from curbcast.plans.model_reports_sql import MODEL_FILES

REGISTER_REGION_MODELS = f"""
WITH {MODEL_FILES},
paired AS (FROM models QUALIFY count(*) OVER (PARTITION BY training_id, region) = 2)
SELECT model_name,
    (SELECT coalesce(max(model_version), 0) FROM model_versions WHERE model_name = p.model_name)
        + row_number() OVER (PARTITION BY model_name ORDER BY training_id) AS model_version,
    training_id, region, kind, 'register_' || model_name AS run_name,
    sha256(concat_ws('/', 'register', training_id, model_name))[:32] AS run_id
FROM paired p"""

LOG_PREPROCESSORS = """
WITH expected AS (
    SELECT DISTINCT training_id, unnest(['scaler.bin', 'clusterer.bin']) AS file_name,
        unnest(['scaler_preprocessor', 'kmeans_cluster_model']) AS artifact
    FROM model_files),
checked AS (
    SELECT *, count(saved_at) OVER (PARTITION BY training_id) = 2 AS is_whole
    FROM expected LEFT JOIN model_files USING (training_id, file_name))
SELECT training_id, artifact,
    if(is_whole, 'logged', if(saved_at IS NULL, 'missing', 'withheld')) AS status,
    size_bytes, if(is_whole, 'log_' || artifact, NULL) AS run_name,
    if(is_whole, sha256(concat_ws('/', 'log', training_id, artifact))[:32], NULL) AS run_id,
    if(is_whole, concat_ws('/', 'trainings', training_id, file_name), NULL) AS artifact_uri
FROM checked"""

LOG_REGION_SCORES = f"""
WITH ready AS (
    SELECT model_name, max(model_version) AS version FROM model_versions
    WHERE status = 'READY' GROUP BY model_name)
SELECT region, sha256('score/saved models/' || region)[:32] AS run_id,
    'Hybrid_Region_' || region AS run_name, 'hybrid' AS model_type, mape AS region_mape,
    s.version AS seasonal_version, t.version AS trees_version
FROM ({EVALUATE_SAVED_MODELS})
LEFT JOIN ready s ON s.model_name = 'seasonal_region_' || region
LEFT JOIN ready t ON t.model_name = 'trees_region_' || region"""
