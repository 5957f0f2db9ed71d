"""DuckDB reference queries for ``training``."""

_PARAM_DEFAULTS = {
    "n_estimators": "if(status = 'default', 300, 100)",
    "learning_rate": "if(status = 'default', 0.05e0, 0.3e0)",
    "max_depth": "6",
    "subsample": "1",
    "colsample_bytree": "1",
    "min_child_weight": "1",
    "gamma": "0",
    "reg_lambda": "1",
    "reg_alpha": "0",
}
_INTEGER_PARAMS = ["n_estimators", "max_depth"]
_FRACTION_PARAMS = ["subsample", "colsample_bytree"]
_PARAM_COLUMNS = ", ".join(
    f"""CASE WHEN status <> 'invalid' THEN
        coalesce(given['{name}']::{"INT" if name in _INTEGER_PARAMS else "DOUBLE"}, {default}) END AS {name}"""
    for name, default in _PARAM_DEFAULTS.items()
)

RESOLVE_TREE_PARAMS = rf"""
WITH first_rows AS (
    SELECT region, replace(best_params, '''', '"') AS text FROM tuned_params
    WHERE region IS NOT NULL QUALIFY row_number() OVER (PARTITION BY region ORDER BY line_no) = 1),
objects AS (
    SELECT region, if(json_valid(text) AND NOT regexp_matches(text, ',\s*}}'), text, '0') AS doc
    FROM first_rows),
entries AS (
    SELECT region, key, arg_max(value::VARCHAR, id) AS value
    FROM objects, json_each(doc) WHERE json_type(doc) = 'OBJECT' GROUP BY ALL),
checked AS (
    SELECT region, map(list(key), list(value)) AS given, bool_and(coalesce(
        key IN {list(_PARAM_DEFAULTS)} AND regexp_matches(value, '^-?\d') AND CASE
            WHEN key IN {_INTEGER_PARAMS} THEN regexp_full_match(value, '\d+') AND try_cast(value AS INT) > 0
            WHEN key IN {_FRACTION_PARAMS} THEN number > 0 AND number <= 1
            ELSE number >= 0 AND isfinite(number) END, false)) AS is_good
    FROM (SELECT *, try_cast(value AS DOUBLE) AS number FROM entries) GROUP BY region),
judged AS (
    SELECT region, given, CASE WHEN doc IS NULL THEN 'default'
        WHEN json_type(doc) = 'OBJECT' AND is_good IS NOT false THEN 'tuned'
        ELSE 'invalid' END AS status
    FROM (SELECT DISTINCT region FROM region_demand)
    FULL JOIN objects USING (region) LEFT JOIN checked USING (region))
SELECT region, status, {_PARAM_COLUMNS} FROM judged"""
