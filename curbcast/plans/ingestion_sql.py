"""DuckDB SQL equivalents of the ``ingestion`` plans."""

from curbcast.plans.shared_sql import IS_VALID

_MEASURES = (
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_amount",
)
_COLUMN_NAMES = ["tpep_pickup_datetime", *_MEASURES]
_MEASURE_CASTS = ", ".join(
    f"if(status = 'ok', try_cast(v[{index}] AS DOUBLE), NULL) AS {name}"
    for index, name in enumerate(_MEASURES, start=2)
)

CLEAN_TRIPS = f"""
SELECT tpep_pickup_datetime, pickup_longitude, pickup_latitude FROM trips WHERE {IS_VALID}"""

READ_TRIP_FILES = rf"""
WITH split AS (
    SELECT file_name, line_no, [
        if(trim(f) LIKE '"%"', replace(trim(f)[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS fields
    FROM trip_lines),
headers AS (FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
picked AS (
    SELECT l.file_name, l.line_no, l.fields, h.fields AS header,
        [nullif(trim(l.fields[list_position(h.fields, name)], ' '), '') FOR name IN {_COLUMN_NAMES}] AS v
    FROM split l JOIN headers h ON h.file_name = l.file_name AND h.line_no < l.line_no),
judged AS (
    SELECT *, CASE
        WHEN NOT list_has_all(header, {_COLUMN_NAMES}) THEN 'missing_column'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN v[1] IS DISTINCT FROM strftime(try_cast(v[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            OR v[1] LIKE '0000%' THEN 'bad_time'
        WHEN list_bool_or([
            NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR x IN v[2:]])
            THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM picked)
SELECT file_name, line_no, status,
    if(status = 'ok', try_cast(v[1] AS TIMESTAMP), NULL) AS tpep_pickup_datetime, {_MEASURE_CASTS}
FROM judged"""
