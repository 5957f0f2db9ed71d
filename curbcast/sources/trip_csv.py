"""Parse typed trip records from CSV files that each have their own header.

Spark's CSV reader applies one column layout to all files and cannot report which line failed or
why. Lines are therefore read as text and joined with their file's column layout.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import TIME
from curbcast.functions.text import (
    split_csv_line,
    is_full_match,
    to_timestamp_ntz,
    unquote,
)
from curbcast.operators.joins import broadcast_if_small

MEASURES = (
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_amount",
)
TRIP_COLUMNS = (TIME, *MEASURES)
STATUS_OK = "ok"


def parse_trip_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add a ``status`` and the typed trip columns to every line.

    Both inputs have ``file_name`` and ``line_text``. The status is the first failed check among
    'missing_column', 'field_count', 'bad_time' and 'bad_number', or 'ok' if all pass. Empty values
    are valid and parse as null. Valid lines keep only their parsed values, and malformed lines
    only their raw text.
    """
    tokenized = lines.join(
        broadcast_if_small(_parse_header_layouts(headers)), "file_name", "left"
    ).withColumn("_fields", split_csv_line(F.col("line_text")))

    def get_raw_field(index: int) -> Column:
        return F.get("_fields", F.col("_places")[index])

    extracted = tokenized.withColumns(
        {f"_raw_{name}": get_raw_field(i) for i, name in enumerate(TRIP_COLUMNS)}
    )
    cleaned = extracted.withColumns(
        {
            f"_text_{name}": F.trim(unquote(F.col(f"_raw_{name}")))
            for name in TRIP_COLUMNS
        }
    )
    typed = cleaned.withColumns(
        {TIME: to_timestamp_ntz(F.col(f"_text_{TIME}"))}
        | {name: F.col(f"_text_{name}").try_cast("double") for name in MEASURES}
    )

    def is_malformed(name: str) -> Column:
        return F.col(name).isNull() & (F.col(f"_text_{name}") != "")

    # The cast also accepts 'NaN', '1d' and '0x1p3'. A single regex match per line rejects those.
    numeric_text = F.concat_ws("", *[f"_text_{name}" for name in MEASURES])
    has_invalid_chars = ~is_full_match(numeric_text, "[-+.0-9eE]*+")
    status = (
        F.when(F.col("_places").isNull(), "missing_column")
        .when(F.size("_fields") != F.col("_width"), "field_count")
        .when(is_malformed(TIME), "bad_time")
        .when(reduce(or_, map(is_malformed, MEASURES), has_invalid_chars), "bad_number")
        .otherwise(STATUS_OK)
    )
    is_valid = F.col("status") == STATUS_OK
    value_cols = [F.when(is_valid, F.col(name)).alias(name) for name in TRIP_COLUMNS]
    parsed = typed.withColumn("status", status).select(
        *lines.columns, "status", *value_cols
    )
    return parsed.withColumn("line_text", F.when(~is_valid, F.col("line_text")))


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return the field count and trip column indices for each file that has all trip columns."""
    column_names = F.transform(split_csv_line(F.col("line_text")), unquote)
    parsed_headers = headers.select("file_name", column_names.alias("names"))
    indices = [
        (F.array_position("names", name) - 1).cast("int") for name in TRIP_COLUMNS
    ]
    return parsed_headers.select(
        "file_name", F.size("names").alias("_width"), F.array(*indices).alias("_places")
    ).filter(F.array_min("_places") >= 0)
