"""Format and parse the metric files of tracked runs, whose lines are ``timestamp value step``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.text import finite_or_null, to_decimal, to_integer


def format_metric_line(value: Column, step: int = 0) -> Column:
    """Format a value as a metric file line with the current timestamp."""
    timestamp = F.unix_millis(F.current_timestamp())
    return F.concat(F.concat_ws(" ", timestamp, value, F.lit(step)), F.lit("\n"))


def parse_final_scores(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each run's final ``region_mape``, counting distinct valid ``points`` and ``bad_lines``.

    The final line has the greatest step (``last_step``), with ties broken by timestamp, then value.
    ``extra_cols`` names additional run columns to pass through.
    """
    group_cols = ["run_id", *extra_cols]
    lines = runs.select(
        *group_cols, F.explode_outer(F.split("metric_text", "\n")).alias("line")
    )
    parsed = lines.withColumn("fields", F.split("line", " ")).withColumns(
        {
            "timestamp": to_integer(F.get("fields", 0)),
            "value": finite_or_null(to_decimal(F.get("fields", 1))),
            "step": to_integer(F.get("fields", 2)),
        }
    )
    is_valid = F.expr(
        "size(fields) = 3 AND isnotnull(timestamp) AND isnotnull(value + step)"
    )
    points = parsed.withColumn(
        "point", F.when(is_valid, F.struct("step", "timestamp", "value"))
    )
    return (
        points.groupBy(*group_cols, "point")
        .agg(
            F.count_if(F.col("point").isNull() & (F.col("line") != "")).alias(
                "bad_lines"
            )
        )
        .groupBy(*group_cols)
        .agg(
            F.count("point").alias("points"),
            F.sum("bad_lines").alias("bad_lines"),
            F.max("point")["step"].alias("last_step"),
            F.max("point")["value"].alias("region_mape"),
        )
    )
