"""Compute forecast errors from the streams of issued forecasts and actual counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import HOUR, PICKUPS, REGION, TIME
from curbcast.functions.clock import floor_hour, week_number
from curbcast.sources.scratch import create_scratch_folder
from curbcast.sources.stored import IdempotencyKey
from curbcast.sources.tables import stream_table
from curbcast.streaming.job import TableJob

_HOURLY_SCHEMA = """
    region BIGINT, ds TIMESTAMP_NTZ, buckets BIGINT, actual BIGINT, yhat DOUBLE,
    issued_at TIMESTAMP_NTZ, residual DOUBLE
"""


class ForecastErrorsJob(TableJob):
    """Updates hourly forecast errors as counts and revised forecasts arrive.

    A stream-stream join is append-only and cannot retract a match. Instead, both streams are
    aggregated into one row per region and hour, whose residual is null until both sides arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = self.table("hours", _HOURLY_SCHEMA, partition=week_number(HOUR))

    def prepare(self, forecasts: DataFrame, counts: DataFrame) -> DataFrame:
        actuals = counts.select(
            REGION,
            floor_hour(TIME).alias(HOUR),
            F.lit(1).alias("buckets"),
            F.col(PICKUPS).alias("actual"),
        )
        return actuals.unionByName(forecasts, allowMissingColumns=True)

    def take(self, batch: DataFrame, batch_key: IdempotencyKey) -> None:
        self.hours.fold(_aggregate_by_hour(batch), _aggregate_by_hour, batch_key)

    def read(self) -> DataFrame:
        return self.hours.read().filter(F.col("residual").isNotNull()).drop("issued_at")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available forecasts and counts, and return the hourly errors."""
    return ForecastErrorsJob(
        spark, create_scratch_folder(spark, "stream")
    ).run_available(
        stream_table(spark, data_dir, "issued_forecasts"),
        stream_table(spark, data_dir, "region_demand"),
    )


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(REGION, HOUR)
        .agg(
            F.sum("buckets").alias("buckets"),
            F.sum("actual").alias("actual"),
            F.max_by("yhat", "issued_at").alias("yhat"),
            F.max("issued_at").alias("issued_at"),
        )
        .withColumn("residual", F.col("actual") - F.col("yhat"))
    )
