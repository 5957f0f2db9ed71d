"""Streaming jobs that clean raw trips and count pickups per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import SOURCE_FILE, LATITUDE, LONGITUDE, PICKUPS, REGION, TIME
from curbcast.functions.clock import week_number
from curbcast.operators.cleaning import (
    CITY_BOUNDS,
    TripBounds,
    select_valid_pickups,
    valid_trips,
)
from curbcast.operators.regions import Regions, with_region
from curbcast.operators.series import count_by_bucket
from curbcast.plans.extraction import load_saved_regions
from curbcast.sources import schemas
from curbcast.sources.scratch import create_scratch_folder
from curbcast.sources.stored import IdempotencyKey
from curbcast.sources.tables import stream_table
from curbcast.streaming.job import TableJob, run_available_now


class CleanTripsJob:
    """Appends each valid pickup to ``folder/pickups`` exactly once, using Spark's file sink."""

    def __init__(
        self, spark: SparkSession, folder: str, bounds: TripBounds = CITY_BOUNDS
    ):
        self.spark = spark
        self.folder = folder
        self.bounds = bounds

    def writer(self, trips: DataFrame) -> DataStreamWriter:
        pickups = valid_trips(trips, self.bounds).select(
            SOURCE_FILE, TIME, LONGITUDE, LATITUDE
        )
        return pickups.writeStream.format("parquet").options(
            path=f"{self.folder}/pickups", checkpointLocation=f"{self.folder}/progress"
        )

    def read(self) -> DataFrame:
        schema = f"{SOURCE_FILE} STRING, {schemas.PICKUPS}"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/pickups")

    def run_available(self, trips: DataFrame) -> DataFrame:
        run_available_now(self.writer(trips))
        return self.read()


class PickupCountsJob(TableJob):
    """Maintains live 15-minute counts per region, accepting arbitrarily late trips.

    That rules out a watermark, so Spark's aggregation state would grow without bound. Instead, each
    batch's counts are added to the stored counts, rewriting only the affected weekly partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, regions: Regions):
        super().__init__(spark, folder)
        self.regions = regions
        self.counts = self.table(
            "counts", schemas.REGION_DEMAND, partition=week_number(TIME)
        )

    def prepare(self, trips: DataFrame) -> DataFrame:
        return with_region(select_valid_pickups(trips), self.regions).select(
            REGION, TIME
        )

    def take(self, batch: DataFrame, batch_key: IdempotencyKey) -> None:
        def sum_pickups(counts: DataFrame) -> DataFrame:
            return counts.groupBy(REGION, TIME).agg(F.sum(PICKUPS).alias(PICKUPS))

        self.counts.fold(count_by_bucket(batch), sum_pickups, batch_key)

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available trips and return the valid pickups."""
    job = CleanTripsJob(spark, create_scratch_folder(spark, "stream"))
    return job.run_available(stream_table(spark, data_dir, "trips"))


def stream_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available trips and return the pickup counts per region and bucket."""
    job = PickupCountsJob(
        spark,
        create_scratch_folder(spark, "stream"),
        load_saved_regions(spark, data_dir),
    )
    return job.run_available(stream_table(spark, data_dir, "trips"))
