"""Streaming jobs over regional counts: live features, live forecasts and feed gap detection.

Counts may arrive out of order and arbitrarily late. Each job keeps compact state with an
order-independent merge, and recomputes only the regions present in a batch.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LEVEL, PICKUPS, PREDICTION, REGION, SEASONAL_TREND, TIME
from curbcast.functions.clock import time_to_slot, week_number
from curbcast.operators.features import WINDOW_FEATURES
from curbcast.operators.rollout import forecast_ahead
from curbcast.operators.runs import (
    as_runs,
    gaps_between,
    join_runs_in_blocks,
    rest_of_spans,
    run_length,
)
from curbcast.operators.series import DEMAND
from curbcast.operators.tails import build_latest_features, series_tails
from curbcast.sources import schemas
from curbcast.sources.model_store import NUM_SHARDS, load_pairs
from curbcast.sources.scratch import cached, create_scratch_folder
from curbcast.sources.stored import IdempotencyKey
from curbcast.sources.tables import stream_table
from curbcast.streaming.job import ShardedJob, TableJob

_GAPS_SCHEMA = "region BIGINT, first_missing TIMESTAMP_NTZ, last_missing TIMESTAMP_NTZ, buckets BIGINT"


class _RecentCountsJob(ShardedJob):
    """Keeps roughly the last 100 counts per region, and one result row computed from them."""

    result_schema: str

    def __init__(self, spark: SparkSession, folder: str, shards: int = NUM_SHARDS):
        super().__init__(spark, folder, shards)
        self.tails = self.sharded_table("tails", schemas.REGION_DEMAND)
        self.latest = self.sharded_table("latest", self.result_schema)

    @abstractmethod
    def summarise(self, recent_counts: DataFrame) -> DataFrame:
        """Compute each region's result row from its recent counts."""

    def take(self, batch: DataFrame, batch_key: IdempotencyKey) -> None:
        with cached(series_tails(batch)) as new_counts:
            self.tails.fold(new_counts, series_tails, batch_key)
            regions = new_counts.select(REGION).distinct()
            recent_counts = self.tails.read_for(regions).join(
                regions, REGION, "left_semi"
            )
            self.latest.upsert(self.summarise(recent_counts), [REGION], batch_key)

    def read(self) -> DataFrame:
        return self.latest.read()


class RegionFeaturesJob(_RecentCountsJob):
    """Maintains the features of each region's latest 15-minute bucket."""

    result_schema = ", ".join(
        [schemas.SMOOTHED_SERIES, *(f"{name} DOUBLE" for name in WINDOW_FEATURES)]
    )

    def summarise(self, recent_counts: DataFrame) -> DataFrame:
        return build_latest_features(recent_counts).select(
            REGION, TIME, PICKUPS, LEVEL, *WINDOW_FEATURES
        )


class NextForecastJob(_RecentCountsJob):
    """Forecasts each region's next bucket. Models load per batch, so updates apply immediately."""

    result_schema = f"""
        {REGION} BIGINT, {TIME} TIMESTAMP_NTZ, {SEASONAL_TREND} DOUBLE, {PREDICTION} DOUBLE
    """

    def __init__(
        self, spark: SparkSession, folder: str, models: str, shards: int = NUM_SHARDS
    ):
        super().__init__(spark, folder, shards)
        self.models = models

    def summarise(self, recent_counts: DataFrame) -> DataFrame:
        model_pairs = load_pairs(
            self.spark, self.models, recent_counts.select(REGION).distinct()
        )
        return forecast_ahead(
            build_latest_features(recent_counts), model_pairs, steps=1
        ).drop("step_no")


class FeedGapsJob(TableJob):
    """Tracks unfilled gaps in each region's counts. The only other state is each region's slot range.

    Gaps are partitioned by the week in which they end. A batch cannot change a gap that ends before
    its earliest count, so those partitions are neither read nor rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.spans = self.table(
            "spans", "region BIGINT, first_slot BIGINT, last_slot BIGINT"
        )
        self.gaps = self.table(
            "gaps", _GAPS_SCHEMA, partition=week_number("last_missing")
        )

    def take(self, batch: DataFrame, batch_key: IdempotencyKey) -> None:
        """Update the gaps, committing ``spans`` last so a replay starts from the same slot ranges."""
        with cached(join_runs_in_blocks(as_runs(batch))) as new_runs:
            first_week = new_runs.agg(
                week_number(DEMAND.start(F.min("first_slot") - 1))
            ).first()[0]
            if first_week is None:
                return
            affected_weeks = [
                week for week in self.gaps.partitions() if int(week) >= first_week
            ]
            existing_gaps = self.gaps.read(affected_weeks).withColumns(
                {
                    "first_slot": time_to_slot("first_missing"),
                    "last_slot": time_to_slot("last_missing"),
                }
            )
            existing_runs = rest_of_spans(existing_gaps, self.spans.read())
            gaps = gaps_between(existing_runs.unionByName(new_runs)).select(
                REGION,
                DEMAND.start("first_slot").alias("first_missing"),
                DEMAND.start("last_slot").alias("last_missing"),
                run_length().alias("buckets"),
            )
            self.gaps.replace_partitions(gaps, affected_weeks, batch_key)
            self.spans.fold(_get_slot_range(new_runs), _get_slot_range, batch_key)

    def read(self) -> DataFrame:
        return self.gaps.read()


def stream_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available counts and return each region's latest features."""
    job = RegionFeaturesJob(spark, create_scratch_folder(spark, "stream"))
    return job.run_available(stream_table(spark, data_dir, "region_demand"))


def stream_next_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available counts and return each region's one-step-ahead forecast."""
    job = NextForecastJob(
        spark, create_scratch_folder(spark, "stream"), models=data_dir
    )
    return job.run_available(stream_table(spark, data_dir, "region_demand"))


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available counts and return the remaining gaps."""
    job = FeedGapsJob(spark, create_scratch_folder(spark, "stream"))
    return job.run_available(stream_table(spark, data_dir, "region_demand"))


def _get_slot_range(runs: DataFrame) -> DataFrame:
    return runs.groupBy(REGION).agg(
        F.min("first_slot").alias("first_slot"), F.max("last_slot").alias("last_slot")
    )
