"""Tables that are updated incrementally, one batch at a time.

Each batch is a single commit, so an interrupted run leaves the previous version readable. Only the
monthly partitions that a batch affects are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import SOURCE_FILE, HOUR, LEVEL, PICKUPS, REGION, TIME
from curbcast.functions.clock import month_number
from curbcast.operators.cleaning import valid_trips
from curbcast.operators.features import WINDOW_FEATURES
from curbcast.operators.regions import Regions, with_region
from curbcast.operators.scoring import latest_forecasts
from curbcast.operators.series import DEMAND, count_by_bucket
from curbcast.operators.tails import build_incremental_features, series_tails
from curbcast.plans.extraction import load_saved_regions
from curbcast.sources import schemas
from curbcast.sources.deliveries import iter_monthly_deliveries, iter_new_deliveries
from curbcast.sources.scratch import create_scratch_folder
from curbcast.sources.stored import IdempotencyKey, StoredTable
from curbcast.sources.tables import read_table


def merge_trips(trips: DataFrame, regions: Regions, path: str) -> DataFrame:
    """Merge unprocessed trip batches into the counts at ``path`` and return the full table.

    Late-arriving trips increment the counts of their event-time buckets.
    """
    schema = f"{schemas.REGION_DEMAND}, deliveries BIGINT, last_file STRING"
    table = StoredTable(trips.sparkSession, path, schema, partition=month_number(TIME))

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(REGION, TIME).agg(
            F.sum(PICKUPS).alias(PICKUPS),
            F.sum("deliveries").alias("deliveries"),
            F.max("last_file").alias("last_file"),
        )

    def count_pickups(new_trips: DataFrame) -> DataFrame:
        return count_by_bucket(
            with_region(valid_trips(new_trips), regions), DEMAND, SOURCE_FILE
        )

    for batch_key, counts in iter_new_deliveries(trips, table, count_pickups):
        lineage_columns = {
            "deliveries": F.lit(1).cast("long"),
            "last_file": F.lit(batch_key.source),
        }
        table.fold(counts.withColumns(lineage_columns), merge_counts, batch_key)
    return table.read()


def merge_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all monthly trip batches and return the 15-minute counts per region."""
    trips = read_table(spark, data_dir, "trips")
    return merge_trips(
        trips,
        load_saved_regions(spark, data_dir),
        create_scratch_folder(spark, "counts"),
    )


class CurrentForecasts:
    """Table of the latest forecast per region and hour.

    Upserts keep the most recently issued forecast, so they are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, schemas.ISSUED_FORECASTS, partition=month_number(HOUR)
        )

    def merge(self, forecasts: DataFrame) -> None:
        self._table.fold(latest_forecasts(forecasts), latest_forecasts)

    def read(self) -> DataFrame:
        return self._table.read()


class FeatureTable:
    """Append-only feature table. Appends neither read nor rewrite existing rows.

    A small state table of each region's latest counts lets gap filling, windows and smoothing
    continue across batches.
    """

    _COLUMNS = (REGION, TIME, "added_in", PICKUPS, LEVEL, *WINDOW_FEATURES)

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.FEATURE_SET}, added_in STRING"
        self._rows = StoredTable(spark, f"{path}/rows", schema)
        self._tails = StoredTable(spark, f"{path}/tails", schemas.REGION_DEMAND)

    def extend(self, counts: DataFrame, batch_key: IdempotencyKey) -> None:
        """Append a batch's feature rows that follow each region's last stored count.

        The state table is updated last, so retrying an interrupted call completes the batch.
        """
        if not self._rows.has_taken(batch_key):
            features = build_incremental_features(self._tails.read(), counts)
            new_rows = features.withColumn("added_in", F.lit(batch_key.source))
            self._rows.append(new_rows.select(*self._COLUMNS), batch_key)
        self._tails.fold(series_tails(counts), series_tails, batch_key)

    def read(self) -> DataFrame:
        return self._rows.read().select(*self._COLUMNS)


def extend_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally from monthly batches of counts."""
    table = FeatureTable(spark, create_scratch_folder(spark, "features"))
    for batch_key, counts in iter_monthly_deliveries(
        read_table(spark, data_dir, "region_demand"), TIME
    ):
        table.extend(counts, batch_key)
    return table.read()
