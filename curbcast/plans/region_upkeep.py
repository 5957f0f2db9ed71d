"""Fit region clusters, assign pickups to them, and update them as pickup locations drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import SOURCE_FILE, LATITUDE, LONGITUDE, REGION, TIME
from curbcast.functions.clock import month_label, month_start
from curbcast.operators.cleaning import select_valid_pickups, valid_trips
from curbcast.operators.clustering import learn_regions
from curbcast.operators.regions import (
    Members,
    Regions,
    aggregate_by_location,
    refine_centres,
    compute_region_stats,
    with_region,
)
from curbcast.operators.scaling import fit_scaler, standardize
from curbcast.parameters import DEFAULTS
from curbcast.plans.extraction import load_saved_regions
from curbcast.sources.deliveries import iter_new_deliveries
from curbcast.sources.local import create_local_df
from curbcast.sources.scratch import cached, materialize, create_scratch_folder
from curbcast.sources.stored import StoredTable, publish
from curbcast.sources.tables import read_table

CANDIDATE_REGION_COUNTS = (10, 20, 30, 40, 50)
REFINING_ITERATIONS = 10

_FIT_SCHEMA = """
    k INT, region BIGINT, centre_longitude DOUBLE, centre_latitude DOUBLE, trips BIGINT,
    squared_distance DOUBLE
"""
_CENTRE_HISTORY_SCHEMA = """
    step BIGINT, source_file STRING, region BIGINT, centre_longitude DOUBLE, centre_latitude DOUBLE,
    trips_so_far BIGINT
"""


def standardize_pickups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add coordinate z-scores to the valid pickups and save the fitted scaler for reuse."""
    pickups = _read_valid_pickups(spark, data_dir)
    scaler = fit_scaler(pickups)
    publish(scaler.to_frame(spark), output or create_scratch_folder(spark, "scaler"))
    return standardize(pickups, scaler)


def fit_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the regions, and return each centre with its pickup count and inertia."""
    pickups = _read_valid_pickups(spark, data_dir)
    region_count = DEFAULTS.region_count
    regions_by_k = learn_regions(
        pickups, fit_scaler(pickups), [region_count], DEFAULTS.seed
    )
    publish(
        regions_by_k[region_count].to_frame(spark),
        output or create_scratch_folder(spark, "centres"),
    )
    return summarize_clusterings(pickups, regions_by_k).drop("k")


def compare_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and summarize a clustering for each candidate region count ``k``, for elbow analysis."""
    pickups = _read_valid_pickups(spark, data_dir)
    regions_by_k = learn_regions(
        pickups, fit_scaler(pickups), CANDIDATE_REGION_COUNTS, DEFAULTS.seed
    )
    with cached(aggregate_by_location(pickups)) as location_counts:
        return summarize_clusterings(location_counts, regions_by_k)


def summarize_clusterings(
    pickups: DataFrame, regions_by_k: Mapping[int, Regions]
) -> DataFrame:
    """Return each centre with the exact count and sum of squared distances of its pickups."""
    rows = [
        (k, region, *regions.centres[region], stats.trips, stats.squared_distance)
        for k, regions in regions_by_k.items()
        for region, stats in compute_region_stats(pickups, regions).items()
    ]
    return create_local_df(pickups.sparkSession, rows, _FIT_SCHEMA)


def match_regions(
    pickups: DataFrame, new_regions: Regions, saved_regions: Regions
) -> DataFrame:
    """Match each non-empty new region to the ``saved_region`` with the largest share of its pickups.

    Region IDs are not stable across clusterings, but tuned parameters and models are keyed by
    them. This mapping identifies which saved region a new region can inherit those from.
    """
    saved_assignments = with_region(aggregate_by_location(pickups), saved_regions).drop(
        "squared_distance"
    )

    # Materialize first: both sets of distance expressions would exceed the codegen method size limit.
    saved_assignments = materialize(
        saved_assignments.withColumnRenamed(REGION, "saved_region")
    )
    shared_trips = F.col("shared")
    return (
        with_region(saved_assignments, new_regions)
        .groupBy(REGION, "saved_region")
        .agg(F.sum("weight").alias("shared"))
        .groupBy(REGION)
        .agg(
            F.min_by("saved_region", F.struct(-shared_trips, "saved_region")).alias(
                "saved_region"
            ),
            F.sum(shared_trips).alias("trips"),
            (F.max(shared_trips) / F.sum(shared_trips)).alias("share"),
        )
    )


def match_relearned_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the regions and match each one to the saved region it overlaps most."""
    pickups = _read_valid_pickups(spark, data_dir)
    region_count = DEFAULTS.region_count
    regions_by_k = learn_regions(
        pickups, fit_scaler(pickups), [region_count], DEFAULTS.seed
    )
    return match_regions(
        pickups, regions_by_k[region_count], load_saved_regions(spark, data_dir)
    )


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid pickup to its nearest saved region."""
    pickups = _read_valid_pickups(spark, data_dir)
    return with_region(pickups, load_saved_regions(spark, data_dir)).drop(
        "squared_distance"
    )


def refine_region_centres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refine the saved centres on the current pickups and save them, preserving region IDs."""
    with cached(
        aggregate_by_location(_read_valid_pickups(spark, data_dir))
    ) as location_counts:
        regions, region_stats = refine_centres(
            location_counts, load_saved_regions(spark, data_dir), REFINING_ITERATIONS
        )
    centres = publish(
        regions.to_frame(spark), output or create_scratch_folder(spark, "centres")
    )
    trip_counts = [(region, stats.trips) for region, stats in region_stats.items()]
    return centres.join(
        create_local_df(spark, trip_counts, "region BIGINT, trips BIGINT"), REGION
    ).select(REGION, "centre_longitude", "centre_latitude", "trips")


def update_centres(
    trips: DataFrame, initial_regions: Regions, history_path: str
) -> DataFrame:
    """Update the centres incrementally for each new delivery and return the snapshot history.

    A centre is the running mean of all pickups ever assigned to it, so its coordinates and count
    are the only state needed from earlier deliveries. Each snapshot is appended to the table at
    ``history_path``.
    """
    spark = trips.sparkSession
    history = StoredTable(spark, history_path, _CENTRE_HISTORY_SCHEMA)
    running_stats = dict.fromkeys(initial_regions.centres, Members()) | {
        row.region: Members(
            row.trips_so_far, (row.centre_longitude, row.centre_latitude)
        )
        for row in history.read().filter(F.col("step") == history.version()).collect()
    }
    deliveries = iter_new_deliveries(
        trips,
        history,
        lambda new_trips: aggregate_by_location(valid_trips(new_trips), SOURCE_FILE),
    )
    for delivery, location_counts in deliveries:
        delivery_stats = compute_region_stats(
            location_counts, initial_regions.moved_to(running_stats)
        )
        running_stats = {
            region: stats.joined_by(delivery_stats[region])
            for region, stats in running_stats.items()
        }
        step = history.version() + 1
        rows = [
            (step, delivery.source, region, *centre, running_stats[region].trips)
            for region, centre in initial_regions.moved_to(
                running_stats
            ).centres.items()
        ]
        history.append(
            create_local_df(spark, rows, _CENTRE_HISTORY_SCHEMA).coalesce(1), delivery
        )
    return history.read().drop("step")


def update_centres_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved centres with each monthly delivery and return a snapshot after each."""
    trips = read_table(spark, data_dir, "trips")
    return update_centres(
        trips,
        load_saved_regions(spark, data_dir),
        create_scratch_folder(spark, "centres"),
    )


def region_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved region's monthly trip count, mean squared distance and centre drift."""
    regions = load_saved_regions(spark, data_dir)
    monthly_stats = (
        with_region(_read_valid_pickups(spark, data_dir).dropna(subset=TIME), regions)
        .groupBy(REGION, month_start(TIME).alias("month"))
        .agg(
            F.count("*").alias("trips"),
            F.avg("squared_distance").alias("mean_squared_distance"),
            F.avg(LONGITUDE).alias("longitude"),
            F.avg(LATITUDE).alias("latitude"),
        )
    )
    offsets = [
        (F.col(axis) - F.col(f"centre_{axis}")) / F.col(f"{axis}_scale")
        for axis in ("longitude", "latitude")
    ]
    return monthly_stats.join(regions.to_frame(spark), REGION).select(
        REGION,
        month_label("month").alias("pickup_month"),
        "trips",
        (F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))).alias(
            "share"
        ),
        "mean_squared_distance",
        F.hypot(*offsets).alias("drift"),
    )


def _read_valid_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_pickups(read_table(spark, data_dir, "trips"))
