"""The extraction stage: aggregate cleaned pickups into a smoothed 15-minute series per region."""

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LEVEL, PICKUPS, REGION, TIME
from curbcast.operators.cleaning import select_valid_pickups
from curbcast.operators.clustering import learn_regions
from curbcast.operators.features import build_smoothed_series
from curbcast.operators.regions import Regions, with_region
from curbcast.operators.scaling import Scaler, fit_scaler
from curbcast.operators.series import DEMAND, Series, count_by_bucket
from curbcast.parameters import DEFAULTS, Parameters, load_parameters
from curbcast.plans.ingestion import run_cleaning
from curbcast.sources import schemas
from curbcast.sources.scratch import cached, create_scratch_folder
from curbcast.sources.stored import publish
from curbcast.sources.tables import read_input, read_table, table_path

log = logging.getLogger(__name__)

PREVIEWED_REGIONS = 5


def run_extraction(
    spark: SparkSession,
    pickups: str,
    output: str,
    parameter_file: str | Path | None = None,
) -> DataFrame:
    """Cluster cleaned pickups into regions and return their time series.

    Writes ``output/scaler``, ``output/centres`` and ``output/series`` (CSV, sorted by time).
    """
    parameters = load_parameters(parameter_file)
    pickups_df = read_input(spark, pickups, schemas.PICKUPS)
    regions = learn_and_save_regions(pickups_df, output, parameters)
    return publish_series(pickups_df, regions, output, parameters.series)


def learn_and_save_regions(
    pickups: DataFrame, output: str, parameters: Parameters = DEFAULTS
) -> Regions:
    """Fit the scaler and region centres and write ``output/scaler`` and ``output/centres``."""
    spark = pickups.sparkSession
    scaler = fit_scaler(pickups)
    (regions,) = learn_regions(
        pickups, scaler, [parameters.region_count], parameters.seed
    ).values()
    publish(scaler.to_frame(spark), f"{output}/scaler")
    publish(regions.to_frame(spark), f"{output}/centres")
    return regions


def run_refresh(
    spark: SparkSession,
    pickups: str,
    centres: str,
    output: str,
    series: Series = DEMAND,
) -> DataFrame:
    """Rebuild ``output/series`` with saved centres so that region IDs stay stable."""
    pickups_df = read_input(spark, pickups, schemas.PICKUPS)
    return publish_series(pickups_df, load_regions(spark, centres), output, series)


def load_regions(spark: SparkSession, path: str) -> Regions:
    return Regions.from_frame(read_input(spark, path, schemas.REGION_CENTRES))


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    return Scaler.from_frame(read_input(spark, path, schemas.SCALER))


def load_saved_regions(spark: SparkSession, data_dir: str) -> Regions:
    return load_regions(spark, table_path(data_dir, "region_centres"))


def publish_series(
    pickups: DataFrame, regions: Regions, output: str, series: Series = DEMAND
) -> DataFrame:
    """Write gap-filled, smoothed counts. The raw pickups are scanned once and never shuffled."""
    with (
        cached(count_by_bucket(with_region(pickups, regions), series)) as counts,
        cached(build_smoothed_series(counts, series)) as smoothed,
    ):
        sorted_series = smoothed.select(
            TIME, REGION, PICKUPS, LEVEL, "best_alpha"
        ).orderBy(TIME, REGION)
        published = publish(sorted_series, f"{output}/series", "csv")
        if log.isEnabledFor(logging.INFO):
            preview = smoothed.filter(
                F.col(REGION).isin(sorted(regions.centres)[:PREVIEWED_REGIONS])
            )
            for row in sorted(
                preview.select(REGION, "best_alpha", "best_mape").distinct().collect()
            ):
                log.info("region %d: best alpha %.2f, MAPE %.4f", *row)
    return published


def extract_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit new regions and return their smoothed series joined with the region centres."""
    scratch_dir = create_scratch_folder(spark, "extraction")
    run_cleaning(spark, table_path(data_dir, "trips"), scratch_dir)
    series = run_extraction(spark, f"{scratch_dir}/pickups", scratch_dir)
    centres = read_input(spark, f"{scratch_dir}/centres", schemas.REGION_CENTRES)
    return series.join(centres, REGION).select(
        REGION, TIME, "centre_longitude", "centre_latitude", PICKUPS, LEVEL
    )


def refresh_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothed series of the saved regions, with each region's smoothing factor."""
    pickups = select_valid_pickups(read_table(spark, data_dir, "trips"))
    regions = load_saved_regions(spark, data_dir)
    series = publish_series(pickups, regions, create_scratch_folder(spark, "series"))
    return series.select(REGION, TIME, PICKUPS, LEVEL, "best_alpha")
