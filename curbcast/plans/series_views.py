"""Gap filling, aggregation, smoothing, lookup and export of the regional time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, REGION, TIME
from curbcast.operators.series import (
    RECORDED,
    fill_gaps,
    build_hourly_history,
    drop_block_overlap,
    build_gap_filled_blocks,
)
from curbcast.operators.smoothing import ALPHAS, MAX_LOOKBACK, score_alphas, with_levels
from curbcast.sources.lines import assign_row_numbers, with_file_position
from curbcast.sources.scratch import create_scratch_folder
from curbcast.sources.stored import publish
from curbcast.sources.tables import read_table


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 15-minute bucket in each region's span, with counts before and after imputation."""
    return fill_gaps(read_table(spark, data_dir, "region_demand")).select(
        REGION,
        TIME,
        F.col(RECORDED).isNotNull().alias("present"),
        F.zeroifnull(RECORDED).alias("recorded_pickups"),
        PICKUPS,
    )


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly training data for the seasonal models, including partial first and last hours."""
    return build_hourly_history(read_table(spark, data_dir, "region_demand"))


def smooth_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each series with the smallest and largest candidate alphas."""
    blocks = build_gap_filled_blocks(
        read_table(spark, data_dir, "region_demand"), history=MAX_LOOKBACK
    )
    alpha_by_column = {"slow_level": min(ALPHAS), "fast_level": max(ALPHAS)}
    smoothed = with_levels(blocks.drop(RECORDED), alpha_by_column)
    return drop_block_overlap(smoothed).select(REGION, TIME, PICKUPS, *alpha_by_column)


def score_smoothing_alphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate alpha per region and flag each region's best."""
    blocks = build_gap_filled_blocks(
        read_table(spark, data_dir, "region_demand"), history=MAX_LOOKBACK
    )
    alpha_no = F.row_number().over(Window.partitionBy(REGION).orderBy("alpha"))
    return score_alphas(blocks).select(
        REGION, alpha_no.alias("alpha_no"), "alpha", "mape", "is_best"
    )


def get_region_series(counts: DataFrame, region: int | None = None) -> DataFrame:
    """Return one region's gap-filled series, defaulting to the region with the most pickups."""
    if region is None:
        totals = counts.groupBy(REGION).agg(F.sum(PICKUPS).alias(PICKUPS))
        region = totals.agg(
            F.min_by(REGION, F.struct(-F.col(PICKUPS), REGION))
        ).first()[0]
    filled_df = fill_gaps(counts.filter(F.col(REGION) == region))
    return filled_df.select(
        REGION, TIME, PICKUPS, (F.zeroifnull(RECORDED) == 0).alias("substituted")
    )


def region_series_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest region's series, with imputed counts flagged."""
    return get_region_series(read_table(spark, data_dir, "region_demand"))


def export_series(counts: DataFrame, location: str) -> DataFrame:
    """Publish all gap-filled series as CSV, sorted by time when read in file name order."""
    filled_df = fill_gaps(counts).select(TIME, REGION, PICKUPS)
    return publish(filled_df.orderBy(TIME, REGION), location, "csv")


def export_series_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the series and read them back, numbering rows by their position in the output."""
    counts = read_table(spark, data_dir, "region_demand")
    exported = export_series(counts, create_scratch_folder(spark, "export"))
    return assign_row_numbers(with_file_position(exported), "row_no").select(
        "row_no", *exported.columns
    )
