"""The ingestion stage: extract cleaned pickups from raw trip CSV files or a typed table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LATITUDE, LONGITUDE, TIME
from curbcast.operators.cleaning import CITY_BOUNDS, TripBounds, select_valid_pickups
from curbcast.sources import schemas
from curbcast.sources.lines import (
    read_first_lines,
    assign_row_numbers,
    read_lines,
    with_header_flag,
)
from curbcast.sources.scratch import cached, materialize, create_scratch_folder
from curbcast.sources.stored import StoredTable, publish
from curbcast.sources.tables import read_input, read_table, table_path
from curbcast.sources.trip_csv import STATUS_OK, TRIP_COLUMNS, parse_trip_lines

log = logging.getLogger(__name__)


def run_ingestion(
    spark: SparkSession, csv_folder: str, output: str, bounds: TripBounds = CITY_BOUNDS
) -> DataFrame:
    """Parse each trip CSV file using its own header and return the valid pickups.

    Writes the pickups to ``output/pickups`` and malformed lines to ``output/quarantine``.
    The files are scanned once. Rejected trips lose their parsed values but keep their file
    position, which is needed to compute line numbers.
    """
    parsed = parse_trip_lines(
        read_lines(spark, csv_folder), read_first_lines(spark, csv_folder)
    )
    pickup = F.when(bounds.is_valid(), F.struct(TIME, LONGITUDE, LATITUDE))
    validated = materialize(parsed.withColumn("pickup", pickup).drop(*TRIP_COLUMNS))
    _publish_quarantine(
        assign_row_numbers(validated, "line_no", per_file=True).filter("line_no > 1"),
        output,
    )
    return _publish_pickups(
        validated.filter("pickup IS NOT NULL").select("pickup.*"), output
    )


def run_cleaning(
    spark: SparkSession, trips: str, output: str, bounds: TripBounds = CITY_BOUNDS
) -> DataFrame:
    """Write the valid pickups from a typed trip table to ``output/pickups`` and return them."""
    return _publish_pickups(
        select_valid_pickups(read_input(spark, trips, schemas.TRIP_MEASURES), bounds),
        output,
    )


def publish_parsed_lines(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse numbered CSV lines into ``output/trips`` and ``output/quarantine`` and return both."""
    lines = with_header_flag(lines)
    is_header = F.col("is_header")
    with cached(
        parse_trip_lines(lines.filter(~is_header), lines.filter(is_header))
    ) as parsed:
        valid_lines = parsed.filter(F.col("status") == STATUS_OK)
        trips = publish(
            valid_lines.select("file_name", "line_no", *TRIP_COLUMNS), f"{output}/trips"
        )
        return trips, _publish_quarantine(parsed, output)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the timestamp and coordinates of every valid pickup."""
    return run_cleaning(
        spark, table_path(data_dir, "trips"), create_scratch_folder(spark, "cleaned")
    )


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-header CSV line with its parse status and, if well-formed, its values."""
    lines = read_table(spark, data_dir, "trip_lines")
    trips, quarantined = publish_parsed_lines(
        lines, create_scratch_folder(spark, "parsed")
    )
    parse_errors = quarantined.select(
        "file_name", "line_no", F.col("reason").alias("status")
    )
    return parse_errors.unionByName(
        trips.withColumn("status", F.lit(STATUS_OK)), allowMissingColumns=True
    )


def _publish_pickups(pickups: DataFrame, output: str) -> DataFrame:
    table = StoredTable(pickups.sparkSession, f"{output}/pickups")
    log.info("%d valid pickups at %s", table.replace(pickups), table.location)
    return table.read()


def _publish_quarantine(parsed: DataFrame, output: str) -> DataFrame:
    table = StoredTable(parsed.sparkSession, f"{output}/quarantine")
    malformed = parsed.filter(F.col("status") != STATUS_OK).withColumnRenamed(
        "status", "reason"
    )
    if count := table.replace(
        malformed.select("file_name", "line_no", "line_text", "reason")
    ):
        log.warning("%d unreadable lines are listed at %s", count, table.location)
    return table.read()
