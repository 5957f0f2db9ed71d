"""Assign pickups to regions by nearest centre."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LATITUDE, LONGITUDE, REGION
from curbcast.sources import schemas
from curbcast.sources.local import as_struct, create_local_df

# Centres are model parameters that are sent to every task, so their number is capped.
MAX_CENTRES = 100_000

# Keeps the generated distance code within the JVM's JIT limit of 8,000 bytes per method.
MAX_INLINE_CENTRES = 40


@dataclass(frozen=True)
class Regions:
    """Centres as (longitude, latitude) by region id, and each axis's scale in degrees per unit."""

    centres: Mapping[int, tuple[float, float]]
    longitude_scale: float
    latitude_scale: float

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Regions":
        rows = df.select(as_struct(schemas.REGION_CENTRES).names).take(MAX_CENTRES + 1)
        if len(rows) > MAX_CENTRES:
            raise ValueError(f"a city can have at most {MAX_CENTRES} region centres")
        centres = {
            row.region: (row.centre_longitude, row.centre_latitude) for row in rows
        }
        scales = (
            (rows[0].longitude_scale, rows[0].latitude_scale) if rows else (1.0, 1.0)
        )
        return cls(centres, *scales)

    def rows(self) -> list[tuple]:
        """Return the rows of the centres table, sorted by region id."""
        scales = (self.longitude_scale, self.latitude_scale)
        return [
            (region, *centre, *scales)
            for region, centre in sorted(self.centres.items())
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.rows(), schemas.REGION_CENTRES).coalesce(1)

    def moved_to(self, region_stats: Mapping[int, "Members"]) -> "Regions":
        """Return a copy with each centre at its cluster mean. Empty clusters keep their centre."""
        means = {
            region: stats.mean for region, stats in region_stats.items() if stats.trips
        }
        return replace(self, centres={**self.centres, **means})


class Members(NamedTuple):
    """Summary statistics for the pickups assigned to one centre."""

    trips: int = 0
    mean: tuple[float, float] = (0.0, 0.0)
    squared_distance: float = 0.0

    def joined_by(self, other: "Members") -> "Members":
        trips = self.trips + other.trips
        weight = other.trips / trips if trips else 0.0
        mean = tuple(
            a * (1 - weight) + b * weight for a, b in zip(self.mean, other.mean)
        )
        return Members(trips, mean, self.squared_distance + other.squared_distance)


def with_region(pickups: DataFrame, regions: Regions) -> DataFrame:
    """Add the nearest ``region`` (lowest id on ties) and the ``squared_distance`` to its centre.

    Needs no join or shuffle and supports streaming. Pickups with missing coordinates are dropped.
    """
    valid_df = pickups.dropna(subset=[LONGITUDE, LATITUDE])
    if not regions.centres:
        placeholder_cols = {
            REGION: F.lit(0).cast("long"),
            "squared_distance": F.lit(0.0),
        }
        return valid_df.filter(F.lit(False)).withColumns(placeholder_cols)
    if len(regions.centres) > MAX_INLINE_CENTRES:
        nearest = _make_nearest_centre_udf(regions)(LONGITUDE, LATITUDE)
        return valid_df.withColumn("_nearest", nearest).select(
            *pickups.columns, "_nearest.*"
        )
    assigned_df = _with_nearest_centre_inline(valid_df, regions)
    return assigned_df.select(*pickups.columns, REGION, "squared_distance")


def aggregate_by_location(pickups: DataFrame, *extra_keys: str) -> DataFrame:
    """Count pickups per location as ``weight``, to shrink the input for repeated scans.

    Meters report fixed-precision coordinates, so distinct locations grow far slower than trips.
    """
    return pickups.groupBy(LONGITUDE, LATITUDE, *extra_keys).agg(
        F.count("*").alias("weight")
    )


def compute_region_stats(pickups: DataFrame, regions: Regions) -> dict[int, Members]:
    """Compute region statistics in one scan of raw pickups or ``aggregate_by_location`` output.

    Partial aggregation limits each task's shuffle output to one row per region.
    """
    weight = F.col("weight") if "weight" in pickups.columns else F.lit(1)
    sums = [
        F.sum(weight * F.col(name))
        for name in (LONGITUDE, LATITUDE, "squared_distance")
    ]
    totals = with_region(pickups, regions).groupBy(REGION).agg(F.sum(weight), *sums)
    region_stats = {
        region: Members(
            trips, (longitude_sum / trips, latitude_sum / trips), distance_sum
        )
        for region, trips, longitude_sum, latitude_sum, distance_sum in totals.collect()
    }
    return {region: region_stats.get(region, Members()) for region in regions.centres}


def refine_centres(
    pickups: DataFrame, regions: Regions, max_iterations: int
) -> tuple[Regions, dict[int, Members]]:
    """Run Lloyd's algorithm on all pickups; return the centres and the last iteration's stats."""
    region_stats = {}
    for _ in range(max_iterations):
        region_stats = compute_region_stats(pickups, regions)
        updated = regions.moved_to(region_stats)
        if updated == regions:
            break
        regions = updated
    return regions, region_stats


def _with_nearest_centre_inline(df: DataFrame, regions: Regions) -> DataFrame:
    """Assign regions with the centres inlined as literals, using one column per distance.

    The coalesce marks the coordinates as non-nullable, avoiding a null check on every operation.
    """

    def squared_diff(axis: str, centre: float, scale: float) -> str:
        offset = f"(({axis} - ({centre}D)) * {1 / scale}D)"
        return f"{offset} * {offset}"

    ids = sorted(regions.centres)
    distances = {
        f"_to_{i}": f"{squared_diff('_x', longitude, x_scale)} + {squared_diff('_y', latitude, y_scale)}"
        for i, (_, longitude, latitude, x_scale, y_scale) in enumerate(regions.rows())
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {region}L" for name, region in zip(distances, ids)
    )
    return (
        df.selectExpr(
            "*", f"coalesce({LONGITUDE}, 0D) _x", f"coalesce({LATITUDE}, 0D) _y"
        )
        .selectExpr(
            "*", *[f"{distance} AS {name}" for name, distance in distances.items()]
        )
        .selectExpr("*", f"least(_to_0, {', '.join(distances)}) AS squared_distance")
        .selectExpr(
            "*", f"CASE squared_distance {when_clauses} ELSE {ids[0]}L END AS {REGION}"
        )
    )


def _make_nearest_centre_udf(regions: Regions):
    centres = regions.rows()

    @F.arrow_udf("region BIGINT, squared_distance DOUBLE")
    def find_nearest_centre(longitudes: pa.Array, latitudes: pa.Array) -> pa.Array:
        x, y = longitudes.to_numpy(), latitudes.to_numpy()
        min_distance = np.full(len(x), np.inf)
        region_ids = np.zeros(len(x), np.int64)
        for region, longitude, latitude, x_scale, y_scale in centres:
            dx = (x - longitude) * (1 / x_scale)
            dy = (y - latitude) * (1 / y_scale)
            distance = dx * dx + dy * dy
            region_ids[distance < min_distance] = region
            np.minimum(min_distance, distance, out=min_distance)
        return pa.StructArray.from_arrays(
            [region_ids, min_distance], [REGION, "squared_distance"]
        )

    return find_nearest_centre
