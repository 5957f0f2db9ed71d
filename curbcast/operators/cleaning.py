"""Validation rules for filtering out outlier trips."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import LATITUDE, LONGITUDE, TIME
from curbcast.functions.clock import wall_clock


@dataclass(frozen=True)
class TripBounds:
    """Inclusive bounds for valid trips. Defaults cover New York City and typical fares and miles.

    ``pickup_time`` is unbounded by default, so a single meter whose clock is off by decades will
    extend its region's time series by decades.
    """

    latitude: tuple[float, float] = (40.60, 40.85)
    longitude: tuple[float, float] = (-74.05, -73.70)
    fare: tuple[float, float] = (0.50, 81.0)
    distance: tuple[float, float] = (0.25, 24.43)
    pickup_time: tuple[datetime, datetime] | None = None

    def rules(self) -> dict[str, Column]:
        """Return the validation predicates by name. Null and NaN values never pass."""

        def in_bounding_box(prefix: str) -> Column:
            latitude = F.col(f"{prefix}_latitude")
            longitude = F.col(f"{prefix}_longitude")
            return latitude.between(*self.latitude) & longitude.between(*self.longitude)

        rules = {
            "pickup": in_bounding_box("pickup"),
            "dropoff": in_bounding_box("dropoff"),
            "fare": F.col("fare_amount").between(*self.fare),
            "distance": F.col("trip_distance").between(*self.distance),
        }
        if self.pickup_time:
            rules["time"] = F.col(TIME).between(*map(wall_clock, self.pickup_time))
        return rules

    def is_valid(self) -> Column:
        return reduce(and_, self.rules().values())


CITY_BOUNDS = TripBounds()


def valid_trips(trips: DataFrame, bounds: TripBounds = CITY_BOUNDS) -> DataFrame:
    """Return trips within all bounds. Simple comparisons allow Parquet predicate pushdown."""
    return trips.filter(bounds.is_valid())


def select_valid_pickups(
    trips: DataFrame, bounds: TripBounds = CITY_BOUNDS
) -> DataFrame:
    """Select the pickup time and location of valid trips, keeping duplicates and null times."""
    return valid_trips(trips, bounds).select(TIME, LONGITUDE, LATITUDE)
