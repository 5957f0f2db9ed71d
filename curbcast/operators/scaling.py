"""Standardize pickup coordinates (z-scores) so that both axes have equal weight in distances."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LATITUDE, LONGITUDE
from curbcast.functions.moments import mean, variance
from curbcast.sources import schemas
from curbcast.sources.local import create_local_df


@dataclass(frozen=True)
class Scaler:
    longitude_mean: float
    latitude_mean: float
    longitude_scale: float
    latitude_scale: float

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        return cls(**df.first().asDict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, [astuple(self)], schemas.SCALER)


def fit_scaler(pickups: DataFrame) -> Scaler:
    """Compute each axis's mean and population standard deviation. A constant axis gets scale 1."""
    axes = (LONGITUDE, LATITUDE)
    moments = pickups.agg(*map(mean, axes), *map(variance, axes)).first()
    means = [value or 0.0 for value in moments[:2]]
    return Scaler(*means, *[math.sqrt(value) or 1.0 for value in moments[2:]])


def standardize(pickups: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``scaled_longitude`` and ``scaled_latitude``."""
    return pickups.withColumns(
        {
            "scaled_longitude": (F.col(LONGITUDE) - scaler.longitude_mean)
            / scaler.longitude_scale,
            "scaled_latitude": (F.col(LATITUDE) - scaler.latitude_mean)
            / scaler.latitude_scale,
        }
    )
