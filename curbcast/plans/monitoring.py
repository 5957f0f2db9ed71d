"""Monitor the accuracy of issued forecasts against actual demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import HOUR, HOURLY_PICKUPS, PICKUPS, REGION, SEASONAL_TREND, TIME
from curbcast.functions.clock import floor_hour, time_to_slot, wall_clock, floor_divide
from curbcast.functions.errors import absolute_error, percentage_error
from curbcast.operators.ordering import backfill, with_rank
from curbcast.operators.scoring import join_forecasts_with_actuals, latest_forecasts
from curbcast.operators.series import aggregate_hourly
from curbcast.operators.splits import CUTOFF
from curbcast.sources.tables import read_table

BAND_QUANTILES = {"low": 0.1, "middle": 0.5, "high": 0.9}

# Accuracy for percentile_approx: the relative rank error is at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 1_000


def attach_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pickup count to the latest forecast for its hour, backfilling missing forecasts.

    The backfill never crosses the cutoff, so test data cannot leak into training rows. It runs at
    hourly grain, on a quarter of the rows, and the result is joined back to the counts.
    """
    counts = read_table(spark, data_dir, "region_demand").withColumn(
        HOUR, floor_hour(TIME)
    )
    join_keys = [REGION, HOUR]
    forecasts = latest_forecasts(
        read_table(spark, data_dir, "issued_forecasts")
    ).select(*join_keys, F.col("yhat").alias(SEASONAL_TREND))
    hourly = counts.select(*join_keys).distinct().join(forecasts, join_keys, "left")
    flagged = hourly.withColumn("is_early", F.col(HOUR) < wall_clock(CUTOFF))
    filled = backfill(
        flagged, SEASONAL_TREND, [REGION, "is_early"], time_to_slot(HOUR, 60)
    )
    return counts.join(filled, join_keys).select(
        REGION, TIME, PICKUPS, SEASONAL_TREND, "backfilled"
    )


def score_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the issued forecasts per region and rank the regions by ascending MAPE."""
    scores = (
        _load_scored_hours(spark, data_dir)
        .groupBy(REGION)
        .agg(
            F.count("*").alias("scored_hours"),
            F.count_if(F.col("actual") == 0).alias("zero_hours"),
            F.avg(absolute_error("actual", "yhat")).alias("mae"),
            F.avg(percentage_error("actual", "yhat")).alias("mape"),
        )
    )
    return with_rank(scores, "mape_rank", "mape", REGION)


def daily_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily macro-averaged, pooled and worst-region MAPE over hours with pickups."""
    region_errors = (
        _load_scored_hours(spark, data_dir)
        .filter(F.col("actual") > 0)
        .groupBy(F.col(HOUR).cast("date").alias("forecast_date"), REGION)
        .agg(
            F.count("*").alias("hours"),
            F.sum(percentage_error("actual", "yhat")).alias("errors"),
        )
    )
    mape = F.col("errors") / F.col("hours")
    return region_errors.groupBy("forecast_date").agg(
        F.count("*").alias("regions"),
        F.sum("hours").alias("scored_hours"),
        F.avg(mape).alias("macro_mape"),
        (F.sum("errors") / F.sum("hours")).alias("pooled_mape"),
        F.min_by(REGION, F.struct(-mape, REGION)).alias("worst_region"),
        F.max(mape).alias("worst_mape"),
    )


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors by lead time in whole hours, including superseded forecasts.

    The other reports score the latest forecast, even if it was issued after its target hour began.
    Here, late forecasts are grouped under ``lead_hours`` -1. Only hours with pickups are scored.
    A positive ``bias`` indicates over-forecasting.
    """
    forecasts = (
        read_table(spark, data_dir, "issued_forecasts").dropna(subset="yhat").distinct()
    )
    actuals = aggregate_hourly(read_table(spark, data_dir, "region_demand"), REGION)
    hours_ahead = floor_divide((F.col(HOUR) - F.col("issued_at")).cast("long"), 3600)
    lead_hours = F.when(F.col("issued_at") <= F.col(HOUR), hours_ahead).otherwise(-1)
    return (
        forecasts.join(actuals.filter(F.col(HOURLY_PICKUPS) > 0), [REGION, HOUR])
        .groupBy(lead_hours.alias("lead_hours"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.col("yhat") - F.col(HOURLY_PICKUPS)).alias("bias"),
            F.avg(absolute_error(HOURLY_PICKUPS, "yhat")).alias("mae"),
            F.avg(percentage_error(HOURLY_PICKUPS, "yhat")).alias("mape"),
        )
    )


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual quantiles per region and hour of day, to be added to future forecasts."""
    residual = F.col("actual") - F.col("yhat")
    return (
        _load_scored_hours(spark, data_dir)
        .groupBy(REGION, F.hour(HOUR).alias("hour_of_day"))
        .agg(
            F.count("*").alias("scored_hours"),
            F.percentile_approx(
                residual, list(BAND_QUANTILES.values()), BAND_ACCURACY
            ).alias("bands"),
        )
        .withColumns(
            {name: F.col("bands")[index] for index, name in enumerate(BAND_QUANTILES)}
        )
        .drop("bands")
    )


def _load_scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    return join_forecasts_with_actuals(
        forecasts, read_table(spark, data_dir, "region_demand")
    )
