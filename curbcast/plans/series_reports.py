"""Reports on the regional time series: coverage, seasonality, spikes and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import HOUR, HOURLY_PICKUPS, PICKUPS, REGION
from curbcast.functions.clock import floor_divide
from curbcast.functions.moments import correlation
from curbcast.operators.features import with_lags
from curbcast.operators.runs import as_runs, join_runs, rest_of_spans, run_length
from curbcast.operators.series import (
    DEMAND,
    SLOT,
    Series,
    aggregate_hourly,
    drop_block_overlap,
    build_gap_filled_blocks,
    spans,
)
from curbcast.sources.tables import read_table

# Lags in 15-minute buckets: each bucket of the last hour, one day and one week.
AUTOCORRELATION_LAGS = (1, 2, 3, 4, 96, 672)

SPIKE_WINDOW = 6
SPIKE_DEVIATIONS = 3
MIN_STUCK_BUCKETS = 8
PERCENTILES = (50, 90, 99)
TOP_N_REGIONS = 5

# Fill missing counts with 0 and leave recorded zeros unchanged.
RAW_DEMAND = Series(zero_fill=0)

_SLOTS_PER_HOUR = 4
_HOURS_PER_WEEK = 7 * 24
_SLOTS_PER_WEEK = _HOURS_PER_WEEK * _SLOTS_PER_HOUR


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's missing and zero-count buckets and its share of imputed demand."""
    counts = _read_counts(spark, data_dir)
    totals = spans(
        counts,
        F.count("*").alias("rows"),
        F.count_if(F.col(PICKUPS) == 0).alias("zeros"),
        F.sum(PICKUPS).alias("pickups"),
    )
    empty_runs = rest_of_spans(as_runs(counts.filter(F.col(PICKUPS) > 0)), totals)
    longest_runs = empty_runs.groupBy(REGION).agg(F.max(run_length()).alias("longest"))

    missing_buckets = run_length() - F.col("rows")
    imputed_pickups = (missing_buckets + F.col("zeros")) * DEMAND.zero_fill
    return totals.join(longest_runs, REGION, "left").select(
        REGION,
        *_run_span_columns(DEMAND),
        missing_buckets.alias("absent"),
        "zeros",
        F.zeroifnull("longest").alias("longest_empty_run"),
        "pickups",
        (imputed_pickups / (F.col("pickups") + imputed_pickups)).alias(
            "invented_share"
        ),
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each region's demand by day of week and hour of day.

    Missing buckets do not affect the sums, so bucket counts are derived from the region's time
    span without gap filling. Slot 0 is Monday at 00:00.
    """
    counts = _read_counts(spark, data_dir)
    observed = counts.groupBy(
        REGION,
        floor_divide(DEMAND.slot() % _SLOTS_PER_WEEK, _SLOTS_PER_HOUR)
        .cast("int")
        .alias("hour"),
    ).agg(F.sum(PICKUPS).alias("pickups"), F.max(PICKUPS).alias("peak"))

    def count_buckets_before(slot: Column) -> Column:
        slot_offset = F.greatest(
            slot % _SLOTS_PER_WEEK - F.col("hour") * _SLOTS_PER_HOUR, F.lit(0)
        )
        return floor_divide(slot, _SLOTS_PER_WEEK) * _SLOTS_PER_HOUR + F.least(
            slot_offset, F.lit(_SLOTS_PER_HOUR)
        )

    bucket_count = count_buckets_before(F.col("last_slot") + 1) - count_buckets_before(
        F.col("first_slot")
    )
    weekly_grid = (
        spans(counts, F.sum(PICKUPS).alias("all_pickups"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
        .withColumn("buckets", bucket_count)
        .filter(F.col("buckets") > 0)
    )
    mean = F.zeroifnull("pickups") / F.col("buckets")
    return weekly_grid.join(observed, [REGION, "hour"], "left").select(
        REGION,
        floor_divide("hour", 24).cast("int").alias("day_of_week"),
        (F.col("hour") % 24).alias("hour_of_day"),
        "buckets",
        mean.alias("mean_pickups"),
        F.zeroifnull("peak").alias("max_pickups"),
        F.try_divide(mean, F.col("all_pickups") / run_length()).alias(
            "relative_demand"
        ),
    )


def detect_spike_episodes(counts: DataFrame, series: Series = RAW_DEMAND) -> DataFrame:
    """Detect spikes and merge consecutive ones into episodes.

    A spike is a bucket more than three standard deviations above the mean of the previous six.
    """
    n, window = SPIKE_WINDOW, series.in_block_order()
    value = F.col(series.value)
    diffs = {
        f"rise_{lag}": value - F.lag(value, lag).over(window) for lag in range(1, n + 1)
    }
    diffs_df = drop_block_overlap(
        build_gap_filled_blocks(counts, series, n).withColumns(diffs), series
    )

    # Square the inequality and clear its denominators so the comparison is exact integer arithmetic.
    # Decimals are slow, so fall back to them only when longs could overflow.
    weight = SPIKE_DEVIATIONS**2 * n
    diff_sum = f"({' + '.join(diffs)})"
    long_predicate = f"""
        {n - 1 + weight} * {diff_sum} * {diff_sum}
        > {weight * n} * ({" + ".join(f"{diff} * {diff}" for diff in diffs)})"""
    decimal_predicate = f"""
        {n - 1 + weight}BD * {diff_sum} * {diff_sum} > {weight * n} * aggregate(
            array({", ".join(diffs)}), 0::DECIMAL(38), (sum, x) -> sum + x::DECIMAL(19) * x)"""
    fits_in_long = f"greatest({', '.join(f'abs({diff})' for diff in diffs)}) < 10000000"
    is_spike = (
        f"{diff_sum} > 0 AND IF({fits_in_long}, {long_predicate}, {decimal_predicate})"
    )
    spikes = diffs_df.filter(is_spike).select(
        series.key,
        F.col(SLOT).alias("first_slot"),
        F.col(SLOT).alias("last_slot"),
        value.alias("peak_pickups"),
        ((value * n - F.expr(diff_sum)) / n).alias("baseline"),
    )
    aggregations = (
        F.max("peak_pickups").alias("peak_pickups"),
        F.min_by("baseline", "first_slot").alias("baseline"),
    )
    return join_runs(spikes, *aggregations, series=series).select(
        series.key, *_run_span_columns(series), "peak_pickups", "baseline"
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's demand spikes, grouped into episodes."""
    return detect_spike_episodes(_read_counts(spark, data_dir))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive buckets in which a region reports the same positive count.

    These suggest a stale feed and inflate the accuracy of forecasts that repeat the previous count.
    """
    blocks = build_gap_filled_blocks(
        _read_counts(spark, data_dir), RAW_DEMAND, history=1
    )
    repeats = drop_block_overlap(with_lags(blocks, [1])).filter(
        f"{PICKUPS} > 0 AND {PICKUPS} = lag_1"
    )
    runs = repeats.withColumns({"first_slot": F.col(SLOT), "last_slot": F.col(SLOT)})
    return (
        join_runs(runs, F.max(PICKUPS).alias(PICKUPS))
        .withColumn("first_slot", F.col("first_slot") - 1)
        .filter(run_length() >= MIN_STUCK_BUCKETS)
        .select(REGION, *_run_span_columns(DEMAND), PICKUPS)
    )


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's demand autocorrelation at short-term, daily and weekly lags."""
    blocks = build_gap_filled_blocks(
        _read_counts(spark, data_dir), history=max(AUTOCORRELATION_LAGS)
    )

    def summarize_lag(lag: int) -> Column:
        lagged = f"lag_{lag}"
        current = f"IF(lag_{lag} IS NULL, NULL, {PICKUPS})"
        return F.struct(
            F.lit(lag).alias("lag_rows"),
            F.count(lagged).alias("pairs"),
            correlation(lagged, current, least_spread=1).alias("correlation"),
        )

    return (
        drop_block_overlap(with_lags(blocks, AUTOCORRELATION_LAGS))
        .groupBy(REGION)
        .agg(F.array(*map(summarize_lag, AUTOCORRELATION_LAGS)).alias("lags"))
        .select(REGION, F.inline("lags"))
    )


def demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles and the maximum of 15-minute demand per region.

    Counts are integers, so a histogram gives exact quantiles. The histogram stays small because
    d distinct counts require at least d * (d - 1) / 2 pickups.
    """
    counts = _read_counts(spark, data_dir)
    missing_buckets = spans(counts, F.count("*").alias("rows")).select(
        REGION, F.lit(0).alias(PICKUPS), (run_length() - F.col("rows")).alias("count")
    )
    region_window = Window.partitionBy(REGION)
    frequency_columns = {
        "reached": F.sum("count").over(region_window.orderBy(PICKUPS)),
        "buckets": F.sum("count").over(region_window),
    }

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = F.col("reached") * 100 >= F.col("buckets") * percent
        return F.min(F.when(reaches_percentile, F.col(PICKUPS))).alias(f"p{percent}")

    return (
        counts.groupBy(REGION, PICKUPS)
        .count()
        .unionByName(missing_buckets)
        .withColumns(frequency_columns)
        .groupBy(REGION, "buckets")
        .agg(*map(compute_percentile, PERCENTILES), F.max(PICKUPS).alias("max_pickups"))
    )


def busiest_regions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regions by pickups for each hour, with their share of the hourly total.

    Totals are aggregated separately so the window remains a pure top-k, which lets Spark apply
    the limit before the shuffle.
    """
    hourly_counts = aggregate_hourly(
        _read_counts(spark, data_dir).filter(F.col(PICKUPS) > 0), REGION
    ).select(HOUR, REGION, F.col(HOURLY_PICKUPS).alias("pickups"))
    rank = F.row_number().over(
        Window.partitionBy(HOUR).orderBy(F.desc("pickups"), REGION)
    )
    top_regions = hourly_counts.withColumn("demand_rank", rank).filter(
        F.col("demand_rank") <= TOP_N_REGIONS
    )
    totals = hourly_counts.groupBy(HOUR).agg(F.sum("pickups").alias("total"))
    share = (F.col("pickups") / F.col("total")).alias("share")
    return top_regions.join(totals, HOUR).select(
        HOUR, "demand_rank", REGION, "pickups", share
    )


def _run_span_columns(series: Series) -> list[Column]:
    return [
        series.start("first_slot").alias("first_bucket"),
        series.start("last_slot").alias("last_bucket"),
        run_length().alias("buckets"),
    ]


def _read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_demand")
