"""Reports on raw trips: rejected records, data quality and the spatial distribution of demand."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import SOURCE_FILE, LATITUDE, LONGITUDE, PICKUPS, TIME
from curbcast.functions.clock import month_label, month_start
from curbcast.functions.text import finite_or_null
from curbcast.operators.cleaning import CITY_BOUNDS, select_valid_pickups
from curbcast.operators.features import WARM_UP, count_feature_rows_in_months
from curbcast.operators.regions import with_region
from curbcast.operators.runs import run_length
from curbcast.operators.series import count_by_bucket, spans
from curbcast.operators.splits import TEST_MONTHS, TRAIN_MONTHS
from curbcast.plans.extraction import load_saved_regions
from curbcast.sources.tables import read_table
from curbcast.sources.trip_csv import MEASURES

QUANTILES_PER_MILLE = (1, 10, 250, 500, 750, 990, 999)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Grid cells per degree.
DENSITY_CELLS_PER_DEGREE = 200
HOTSPOT_CELLS_PER_DEGREE = 500

# A hotspot contains at least 1 / HOTSPOT_SHARE_DENOMINATOR of all valid pickups.
HOTSPOT_SHARE_DENOMINATOR = 1_000


def audit_trip_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips and violations of each cleaning rule per source file."""
    trip_count = F.count("*")
    is_valid = CITY_BOUNDS.is_valid()
    violation_counts = [
        (trip_count - F.count_if(rule)).alias(f"bad_{name}")
        for name, rule in CITY_BOUNDS.rules().items()
    ]
    return (
        read_table(spark, data_dir, "trips")
        .groupBy(SOURCE_FILE)
        .agg(
            trip_count.alias("trips"),
            *violation_counts,
            F.count_if(is_valid).alias("kept"),
            F.count_if(is_valid & F.col(TIME).isNull()).alias("kept_without_time"),
        )
    )


def profile_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates, late-arriving trips and bad timestamps per source file and pickup month."""
    trips = read_table(spark, data_dir, "trips")
    occurrences = F.col("count")
    late_occurrences = F.when(
        F.col("store_and_fwd_flag") == "Y", occurrences
    ).otherwise(0)
    return (
        trips.groupBy(*trips.columns)
        .count()
        .groupBy(SOURCE_FILE, month_start(TIME).alias("pickup_month"))
        .agg(
            F.sum(occurrences).alias("trips"),
            F.sum(occurrences - 1).alias("repeated"),
            F.sum(late_occurrences).alias("sent_late"),
            F.min(TIME).alias("first_pickup"),
            F.max(TIME).alias("last_pickup"),
        )
        .withColumn(
            "pickup_month", F.coalesce(month_label("pickup_month"), F.lit("unknown"))
        )
    )


def trip_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every measure in one scan using mergeable sketches."""
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]

    def summarize_measure(measure: str) -> Column:
        value = finite_or_null(F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )

    return (
        read_table(spark, data_dir, "trips")
        .agg(F.array(*map(summarize_measure, MEASURES)).alias("summaries"))
        .select(
            F.inline("summaries"), F.lit(list(QUANTILES_PER_MILLE)).alias("per_mille")
        )
        .select(
            "measure", "value_count", F.inline(F.arrays_zip("per_mille", "estimate"))
        )
        .select("measure", "per_mille", "value_count", "estimate")
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count after each pipeline stage without building the series."""
    trips = read_table(spark, data_dir, "trips")
    counts = count_by_bucket(
        with_region(select_valid_pickups(trips), load_saved_regions(spark, data_dir))
    )
    region_spans = spans(
        counts, F.sum(PICKUPS).alias("timed"), F.count("*").alias("buckets")
    )
    count_exprs = {
        "timed": F.col("timed"),
        "buckets": F.col("buckets"),
        "series": F.when(run_length() > 1, run_length()),
        "features": F.greatest(run_length() - WARM_UP, F.lit(0)),
        "train": count_feature_rows_in_months(TRAIN_MONTHS),
        "test": count_feature_rows_in_months(TEST_MONTHS),
    }
    series_totals = region_spans.agg(
        *[F.zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items()]
    )
    trip_totals = trips.agg(
        F.count("*").alias("raw"), F.count_if(CITY_BOUNDS.is_valid()).alias("valid")
    )
    trip_stages, series_stages = (
        df.unpivot([], df.columns, "stage", "row_count")
        for df in (trip_totals, series_totals)
    )
    return trip_stages.unionByName(series_stages)


def pickup_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid pickups per grid cell and hour of day, with each cell's share of that hour."""
    cell_counts = (
        select_valid_pickups(read_table(spark, data_dir, "trips"))
        .dropna(subset=TIME)
        .groupBy(
            *_grid_cell_columns(DENSITY_CELLS_PER_DEGREE),
            F.hour(TIME).alias("hour_of_day"),
        )
        .agg(F.count("*").alias("pickups"))
    )
    # The city's bounding box limits each window partition to a few thousand cells.
    hourly_total = F.sum("pickups").over(Window.partitionBy("hour_of_day"))
    return cell_counts.withColumn("share", F.col("pickups") / hourly_total)


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fine-grained grid cells that account for a large share of all pickups.

    The city's bounding box limits the number of cells, so exact counts are as cheap as a sketch.
    """
    pickups = select_valid_pickups(read_table(spark, data_dir, "trips"))
    cell_counts = pickups.groupBy(*_grid_cell_columns(HOTSPOT_CELLS_PER_DEGREE)).agg(
        F.count("*").alias("pickups")
    )
    counts_with_total = cell_counts.withColumn(
        "valid_trips", cell_counts.agg(F.sum("pickups")).scalar()
    )
    return counts_with_total.filter(
        F.col("pickups") * HOTSPOT_SHARE_DENOMINATOR >= F.col("valid_trips")
    )


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        F.floor(F.col(LONGITUDE) * cells_per_degree).alias("cell_x"),
        F.floor(F.col(LATITUDE) * cells_per_degree).alias("cell_y"),
    ]
