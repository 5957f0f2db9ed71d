"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import HOUR, HOURLY_PICKUPS, PICKUPS, REGION, TIME
from curbcast.functions.clock import slot_to_time
from curbcast.operators.cleaning import select_valid_pickups
from curbcast.operators.models import apply_models, used_blocks
from curbcast.operators.regions import MAX_INLINE_CENTRES, Regions, with_region
from curbcast.operators.seasonal import fit_seasonal
from curbcast.operators.series import (
    BLOCK,
    DEMAND,
    Series,
    count_by_bucket,
    build_gap_filled_blocks,
)
from curbcast.operators.tails import series_tails
from curbcast.plans import (
    baselines,
    feature_sets,
    region_upkeep,
    series_reports,
    series_views,
)
from curbcast.plans.monitoring import attach_hourly_forecast
from curbcast.session import configured
from curbcast.sources.deliveries import iter_monthly_deliveries
from curbcast.sources.tables import read_table
from tests.support import assert_same_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PLANS = {"spark.sql.maxMetadataStringLength": "9999"}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, NO_BROADCASTS | FULL_PLANS):
        yield


def _executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_region_assignment_uses_single_pruned_jvm_scan(spark, small_data):
    plan = _executed_plan(region_upkeep.assign_regions(spark, small_data))
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert "LessThanOrEqual(fare_amount,81.0)" in plan
    assert "vendor_code" not in plan


def test_distance_codegen_stays_below_jit_method_size_limit(spark, small_data):
    regions = Regions(
        {n: (-74 + n / 99, 40 + n / 98) for n in range(MAX_INLINE_CENTRES)}, 0.1, 0.2
    )
    pickups_df = select_valid_pickups(read_table(spark, small_data, "trips"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = count_by_bucket(
            with_region(pickups_df, regions)
        )._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert 4_000 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000


@pytest.mark.parametrize(
    "job",
    [
        series_views.fill_series_gaps,
        series_views.hourly_demand,
        feature_sets.causal_feature_sets,
        baselines.fit_linear_baseline,
    ],
)
def test_series_is_scanned_and_repartitioned_once(spark, small_data, job):
    plan = _executed_plan(job(spark, small_data))
    assert len(re.findall(r"FileScan parquet \[[^\]]*total_pickups", plan)) == 1
    assert len(re.findall("- Exchange .*REPARTITION_BY_NUM", plan)) == 1


def test_backfill_computes_input_once(spark, small_data):
    plan = _executed_plan(attach_hourly_forecast(spark, small_data))
    assert len(re.findall(r"FileScan parquet \[[^\]]*yhat", plan)) == 1
    assert len(re.findall("FileScan parquet", plan)) <= 3


def test_explicit_block_lists_do_not_change_model_outputs(spark, small_data):
    counts_df = read_table(spark, small_data, "region_demand")
    series = Series(block_slots=500)
    in_march = F.month(TIME) == 3
    outputs = {"mean": lambda model, rows: model["mean"].to_numpy().repeat(len(rows))}
    models_df, models_with_blocks_df = (
        counts_df.groupBy(REGION).agg(F.avg(PICKUPS).alias("mean"), *extra_aggs)
        for extra_aggs in ([], [used_blocks(in_march, series)])
    )
    assert_same_rows(
        apply_models(
            counts_df.where(in_march), models_with_blocks_df, [REGION], outputs, series
        ),
        apply_models(counts_df.where(in_march), models_df, [REGION], outputs, series),
    )


def test_seasonal_fit_is_lazy(spark):
    hour = F.raise_error(F.lit("read too early")).cast("timestamp_ntz")
    hourly_df = (
        spark.range(9).toDF(REGION).withColumns({HOUR: hour, HOURLY_PICKUPS: F.lit(1)})
    )
    assert "terms" in fit_seasonal(hourly_df).columns


def test_counts_lags_and_rolling_statistics_avoid_python_udfs(spark, small_data):
    plan = _executed_plan(feature_sets.event_demand_features(spark, small_data))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert all(
        BLOCK in spec for spec in re.findall(r"windowspecdefinition\(.*?ASC", plan)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_data):
    tails_df = series_tails(read_table(spark, small_data, "region_demand"))
    for df in (tails_df, series_reports.busiest_regions_by_hour(spark, small_data)):
        assert re.search("WindowGroupLimit .* Partial", _executed_plan(df))


def test_month_filter_is_pushed_down_to_scan(spark, small_data):
    _, month_df = next(
        iter_monthly_deliveries(read_table(spark, small_data, "region_demand"), TIME)
    )
    assert f"LessThan({TIME},2016-03-01" in _executed_plan(month_df)


def test_large_series_is_distributed_across_partitions(spark):
    counts_df = spark.range(70_000_000, 70_600_000, 1_000).select(
        F.lit(1).alias(REGION),
        slot_to_time("id").alias(TIME),
        F.col("id").alias(PICKUPS),
    )
    blocks_df = build_gap_filled_blocks(counts_df, history=100)
    block_sizes = (
        blocks_df.groupBy(BLOCK, F.spark_partition_id().alias("task")).count().collect()
    )
    assert max(row["count"] for row in block_sizes) == DEMAND.block_slots + 100
    assert len({row.task for row in block_sizes}) >= 6
