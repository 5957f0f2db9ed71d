"""Tests for streaming jobs with out-of-order rows, multiple batches and mid-batch failures."""

from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbcast.columns import PICKUPS, REGION, TIME
from curbcast.operators.regions import Regions
from curbcast.plans.extraction import load_saved_regions
from curbcast.sources import schemas
from curbcast.sources.local import create_local_df
from curbcast.sources.model_store import load_pairs
from curbcast.sources.registry import Registry
from curbcast.sources.stored import IdempotencyKey
from curbcast.sources.tables import read_table, stream_files
from curbcast.streaming import closing_sql, demand_sql
from curbcast.streaming.closing import EventTimeBucketJob, ArrivalTimeBucketJob
from curbcast.streaming.demand import FeedGapsJob, RegionFeaturesJob
from curbcast.streaming.retraining import DriftRetrainingJob, DriftRule
from tests.support import (
    QUARTER_HOUR,
    assert_same_rows,
    parse_timestamp,
    make_count_rows,
    make_counts_df,
    run_sql,
    stopping_before_commit,
    make_trip,
    collect_sorted_tuples,
    write_parquet,
    write_tables,
)

NUM_CHUNKS = 3


class FileFeedSimulator:
    """Simulates a feed by writing tables to streaming source folders in random chunks."""

    def __init__(self, spark, data_dir: str, inbox: Path, *tables: str):
        self.spark = spark
        self.data_dir = data_dir
        self.inbox = inbox
        self.tables = tables

    def land(self, chunk_index: int) -> list:
        for name in self.tables:
            table = pq.read_table(f"{self.data_dir}/{name}.parquet")
            row_indices = np.random.default_rng(5).permutation(table.num_rows)[
                chunk_index::NUM_CHUNKS
            ]
            (self.inbox / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(row_indices), self.inbox / name / f"{chunk_index}.parquet"
            )
        return [
            stream_files(self.spark, str(self.inbox / name), schemas.TABLES[name])
            for name in self.tables
        ]

    def play(self, job, failing_table: str):
        job.run_available(*self.land(0))
        with stopping_before_commit(failing_table):
            job.run_available(*self.land(1))
        return job.run_available(*self.land(2))


def test_gap_partitions_for_earlier_weeks_are_not_rewritten(spark, tmp_path):
    job = FeedGapsJob(spark, f"{tmp_path}/job")
    batches = [
        ["01-01", "01-02", "01-20"],
        ["02-01"],
        ["01-31 23:45", "01-25"],
        ["01-11"],
    ]
    rows = []
    for batch_id, batch in enumerate(batches):
        batch_rows = [(1, parse_timestamp(f"2016-{day}"), 0) for day in batch]
        first_week_folders = job.gaps.folders(sorted(job.gaps.partitions())[:1])
        job.take(make_counts_df(spark, batch_rows), IdempotencyKey("stream", batch_id))
        assert set(first_week_folders) <= set(job.gaps.folders())
        rows += batch_rows
    data_dir = write_tables(tmp_path / "data", region_demand=rows)
    assert_same_rows(job.read(), run_sql(data_dir, demand_sql.STREAM_FEED_GAPS))


def test_buckets_close_once_and_outlier_does_not_advance_watermark(spark, tmp_path):
    regions = Regions({0: (-73.98, 40.75), 1: (-73.75, 40.65)}, 1.0, 1.0)
    job = EventTimeBucketJob(
        spark, f"{tmp_path}/job", regions, grace=timedelta(minutes=5)
    )

    def ingest_batch(name: str, *times: str | None) -> None:
        timestamps = [
            time and parse_timestamp(time if "-" in time else f"2016-01-01 {time}")
            for time in times
        ]
        rows = [make_trip(tpep_pickup_datetime=timestamp) for timestamp in timestamps]
        write_parquet(tmp_path / "inbox" / f"{name}.parquet", rows, schemas.TRIPS)
        job.run_available(stream_files(spark, f"{tmp_path}/inbox", schemas.TRIPS))

    ingest_batch("few", "00:01", "2084-01-01 00:00")
    assert job.read().isEmpty()
    ingest_batch("first", "00:02", "00:46", "00:47", "00:48")
    with stopping_before_commit("open"):
        ingest_batch(
            "second",
            "00:03",
            None,
            "00:44",
            "01:05",
            "01:06",
            "01:07",
            "2084-01-01 00:00",
        )
    ingest_batch("third", "00:59")

    expected = make_count_rows(0, "2016-01-01", [2, 0, 1, 3]) + make_count_rows(
        1, "2016-01-01", [0] * 4
    )
    assert collect_sorted_tuples(job.read(), REGION, TIME, PICKUPS) == expected
    late_times = [
        None,
        parse_timestamp("2016-01-01 00:03"),
        parse_timestamp("2016-01-01 00:59"),
    ]
    assert collect_sorted_tuples(job.late.read(), TIME) == [
        (time,) for time in late_times
    ]
    assert (
        sum(map(sum, collect_sorted_tuples(job.reconcile(), PICKUPS, "late_trips")))
        == 13
    )


def _run_bucket_job(
    spark, job_dir: Path, batches: list[list[datetime]]
) -> EventTimeBucketJob:
    job = EventTimeBucketJob(
        spark, str(job_dir), Regions({0: (-73.98, 40.75)}, 1.0, 1.0)
    )
    for batch_id, times in enumerate(batches):
        rows = [(time, -73.98, 40.75, 0) for time in times]
        job.take(
            create_local_df(spark, rows, f"{schemas.PICKUPS}, region BIGINT"),
            IdempotencyKey("s", batch_id),
        )
    return job


def _timestamp_range(step_minutes: float, start: str, count: int) -> list[datetime]:
    return [
        parse_timestamp(start) + timedelta(minutes=step_minutes * i)
        for i in range(count)
    ]


def test_clustered_outlier_timestamps_do_not_close_future_buckets(spark, tmp_path):
    outlier_times = [
        parse_timestamp(f"{year}-01-01") for year in (2001, 2046, 2061, 2084)
    ] + _timestamp_range(1, "2035-09-09", 200)
    valid_times = _timestamp_range(1, "2016-01-01", 2000)
    job = _run_bucket_job(
        spark, tmp_path, [valid_times[:1000] + outlier_times, valid_times[1000:]]
    )
    assert job.late.read().isEmpty()
    expected = [
        (0, parse_timestamp("2001-01-01"), 1),
        *make_count_rows(0, "2016-01-01", [15] * 131),
    ]
    assert collect_sorted_tuples(job.read(), REGION, TIME, PICKUPS) == expected


def test_single_trip_batches_close_same_buckets_as_one_batch(spark, tmp_path):
    times = _timestamp_range(77, "2016-01-01", 6)
    multi_batch_df = _run_bucket_job(
        spark, tmp_path / "singly", [[time] for time in times]
    ).read()
    single_batch_df = _run_bucket_job(spark, tmp_path / "together", [times]).read()
    assert_same_rows(multi_batch_df.drop("batch_no"), single_batch_df.drop("batch_no"))
    assert single_batch_df.count() == (3 * 77 - 30) // 15


def test_bucket_closing_resumes_after_multi_day_outage(spark, tmp_path):
    pre_outage = _timestamp_range(1, "2016-01-01", 120)
    post_outage = _timestamp_range(1, "2016-01-06", 120)
    job = _run_bucket_job(
        spark, tmp_path, [pre_outage, post_outage[:3], post_outage[3:]]
    )
    expected = make_count_rows(
        0, "2016-01-01", [15] * 8 + [0] * (5 * 96 - 8) + [15] * 5
    )
    assert collect_sorted_tuples(job.read(), REGION, TIME, PICKUPS) == expected
    assert job.read().filter("batch_no = 1").isEmpty()


def test_arrival_time_buckets_are_independent_of_batch_boundaries(
    spark, small_data, tmp_path
):
    job = ArrivalTimeBucketJob(
        spark, f"{tmp_path}/job", load_saved_regions(spark, small_data)
    )
    feed = pq.read_table(f"{small_data}/trip_feed.parquet").sort_by("arrived_at")
    (tmp_path / "inbox").mkdir()
    for start, stop in pairwise([0, 1, 700, len(feed)]):
        pq.write_table(feed[start:stop], tmp_path / "inbox" / f"{start}.parquet")
        job.run_available(
            stream_files(spark, f"{tmp_path}/inbox", schemas.TABLES["trip_feed"])
        )
    expected = run_sql(small_data, closing_sql.STREAM_BUCKETS_BY_ARRIVAL).drop_columns(
        "is_closed"
    )
    assert_same_rows(job.reconcile().drop("batch_no"), expected)


def test_batch_rewrites_only_affected_shards(spark, tmp_path):
    initial_rows = [
        row
        for region in range(20)
        for row in make_count_rows(region, "2016-01-01", [5] * 3)
    ]
    RegionFeaturesJob(spark, str(tmp_path), shards=4).take(
        make_counts_df(spark, initial_rows), IdempotencyKey("s", 0)
    )
    job = RegionFeaturesJob(spark, str(tmp_path))
    initial_folders = [set(table.folders()) for table in (job.tails, job.latest)]
    job.take(
        make_counts_df(spark, make_count_rows(7, "2016-01-02", [9])),
        IdempotencyKey("s", 1),
    )
    for table, folders in zip((job.tails, job.latest), initial_folders):
        assert (len(folders), len(folders & set(table.folders()))) == (4, 3)
    assert collect_sorted_tuples(job.read().filter("total_pickups = 9"), REGION) == [
        (7,)
    ]


@pytest.fixture
def drifting(spark, tmp_path):
    """Return a drift retraining job for three regions.

    The initial models (training ID 1) always predict 20. Region 3 has invalid tuned
    parameters, so it cannot be retrained.
    """
    data_dir = write_tables(
        tmp_path / "data",
        seasonal_models=[
            (region, parse_timestamp("2016-01-01"), 0.0, 0.0, [], [])
            for region in (1, 2, 3)
        ],
        tree_models=[(region, 20.0, []) for region in (1, 2, 3)],
        tuned_params=[(1, 2, "{'n_estimators': 30}"), (2, 3, "?")],
    )
    registry = Registry(spark, f"{tmp_path}/registry")
    pairs_df = load_pairs(spark, data_dir)
    registry.register_pairs(pairs_df.withColumn("training_id", F.lit(1)))
    params_df = read_table(spark, data_dir, "tuned_params")
    rule = DriftRule(window_rows=50, history_rows=80)
    job = DriftRetrainingJob(
        spark, f"{tmp_path}/job", params_df, rule, registry.location
    )
    job.start_from(pairs_df)
    return job


def test_drifting_region_is_retrained_once_and_uses_new_version(
    spark, tmp_path, drifting
):
    steady = [19, 21] * 110
    shifted = [19, 21] * 30 + [60, 90] * 80
    counts = {1: [None] * 30 + steady, 2: shifted, 3: shifted}
    rows = [
        row
        for region in counts
        for row in make_count_rows(region, "2016-01-01", counts[region])
    ]

    def ingest_batch(start: int, end: int) -> None:
        batch_rows = [
            row
            for row in rows
            if start <= (row[1] - parse_timestamp("2016-01-01")) / QUARTER_HOUR < end
        ]
        write_parquet(
            tmp_path / "inbox" / f"{start}.parquet", batch_rows, schemas.REGION_DEMAND
        )
        drifting.run_available(
            stream_files(spark, f"{tmp_path}/inbox", schemas.REGION_DEMAND)
        )

    ingest_batch(0, 60)
    with stopping_before_commit("versions"):
        ingest_batch(60, 140)
    ingest_batch(140, 220)

    checks_df = drifting.read()
    assert [
        row[-1]
        for row in collect_sorted_tuples(checks_df, REGION, "batch_no", "verdict")
    ] == [
        *("waiting", "baseline", "steady"),
        *("baseline", "retrained", "baseline"),
        *("baseline", "untrainable", "untrainable"),
    ]
    assert collect_sorted_tuples(
        checks_df.filter("region = 1 AND batch_no = 1"), "window_rows"
    ) == [(104,)]
    columns = ["batch_no", "window_rows", "model_version", "new_version", "mape"]
    _, before, after = collect_sorted_tuples(checks_df.filter("region = 2"), *columns)
    assert (before[:-1], after[:-1]) == ((1, 80, 1, 2), (2, 80, 2, None))
    assert after[-1] < 0.01 < before[-1]

    registry = drifting.registry
    assert (
        collect_sorted_tuples(
            registry.load_pairs(registry.versions_of(1)), "base_score"
        )
        == [(20.0,)] * 3
    )
    retrained = collect_sorted_tuples(
        drifting.models.pairs().filter("region = 2"), REGION, "trees"
    )
    assert collect_sorted_tuples(registry.load_pairs(), REGION, "trees") == retrained
