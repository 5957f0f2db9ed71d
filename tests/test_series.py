"""Tests for time bucketing, gap filling, windows, smoothing and block size invariance."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.columns import LEVEL, PICKUPS, REGION, TIME
from curbcast.functions.clock import (
    floor_hour,
    floor_time,
    month_label,
    time_to_slot,
    slot_to_time,
)
from curbcast.operators.features import (
    MODEL_FEATURES,
    build_causal_features,
    build_feature_rows,
    build_features_from_smoothed,
    build_smoothed_series,
)
from curbcast.operators.series import (
    Series,
    count_by_bucket,
    fill_gaps,
    drop_block_overlap,
    build_gap_filled_blocks,
)
from curbcast.operators.smoothing import score_alphas, memory, with_levels
from curbcast.operators.splits import split_by_month
from curbcast.plans.feature_sets import build_event_features
from curbcast.plans.series_reports import detect_spike_episodes
from curbcast.plans.series_views import get_region_series
from curbcast.sources.local import create_local_df
from curbcast.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_count_rows,
    make_counts_df,
    to_pandas,
    collect_sorted_tuples,
)

CROSS_MIDNIGHT_COUNTS = make_count_rows(
    0, "2016-02-29 22:30", [4, 8, 6, 10, 2, 12, 10, 4]
)


def test_events_are_aggregated_into_gap_filled_series(spark):
    times = [
        (0, "00:00:00"),
        (0, "00:14:59"),
        (0, "00:15:00"),
        (0, "00:50:00"),
        (1, "00:31:00"),
    ]
    rows = [(region, parse_timestamp(f"2016-01-01 {time}")) for region, time in times]
    events_df = create_local_df(
        spark,
        [*rows, (0, None), (None, parse_timestamp("2016-01-01"))],
        f"region INT, {TIME} TIMESTAMP_NTZ",
    )
    expected = make_count_rows(0, "2016-01-01", [2, 1, 10, 1]) + make_count_rows(
        1, "2016-01-01 00:30", [1]
    )
    assert (
        collect_sorted_tuples(
            fill_gaps(count_by_bucket(events_df)), REGION, TIME, PICKUPS
        )
        == expected
    )


def test_fill_gaps_can_preserve_zeros(spark):
    counts_df = make_counts_df(spark, make_count_rows(0, "2016-01-01", [0, None, 3]))
    filled_df = fill_gaps(counts_df, Series(zero_fill=0))
    assert collect_sorted_tuples(filled_df, REGION, TIME, PICKUPS) == make_count_rows(
        0, "2016-01-01", [0, 0, 3]
    )


def test_series_includes_hour_skipped_by_session_timezone_dst(spark):
    day_df = fill_gaps(
        make_counts_df(spark, make_count_rows(0, "2016-03-13", [1, *[None] * 94, 1]))
    )
    hourly_df = day_df.groupBy(
        floor_hour(TIME).alias("hour"), month_label(TIME).alias("month")
    ).count()
    assert collect_sorted_tuples(hourly_df) == [
        (parse_timestamp(f"2016-03-13 {hour:02}:00"), "2016-03", 4)
        for hour in range(24)
    ]


@pytest.mark.parametrize("minutes", [7, 15, 7 * 24 * 60])
def test_floor_time_matches_slot_start(spark, minutes):
    times = [
        "0001-01-09",
        "1969-12-31 23:59:59.5",
        "2016-03-13 02:29",
        "9999-12-01 00:15",
    ]
    df = create_local_df(
        spark, [(parse_timestamp(time),) for time in times], "time TIMESTAMP_NTZ"
    )
    slot_start = slot_to_time(time_to_slot("time", minutes), minutes)
    comparison_df = df.select(
        (floor_time("time", minutes) == slot_start).alias("agree")
    )
    assert collect_sorted_tuples(comparison_df) == [(True,)] * len(times)


def test_features_match_manual_calculation(spark):
    features_df = build_feature_rows(
        make_counts_df(spark, CROSS_MIDNIGHT_COUNTS), alpha=0.5
    )
    actual = to_pandas(split_by_month(features_df), TIME)
    assert list(actual["split"]) == ["train", "test", "test"]
    assert list(actual["day_of_week"]) == [0, 1, 1]
    assert list(actual[LEVEL]) == [8.5, 9.25, 6.625]
    assert list(actual["lag_4"]) == [8, 6, 10]
    assert list(actual["rolling_mean_3"]) == pytest.approx([8, 8, 8.666667])
    assert list(actual["rolling_std_6"]) == pytest.approx(
        [3.741657, 3.577709, 3.932768]
    )


def test_alpha_scores_match_manual_calculation(spark):
    blocks_df = build_gap_filled_blocks(
        make_counts_df(spark, CROSS_MIDNIGHT_COUNTS), history=memory(0.05)
    )
    scores = to_pandas(score_alphas(blocks_df, alphas=[0.15, 0.05, 0.1]), "alpha")
    assert list(scores["mape"]) == pytest.approx(
        [0.553245, 0.566033, 0.569034], abs=1e-6
    )
    assert list(scores["is_best"]) == [True, False, False]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.none() | st.integers(0, 10**6), min_size=60, max_size=200),
    block_slots=st.integers(1, 50),
    alpha=st.sampled_from([0.9, 0.99, 1.0]),
)
def test_causal_features_match_reference_for_any_block_size(
    spark, values, block_slots, alpha
):
    rows = make_count_rows(0, "2016-01-01", [1, *values, 1])
    series = Series(block_slots=block_slots)
    actual_df = build_feature_rows(
        make_counts_df(spark, rows[::-1]), series, causal=True, alpha=alpha
    )

    filled = [float(value) for value in brute_force.build_regular_series(rows, 0)]
    levels = brute_force.levels(filled, alpha)
    expected = [
        brute_force.compute_next_features(filled[:n], levels[n - 1])
        for n in range(6, len(filled))
    ]
    np.testing.assert_allclose(
        to_pandas(actual_df, TIME)[list(expected[0])],
        [list(row.values()) for row in expected],
        1e-12,
    )


def test_blockwise_smoothing_preserves_double_precision(spark):
    values = np.ones(5_000, np.int64)
    values[::1_700] = 2**62
    series = Series(block_slots=1)
    counts_df = make_counts_df(spark, make_count_rows(0, "2016-01-01", values))
    blocks_df = with_levels(
        build_gap_filled_blocks(counts_df, series, memory(0.05)), {LEVEL: 0.05}, series
    )
    actual = to_pandas(drop_block_overlap(blocks_df, series), TIME)
    assert actual["block"].nunique() > 3
    np.testing.assert_allclose(
        actual[LEVEL], brute_force.levels(values, 0.05), rtol=1e-13
    )


def test_tuned_alphas_are_independent_of_block_size(spark, small_data):
    counts_df = read_table(spark, small_data, "region_demand")
    assert_same_rows(
        build_feature_rows(counts_df, Series(block_slots=1)),
        build_feature_rows(counts_df),
    )


def test_features_from_smoothed_series_match_features_from_counts(spark, small_data):
    counts_df = read_table(spark, small_data, "region_demand")
    from_smoothed_df = build_features_from_smoothed(
        build_smoothed_series(counts_df), Series(block_slots=64)
    )
    assert_same_rows(from_smoothed_df, build_feature_rows(counts_df))


def test_spike_episode_spans_multiple_blocks(spark):
    spike_values = [1] * 6 + [10**n for n in range(1, 12)]
    counts_df = make_counts_df(spark, make_count_rows(0, "2016-01-01", spike_values))
    episodes_df = detect_spike_episodes(counts_df, Series(zero_fill=0, block_slots=3))
    assert collect_sorted_tuples(
        episodes_df, "first_bucket", "buckets", "peak_pickups", "baseline"
    ) == [(parse_timestamp("2016-01-01 01:30"), 11, 10**11, 1.0)]


def test_causal_features_do_not_leak_current_or_future_counts(spark):
    def compute_features(pickup_count: int):
        rows = make_count_rows(0, "2016-02-29 21:00", [*range(1, 16), pickup_count, 4])
        return to_pandas(build_causal_features(make_counts_df(spark, rows)), TIME)[
            list(MODEL_FEATURES)
        ]

    before = compute_features(3)
    after = compute_features(900)
    assert before[:-1].equals(after[:-1])
    assert not before.equals(after)


def test_event_features_support_custom_key_time_and_bucket_width(spark):
    rows = [
        ("a b", parse_timestamp(f"2024-01-01 0{hour}:59"))
        for hour in (0, 1, 1, 3, 4, 5, 5, 5)
    ]
    events_df = create_local_df(spark, rows, "`page name` STRING, seen TIMESTAMP_NTZ")
    features_df = build_event_features(
        events_df, key="page name", time="seen", minutes=60
    )
    assert collect_sorted_tuples(
        features_df, "page name", "bucket_start", "event_count", "lag_3", "lag_4"
    ) == [("a b", parse_timestamp("2024-01-01 05:00"), 3, 10.0, 2.0)]


def test_get_region_series_handles_known_and_unknown_regions(spark):
    counts_df = make_counts_df(
        spark, CROSS_MIDNIGHT_COUNTS + make_count_rows(1, "2016-01-01", [10, None, 0])
    )
    assert list(to_pandas(get_region_series(counts_df, 1), TIME)["substituted"]) == [
        False,
        True,
        True,
    ]
    assert get_region_series(counts_df, 2).isEmpty()


@pytest.mark.parametrize("alpha", [0, -0.1, 1.5])
def test_out_of_range_alpha_is_rejected(alpha):
    with pytest.raises(ValueError, match="smoothing factor"):
        memory(alpha)
