"""Tests that compare reports on small tables with manually calculated results."""

from datetime import date

from curbcast.plans import model_reports, monitoring, series_reports
from tests.support import (
    parse_timestamp,
    make_count_rows,
    collect_sorted_tuples,
    write_tables,
)

MONDAY = "2016-01-04"


def _make_tracking_run(
    run_id: str, metric_text: str | None, status: str = "FINISHED"
) -> dict:
    return {
        "run_id": run_id,
        "status": status,
        "lifecycle_stage": "active",
        "metric_text": metric_text,
    }


def test_coverage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, region_demand=make_count_rows(1, MONDAY, [0, 4, None, 0, None, 6])
    )
    expected = (
        1,
        parse_timestamp(MONDAY),
        parse_timestamp(f"{MONDAY} 01:15"),
        6,
        2,
        2,
        3,
        10,
        40 / 50,
    )
    assert collect_sorted_tuples(series_reports.series_coverage(spark, data_dir)) == [
        expected
    ]


def test_weekly_profile(spark, tmp_path):
    counts = make_count_rows(1, "2016-01-03 23:30", [2, None, 3, 11]) + make_count_rows(
        2, MONDAY, [0]
    )
    profile_df = series_reports.weekly_demand_profile(
        spark, write_tables(tmp_path, region_demand=counts)
    )
    assert collect_sorted_tuples(profile_df) == [
        (1, 0, 0, 2, 7, 11, 7 / 4),
        (1, 6, 23, 2, 1, 2, 1 / 4),
        (2, 0, 0, 1, 0, 0, None),
    ]


def test_stuck_counters(spark, tmp_path):
    counts = make_count_rows(1, MONDAY, [1] + [5] * 8 + [0] * 9 + [6] * 7 + [None, 6])
    stuck_df = series_reports.stuck_counters(
        spark, write_tables(tmp_path, region_demand=counts)
    )
    assert collect_sorted_tuples(stuck_df) == [
        (
            1,
            parse_timestamp(f"{MONDAY} 00:15"),
            parse_timestamp(f"{MONDAY} 02:00"),
            8,
            5,
        )
    ]


def test_daily_accuracy_and_accuracy_by_lead_time(spark, tmp_path):
    midnight = parse_timestamp(MONDAY)
    one_am = parse_timestamp(f"{MONDAY} 01:00")
    prior_evening = parse_timestamp("2016-01-03 21:30")
    data_dir = write_tables(
        tmp_path,
        region_demand=[
            *make_count_rows(1, MONDAY, [4, 4, 0, 0, 16]),
            (2, midnight, 4),
            (2, one_am, 0),
        ],
        issued_forecasts=[
            *[(1, midnight, 6.0, prior_evening)] * 2,
            (1, one_am, 20.0, prior_evening),
            (2, midnight, 5.0, prior_evening),
            (2, midnight, 8.0, one_am),
            (2, one_am, 9.0, prior_evening),
        ],
    )
    expected_daily = (
        date(2016, 1, 4),
        2,
        3,
        (0.25 + 1) / 2,
        (0.25 + 0.25 + 1) / 3,
        2,
        1.0,
    )
    assert collect_sorted_tuples(
        monitoring.daily_forecast_accuracy(spark, data_dir)
    ) == [expected_daily]
    expected_by_lead_time = [
        (-1, 1, 4, 4, 1.0),
        (2, 2, -0.5, 1.5, 0.25),
        (3, 1, 4, 4, 0.25),
    ]
    assert (
        collect_sorted_tuples(monitoring.accuracy_by_lead_time(spark, data_dir))
        == expected_by_lead_time
    )


def test_run_metrics(spark, tmp_path):
    runs = [
        _make_tracking_run(
            "a", "9 0.5 1\n2 0.25 2\n2 .250 2\n\n1 0.75 2\n3 nan 3\n4 0.1"
        ),
        _make_tracking_run("b", None),
    ]
    metrics_df = model_reports.read_run_metrics(
        spark, write_tables(tmp_path, tracking_runs=runs)
    )
    assert collect_sorted_tuples(metrics_df.drop("region", "model_type")) == [
        ("a", 3, 2, 2, 0.25),
        ("b", 0, 0, None, None),
    ]


def test_version_comparison(spark, tmp_path):
    run_by_version = {1: "good", 2: "killed", 4: "poor", 7: "good", 8: "unknown"}
    data_dir = write_tables(
        tmp_path,
        tracking_runs=[
            _make_tracking_run("good", "1 0.25 1"),
            _make_tracking_run("poor", "1 0.75 1"),
            _make_tracking_run("killed", "1 0 1", "KILLED"),
        ],
        model_versions=[
            ("m", version, run_id, None, "READY", 0)
            for version, run_id in run_by_version.items()
        ],
    )
    assert collect_sorted_tuples(
        model_reports.compare_model_versions(spark, data_dir)
    ) == [
        ("m", 1, "good", 0.25, None, None, False),
        ("m", 4, "poor", 0.75, 1, 0.5, False),
        ("m", 7, "good", 0.25, 4, -0.5, True),
    ]
