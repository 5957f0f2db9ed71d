"""Integration tests for pipeline stages: file I/O, reruns, configuration and the CLI."""

import logging
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from curbcast.cli import main
from curbcast.columns import REGION, TIME
from curbcast.operators.cleaning import TripBounds
from curbcast.parameters import DEFAULTS, load_parameters
from curbcast.plans import end_to_end, extraction
from curbcast.plans.baselines import fit_linear_baseline
from curbcast.plans.extraction_sql import REFRESH_REGION_SERIES
from curbcast.plans.ingestion import run_cleaning, run_ingestion
from curbcast.plans.ingestion_sql import CLEAN_TRIPS, READ_TRIP_FILES
from curbcast.plans.region_upkeep import (
    compare_region_counts,
    update_centres_by_delivery,
)
from curbcast.plans.stages import RAN, SKIPPED, Stage, run_stages
from curbcast.plans.trip_reports import trip_measure_quantiles
from curbcast.session import configured
from curbcast.sources.model_store import load_pairs
from curbcast.sources.registry import Registry
from curbcast.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    run_sql,
    to_pandas,
    make_trip,
    collect_sorted_tuples,
    write_tables,
)


def _read_published_csv(spark, location: str) -> pd.DataFrame:
    """Read a published CSV table with pandas, as a non-Spark consumer would."""
    (folder,) = StoredTable(spark, location).folders()
    return pd.concat(map(pd.read_csv, sorted(Path(folder).glob("*.csv"))))


def test_packaged_parameter_file_matches_defaults():
    assert load_parameters() == DEFAULTS


def test_parameter_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "p.toml").write_text("region_count = 4\n[bounds]\nfare = [1.0, 2.0]\n")
    expected = replace(DEFAULTS, region_count=4, bounds=TripBounds(fare=(1.0, 2.0)))
    assert load_parameters(tmp_path / "p.toml") == expected


@pytest.mark.parametrize(
    "text",
    ["regions = 4", "region_count = 0", "test_months = [2]", "cutoff = 2016-03-01"],
)
def test_invalid_parameter_file_is_rejected(tmp_path, text):
    (tmp_path / "p.toml").write_text(text)
    with pytest.raises(ValueError, match=text.split()[0]):
        load_parameters(tmp_path / "p.toml")


def test_pickup_time_bounds_filter_invalid_timestamps(spark, tmp_path):
    times = [parse_timestamp("2016-03-13 02:30"), parse_timestamp("2084-01-01"), None]
    write_tables(
        tmp_path, trips=[make_trip(tpep_pickup_datetime=time) for time in times]
    )
    bound = "pickup_time = [2016-01-01T00:00:00, 2016-03-13T02:30:00]"
    (tmp_path / "p.toml").write_text(f"[bounds]\n{bound}")
    bounds = load_parameters(tmp_path / "p.toml").bounds
    pickups_df = run_cleaning(
        spark, f"{tmp_path}/trips.parquet", f"{tmp_path}/out", bounds
    )
    assert collect_sorted_tuples(pickups_df, TIME) == [(times[0],)]


def _bytes_read(spark) -> int:
    file_system_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(
        statistics.getBytesRead() for statistics in file_system_class.getAllStatistics()
    )


def test_multi_split_file_is_scanned_once(spark, tmp_path):
    header, line = (
        ",".join(map(str, values))
        for values in zip(*make_trip(remark="x" * 2000).items())
    )
    lines = [header, *[line, line.replace(",10.0,", ",-1,")] * 10_000]
    lines[15_000] = "cut off"
    (tmp_path / "raw").mkdir()
    file_size = (tmp_path / "raw" / "a.csv").write_text("\n".join(lines))
    bytes_before = _bytes_read(spark)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        pickups_df = run_ingestion(spark, f"{tmp_path}/raw", str(tmp_path))
    assert file_size <= _bytes_read(spark) - bytes_before < 1.3 * file_size
    assert pickups_df.count() == 10_000
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/quarantine").read(), "line_no"
    ) == [(15_001,)]


def test_extracted_series_matches_sql_for_fitted_centres(
    spark, small_data, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "curbcast"):
        series_df = extraction.extract_region_series(spark, small_data)
    assert caplog.text.count("best alpha") == 5
    points = run_sql(small_data, CLEAN_TRIPS).to_pandas().drop(columns=TIME)
    centres = collect_sorted_tuples(
        series_df.select(REGION, "centre_longitude", "centre_latitude").distinct()
    )
    assert [centre[0] for centre in centres] == list(range(30))
    data_dir = write_tables(
        tmp_path,
        trips=run_sql(small_data, "FROM trips").to_pylist(),
        region_centres=[(*centre, *points.std(ddof=0)) for centre in centres],
    )
    expected = run_sql(data_dir, REFRESH_REGION_SERIES).drop_columns("best_alpha")
    assert_same_rows(series_df.select(expected.column_names), expected)


def test_change_reruns_affected_and_downstream_stages(spark, tmp_path):
    source = tmp_path / "input.txt"

    def run_pipeline(setting: int) -> list[str]:
        stages = [
            Stage("first", list, inputs=[str(source)]),
            Stage("second", list, settings=setting),
            Stage("third", list),
        ]
        return list(run_stages(spark, f"{tmp_path}/work", stages).values())

    source.write_text("one")
    assert run_pipeline(1) == [RAN, RAN, RAN]
    assert run_pipeline(1) == [SKIPPED, SKIPPED, SKIPPED]
    assert run_pipeline(2) == [SKIPPED, RAN, RAN]
    source.write_text("another")
    assert run_pipeline(2) == [RAN, RAN, RAN]


def test_end_to_end_forecast_from_raw_trips(spark, small_data):
    regions = to_pandas(end_to_end.forecast_end_to_end(spark, small_data), REGION)
    assert list(regions[REGION]) == list(range(30))
    assert regions["trips"].sum() == run_sql(small_data, CLEAN_TRIPS).num_rows
    assert regions["mape"].isna().equals(regions["model_version"] != 1)
    assert regions["mape"].mean() < 0.5 * regions["lag_mape"].mean()


def test_cli_rerun_with_new_params_registers_second_version(
    spark, small_data, tmp_path, caplog
):
    (tmp_path / "raw").mkdir()
    run_sql(small_data, "FROM trips").to_pandas().to_csv(tmp_path / "raw" / "trips.csv")
    (tmp_path / "p.toml").write_text("region_count = 2")
    work_dir = f"{tmp_path}/work"

    def run_all(num_trees: int) -> None:
        tuned_path = tmp_path / "tuned.csv"
        tuned_path.write_text(
            f"region,best_params\n0,{{'n_estimators': {num_trees}}}\n1,?"
        )
        main(
            [
                "all",
                f"{tmp_path}/raw",
                str(tuned_path),
                work_dir,
                "--parameters",
                f"{tmp_path}/p.toml",
            ]
        )

    run_all(num_trees=5)
    caplog.clear()
    run_all(num_trees=10)
    assert "stage features: skipped" in caplog.text
    assert "1 regions skipped for invalid parameters" in caplog.text
    registry = Registry(spark, f"{work_dir}/registry")
    assert collect_sorted_tuples(
        registry.versions.read(), "model_name", "model_version"
    ) == [
        (f"{kind}_region_0", version)
        for kind in ("seasonal", "trees")
        for version in (1, 2)
    ]
    assert registry.runs.read().count() == 2 * (2 + 2 + 1)
    assert list(_read_published_csv(spark, f"{work_dir}/ranking")) == [REGION, "mape"]
    assert collect_sorted_tuples(StoredTable(spark, f"{work_dir}/skipped").read()) == [
        (1, "no seasonal model")
    ]


def test_cli_lists_and_runs_individual_jobs(spark, small_data, tmp_path, capsys):
    main(["jobs"])
    assert "series_coverage: Each region's gaps" in capsys.readouterr().out
    main(["run", "audit_trip_rejections", small_data, str(tmp_path), "--format", "csv"])
    valid_counts = _read_published_csv(spark, str(tmp_path))["kept"]
    assert valid_counts.sum() == run_sql(small_data, CLEAN_TRIPS).num_rows
