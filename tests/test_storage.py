"""Tests for the storage layer: atomic commits, failure recovery and idempotent writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from curbcast.columns import REGION, TIME
from curbcast.plans.extraction import load_saved_regions
from curbcast.plans.incremental import FeatureTable, merge_trips
from curbcast.plans.incremental_sql import EXTEND_FEATURE_TABLE, MERGE_TRIP_DELIVERIES
from curbcast.plans.registration_sql import REGISTER_REGION_MODELS
from curbcast.sources import stored
from curbcast.sources.deliveries import iter_monthly_deliveries
from curbcast.sources.files import ConcurrentWriteError, Journal
from curbcast.sources.local import create_local_df
from curbcast.sources.scratch import create_scratch_folder, scratch_scope
from curbcast.sources.stored import IdempotencyKey, StoredTable
from curbcast.sources.tables import read_input, read_table, read_tuned_params
from tests.support import (
    assert_same_rows,
    run_sql,
    stopping_before_commit,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "key BIGINT, value STRING"


def test_replace_is_atomic_for_readers(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with stopping_before_commit("numbers"):
        table.replace(spark.range(100))
    assert table.read().count() == 3
    assert table.replace(spark.range(5)) == 5
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    assert spark.read.parquet(*table.unused_folders()).count() == 3 + 100


def test_read_input_rejects_uncommitted_output(spark, tmp_path):
    with stopping_before_commit("numbers"):
        StoredTable(spark, f"{tmp_path}/numbers").replace(spark.range(3))
    with pytest.raises(FileNotFoundError, match="never completed"):
        read_input(spark, f"{tmp_path}/numbers", "id BIGINT")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, partition=F.col("key") % 2
    )
    table.upsert(
        create_local_df(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA),
        ["key"],
    )
    unaffected_folders = table.folders(["0"])
    table.upsert(
        create_local_df(spark, [(3, "new"), (5, None)], KEY_VALUE_SCHEMA), ["key"]
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "new"),
        (5, None),
    ]
    assert table.folders(["0"]) == unaffected_folders


def test_append_skips_duplicate_deliveries(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    keys = [
        IdempotencyKey("feed", 0),
        IdempotencyKey("feed", 1),
        IdempotencyKey("feed", 0),
        IdempotencyKey("file"),
    ]
    assert [table.append(spark.range(2), key) for key in keys] == [2, 2, 0, 2]


def test_compaction_preserves_rows_and_idempotency_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    other_handle = StoredTable(spark, str(tmp_path))
    for batch_id in range(3):
        table.append(spark.range(2), IdempotencyKey("feed", batch_id))
        assert other_handle.version() == batch_id + 1
    table.compact()
    assert (len(other_handle.folders()), other_handle.read().count()) == (1, 6)
    assert other_handle.has_taken(IdempotencyKey("feed", 2))


def test_repeated_appends_trigger_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition=F.col("id") % 2)
    with mock.patch.object(stored, "TIER_FOLDERS", 2):
        for batch_id in range(5):
            table.append(spark.range(2 * batch_id, 2 * batch_id + 2))
    assert len(table.folders()) == 2 * 2
    assert collect_sorted_tuples(table.read(["1"])) == [(1,), (3,), (5,), (7,), (9,)]


def test_journal_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(1, {"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        journal.write(1, {"by": "second"})
    assert journal.latest() == (1, {"by": "first"})


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "inside").removeprefix("file:"))
        assert scoped_dir.exists()
    assert outer_dir.exists()
    assert not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "rows")


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('extra,value,key\nx,"a, ""b""",7\n')
    assert collect_sorted_tuples(
        read_input(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    ) == [(7, 'a, "b"')]


def test_read_tuned_params_preserves_csv_line_order(spark, tmp_path):
    lines = ["5,0.1,\"{'max_depth': 9, 'gamma': 1}\"", "5,0.2,{}", "2,,"]
    (tmp_path / "tuned.csv").write_text("\n".join(["region,score,best_params", *lines]))
    params_df = read_tuned_params(spark, f"{tmp_path}/tuned.csv")
    assert collect_sorted_tuples(params_df, "line_no", REGION, "best_params") == [
        (1, 5, "{'max_depth': 9, 'gamma': 1}"),
        (2, 5, "{}"),
        (3, 2, None),
    ]


def test_merge_trips_handles_failure_and_out_of_order_deliveries(
    spark, small_data, tmp_path
):
    trips_df = read_table(spark, small_data, "trips")
    regions = load_saved_regions(spark, small_data)
    location = f"{tmp_path}/counts"
    march_df = merge_trips(
        trips_df.filter("source_file LIKE '%03.csv'"), regions, location
    )
    with stopping_before_commit("counts"):
        merge_trips(trips_df, regions, location)
    assert_same_rows(StoredTable(spark, location).read(), march_df)
    merged_df = merge_trips(trips_df, regions, location)
    assert_same_rows(merged_df, run_sql(small_data, MERGE_TRIP_DELIVERIES))
    assert StoredTable(spark, location).version() == 3


def test_feature_table_replay_is_idempotent_after_failure(spark, small_data, tmp_path):
    table = FeatureTable(spark, str(tmp_path))
    deliveries = list(
        iter_monthly_deliveries(read_table(spark, small_data, "region_demand"), TIME)
    )
    with stopping_before_commit("tails"):
        table.extend(deliveries[0][1], deliveries[0][0])
    initial_folders = StoredTable(spark, f"{tmp_path}/rows").folders()
    for key, counts_df in deliveries + deliveries:
        table.extend(counts_df, key)
    assert_same_rows(table.read(), run_sql(small_data, EXTEND_FEATURE_TABLE))
    assert StoredTable(spark, f"{tmp_path}/rows").folders()[:1] == initial_folders
