"""Tests for running values and ranks across segment, partition and file boundaries."""

from pyspark.sql import functions as F

from curbcast.operators.joins import broadcast_if_small
from curbcast.operators.ordering import backfill, with_preceding_count, with_rank
from curbcast.session import configured
from curbcast.sources.lines import read_first_lines, assign_row_numbers, read_lines
from curbcast.sources.local import create_local_df
from curbcast.sources.scratch import materialize
from tests.support import collect_sorted_tuples

POSITIONS = [-20_000, -1, 0, 8_191, 8_192, 90_000, 2**40]


def test_backfill_crosses_segments_but_not_keys(spark):
    values = [None, 5.0, None, None, None, 7.0, None]
    rows = [("a", *pair) for pair in zip(POSITIONS, values)] + [("b", 0, None)]
    df = create_local_df(spark, rows, "key STRING, position BIGINT, value DOUBLE")
    filled = collect_sorted_tuples(backfill(df, "value", ["key"], F.col("position")))
    assert [row[2] for row in filled] == [5, 5, 7, 7, 7, 7, None, None]
    assert [row[3] for row in filled] == [
        True,
        False,
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_preceding_rows_are_counted_across_segments(spark):
    df = create_local_df(
        spark, [(1, position) for position in POSITIONS], "key INT, position BIGINT"
    )
    counted_df = with_preceding_count(df, "earlier", ["key"], F.col("position"))
    assert collect_sorted_tuples(counted_df, "earlier", "position") == list(
        enumerate(POSITIONS)
    )


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(1_000).withColumn("score", F.col("id") % 3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = collect_sorted_tuples(
            with_rank(df, "rank", "score", "id"), "score", "id", "rank"
        )
    assert [rank for *_, rank in ranked] == list(range(1, 1_001))


def test_line_numbers_are_correct_when_file_spans_partitions(spark, tmp_path):
    for name, length in (("a.csv", 2_000), ("b.csv", 3)):
        (tmp_path / name).write_text("".join(f"{n}\r\n" for n in range(1, length + 1)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 5
        assert collect_sorted_tuples(
            read_first_lines(spark, str(tmp_path)), "line_text"
        ) == [("1",), ("1",)]
        numbered = assign_row_numbers(materialize(lines_df), "line_no", per_file=True)
        numbered = collect_sorted_tuples(numbered, "line_no", "line_text")
    assert len(numbered) == 2_003
    assert all(str(number) == text for number, text in numbered)


def test_only_small_dataframes_are_broadcast(spark):
    def has_broadcast_hint(num_rows: int) -> bool:
        df = broadcast_if_small(spark.range(num_rows), max_rows=10)
        assert df.count() == num_rows
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(0)
    assert has_broadcast_hint(10)
    assert not has_broadcast_hint(11)
