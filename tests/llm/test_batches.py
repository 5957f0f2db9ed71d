import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbcast.llm import tables
from curbcast.llm.batches import rebatch_by_key
from curbcast.llm.expressions import running_totals, substrings
from curbcast.llm.words import Words
from curbcast.session import configured
from tests.llm.corpus import physical_plan, build_shingles


@given(st.lists(st.integers(0, 4)), st.integers(1, 5))
def test_no_group_spans_two_batches(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in batches) == len(set(keys))


@given(st.lists(st.text("ab\x00é \n", max_size=40), max_size=6))
def test_shingle_hashes_match_iff_words_match(texts):
    hashes, offsets = Words(pa.array(["cut off", *texts])[1:]).shingles(2)
    expected = [build_shingles(text, 2) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    pairs = set(zip(hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(sum(expected, [])))


def test_running_totals_across_strides(spark):
    sizes_df = spark.createDataFrame(
        [(count,) for count in (0, 1, 255, 256, 257, 600)], "n INT"
    )
    for count, totals in sizes_df.select(
        "n", running_totals(F.array_repeat(F.lit(2), "n"))
    ).collect():
        assert totals == list(range(0, 2 * count + 1, 2))


def test_substrings_index_by_code_point(spark):
    text = "\N{BYTE ORDER MARK}a😀\N{BYTE ORDER MARK}é"
    parts = substrings(F.lit(text), F.lit([0, 2, 3, 5]), F.lit([2, 3, 5, 5]))
    assert spark.range(1).select(parts).first()[0] == [text[:2], "😀", text[3:], ""]


def test_join_side_is_broadcast_only_within_size_limit(spark):
    df = spark.range(100)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(df.join(tables.prepare_join_side(df), "id"))
        large_df = tables.prepare_join_side(df, tables.BROADCAST_BYTES // 50)
        assert "Broadcast" not in physical_plan(df.join(large_df, "id"))
