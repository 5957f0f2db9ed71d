import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbcast.llm.configurations import (
    best_fit_decreasing,
    solve_knapsack,
    plan_sequences,
    solve_linear_program,
)
from curbcast.llm.jobs import TOKENIZER, pack_documents
from curbcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from curbcast.llm.tokenizing import vocabulary_path
from curbcast.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(1, 2)), min_size=2, max_size=7)
)
@settings(deadline=None)
def test_knapsack_finds_max_value_configuration(items):
    prices, available = np.array([(0, 0), *items]).T
    candidates = np.array(list(product(*(range(count + 1) for count in available))))
    max_value = (candidates @ prices)[
        candidates @ np.arange(len(prices)) <= len(items)
    ].max()
    solution = solve_knapsack(
        prices.astype(float), available, list(range(1, len(items) // 2 + 1))
    )
    assert sum(solution) <= len(items) and prices[list(solution)].sum() == max_value


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=40)
)
@settings(deadline=None)
def test_plan_preserves_piece_counts(counts):
    planned_counts = Counter()
    for configuration, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert num_sequences > 0 and 0 < sum(configuration) <= len(counts)
        for length in configuration:
            planned_counts[length] += num_sequences
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_linear_program_solves_best_fit_worst_case():
    counts = np.zeros(101, int)
    counts[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert best_fit_decreasing(Counter(), counts).total() == 1100
    assert plan_sequences(counts).total() == 900


@pytest.mark.parametrize("scale", [1, 10**6])
@pytest.mark.parametrize(
    "histogram, fewest",
    [
        ({680: 900, 1030: 900}, 900),
        ({1030: 1500, 680: 900, 550: 600, 530: 600, 460: 1200}, 1700),
    ],
)
def test_plan_is_near_optimal_with_few_distinct_lengths(histogram, fewest, scale):
    counts = np.zeros(2049, int)
    counts[list(histogram)] = list(histogram.values())
    assert plan_sequences(scale * counts).total() <= 1.001 * scale * fewest + 1


def test_linear_program_converges_to_lower_bound_from_suboptimal_start():
    counts = np.zeros(2049, int)
    counts[[680, 1030]] = 900
    solution, lower_bound = solve_linear_program(
        counts, Counter({(680, 680, 680): 300, (1030,): 900})
    )
    assert lower_bound - 1e-6 <= 900 <= solution.total() + 1e-6
    assert solution.total() <= 1.001 * lower_bound


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(generate_words(0, 20_000)),
    ]
    pieces_df = tokenize_and_split(
        documents(spark, texts), vocabulary_path(TOKENIZER), 0, 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    reconstructed = defaultdict(list)
    for row in (rows := packed_df.orderBy("doc_id", "piece").collect()):
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(reconstructed.values()) == reference_token_ids(texts)
    assert count_gapless_sequences(rows, 64) == len(sequences)


def test_packs_sample_documents_with_minimal_padding(spark, medium_data):
    rows = pack_documents(spark, medium_data).collect()
    ids = reference_token_ids(sample_texts(spark, medium_data))
    for row in rows:
        expected_ids = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    assert sum(row.length for row in rows) == sum(map(len, ids))
    assert count_gapless_sequences(rows, 2048) <= sum(map(len, ids)) / 2048 + 2


def test_assigns_unique_positions_with_skewed_lengths_and_duplicate_rows(spark):
    rows = [*((doc_id, 0, 3) for doc_id in range(300)), *[(None, 0, 1)] * 100]
    pieces_df = with_conflicting_columns(
        create_local_df(spark, rows, PIECES_SCHEMA)
    ).withColumn("offset", F.lit("old"))
    packed_df = pack_pieces(pieces_df, 10)
    repacked_df = pack_pieces(pieces_df.repartition(3), 10)
    assert count_gapless_sequences(packed_df.collect(), 10) == 100
    position_cols = "doc_id", "sequence_id", "offset"
    assert (
        collect_sorted_tuples(packed_df, *position_cols)
        == collect_sorted_tuples(repacked_df, *position_cols)
        and packed_df.count() == 400
    )
    assert set(packed_df.columns) == {*pieces_df.columns, "sequence_id"}


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), vocabulary_path(TOKENIZER), 0)
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, 0), (2, 0, None), (3, 0, 11)], PIECES_SCHEMA
            ),
            10,
        )
