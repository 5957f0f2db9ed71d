import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbcast.llm import passages, tables
from curbcast.llm.compact_windows import build_compact_windows
from curbcast.llm.passages import remove_passages, find_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_words,
    sample_texts,
    build_shingles,
)
from tests.support import collect_sorted_tuples


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 8))
def test_each_long_subsequence_is_in_exactly_one_window_with_its_min_hash(
    values, min_length
):
    hashes = np.array([3, *values], np.uint64) << 32
    windows = build_compact_windows(
        hashes, np.array([0, 1, len(hashes)]), min_length
    ).T.tolist()
    for start in range(len(values)):
        for end in range(start + min_length, len(values) + 1):
            centres = [
                c
                for text_idx, lo, c, hi in windows
                if text_idx and lo <= start <= c < end <= hi
            ]
            assert [values[centre] for centre in centres] == [min(values[start:end])]


def test_finds_exact_and_near_duplicate_passages_with_offsets(spark):
    short = generate_words(1, 49)
    exact = generate_words(2, 50)
    long = generate_words(3, 150)
    near_duplicate = (
        replace_words(long, [40])[:80] + ["inserted"] + long[80:120] + long[121:]
    )
    texts = [
        generate_words(10, 30) + short + generate_words(11, 5) + exact,
        long + generate_words(12, 10),
        generate_words(13, 7)
        + [word.capitalize() if word.isascii() else word for word in exact]
        + generate_words(14, 9),
        generate_words(15, 20) + short + generate_words(16, 20),
        generate_words(17, 3) + near_duplicate + generate_words(18, 60),
        replace_words(long, range(0, 150, 12)),
        generate_words(19, 70) * 2,
    ]
    actual = collect_sorted_tuples(find_repeated_passages(documents(spark, texts)))
    assert actual == [(2, 7, 57, 0, 84, 1.0), (4, 3, 153, 1, 0, 132 / 160)]


def test_passages_cover_all_exact_duplicates_and_meet_similarity_threshold(
    spark, small_data
):
    texts = [*EDGE_CASE_TEXTS, *sample_texts(spark, small_data), "la " * 300]
    for seed in range(40):
        # Earlier documents quote parts of the passage, and must not hide its true source.
        passage = generate_words(seed, 55)
        split_idx = random.Random(seed).randint(10, 45)
        for part_idx, part in enumerate(
            (passage[:split_idx], passage[split_idx - 4 :], passage, passage)
        ):
            filler = generate_words(1000 + 4 * seed + part_idx, 120)
            texts.append(" ".join(filler[:60] + part + filler[60:]))
    covered = defaultdict(set)
    for row in find_repeated_passages(documents(spark, texts)).collect():
        covered[row.doc_id].update(range(row.start_word, row.end_word))
        passage_shingles = build_shingles(texts[row.doc_id])[
            row.start_word : row.end_word - 4
        ]
        source_shingles = set(build_shingles(texts[row.source_id]))
        assert row.source_id < row.doc_id and len(passage_shingles) >= 46
        assert sum(
            shingle in source_shingles for shingle in passage_shingles
        ) >= 0.8 * len(passage_shingles)
    first_seen = {}
    for doc_id, text in enumerate(texts):
        for start, words in enumerate(build_shingles(text, 50)):
            if len(words) == 50 and first_seen.setdefault(words, doc_id) < doc_id:
                assert covered[doc_id] >= set(range(start, start + 50)), (doc_id, start)


@pytest.mark.parametrize("tile_size", [1024, 2])
def test_near_duplicates_match_brute_force_despite_partial_matches(
    spark, monkeypatch, tile_size
):
    # Synthetic data: two partial copies and a low-similarity variant precede each true source.
    texts, expected = [], defaultdict(set)
    for seed in range(30):
        passage = generate_words(seed, 80)
        pos = random.Random(seed).randint(32, 47)
        partial_matches = (
            passage[: pos + 2],
            passage[pos - 2 :],
            replace_words(passage, range(5, 80, 14), "loose"),
        )
        variants = [
            *partial_matches,
            passage,
            replace_words(passage, [pos]),
            replace_words(passage, [pos - 1], "other"),
        ]
        shingles = [build_shingles(" ".join(words)) for words in variants]
        for source_idx, target_idx in combinations(range(len(variants)), 2):
            matches = [
                a == b for a, b in zip(shingles[target_idx], shingles[source_idx])
            ]
            for start, last in combinations(np.flatnonzero(matches).tolist(), 2):
                size = last + 1 - start
                n_shared = sum(matches[start : last + 1])
                if size >= 46 and n_shared / (2 * size - n_shared) >= 0.8:
                    expected[len(texts) + target_idx].update(
                        range(60 + start, 60 + last + 5)
                    )
        for words in variants:
            filler = [f"filler{len(texts)}x{n}" for n in range(120)]
            texts.append(filler[:60] + words + filler[60:])
    monkeypatch.setattr(passages, "TILE_EXCERPTS", tile_size, raising=False)
    covered = defaultdict(set)
    for row in find_repeated_passages(documents(spark, texts)).collect():
        assert row.source_id < row.doc_id and row.similarity >= 0.8
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    assert len(covered) == len(expected) >= 60
    assert covered == expected


def test_short_boilerplate_is_not_replicated_across_tiles(spark, monkeypatch):
    # Synthetic data: boilerplate too short to be a passage, then near-duplicate passages
    # preceded by partial copies.
    parts, expected = [generate_words(100, 30)] * 200, {}
    for seed in range(6):
        passage = generate_words(seed, 80)
        parts += [passage[:42], passage[38:], passage, replace_words(passage, [40])]
        expected[len(parts) - 1] = set(range(60, 140))
    fillers = [
        [f"filler{doc_id}x{n}" for n in range(120)] for doc_id in range(len(parts))
    ]
    texts = [filler[:60] + part + filler[60:] for part, filler in zip(parts, fillers)]
    tiled_row_count = spark.sparkContext.accumulator(0)
    original_tile_passages = passages._tile_passages

    def tile_passages_spy(rows, rule):
        rows = list(rows)
        tiled_row_count.add(len(rows))
        return original_tile_passages(rows, rule)

    monkeypatch.setattr(passages, "_tile_passages", tile_passages_spy)
    monkeypatch.setattr(passages, "TILE_EXCERPTS", 8)
    monkeypatch.setattr(passages, "WAVE_COPIES", 0.5, raising=False)
    covered = defaultdict(set)
    for row in find_repeated_passages(documents(spark, texts)).collect():
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    assert covered == expected
    assert 0 < tiled_row_count.value < len(texts)


def test_extracts_excerpts_in_bounded_batches_without_missing_passages(
    spark, monkeypatch
):
    # Synthetic data: two partial copies precede each source and its near and exact duplicates.
    parts, expected = [], {}
    for passage in (generate_words(seed, 80) for seed in range(30)):
        parts += [
            passage[:42],
            passage[38:],
            passage,
            replace_words(passage, [40]),
            passage,
        ]
        expected |= dict.fromkeys([len(parts) - 2, len(parts) - 1], set(range(60, 140)))
    fillers = [
        [f"filler{doc_id}x{n}" for n in range(120)] for doc_id in range(len(parts))
    ]
    texts = [filler[:60] + part + filler[60:] for part, filler in zip(parts, fillers)]
    shingle_budget = 30_000
    batch_sizes = []
    original_with_requests = passages._with_requests

    def with_requests_spy(texts, requests):
        batch_sizes.append(
            requests.selectExpr("ifnull(sum(stop - start), 0)").first()[0]
        )
        return original_with_requests(texts, requests)

    monkeypatch.setattr(passages, "_with_requests", with_requests_spy)
    monkeypatch.setattr(passages, "LEAST_WAVE_SHINGLES", shingle_budget, raising=False)
    covered = defaultdict(set)
    for row in find_repeated_passages(documents(spark, texts)).collect():
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    assert covered == expected
    assert max(batch_sizes) < 1.5 * shingle_budget


def test_finds_source_at_large_offset_despite_partial_matches(spark):
    # Synthetic data: two partial copies precede each true source.
    parts = []
    for passage in (generate_words(seed, 80) for seed in range(6)):
        parts += [passage[:42], passage[38:], passage, replace_words(passage, [40])]
    texts = [
        [f"filler{doc_id}x{n}" for n in range(300)] + part
        for doc_id, part in enumerate(parts)
    ]
    actual = collect_sorted_tuples(find_repeated_passages(documents(spark, texts)))
    assert actual == [
        (doc_id, 300, 380, doc_id - 1, 300, 71 / 81) for doc_id in range(3, 24, 4)
    ]


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    common = generate_words(0, 80)
    book = generate_words(1, 100_000)
    texts = [
        [*generate_words(n, 19), f"in{n}", *common, f"out{n}", *generate_words(-n, 19)]
        for n in range(2, 202)
    ]
    docs = documents(spark, [*texts, book, ["Preface", *book], None])
    with mock.patch.object(passages, "EXCERPT_SHINGLES", 2000):
        with mock.patch.object(tables, "BROADCAST_BYTES", -1):
            cleaned_df = remove_passages(docs, find_repeated_passages(docs))
    expected = [texts[0], *(text[:20] + text[100:] for text in texts[1:]), book]
    assert cleaned_df.columns == docs.columns
    actual = [row.text for _, row in sorted(collect_by_id(cleaned_df).items())]
    assert actual == [*map(" ".join, expected), "Preface ", None]


def test_rows_with_same_or_null_id_do_not_match_each_other(spark):
    docs = documents(
        spark,
        {
            -3: generate_words(0, 60),
            None: generate_words(0, 60),
            9: generate_words(0, 60),
        },
    )
    duplicated_df = docs.union(docs)
    cleaned_df = remove_passages(duplicated_df, find_repeated_passages(duplicated_df))
    assert collect_sorted_tuples(cleaned_df.filter("text = ''"), "doc_id") == [
        (9,),
        (9,),
    ]
    assert cleaned_df.count() == 6


def test_empty_table_has_no_passages(spark):
    docs = documents(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).isEmpty()
