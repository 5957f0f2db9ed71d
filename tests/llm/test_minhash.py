import random
from itertools import combinations, pairwise
from unittest import mock

import pytest

from curbcast.llm import linking, tables
from curbcast.llm.components import find_connected_components
from curbcast.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from curbcast.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    sample_texts,
    build_shingles,
)
from tests.support import collect_sorted_tuples


def brute_force_components(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets, roots = [set(build_shingles(text)) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_edge_case_texts() -> list[str]:
    """Build a cluster near the Jaccard threshold, a long chain, and pairs at and just below the threshold."""
    rng = random.Random(0)
    cluster = generate_words(1, 200)
    chain = generate_words(2, 300)
    pair = generate_words(3, 104)
    cases = [
        replace_words(cluster, rng.sample(range(200), n % 4 + 1), n) for n in range(120)
    ]
    cases += [replace_words(chain, range(0, 10 * step, 5)) for step in range(25)]
    cases += [
        pair,
        pair[:89],
        generate_words(4, 104),
        generate_words(4, 88),
        [word.title() for word in pair],
    ]
    cases += [generate_words(5, 60_000), generate_words(5, 59_000)]
    rng.shuffle(cases)
    return list(map(" ".join, cases))


def test_components_match_brute_force(spark, small_data):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(),
        *sample_texts(spark, small_data),
    ]
    result_df = find_near_duplicates(documents(spark, texts), MinHashConfig(0.85))
    assert collect_sorted_tuples(result_df) == brute_force_components(texts, 85)


def test_components_match_with_small_blocks_and_broadcast_disabled(spark):
    texts = make_edge_case_texts()
    with mock.patch.multiple(linking, BLOCK_ELEMENTS=2**14, BLOCK_SETS=8):
        with mock.patch.object(tables, "BROADCAST_BYTES", -1):
            result_df = find_near_duplicates(documents(spark, texts))
    assert collect_sorted_tuples(result_df) == brute_force_components(texts, 80)


def test_deduplication_preserves_columns_and_keeps_one_row_per_component(spark):
    docs_df = documents(spark, {-5: "a b", 2**62: "A  b", None: "a b", 7: None})
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (-5,),
        (7,),
    ]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_shuffled_chain_forms_one_component(spark):
    ids = random.Random(0).sample(range(200), 200)
    edges_df = create_local_df(
        spark, [*pairwise(ids), (500, 500), (601, 600)], "left BIGINT, right BIGINT"
    )
    assert collect_sorted_tuples(find_connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 200)),
        (601, 600),
    ]


def test_collision_threshold_is_derived_from_miss_rate():
    assert MinHashConfig(1.0).collisions == 96
    assert MinHashConfig(0.5, coordinates=4, miss_rate=5 / 16).collisions == 2
    with pytest.raises(ValueError, match="miss rate"):
        MinHashConfig(0.5, coordinates=4)
