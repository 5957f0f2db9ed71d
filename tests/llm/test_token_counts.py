from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbcast.llm.jobs import TOKENIZER
from curbcast.llm.token_counts import (
    count_section_tokens,
    concat_fields_with_sections,
    line_sections,
)
from curbcast.llm.tokenizing import TextEncoder, vocabulary_path
from curbcast.sources.local import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_unicode_sample,
    documents,
    generate_words,
    sample_texts,
)
from tests.support import collect_sorted_tuples


def test_token_ids_and_spans_match_reference_tokenizer_across_unicode_scripts():
    path = vocabulary_path(TOKENIZER)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    for text in ("", "".join(EDGE_CASE_TEXTS[1:]), build_unicode_sample()):
        expected = tokenizer.encode(text, add_special_tokens=False)
        (actual,) = encoder.encode([pa.record_batch({"text": [text]})], spans=True)
        assert actual.ids.tolist() == expected.ids
        assert list(zip(*actual.spans.tolist())) == expected.offsets


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_line_token_counts_match_full_text_offsets(spark, small_data, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(generate_words(0, 30_000)),
        *sample_texts(spark, small_data),
    ]
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        lines = text.split("\n")
        char_to_line = [
            line_idx
            for line_idx, line in enumerate(lines)
            for _ in range(len(line) + 1)
        ]
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        counts = Counter(char_to_line[start] for start, _ in offsets)
        expected += [
            (doc_id, line_idx, counts[line_idx], len(offsets), 0)
            for line_idx in range(len(lines))
        ]
    counts_df = count_section_tokens(
        documents(spark, texts), line_sections(), vocabulary_path(name), "first"
    )
    assert (
        collect_sorted_tuples(
            counts_df, "doc_id", "section", "n_tokens", "doc_tokens", "outside_tokens"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", [("a", 2, 1), ("b", 0, 0), ("c", 0, 0), ("d", 0, 0)]),
        ("largest_overlap", [("a", 1, 0), ("b", 0, 0), ("c", 1, 1), ("d", 0, 0)]),
        ("last", [("a", 1, 0), ("b", 0, 0), ("c", 0, 0), ("d", 1, 1)]),
    ],
)
def test_token_spanning_sections_is_assigned_by_rule(spark, rule, expected):
    # The tokens are "Hello", " world" and " again"; the last is outside every section.
    bounds = [("a", 0, 6), ("b", 6, None), ("c", 3, 9), ("d", 9, 11)]
    sections = F.array(*(F.struct(*map(F.lit, section)) for section in bounds))
    docs = documents(spark, ["Hello world again"])
    counts_df = count_section_tokens(docs, sections, vocabulary_path(TOKENIZER), rule)
    assert (
        collect_sorted_tuples(counts_df, "name", "n_tokens", "crossing_tokens")
        == expected
    )
    assert set(collect_sorted_tuples(counts_df, "doc_tokens", "outside_tokens")) == {
        (3, 1)
    }


def test_fields_are_tokenized_as_one_concatenated_text_per_row(spark):
    rows = [(None, "Hello", None, "world again")] * 2
    docs = create_local_df(
        spark, rows, "doc_id BIGINT, title STRING, lead STRING, body STRING"
    )
    text, sections = concat_fields_with_sections(["title", "lead", "body"], " ")
    counts_df = count_section_tokens(
        docs.withColumn("text", text), sections, vocabulary_path(TOKENIZER)
    )
    assert collect_sorted_tuples(counts_df, "name", "n_tokens") == sorted(
        [("title", 1), ("lead", 0), ("body", 2)] * 2
    )


def test_handles_null_sections_and_empty_input(spark):
    docs = documents(spark, ["Hello world"])
    path = vocabulary_path(TOKENIZER)
    counts_df = count_section_tokens(docs, F.lit(None), path)
    assert collect_sorted_tuples(
        counts_df, "section", "doc_tokens", "outside_tokens"
    ) == [(None, 2, 2)]
    assert count_section_tokens(docs.limit(0), line_sections(), path).isEmpty()
