import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from curbcast.llm.expressions import text_of
from curbcast.llm.jobs import judge_documents, read_corpus
from curbcast.llm.quality import (
    Rule,
    drop_low_quality,
    first_failed_rule,
    evaluate_quality,
    n_repeat_words,
    order_rules,
    compute_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    sample_texts,
    split_words,
)


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_implementation(spark, small_data):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n \n \na \na",
        "a a a",
        "a a a a",
        *sample_texts(spark, small_data),
    ]
    actual = collect_by_id(
        documents(spark, texts).select("doc_id", compute_text_metrics(text_of("text")))
    )
    assert [tuple(actual[doc_id][1]) for doc_id in range(len(texts))] == list(
        map(plain_measures, texts)
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_words(0, 60)
    texts_by_rule = {
        None: generate_words(1, 200_000),
        "too_short": words[:49],
        "repeated_phrases": words + words[:31],
        "repeated_lines": "\nclick here\n".join(
            " ".join(words[i : i + 2]) for i in range(0, 60, 2)
        ),
        "symbols": [f"{word}#" for word in words],
        "capitals": [word.upper() for word in words],
        "digits": [str(1000 + i) for i in range(60)],
        "odd_word_length": [word * 5 for word in words],
    }
    actual = collect_by_id(
        evaluate_quality(
            documents(spark, texts_by_rule.values()).withColumn("kept", F.lit("old"))
        )
    )
    assert [actual[doc_id].rejected_by for doc_id in range(len(texts_by_rule))] == list(
        texts_by_rule
    )
    assert [doc_id for doc_id, row in actual.items() if row.kept] == [0]


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    def make_slow(predicate):
        return lambda words: [
            predicate(words) for _ in range(20) if len(n_repeat_words(words))
        ][0]

    rules = [
        Rule("slow_and_redundant", make_slow(lambda words: words.counts < 70)),
        Rule("slow", make_slow(lambda words: words.counts > 90)),
        Rule("fast", lambda words: words.counts < 80),
    ]
    ordered_rules = order_rules(
        documents(spark, [generate_words(size, size) for size in range(100)]), rules
    )
    assert [rule.name for rule in ordered_rules] == [
        "fast",
        "slow",
        "slow_and_redundant",
    ]


def test_rules_short_circuit_after_first_failure(spark):
    def assert_no_short_texts(words):
        assert (words.counts >= 2).all()
        return np.zeros(len(words.counts), bool)

    rules = [
        Rule("short", lambda words: words.counts < 2),
        Rule("later", assert_no_short_texts),
    ]
    docs = documents(spark, ["a", "a b", "", "a b c"]).coalesce(1)
    failed_rules = docs.select(first_failed_rule(text_of("text"), rules)).collect()
    assert [row[0] for row in failed_rules] == ["short", None, "short", None]


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    docs = documents(
        spark, {1: generate_words(1, 50), 2: None, None: generate_words(2, 50)}
    )
    filtered_df = drop_low_quality(docs.union(docs))
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 2}
    assert drop_low_quality(docs.limit(0)).isEmpty()


def test_quality_results_agree_with_labels(spark, medium_data):
    evaluated_df = judge_documents(spark, medium_data)
    assert evaluated_df.filter("base_failed AND kept").isEmpty()
    labelled_df = evaluated_df.join(
        read_corpus(spark, medium_data, "labels"), "doc_id"
    ).filter("n_words >= 50")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.05
