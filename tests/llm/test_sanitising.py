"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from curbcast.llm.jobs import find_personal_data
from curbcast.llm.personal_data import find_identifier_spans
from curbcast.llm.sanitising import (
    DisclosureConfig,
    find_disclosing_terms,
    sanitise,
    find_sensitive_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    physical_plan,
    sample_texts,
)
from tests.support import collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(char) for char in match if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def make_pii_documents() -> list[str]:
    """Build texts where "Zorblat" always co-occurs with one email address and "Quenby" usually does.

    The other recurring terms are either common or come from duplicate documents.
    """
    texts = [f"note{n} by the Zorblat of quenby: zq@example.org" for n in range(20)]
    texts += ["Quenby, and the quenbys", *["Copied rarity at c@example.org"] * 10]
    return texts + [f"story{n} by the side of it" for n in range(168)]


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"a@..  -+(_😀0125",
        "255",
        "256.",
        "007.",
        "b.c",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 555",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(2000)),
    ]
    actual = collect_by_id(
        documents(spark, texts).select("doc_id", find_identifier_spans(F.col("text")))
    )
    expected = list(map(plain_spans, texts))
    assert {span[2] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    assert [
        list(map(tuple, actual[doc_id][1])) for doc_id in range(len(texts))
    ] == expected


def test_reports_pii_spans_and_counts_by_kind(spark, medium_data):
    actual = sorted(collect_by_id(find_personal_data(spark, medium_data)).items())
    for (_, row), text in zip(actual, sample_texts(spark, medium_data), strict=True):
        spans = plain_spans(text)
        assert row.spans.startswith(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        )
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]


def test_disclosure_score_is_pmi_divided_by_information_content(spark):
    actual = dict(
        find_disclosing_terms(documents(spark, make_pii_documents())).collect()
    )
    expected_score = math.log((20 / 21) / (20 / 200)) / math.log(200 / 20)
    assert actual == pytest.approx({"zorblat": 1.0, "quenby": expected_score})


def test_disclosing_terms_are_redacted_or_generalised_in_all_documents(spark):
    docs = documents(spark, make_pii_documents())
    sanitised_df = sanitise(docs)
    actual = collect_by_id(sanitised_df)
    assert actual[0].text == "note0 by the [REDACTED] of [TERM]: [EMAIL]"
    assert actual[20].text == "[NAME], and the quenbys"
    assert actual[21].text == "Copied rarity at [EMAIL]"
    assert [actual[doc_id].text for doc_id in range(31, 199)] == make_pii_documents()[
        31:
    ]
    assert sanitised_df.columns == docs.columns
    assert not re.search("Python|Arrow|Pandas", physical_plan(sanitised_df))
    spans = collect_by_id(
        find_sensitive_spans(docs, DisclosureConfig(generalise_at=0.99))
    )
    assert (spans[0].terms, spans[20].terms) == ([(13, 20, "redacted")], [])


def test_finds_disclosing_terms_anywhere_in_a_document(spark):
    filler = "by the side of it " * 10
    far_from_email = [
        f"Dear Zorblat, note{n} {filler} zq@example.org" for n in range(3)
    ]
    next_to_email = [
        f"memo{n} {filler} Quenby qb@example.org {filler}" for n in range(3)
    ]
    also_in_email = [
        f"card{n} {'Vexley ' * (n < 3)}{filler} vexley@example.org" for n in range(9)
    ]
    duplicates = [f"Rarity {filler}{' ' * n} c@example.org" for n in range(5)]
    without_pii = [f"Dear story{n} {filler}" for n in range(100)]
    docs = documents(
        spark, far_from_email + next_to_email + also_in_email + duplicates + without_pii
    )
    assert dict(find_disclosing_terms(docs).collect()) == {
        "zorblat": 1.0,
        "quenby": 1.0,
        "vexley": 1.0,
    }


def test_handles_overlapping_spans_nulls_and_duplicate_rows(spark):
    texts = {
        1: "😀 +1 10.0.0.1 555 or 1.2.3.4@5.6.7.8.org, 9.9.9.9",
        2: None,
        3: "",
        None: "a@b.c",
    }
    docs = documents(spark, texts)
    expected = [
        (None, "[EMAIL]"),
        (1, "😀 [PHONE] or [EMAIL], [IP]"),
        (2, None),
        (3, ""),
    ]
    assert collect_sorted_tuples(sanitise(docs.union(docs)), "doc_id", "text") == [
        row for row in expected for _ in "ab"
    ]
    assert sanitise(docs.limit(0)).isEmpty()


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "é a@b.c" * 20_000,
        "a@b" + ".c" * 50_000,
    ]
    actual = collect_sorted_tuples(sanitise(documents(spark, texts)), "doc_id", "text")
    assert actual == list(enumerate([*texts[:3], "é [EMAIL]" * 20_000, "[EMAIL]"]))
