"""Detect PII (email and IP addresses, card and phone numbers) with native Spark expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.llm.expressions import let, running_totals

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>"

_OCTET_PATTERN = "0*+(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return match.rlike(rf"^({_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$")


def _is_card(match: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(extract_digits(match)).between(16, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.length(extract_digits(match)).between(8, 15)


class PiiDetector(NamedTuple):
    """Regex and validator for one PII type, run only on texts with a ``telltale`` character."""

    name: str
    telltale: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_DETECTORS = (
    PiiDetector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    PiiDetector(
        "ip", "0123456789", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    PiiDetector("card", "0123456789", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PiiDetector("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)


def find_match_spans(
    text: Column, pattern: Column, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans of leftmost non-overlapping matches, dropping those classified as null."""

    def build_spans(matches: Column) -> Column:
        def build_span(end: Column, match: Column) -> Column:
            return F.struct(end - F.length(match), end, classify(match))

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            F.slice(running_totals(lengths), 2, F.size(matches)), matches, build_span
        )

    spans = let(F.regexp_extract_all(text, pattern, 0), build_spans).cast(SPANS_TYPE)
    return F.filter(spans, lambda span: span["kind"].isNotNull())


def find_identifier_spans(text: Column) -> Column:
    """Return the spans found by ``PII_DETECTORS``, ordered by detector and then start offset.

    Spans of different kinds may overlap. Offsets are in code points with exclusive ends. A match
    that fails validation is dropped without retrying its substrings. A null text has no spans.
    """

    def detect_spans(detector: PiiDetector, text: Column) -> Column:
        may_match = F.greatest(
            F.lit(False), *(text.contains(char) for char in detector.telltale)
        )
        spans = find_match_spans(
            text,
            F.lit(detector.pattern),
            lambda match: F.when(detector.is_valid(match), detector.name),
        )
        return F.when(may_match, spans).otherwise(F.array().cast(SPANS_TYPE))

    return let(
        text,
        lambda bound_text: F.concat(
            *(detect_spans(detector, bound_text) for detector in PII_DETECTORS)
        ),
    )
