"""Information-theoretic sanitisation (Sánchez and Batet, 2016), in Spark expressions only.

The protected entities are the identifiers detected by ``personal_data``. Masking an address is not
enough if a name that always co-occurs with it stays in the text. Each term t is therefore scored by
the fraction of an entity c's information content that it discloses,

    PMI(c; t) / IC(c) = log(P(c | t) / P(c)) / -log P(c),

with probabilities estimated from corpus-wide document frequencies. The score is 1 for a term that
only occurs with the entity. A term that reaches the threshold is masked in every document, because
it also reveals the entity in documents that do not mention it explicitly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.expressions import select_id_and_text, let, substrings, text_of
from curbcast.llm.personal_data import (
    SPANS_TYPE,
    extract_digits,
    find_identifier_spans,
    find_match_spans,
)
from curbcast.llm.tables import (
    prepare_join_side,
    materialize_and_clean_up,
    save,
    save_narrow,
)

# A term is a case-insensitive run of Unicode letters, marks and digits.
_TERM_CHAR_CLASS = r"\p{L}\p{M}\p{N}"

REDACTED = "redacted"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    A term and an entity co-occur if they appear in the same document, at any distance. The term
    must appear outside the entity's own mentions in at least ``min_support`` such documents with
    distinct wording, so duplicates add no support. A term scoring at least ``generalise_at`` is
    replaced by its class (name, number or term); at ``remove_at`` or above it is fully redacted.
    """

    generalise_at: float = 0.95
    remove_at: float = 0.99
    min_support: int = 3


def find_disclosing_terms(
    docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each ``term`` that reaches a threshold and its maximum ``disclosure`` of any entity."""
    texts = select_id_and_text(docs)

    def score_terms() -> DataFrame:
        mentions = save(_extract_entity_mentions(texts))
        entities = mentions.groupBy("entity").agg(F.count("*").alias("with_entity"))
        entities = entities.filter(F.col("with_entity") >= rule.min_support)
        entity_docs = save_narrow(mentions.join(entities, "entity"))
        # Add one to the total so an entity found in every document has nonzero information content.
        information_content = F.log((texts.count() + 1) / F.col("with_entity"))

        def disclosure_score(joint_count_col: str) -> Column:
            return (
                1 + F.log(F.col(joint_count_col) / F.col("count")) / information_content
            )

        all_terms = texts.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
        doc_freqs = (
            all_terms.groupBy("term").count().filter(F.col("count") >= rule.min_support)
        )
        entity_texts = texts.join(
            prepare_join_side(entity_docs.select("doc_id").distinct()), "doc_id"
        )
        term_freqs = _count_term_occurrences(entity_texts).join(
            prepare_join_side(doc_freqs, F.octet_length("term")), "term"
        )
        # Prune pairs that would miss the threshold even if all the entity's documents had the term.
        pairs = term_freqs.join(entity_docs, "doc_id").filter(
            disclosure_score("with_entity") >= rule.generalise_at
        )
        count_in_mentions = F.size(
            F.filter("inside", lambda term: term == F.col("term"))
        )
        context = F.when(F.col("times") > count_in_mentions, F.col("wording"))
        pairs = pairs.groupBy("entity", "with_entity", "term", "count").agg(
            F.count("*").alias("with_both"), F.count_distinct(context).alias("contexts")
        )
        pairs = pairs.filter(F.col("contexts") >= rule.min_support)
        terms = pairs.groupBy("term").agg(
            F.max(disclosure_score("with_both")).alias("disclosure")
        )
        return terms.filter(F.col("disclosure") >= rule.generalise_at)

    return materialize_and_clean_up(docs.sparkSession, score_terms)


def find_sensitive_spans(
    docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the spans of its ``identifiers`` and disclosing ``terms``.

    Null text has no spans. Duplicate rows are preserved, rows with a null id get identifier spans
    only, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    return texts.join(_collect_terms_to_mask(texts, rule), "doc_id", "left").select(
        "doc_id",
        find_identifier_spans(F.col("text")).alias("identifiers"),
        _find_term_spans(F.col("text"), F.col("kinds")).alias("terms"),
    )


def sanitise(docs: DataFrame, rule: DisclosureConfig = DisclosureConfig()) -> DataFrame:
    """Replace each sensitive span in ``text`` with its ``[KIND]``, keeping all rows and columns.

    Overlapping spans are merged and take the first span's kind. Text without spans, including
    null, is unchanged.
    """
    terms_to_mask = _collect_terms_to_mask(select_id_and_text(docs), rule)
    text = text_of("text")

    def mask_text(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            F.col("text")
        )

    spans = F.concat(
        find_identifier_spans(text), _find_term_spans(text, terms_to_mask["kinds"])
    )
    joined = docs.join(terms_to_mask, docs["doc_id"] == terms_to_mask["doc_id"], "left")
    return joined.withColumn("text", let(spans, mask_text)).drop(
        terms_to_mask["doc_id"], terms_to_mask["kinds"]
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{_TERM_CHAR_CLASS}]++"), 0)


def _extract_distinct_words(text: Column) -> Column:
    return F.array_distinct(_extract_words(text))


def _extract_terms(text: Column) -> Column:
    return _extract_distinct_words(F.lower(text))


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per document and entity, with the terms ``inside`` all its mentions."""
    text, spans = F.col("text"), F.col("spans")
    # Exploding a one-element array blocks filter pushdown, which would scan each text twice.
    with_spans = texts.select(
        "*", F.explode(F.array(find_identifier_spans(text))).alias("spans")
    )
    mentions = F.arrays_zip(
        spans["kind"].alias("kind"),
        substrings(text, spans["start"], spans["end"]).alias("value"),
    )
    is_number = F.col("kind").isin("card", "phone")
    normalised_value = F.when(is_number, extract_digits(F.col("value"))).otherwise(
        F.lower("value")
    )
    return (
        with_spans.filter(F.col("doc_id").isNotNull() & (F.size(spans) > 0))
        .select("doc_id", F.inline_outer(mentions))
        .groupBy("doc_id", F.xxhash64("kind", normalised_value).alias("entity"))
        .agg(
            F.flatten(F.collect_list(_extract_words(F.lower("value")))).alias("inside")
        )
    )


def _count_term_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per document and term, with its count (``times``) and a ``wording`` hash."""
    words = texts.select(
        "doc_id", F.explode(F.array(_extract_words(F.lower("text")))).alias("words")
    )
    # Explode a one-element array so the hash is computed once per text rather than once per word.
    hashed = words.select("*", F.explode(F.array(F.xxhash64("words"))).alias("wording"))
    return (
        hashed.select("doc_id", "wording", F.explode("words").alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count("*").alias("times"), F.min("wording").alias("wording"))
    )


def _collect_terms_to_mask(texts: DataFrame, rule: DisclosureConfig) -> DataFrame:
    """Return a spelling-to-mask-kind map (``kinds``) for each document with disclosing terms."""
    disclosing_terms = prepare_join_side(
        find_disclosing_terms(texts, rule), F.octet_length("term")
    )
    spelling = F.col("spelling")
    kind = (
        F.when(F.col("disclosure") >= rule.remove_at, REDACTED)
        .when(spelling.rlike(r"^\p{Lu}"), "name")
        .when(spelling.rlike(r"\p{N}"), "number")
        .otherwise("term")
    )
    terms_to_mask = (
        texts.select(
            "doc_id",
            F.explode(_extract_distinct_words(F.col("text"))).alias("spelling"),
        )
        .join(disclosing_terms, F.lower(spelling) == F.col("term"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_set(F.struct(spelling, kind))).alias("kinds"))
    )
    key_bytes = F.octet_length(F.array_join(F.map_keys("kinds"), ""))
    return prepare_join_side(terms_to_mask, key_bytes + 32 * F.size("kinds"))


def _find_term_spans(text: Column, kinds: Column) -> Column:
    alternation = F.array_join(F.map_keys(kinds), "|")
    pattern = F.concat(
        F.lit(f"(?<![{_TERM_CHAR_CLASS}])(?:"),
        alternation,
        F.lit(f")(?![{_TERM_CHAR_CLASS}])"),
    )
    spans = F.when(
        kinds.isNotNull(), find_match_spans(text, pattern, lambda match: kinds[match])
    )
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with ``[KIND]`` labels, merging overlaps.

    Starts and ends are sorted independently; text is kept only where a start is past the prior end.
    """
    sorted_spans = F.sort_array(
        F.transform(spans, lambda s: s.withField("end", -s["end"]))
    )
    gap_starts = F.concat(F.array(F.lit(0).cast("long")), F.sort_array(spans["end"]))
    gap_ends = F.concat(sorted_spans["start"], F.array(F.length(text).cast("long")))
    gaps = substrings(
        text,
        gap_starts,
        F.zip_with(gap_starts, gap_ends, lambda a, b: F.greatest(a, b)),
    )
    labels = F.zip_with(
        sorted_spans,
        gap_starts,
        lambda span, gap_start: F.when(
            span["start"] >= gap_start,
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
        ),
    )
    return F.array_join(
        F.zip_with(gaps, labels, lambda gap, label: F.concat_ws("", gap, label)), ""
    )
