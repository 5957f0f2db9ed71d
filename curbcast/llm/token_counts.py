"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately gives wrong counts, because tokens can cross section boundaries.
Instead, each token's character span is matched to the sections it overlaps. A token that overlaps
several is assigned to one by a configurable rule, so the counts sum to the document total.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import to_list_array, sizes_to_offsets, owners, concat_ranges
from curbcast.llm.expressions import let, running_totals, text_of
from curbcast.llm.tokenizing import EncodedBatch, TextEncoder

# Rules for assigning a token that overlaps several sections. Overlap ties go to the first section.
CROSSING_RULES = ("largest_overlap", "first", "last")

_SECTIONS_TYPE = "ARRAY<STRUCT<name: STRING, start: BIGINT, end: BIGINT>>"
_COUNTS_SCHEMA = (
    "doc_id BIGINT, doc_tokens BIGINT, outside_tokens BIGINT, sections ARRAY<STRUCT<"
    "name: STRING, start: BIGINT, end: BIGINT, n_tokens: BIGINT, crossing_tokens: BIGINT>>"
)


def line_sections(column: str = "text") -> Column:
    """Return one section per line, including its newline: ``title`` first, then ``body``."""
    lines = F.split(text_of(column), "\n")
    return let(
        running_totals(F.transform(lines, lambda line: F.length(line) + 1)),
        lambda bounds: F.transform(
            F.slice(bounds, 2, F.size(bounds) - 1),
            lambda end, line_index: F.struct(
                F.when(line_index == 0, "title").otherwise("body"),
                bounds[line_index],
                end,
            ),
        ),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Nulls are treated as empty."""
    sections, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(text_of(field))
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return F.concat_ws(separator, *map(text_of, fields)), F.array(*sections)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer: str | Path,
    crossing: str = "largest_overlap",
) -> DataFrame:
    """Return one row per section of each row's ``text``, with its assigned token count.

    ``sections`` is an array of (name, start, end) in code points and in text order. Each section
    is clipped to the text and to the end of the preceding sections. A null end makes it empty.

    ``crossing_tokens`` is the portion of ``n_tokens`` assigned by the ``crossing`` rule.
    ``doc_tokens`` is the total for the text, of which ``outside_tokens`` overlap no section. Null
    text is treated as empty, and a row without sections yields one row with a null section. Rows
    are counted independently, regardless of id, and other columns are ignored.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")
    encoder = TextEncoder(tokenizer)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in encoder.encode(batches, spans=True):
            yield _count_batch(encoded, crossing)

    input_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_of("text").alias("text"),
        F.coalesce(sections.cast(_SECTIONS_TYPE), F.array().cast(_SECTIONS_TYPE)).alias(
            "sections"
        ),
    )
    counts = input_df.mapInArrow(count_tokens, _COUNTS_SCHEMA)
    counts = counts.select(
        "*", F.posexplode_outer("sections").alias("section", "counts")
    )
    return counts.select(
        "doc_id", "section", "counts.*", "doc_tokens", "outside_tokens"
    )


def _count_batch(encoded: EncodedBatch, crossing: str) -> pa.RecordBatch:
    batch = encoded.batch
    text_offsets = sizes_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
    section_offsets = sizes_to_offsets(batch["sections"].value_lengths().to_numpy())
    names, *endpoints = batch["sections"].flatten().flatten()
    text_start = text_offsets[owners(section_offsets)]
    text_length = np.diff(text_offsets)[owners(section_offsets)]
    start, end = (
        text_start + np.clip(endpoint.fill_null(0).to_numpy(), 0, text_length)
        for endpoint in endpoints
    )
    end = np.maximum.accumulate(np.maximum(start, end))
    start[1:] = np.maximum(start[1:], end[:-1])

    non_empty = np.flatnonzero(end > start)
    section, is_crossing = _assign_tokens_to_sections(
        *encoded.spans, start[non_empty], end[non_empty], crossing
    )
    n_tokens = np.bincount(non_empty[section], minlength=len(start))
    counts = {
        "name": names,
        "start": start - text_start,
        "end": end - text_start,
        "n_tokens": n_tokens,
        "crossing_tokens": np.bincount(
            non_empty[section[is_crossing]], minlength=len(start)
        ),
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "doc_tokens": np.diff(encoded.offsets),
            "outside_tokens": np.diff(
                encoded.offsets - sizes_to_offsets(n_tokens)[section_offsets]
            ),
            "sections": to_list_array(
                pa.record_batch(counts).to_struct_array(), section_offsets
            ),
        }
    )


def _assign_tokens_to_sections(
    token_start: np.ndarray,
    token_end: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section and whether it overlaps several, omitting unassigned tokens."""
    first = np.searchsorted(end, token_start, "right")
    last = np.searchsorted(start, token_end) - 1
    has_overlap = first <= last
    is_crossing = first < last
    assigned = last if rule == "last" else first
    if rule == "largest_overlap":
        num_candidates = last[is_crossing] - first[is_crossing] + 1
        token = np.repeat(np.flatnonzero(is_crossing), num_candidates)
        section = concat_ranges(first[is_crossing], num_candidates)
        overlap_start = np.maximum(token_start[token], start[section])
        overlap_end = np.minimum(token_end[token], end[section])
        assigned[is_crossing] = section[
            np.lexsort((overlap_start - overlap_end, token))[
                sizes_to_offsets(num_candidates)[:-1]
            ]
        ]
    return assigned[has_overlap], is_crossing[has_overlap]
