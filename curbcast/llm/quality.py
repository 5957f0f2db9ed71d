"""Quality rules, run as a cascade in which a rejected text meets no further rule.

Each rule's cost and selectivity are measured on a sample, and the rules run in order of rejections
per second. The order decides how long a run takes, but never which texts are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    mark_run_starts,
    owners,
    compute_text_slices,
    split_text_batches,
)
from curbcast.llm.expressions import text_of
from curbcast.llm.words import Words, hash_spans, mix64

# Characters of markup and decoration, rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def _count_bytes(words: Words, marked: np.ndarray) -> np.ndarray:
    counts = np.add.reduceat(
        np.append(marked, False), words.bounds[:-1], dtype=np.int32
    )
    return np.where(np.diff(words.bounds) > 0, counts, 0).astype(np.int64)


def _count_between(words: Words, low: str, high: str) -> np.ndarray:
    return _count_bytes(words, (words.data >= ord(low)) & (words.data <= ord(high)))


def n_words(words: Words) -> np.ndarray:
    return words.counts


def word_chars(words: Words) -> np.ndarray:
    """Code points within words."""
    return _count_bytes(words, words.in_word & (words.data & 0xC0 != 0x80))


def n_symbols(words: Words) -> np.ndarray:
    return _count_bytes(
        words, np.logical_or.reduce([words.data == byte for byte in SYMBOLS])
    )


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the word count of each line that has a word and equals an earlier line."""
    breaks = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([words.bounds[1:], breaks]))
    sizes = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    starts = starts[sizes > 0]
    ends = ends[sizes > 0]
    sizes = sizes[sizes > 0]
    text = np.searchsorted(words.bounds, starts, "right") - 1
    keys = hash_spans(words.data, starts, ends) + mix64(text)
    order = np.argsort(keys)
    repeats = order[~mark_run_starts(keys[order])]
    return text[repeats], sizes[repeats]


def n_dup_lines(words: Words) -> np.ndarray:
    return np.bincount(_find_duplicate_lines(words)[0], minlength=len(words.counts))


def n_dup_line_words(words: Words) -> np.ndarray:
    return np.bincount(
        *_find_duplicate_lines(words), minlength=len(words.counts)
    ).astype(np.int64)


def n_repeat_words(words: Words) -> np.ndarray:
    """Words within three-word windows that the text has twice or more, the first included."""
    windows, offsets = words.shingles(REPEAT_WINDOW)
    text = owners(offsets)
    keys = windows + text.view(np.uint64)
    order = np.argsort(keys)
    again = np.flatnonzero(~mark_run_starts(keys[order]))
    repeats = order[np.concatenate([again, again - 1])]
    first_words = repeats + (words.offsets - offsets)[text[repeats]]
    covered = np.zeros(words.offsets[-1], bool)
    for step in range(REPEAT_WINDOW):
        covered[first_words + step] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), words.offsets))


class Rule(NamedTuple):
    """``rejects`` says, for each text of a batch, whether it fails."""

    name: str
    rejects: Callable[[Words], np.ndarray]


def _odd_word_length(words: Words) -> np.ndarray:
    characters = word_chars(words)
    return (characters < 2 * words.counts) | (characters > 15 * words.counts)


RULES = (
    Rule("too_short", lambda words: words.counts < 50),
    Rule("repeated_phrases", lambda words: 2 * n_repeat_words(words) > words.counts),
    Rule(
        "repeated_lines", lambda words: 10 * n_dup_line_words(words) > 3 * words.counts
    ),
    Rule("symbols", lambda words: 4 * n_symbols(words) > words.counts),
    Rule(
        "capitals",
        lambda words: 2 * _count_between(words, "A", "Z") > word_chars(words),
    ),
    Rule(
        "digits", lambda words: 2 * _count_between(words, "0", "9") > word_chars(words)
    ),
    Rule("odd_word_length", _odd_word_length),
)
TEXT_METRICS = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[Rule]:
    """The rules by rejections per second, measured on about ``sample_rows`` random texts.

    A rule is credited only with texts that pass the rules before it. One row per combination of
    verdicts is collected.
    """

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words(batch["text"])
            verdicts = []
            seconds = []
            for rule in rules:
                began = time.thread_time()
                verdicts.append(rule.rejects(words))
                seconds.append((time.thread_time() - began) / len(batch))
            rejected = np.transpose(verdicts).tolist()
            yield pa.record_batch(
                {"rejected": rejected, "seconds": [seconds] * len(batch)}
            )

    texts = docs.select(text_of("text").alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    totals = F.array(*(F.sum(F.col("seconds")[index]) for index in range(len(rules))))
    trials = sample.mapInArrow(
        try_all, "rejected ARRAY<BOOLEAN>, seconds ARRAY<DOUBLE>"
    )
    outcomes = (
        trials.groupBy("rejected").agg(F.count("*"), totals).collect() if rules else []
    )
    if not outcomes:
        return list(rules)
    rejected, passing, seconds = map(np.array, zip(*outcomes))
    costs = np.maximum(seconds.sum(axis=0), 1e-9)
    waiting, ordered = list(np.argsort(costs)), []
    while waiting:
        gains = passing @ rejected / costs
        best = waiting.pop(np.argmax(gains[waiting]))
        ordered.append(rules[best])
        passing = passing * ~rejected[:, best]
    return ordered


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """The name of the first rule that a text fails, or null."""
    names = [*(rule.name for rule in rules), None]

    @F.arrow_udf("string")
    def cascade(texts: pa.Array) -> pa.Array:
        failed = np.full(len(texts), len(rules))
        for cut in compute_text_slices(texts):
            passing = np.arange(cut.start, cut.stop)
            words = Words(texts[cut])
            for index, rule in enumerate(rules):
                rejected = rule.rejects(words)
                failed[passing[rejected]] = index
                if rejected.all():
                    break
                if rejected.any():
                    passing = passing[~rejected]
                    words = Words(texts.take(passing))
        return pa.array(names, pa.string()).take(failed)

    return cascade(text)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` to each row, replacing any columns of those names.

    Rows are judged alone, by ``text`` only, and a null text has no words. Of several failed
    rules, ``rejected_by`` names the one that ran first.
    """
    rejection = first_failed_rule(
        text_of("text"), order_rules(docs, rules, sample_rows)
    )
    return docs.withColumn("rejected_by", rejection).withColumn(
        "kept", F.isnull("rejected_by")
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that pass every rule, with all their columns as they were."""
    return docs.filter(
        first_failed_rule(text_of("text"), order_rules(docs, rules)).isNull()
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of the counts in ``MEASURES``, by which thresholds can be reviewed."""
    names = [measure.__name__ for measure in TEXT_METRICS]

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in names))
    def measures(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(names), len(texts)), np.int64)
        for cut in compute_text_slices(texts):
            words = Words(texts[cut])
            counts[:, cut] = [measure(words) for measure in TEXT_METRICS]
        return pa.StructArray.from_arrays(list(counts), names)

    return measures(text)
