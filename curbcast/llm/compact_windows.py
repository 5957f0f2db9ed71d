"""Per-task steps of passage matching: compact window generation, interval merging and alignment.

Positions are word-shingle offsets from the start of a document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from curbcast.llm.batches import (
    to_list_array,
    mark_run_starts,
    concat_ranges,
    run_offsets,
)

# Break ties between equal hashes by hashed position, to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)

Run = tuple[int, int, int]


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for detecting repeated passages.

    A passage needs at least ``min_words`` words, and its aligned shingles need a Jaccard
    similarity to the source of at least ``similarity``. An edit may span up to ``max_gap``
    shingles. A region becomes a candidate if ``min_hashes`` of its ``hashes`` MinHash values
    match; an exact duplicate matches on all of them.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    hashes: int = 6
    min_hashes: int = 2
    max_gap: int = 16

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words < 2**16:
            raise ValueError("min_words must lie between shingle_words and 65,535")
        if not 1 <= self.min_hashes <= self.hashes or not 0 < self.similarity <= 1:
            raise ValueError(
                "min_hashes must lie in [1, hashes] and similarity in (0, 1]"
            )

    @property
    def span(self) -> int:
        """Minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """Lower bound on the number of shingles a passage shares with its source."""
        return max(1, int(self.similarity * self.span))


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, span: int
) -> np.ndarray:
    """Return the nodes of each text's Cartesian tree that cover at least ``span`` positions.

    The result rows are text index, start, centre and stop. Every subsequence of [start, stop) that
    contains the centre has the centre's hash as its minimum. All trees are built together, level
    by level.
    """
    positions = concat_ranges(0, np.diff(offsets)).astype(np.uint32)
    keys = np.append(
        hashes >> 32 << 32 | positions * np.uint32(_HASH_MULTIPLIER), np.uint64(0)
    )
    text_idx = np.arange(len(offsets) - 1)
    start = np.zeros_like(text_idx)
    stop = np.diff(offsets)
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide_enough := stop - start >= span).any():
        text_idx = text_idx[is_wide_enough]
        start = start[is_wide_enough]
        stop = stop[is_wide_enough]
        bounds = np.column_stack([start, stop]) + offsets[text_idx, None]
        min_keys = np.minimum.reduceat(keys, bounds.ravel())[::2]
        centre = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(np.stack([text_idx, start, centre, stop]))
        text_idx = np.repeat(text_idx, 2)
        start = np.column_stack([start, centre + 1]).ravel()
        stop = np.column_stack([centre, stop]).ravel()
    return np.concatenate(levels, axis=1)


def pack_window(
    start: np.ndarray, centre: np.ndarray, stop: np.ndarray, span: int
) -> np.ndarray:
    """Bit-pack a centre and the start range of the ``span``-length subsequences containing it."""
    first = np.maximum(start, centre - span + 1)
    last = np.minimum(centre, stop - span)
    return centre << 32 | (centre - first) << 16 | (centre - last)


def unpack_window(window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the centre and the first and last start of its minimum-length subsequences."""
    centre = window >> 32
    return centre, centre - (window >> 16 & 0xFFFF), centre - (window & 0xFFFF)


def merge_matched_intervals(
    matches: pa.RecordBatch, rule: PassageMatchConfig
) -> pa.RecordBatch:
    """Merge matched window intervals into candidate regions where enough hashes match.

    Matches are counted per diagonal band: same document and source, at nearly the same shift. The
    intervals of one hash never overlap, so overlap depth in a band is the count of matching hashes.
    """
    doc_ids, source_ids, windows = (
        matches[name].to_numpy() for name in ("doc_id", "source_id", "window")
    )
    shift = (
        unpack_window(matches["source_window"].to_numpy())[0]
        - unpack_window(windows)[0]
    )
    order = np.lexsort((shift, source_ids, doc_ids))
    exceeds_gap = np.diff(shift[order], prepend=0) > rule.max_gap
    band_offset = (
        np.cumsum(mark_run_starts(doc_ids[order], source_ids[order]) | exceeds_gap)
        << 32
    )
    centre, first, last = (band_offset + pos for pos in unpack_window(windows[order]))

    starts = np.sort(first)
    depth = np.arange(1, len(starts) + 1) - np.searchsorted(np.sort(last), starts)
    hits = starts[depth >= rule.min_hashes]
    hit_indices = np.flatnonzero(
        np.searchsorted(hits, first) < np.searchsorted(hits, last, "right")
    )
    hit_indices = hit_indices[
        np.lexsort((shift[order[hit_indices]], centre[hit_indices]))
    ]
    order, centre = order[hit_indices], centre[hit_indices]

    margin = 2 * rule.span
    is_region_start = np.diff(centre, prepend=0) > 2 * margin
    region_starts = np.flatnonzero(is_region_start)
    centre = centre & 0xFFFFFFFF
    shift = shift[order]
    regions = {
        "doc_id": doc_ids[order[region_starts]],
        "source_id": source_ids[order[region_starts]],
    }
    for prefix, positions in (("", centre), ("source_", centre + shift)):
        regions[f"{prefix}start"] = np.maximum(
            np.minimum.reduceat(positions, region_starts) - margin, 0
        )
        regions[f"{prefix}stop"] = (
            np.maximum.reduceat(positions, region_starts) + margin
        )
    # Alignment bridges small gaps, so nearby seeds with the same shift can be deduplicated.
    keep_seed = is_region_start | mark_run_starts(shift, centre // max(rule.max_gap, 1))
    seeds = to_list_array(
        (centre << 32 | centre + shift)[keep_seed],
        run_offsets(is_region_start[keep_seed]),
    )
    return pa.record_batch(regions | {"seeds": seeds})


def extend_and_verify_seeds(
    target: np.ndarray,
    source: np.ndarray,
    seeds: list[tuple[int, int]],
    rule: PassageMatchConfig,
) -> Iterator[tuple[int, int, int, float]]:
    """Extend seeds into passages, yielding (start, stop, source start, similarity) for each."""
    covered = np.zeros(len(target), bool)
    visited = set()
    for pos, source_pos in seeds:
        if pos >= len(target) or source_pos >= len(source) or covered[pos]:
            continue
        backward_len = _common_prefix_length(target[pos::-1], source[source_pos::-1])
        anchor = pos - backward_len + 1, source_pos - backward_len + 1
        if not backward_len or anchor in visited:
            continue
        left_runs = _find_matching_runs(
            target[: anchor[0]][::-1], source[: anchor[1]][::-1], rule.max_gap
        )
        right_runs = _find_matching_runs(
            target[anchor[0] :], source[anchor[1] :], rule.max_gap
        )
        runs = [
            (anchor[0] - i - size, anchor[1] - j - size, size)
            for i, j, size in left_runs
        ][::-1]
        runs += [(anchor[0] + i, anchor[1] + j, size) for i, j, size in right_runs]
        visited.update(run[:2] for run in runs)
        for passage in _find_similar_spans(runs, rule):
            if not covered[passage[0] : passage[1]].all():
                covered[passage[0] : passage[1]] = True
                yield passage


def coverage_upper_bound(is_shared: np.ndarray, rule: PassageMatchConfig) -> np.ndarray:
    """Return a mask of the words passages could cover, given which shingles occur in a source.

    A passage starts and ends with a shared shingle, and its fraction of shared shingles is at
    least its similarity.
    """
    positions = np.flatnonzero(is_shared)
    ends = np.zeros(len(is_shared) + rule.shingle_words - 1, np.int64)
    scores = np.arange(len(positions)) - rule.similarity * positions
    suffix_max = np.maximum.accumulate(scores[::-1]) + 1 - rule.similarity + 1e-9
    last = positions[len(positions) - 1 - suffix_max.searchsorted(scores)]
    ends[positions] = np.where(
        last - positions + 1 >= rule.span, last + rule.shingle_words, 0
    )
    return np.maximum.accumulate(ends) > np.arange(len(ends))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    for start in range(0, size, 1024):
        stop = min(start + 1024, size)
        mismatches = left[start:stop] != right[start:stop]
        if mismatches[first := mismatches.argmax()]:
            return start + int(first)
    return size


def _find_matching_runs(
    left: np.ndarray, right: np.ndarray, max_gap: int
) -> Iterator[Run]:
    """Yield matching runs from the start of two sequences until a gap exceeds ``max_gap``."""
    i = j = 0
    while True:
        lookahead = right[j : j + max_gap + 1].tolist()
        candidates = enumerate(left[i : i + max_gap + 1].tolist())
        gaps = [
            (gap, lookahead.index(shingle))
            for gap, shingle in candidates
            if shingle in lookahead
        ]
        if not gaps:
            return
        left_gap, right_gap = min(gaps, key=sum)
        size = _common_prefix_length(left[i + left_gap :], right[j + right_gap :])
        yield i + left_gap, j + right_gap, size
        i, j = i + left_gap + size, j + right_gap + size


def _find_similar_spans(
    runs: list[Run], rule: PassageMatchConfig
) -> Iterator[tuple[int, int, int, float]]:
    """Yield the longest run chains that meet the minimum length and similarity, left to right."""
    numer, denom = Fraction(str(rule.similarity)).as_integer_ratio()
    cum_matched = list(accumulate((size for *_, size in runs), initial=0))
    # A chain meets the similarity threshold if its end score is at least its start score.
    start_scores = [
        (denom + numer) * n - numer * (i + j) for n, (i, j, _) in zip(cum_matched, runs)
    ]
    end_scores = [
        score + (denom - numer) * run[2] for score, run in zip(start_scores, runs)
    ]
    suffix_max = np.maximum.accumulate(end_scores[::-1])
    first = 0
    while first < len(runs):
        last = len(runs) - 1 - suffix_max.searchsorted(start_scores[first])
        (start, source_start, _), (i, j, size) = runs[first], runs[last]
        if i + size - start >= rule.span:
            intersection = cum_matched[last + 1] - cum_matched[first]
            union = i + j + 2 * size - start - source_start - intersection
            yield start, i + size, source_start, intersection / union
            first = last
        first += 1
