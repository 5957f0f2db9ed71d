"""Prune a tile's candidate source excerpts before alignment, using an inverted shingle index.

Near-duplicate sources are clustered and their shingles merged. A merged cluster's similarity to any
query is an upper bound on that of its members, so a single check can prune the whole cluster.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np

from curbcast.llm.batches import (
    mark_run_starts,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from curbcast.llm.compact_windows import PassageMatchConfig, coverage_upper_bound

_FEW_SOURCES = 8

# A source joins a cluster if this fraction of their shared shingles aligns at the same offset.
_ALIGNMENT_THRESHOLD = 0.98


class _ShingleIndex:
    """Sorted index of bit-packed (shingle, source id) entries with first and last positions."""

    def __init__(
        self, shingles: np.ndarray, source_ids: np.ndarray, positions: np.ndarray
    ):
        entries = shingles.astype(np.int64) << 32 | source_ids
        order = np.argsort(entries)
        run_starts = np.flatnonzero(mark_run_starts(entries[order]))
        self.entries = entries[order[run_starts]]
        self.first = np.minimum.reduceat(positions[order], run_starts)
        self.last = np.maximum.reduceat(positions[order], run_starts)

    def tally(self, keys: np.ndarray, count: int) -> np.ndarray:
        """Count the matching keys in each of the first ``count`` sources."""
        start = self.entries.searchsorted(keys)
        stop = self.entries.searchsorted(keys | count)
        return np.bincount(
            self.entries[concat_ranges(start, stop - start)] & 0xFFFFFFFF,
            minlength=count,
        )

    def stretches(
        self,
        query: tuple[np.ndarray, np.ndarray, np.ndarray],
        rule: PassageMatchConfig,
        source_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the (source id, start, end) word spans covered if all matching shingles aligned.

        ``query`` holds the shingle keys, their positions, and whether each is a seed.
        """
        keys, positions, seeds = query
        lookup_keys = keys[:, None] | source_ids
        entry_idx = self.entries.searchsorted(lookup_keys)
        is_match = (self.entries.take(entry_idx, mode="clip") == lookup_keys).T
        (source_idx, key_idx), entry_idx = np.nonzero(is_match), entry_idx.T[is_match]
        pos = positions[key_idx]
        first = self.first[entry_idx]
        last = self.last[entry_idx]
        # A span meets the similarity threshold if its end score is at least its start score. A
        # prohibitive penalty applies at each new source and at each gap too wide to be an edit.
        chain_ids = np.cumsum(
            mark_run_starts(source_idx) | (np.diff(pos, prepend=0) > rule.max_gap + 1)
        )
        penalty = 4 * (positions[-1] + 1 + last.max(initial=0) - first.min(initial=0))
        match_counts = np.arange(len(pos))
        scores = match_counts - rule.similarity * pos - penalty * chain_ids

        def find_farthest_ends(
            skipped_at_start: np.ndarray | int, skipped_at_end: np.ndarray | int
        ):
            end_scores = scores - rule.similarity * (skipped_at_end + 1) + 1.001
            start_scores = scores - rule.similarity * skipped_at_start
            return pos[
                len(pos)
                - 1
                - np.maximum.accumulate(end_scores[::-1]).searchsorted(start_scores)
            ]

        # The source's unmatched shingle count is inferred from positions and cannot be negative.
        end = np.minimum(
            find_farthest_ends(last - match_counts, first - match_counts),
            find_farthest_ends(0, 0),
        )
        is_valid = (end - pos + 1 >= rule.span) & (
            np.bincount(chain_ids, seeds[key_idx])[chain_ids] > 0
        )
        return np.stack(
            [
                source_ids[source_idx[is_valid]],
                pos[is_valid],
                end[is_valid] + rule.shingle_words,
            ]
        )


class Postings:
    """Shingle posting lists for a tile's sources. A source's id is its index in the input list."""

    def __init__(self, sources: list[np.ndarray], rule: PassageMatchConfig):
        sizes = np.array(list(map(len, sources)))
        self.rule = rule
        self.shingles = np.concatenate(sources)
        self.offsets = sizes_to_offsets(sizes)
        self.numbers = owners(self.offsets)
        self.places = concat_ranges(0, sizes)
        self.index = _ShingleIndex(self.shingles, self.numbers, self.places)

    def possible_sources(
        self, shingles: np.ndarray, seeds: Iterable[int], wanted: np.ndarray, count: int
    ) -> Iterator[int]:
        """Yield, in order, the ids below ``count`` of sources that might cover a ``wanted`` word.

        Passages are extended from the shingle positions in ``seeds``. The caller may clear entries
        of the ``wanted`` mask between iterations.
        """
        keys = shingles.astype(np.int64) << 32
        entries = self.index.entries
        frequencies = entries.searchsorted(keys | count) - entries.searchsorted(keys)

        def lacks_coverage(cutoff: int) -> bool:
            return not (
                wanted & coverage_upper_bound(frequencies > cutoff, self.rule)
            ).any()

        if lacks_coverage(0):
            return
        positions = np.flatnonzero(frequencies)
        candidates = np.arange(count)
        cluster_spans = None
        query = (
            keys[positions],
            positions,
            np.bincount(list(seeds), minlength=len(keys))[positions],
        )
        covers_target = partial(_covers_any_target, wanted, count)
        if count > _FEW_SOURCES:
            # Prefix filter: a source needs one of the rarest shingles if the rest cover no target.
            cutoffs = np.flatnonzero(np.bincount(frequencies))
            rarest = positions[
                frequencies[positions]
                <= cutoffs[bisect_left(cutoffs, True, key=lacks_coverage)]
            ]
            candidates = np.flatnonzero(self.index.tally(keys[rarest], count))
        if len(candidates) > _FEW_SOURCES:
            cluster_ids, cluster_index = self._families
            has_enough_matches = (
                cluster_index.tally(keys[positions], count) >= self.rule.least_shared
            )
            clusters = np.flatnonzero(
                np.bincount(cluster_ids[candidates], minlength=count)
                * has_enough_matches
            )
            cluster_spans = cluster_index.stretches(query, self.rule, clusters)
            candidates = candidates[
                covers_target(cluster_spans)[cluster_ids[candidates]]
            ]
        batch_size = _FEW_SOURCES
        while len(candidates):
            source_spans = self.index.stretches(
                query, self.rule, candidates[:batch_size]
            )
            source_id = -1
            while (remaining := covers_target(source_spans)[source_id + 1 :]).any():
                source_id += 1 + int(remaining.argmax())
                yield source_id
            candidates = candidates[batch_size:]
            batch_size = 3 * batch_size
            if len(candidates):
                candidates = candidates[
                    covers_target(cluster_spans)[cluster_ids[candidates]]
                ]

    @cached_property
    def _families(self) -> tuple[np.ndarray, _ShingleIndex]:
        """Each source's cluster id (the id of its first member) and an index of merged clusters."""
        _, first_idx, inverse = np.unique(
            self.shingles, return_index=True, return_inverse=True
        )
        cluster_ids = np.arange(len(self.offsets) - 1)
        positions = self.places.copy()
        for source_id, (start, stop) in enumerate(zip(self.offsets, self.offsets[1:])):
            shared_idx = start + np.flatnonzero(first_idx[inverse[start:stop]] < start)
            if len(shared_idx):
                earlier_idx = first_idx[inverse[shared_idx]]
                nearest = np.bincount(
                    clusters := cluster_ids[self.numbers[earlier_idx]]
                ).argmax()
                shifts = np.sort(
                    (positions[earlier_idx] - positions[shared_idx])[
                        clusters == nearest
                    ]
                )
                shift = shifts[len(shifts) // 2]
                if (shifts == shift).sum() >= max(
                    _ALIGNMENT_THRESHOLD * len(shifts), self.rule.span / 2
                ):
                    cluster_ids[source_id] = nearest
                    positions[start:stop] += shift
        return cluster_ids, _ShingleIndex(
            self.shingles, cluster_ids[self.numbers], positions
        )


def _covers_any_target(
    wanted: np.ndarray, count: int, stretches: np.ndarray
) -> np.ndarray:
    """Return whether each of ``count`` sources has a span covering a ``wanted`` word."""
    (source_ids, start, end), prefix_sums = stretches, sizes_to_offsets(wanted)
    return (
        np.bincount(source_ids[prefix_sums[end] > prefix_sums[start]], minlength=count)
        > 0
    )
