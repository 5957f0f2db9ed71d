"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import numpy as np
import pyarrow as pa

from curbcast.llm.batches import flatten_bytes, sizes_to_offsets, concat_ranges

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a pseudorandom permutation of the hash space."""
    return mix64(np.arange(1, count + 1)) | 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    num_tail_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], num_tail_blocks) + 8 * concat_ranges(
        1, num_tail_blocks
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(ends[long_spans], num_tail_blocks) - positions
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(num_tail_blocks)[:-1]
    )
    return hashes


class Words:
    """The words in a batch of texts, stored as byte spans of ``data``.

    Text i starts at byte ``bounds[i]`` and has ``counts[i]`` words, starting at word ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(texts)
        self.in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.in_word[1:] != self.in_word[:-1]
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self.in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self.in_word) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and each text's offset into them.

        A text shorter than ``width`` yields one shingle of all its words, or none if it has no words.
        """
        padded_offsets = sizes_to_offsets(self.counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = hash_spans(
            self.data, self.starts, self.ends
        )
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(width):
            window_hashes *= _MULTIPLIER
            window_hashes += padded[step : step + len(window_hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(
            window_hashes[concat_ranges(padded_offsets[:-1], counts)]
        ), sizes_to_offsets(counts)
