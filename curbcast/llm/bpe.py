"""Byte-level byte-pair encoding (BPE), with merges vectorized across words.

Each task collects the distinct words in a corpus shard and indexes their positions by token pair.
It then applies merges in rank order at the indexed positions, reindexing only the pairs that
merged tokens form with their neighbours. No shuffle is required.
"""

import base64
import heapq
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm import batches as arrays
from curbcast.llm.expressions import select_id_and_text
from curbcast.llm.tokenizing import SHARD_BYTES, split_into_distinct_chunks
from curbcast.llm.word_pattern import word_pattern

_NO_MERGE = -1
_POSITIONS_PER_BATCH = 2**19


class Vocabulary:
    """BPE vocabulary loaded from a file with one Base64 token and its rank (token id) per line."""

    def __init__(self, path: str | Path):
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array([*merges, (2**62, _NO_MERGE)]).T.copy()

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair, or ``_NO_MERGE`` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    Null text is treated as empty, and special-token strings are encoded as ordinary text. Rows are
    encoded independently, regardless of ``doc_id``, and other columns are ignored.
    """
    pattern = word_pattern()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.group_into_shards(batches, SHARD_BYTES):
            chunks, parts = split_into_distinct_chunks(shard)
            ids, token_offsets = _encode_chunks(chunks, pattern, vocabulary)
            for part in parts:
                token_indices, offsets = part.expand(token_offsets)
                encoded = arrays.to_binary_array(ids[token_indices], offsets)
                columns = [part.batch["doc_id"], np.diff(offsets), encoded]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id BIGINT, n_tokens BIGINT, ids BINARY"
    )


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes. Nulls are preserved and unknown ids raise an error."""
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for row_slice in arrays.compute_text_slices(filled := packed.fill_null(b"")):
            data, byte_offsets = arrays.flatten_bytes(filled[row_slice])
            token_bytes = tokens.take(data.view("<u4"))
            if token_bytes.null_count or (byte_offsets % 4).any():
                raise ValueError("these are not ids of the vocabulary")
            text, offsets = arrays.flatten_bytes(token_bytes)
            decoded = arrays.to_binary_array(text, offsets[byte_offsets // 4])
            parts.append(pc.if_else(packed[row_slice].is_valid(), decoded, None))
        return pa.concat_arrays(parts)

    return decode(ids)


def _encode_chunks(
    chunks: pa.Array, pattern: re.Pattern, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the chunks and return their flattened token ids and per-chunk offsets."""
    words, word_counts = [chunks[:0]], []
    for row_slice in arrays.compute_text_slices(chunks):
        matches = list(
            map(pattern.findall, chunks[row_slice].to_numpy(zero_copy_only=False))
        )
        words.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
        word_counts += map(len, matches)
    words = pc.dictionary_encode(pa.concat_arrays(words))
    ids, offsets = _MergeState(words.dictionary, vocabulary).run()
    codes = words.indices.to_numpy()
    sizes = np.diff(offsets)[codes]
    chunk_offsets = arrays.sizes_to_offsets(sizes)[arrays.sizes_to_offsets(word_counts)]
    return ids[arrays.concat_ranges(offsets[codes], sizes)], chunk_offsets


class _MergeState:
    """BPE merge state that stores words as linked lists of tokens, indexed by first-byte position.

    ``due`` holds the rank of the pending merge between each position and its successor. ``index``
    maps merge ranks to positions; stale entries are detected by comparing their rank with ``due``.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self.bounds = arrays.flatten_bytes(words)
        self.vocabulary = vocabulary
        self.tokens = vocabulary.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.bounds[:-1]] = self.after[self.bounds[1:] - 1] = -1
        self.due = np.full(len(data), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        for start in range(0, len(data), _POSITIONS_PER_BATCH):
            self._post(positions[start : start + _POSITIONS_PER_BATCH])

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flattened token ids and per-word offsets."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            candidates = np.concatenate(self.index.pop(rank))
            if len(valid := candidates[self.due[candidates] == rank]):
                self._merge(np.sort(valid), rank)
        remaining = np.flatnonzero(self.tokens >= 0)
        return self.tokens[remaining], np.searchsorted(remaining, self.bounds)

    def _merge(self, left: np.ndarray, rank: int) -> None:
        overlaps = self.after[left[:-1]] == left[1:]
        if overlaps.any():
            # For overlapping pairs, as in "aaaaa", merge every other pair starting from the left.
            left = left[arrays.positions_in_runs(np.append(True, ~overlaps)) % 2 == 0]
        right = self.after[left]
        successors = self.after[right]
        self.tokens[left], self.tokens[right] = rank, -1
        self.due[left] = self.due[right] = _NO_MERGE
        self.after[left] = successors
        self.before[successors[successors >= 0]] = left[successors >= 0]
        predecessors = self.before[left]
        is_unmerged = (predecessors >= 0) & (predecessors != np.append(-1, left[:-1]))
        self._post(np.concatenate([predecessors[is_unmerged], left]))

    def _post(self, positions: np.ndarray) -> None:
        positions = positions[self.after[positions] >= 0]
        pair = self.tokens[positions], self.tokens[self.after[positions]]
        self.due[positions] = ranks = self.vocabulary.merge_ranks(*pair)
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NO_MERGE) :]
        positions, ranks = positions[order], ranks[order]
        bounds = arrays.run_offsets(arrays.mark_run_starts(ranks))
        for rank, (start, stop) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:stop])
