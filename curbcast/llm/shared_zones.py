"""Find the zones (word ranges) of each document whose shingles mostly occur in other documents.

Most shingles of a duplicated passage occur in an earlier document, and most shingles of its source
occur in a later one. Text outside these zones can be neither, however common its individual phrases
are, so it can be pruned before comparison without missing any passage.

Shingles are shuffled by hash to find those shared between documents, and the shared ones are then
shuffled back by document. They are packed into binary rows by bucket, because one row per shingle
would take many times the size of the text.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from curbcast.llm import batches as arrays
from curbcast.llm.compact_windows import PassageMatchConfig, coverage_upper_bound
from curbcast.llm.tables import materialize_and_clean_up, save
from curbcast.llm.words import Words, mix64
from curbcast.operators.joins import task_count

# Each bucket holds the shingles of roughly this many bytes of text.
BUCKET_BYTES = 2**22

_BUCKETS_PER_TASK = 4
_SHARD_BYTES = 2**22

# A mark packs a shingle's position with two low flag bits: seen in an earlier or a later document.
_EARLIER, _LATER = 1, 2

_MARKS = "bucket BIGINT, ids BINARY, marks BINARY"
_ZONES = "doc_id BIGINT, side BIGINT, start_word BIGINT, end_word BIGINT"


def passage_shingles(
    texts: pa.Array, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    return Words(pc.ascii_lower(texts)).shingles(rule.shingle_words)


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def find_shared_zones(
    texts: DataFrame, rule: PassageMatchConfig, size: int | None = None
) -> DataFrame:
    """Return one row per document with shared zones, each given as a start word and an end word.

    Every duplicated passage lies in a ``borrowed`` zone of its document, and its source in a
    ``lent`` zone. ``size`` is the precomputed ``total_text_bytes`` of the texts, if available.
    """
    spark = texts.sparkSession
    buckets = (size or total_text_bytes(texts)) // (2 * BUCKET_BYTES) + 1
    num_tasks = max(task_count(spark), buckets // _BUCKETS_PER_TASK)

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartition(min(num_tasks, buckets), "bucket").groupBy("bucket")

    def find_shared_shingles(half: int) -> DataFrame:
        postings = texts.mapInArrow(
            partial(_post, rule, half, buckets), f"{_MARKS}, hashes BINARY"
        )
        return save(
            group_by_bucket(postings).applyInArrow(
                lambda rows: _mark_shared_shingles(rows, buckets), _MARKS
            )
        )

    def compute_zones() -> DataFrame:
        # Process each half of the hash space in turn, so only half the hashes are on disk at once.
        marks = find_shared_shingles(0).union(find_shared_shingles(1))
        zones = group_by_bucket(marks).applyInArrow(
            lambda rows: _build_zones(rows, rule), _ZONES
        )
        zone = F.array("start_word", "end_word")
        return zones.groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("side") == _EARLIER, zone)).alias("borrowed"),
            F.collect_list(F.when(F.col("side") == _LATER, zone)).alias("lent"),
        )

    return materialize_and_clean_up(spark, compute_zones)


def in_zone(zones_col: str, rule: PassageMatchConfig) -> Column:
    """Check whether enough shingles between ``start`` and ``stop`` lie in one of a row's zones."""
    min_overlap = rule.least_shared
    return F.exists(
        zones_col,
        lambda z: F.least(z[1], "stop") - F.greatest(z[0], "start") >= min_overlap,
    )


def _post(
    rule: PassageMatchConfig, half: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_postings(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets = passage_shingles(batch["text"], rule)
        indices = np.flatnonzero(hashes >> 63 == half)
        counts = np.diff(indices.searchsorted(offsets))
        positions = (indices - offsets[:-1].repeat(counts)).astype(np.uint32)
        return (
            hashes[indices],
            batch["doc_id"].to_numpy().repeat(counts),
            positions << 2,
        )

    for shard in arrays.group_into_shards(batches, _SHARD_BYTES):
        hashes, ids, marks = map(np.concatenate, zip(*map(extract_postings, shard)))
        marks |= _flag_other_occurrences(hashes, ids)
        # Only a shingle's first and last document in a shard need comparing across shards. The rest
        # already have both flags, so rehash them to keep frequent shingles from skewing a bucket.
        interior = np.flatnonzero(marks & 3 == _EARLIER | _LATER)
        hashes[interior] = mix64(mix64(ids[interior]) + marks[interior])
        bucket = (hashes >> 32).astype(np.uint32) % buckets
        yield _pack_buckets(
            bucket, ids=ids, marks=marks, hashes=hashes.astype(np.uint32)
        )


def _mark_shared_shingles(rows: pa.Table, buckets: int) -> pa.Table:
    """Return marks for a bucket's shingles found in multiple documents, rebucketed by document."""
    ids = _unpack_ids(rows)
    hashes = _unpack_column(rows, "hashes", np.uint32)
    marks = _unpack_column(rows, "marks", np.uint32) | _flag_other_occurrences(
        hashes, ids
    )
    shared = np.flatnonzero(marks & 3)
    return pa.table(
        _pack_buckets(
            mix64(ids[shared]) % buckets, ids=ids[shared], marks=marks[shared]
        )
    )


def _build_zones(rows: pa.Table, rule: PassageMatchConfig) -> pa.Table:
    ids = _unpack_ids(rows)
    marks = _unpack_column(rows, "marks", np.uint32)
    order = _argsort_low_bits(marks)
    order = order[
        _argsort_low_bits(pc.dictionary_encode(ids).indices.to_numpy()[order])
    ]
    ids = ids[order]
    marks = marks[order].astype(np.int64)
    zones = []
    # The tolerance absorbs rounding error over long runs. A source may be shorter than its passage.
    passage_rule = replace(rule, similarity=rule.similarity * (1 - 1e-6))
    source_rule = replace(
        passage_rule, min_words=rule.least_shared + rule.shingle_words - 1
    )
    for side, side_rule in ((_EARLIER, passage_rule), (_LATER, source_rule)):
        flagged = np.flatnonzero(marks & side)
        doc_id, start, end = _find_dense_runs(
            ids[flagged], marks[flagged] >> 2, side_rule
        )
        zones.append(np.stack([doc_id, np.full_like(doc_id, side), start, end]))
    return pa.table(
        [*np.concatenate(zones, axis=1)], ["doc_id", "side", "start_word", "end_word"]
    )


def _find_dense_runs(
    ids: np.ndarray, positions: np.ndarray, rule: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word ranges (document, start, end) that passages of these shingles could cover."""
    breaks = arrays.mark_run_starts(ids) | (
        np.diff(positions, prepend=0) > rule.max_gap + 1
    )
    chain_starts = np.flatnonzero(breaks)
    counts = np.diff(arrays.run_offsets(breaks))
    is_long_enough = counts >= rule.least_shared
    chain_starts = chain_starts[is_long_enough]
    counts = counts[is_long_enough]
    members = arrays.concat_ranges(chain_starts, counts)

    # No passage spans a break, so evaluate all chains between breaks in one pass, padded apart.
    lengths = positions[chain_starts + counts - 1] + 1 - positions[chain_starts]
    padded_offsets = arrays.sizes_to_offsets(2 * lengths)
    padded_positions = positions[members] + (
        padded_offsets[:-1] + lengths // 2 - positions[chain_starts]
    ).repeat(counts)
    is_shared = np.zeros(padded_offsets[-1], bool)
    is_shared[padded_positions] = True
    members = members[coverage_upper_bound(is_shared, rule)[padded_positions]]

    runs = arrays.run_offsets(breaks[members] | (np.diff(members, prepend=-2) > 1))
    first = members[runs[:-1]]
    last = members[runs[1:] - 1]
    return ids[first], positions[first], positions[last] + rule.shingle_words


def _flag_other_occurrences(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return per-shingle flags for whether an earlier or a later document has the same hash."""
    order = _argsort_low_bits(hashes)
    is_run_start = arrays.mark_run_starts(hashes[order])
    repeated = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    order = order[repeated]
    runs = arrays.run_offsets(is_run_start[repeated])
    doc_ids = ids[order]
    flags = np.zeros(len(ids), np.uint32)
    min_ids, max_ids = (
        ufunc.reduceat(doc_ids, runs[:-1]).repeat(np.diff(runs))
        for ufunc in (np.minimum, np.maximum)
    )
    flags[order] = (min_ids < doc_ids) * _EARLIER | (doc_ids < max_ids) * _LATER
    return flags


def _argsort_low_bits(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices by the low 32 bits. A value sort is much faster than ``argsort``."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def _pack_buckets(
    bucket: np.ndarray, ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with its slice of each column packed into a binary value.

    Ids repeat less often within a row as the number of buckets grows. To keep rows compressible,
    ids are delta-encoded and values are byte-stream split (all first bytes, all second bytes, etc.).
    """
    order = _argsort_low_bits(bucket)
    is_run_start = arrays.mark_run_starts(bucket[order])
    ids = ids[order]
    runs = list(pairwise(arrays.run_offsets(is_run_start).tolist()))

    def split_byte_streams(values: np.ndarray) -> pa.Array:
        planes = np.ascontiguousarray(
            values.view(np.uint8).reshape(-1, values.itemsize).T
        )
        return pa.array(
            [planes[:, start:stop].tobytes() for start, stop in runs], pa.binary()
        )

    id_deltas = split_byte_streams(np.where(is_run_start, ids, np.diff(ids, prepend=0)))
    packed_columns = {
        name: split_byte_streams(values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[is_run_start]].astype(np.int64), "ids": id_deltas}
        | packed_columns
    )


def _unpack_column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    data, bounds = arrays.flatten_bytes(rows[name].combine_chunks())
    width = np.dtype(kind).itemsize
    runs = pairwise(bounds.tolist())
    planes = np.concatenate(
        [data[start:stop].reshape(width, -1) for start, stop in runs], axis=1
    )
    return np.stack(planes, axis=1).view(kind).ravel()


def _unpack_ids(rows: pa.Table) -> np.ndarray:
    deltas = _unpack_column(rows, "ids", np.int64)
    sizes = pc.binary_length(rows["ids"]).to_numpy() // 8
    sums = deltas.cumsum()
    row_starts = arrays.sizes_to_offsets(sizes)[:-1]
    return sums - (sums[row_starts] - deltas[row_starts]).repeat(sizes)
