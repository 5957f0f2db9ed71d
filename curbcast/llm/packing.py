"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan maps the
n-th piece of each length to a slot, and a join assigns the pieces to their slots.
"""

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.batches import to_binary_array, sizes_to_offsets, concat_ranges
from curbcast.llm.configurations import Configuration, plan_sequences
from curbcast.llm.expressions import select_id_and_text
from curbcast.llm.tables import save
from curbcast.llm.tokenizing import TextEncoder
from curbcast.sources.local import create_local_df

CAPACITY = 2048

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLOTS_SCHEMA = "length BIGINT, low BIGINT, high BIGINT, copies BIGINT, sequence BIGINT, offset BIGINT"


def tokenize_and_split(
    docs: DataFrame, tokenizer: str | Path, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. ``start`` is the piece's token
    offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers. Null text is
    treated as empty and produces only ``eos_id``. Every row is processed regardless of its id, and
    other columns are ignored.
    """
    encoder = TextEncoder(tokenizer)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets, _ in encoder.encode(batches):
            n_full, remainder = np.divmod(np.diff(offsets), capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_idx = concat_ranges(0, n_full + 1)
            length = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": remainder[doc_idx] + 1 + piece_idx * capacity - length,
                    "length": length,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id), sizes_to_offsets(length)
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(split_documents, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row, including
    duplicates, gets its own slot, and assignments do not depend on partitioning. Existing
    ``sequence_id`` and ``offset`` columns are replaced; others are preserved. Raises ``ValueError``
    if a length is null or outside 1 to ``capacity``.
    """
    pieces = save(pieces.drop("sequence_id", "offset"))
    length = F.col("length").cast("long")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    counts = np.array([histogram.get(size, 0) for size in range(capacity + 1)])
    slots = create_local_df(
        pieces.sparkSession, _plan_to_slots(plan_sequences(counts)), _SLOTS_SCHEMA
    )

    # Rank each length's pieces in hash buckets, keeping both bucket size and bucket count small.
    bucket_counts = ", ".join(str(math.isqrt(count) // 4 + 1) for count in counts)
    bucket = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.expr(f"array({bucket_counts})")[length.cast("int")],
    )
    bucketed = pieces.select(
        F.struct("*").alias("row"), length.alias("length"), bucket.alias("lot")
    )
    # Safe to broadcast: the plan has only a few configurations per length at any piece count.
    assigned = (
        _rank_within_length(bucketed)
        .join(F.broadcast(slots), "length")
        .filter("low <= rank AND rank < high")
    )
    return assigned.selectExpr(
        "row.*",
        "sequence + (rank - low) DIV copies AS sequence_id",
        "offset + (rank - low) % copies * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, using bucket offsets and row numbers."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    buckets = (
        df.groupBy("length", "lot")
        .count()
        .select("length", "lot", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("row.doc_id", "row.piece")
    )
    return df.join(buckets, ["length", "lot"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket - 1
    )


def _plan_to_slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each length in each configuration."""
    next_rank, sequence_id = Counter(), 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, copies in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + n_sequences * copies, copies, sequence_id, offset
            next_rank[length] += n_sequences * copies
            offset += length * copies
        sequence_id += n_sequences
