"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, and index each representative under every
   (coordinate, value) pair of its signature.
2. Two documents are candidates if they collide in at least T of their K posting lists. They must
   then share one of their K - T + 1 shortest lists, so only this prefix is merged. Longer lists are
   skipped and checked through the signatures instead. Pairs already connected are also skipped.
3. Within each connected component of candidates, verify edges against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    to_binary_array,
    to_list_array,
    mark_run_starts,
    sizes_to_offsets,
    owners,
    split_text_batches,
)
from curbcast.llm.components import find_connected_components
from curbcast.llm.expressions import select_id_and_text
from curbcast.llm.linking import find_spanning_edges
from curbcast.llm.tables import (
    prepare_join_side,
    materialize_and_clean_up,
    save,
    save_narrow,
)
from curbcast.llm.words import Words, mix64, permutation_multipliers

# A posting key is a 40-bit digest of a MinHash value, followed by its coordinate index.
_COORDINATE_BITS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents by the Jaccard similarity of their word shingle sets.

    ``miss_rate`` bounds the false negative rate of candidate generation for pairs exactly at the
    ``similarity`` threshold. More ``coordinates`` give fewer false positive candidates.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "similarity must lie in (0, 1], and a shingle needs a word"
            )
        if self.coordinates > 2**_COORDINATE_BITS or self.collisions < 1:
            raise ValueError(
                "coordinates must be at most 256, and enough for the miss rate"
            )

    @property
    def collisions(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``."""
        n, p = self.coordinates, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )


def find_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. ASCII letters are lowercased, and text shorter than a shingle forms a single
    shingle. Text that is null or has no words matches nothing. Rows with the same id share a
    component; rows with a null id match nothing and are kept. Other columns are ignored.
    """
    return materialize_and_clean_up(
        docs.sparkSession,
        partial(_assign_components, select_id_and_text(docs), likeness),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    status_counts = (
        find_near_duplicates(docs, likeness).groupBy("doc_id", "kept").count()
    )
    affected = prepare_join_side(status_counts.filter("NOT kept OR count > 1"))
    is_affected = docs["doc_id"] == affected["doc_id"]
    duplicate_id_rows = docs.join(affected.filter("kept"), is_affected, "left_semi")
    deduplicated = duplicate_id_rows.dropDuplicates(["doc_id", "text"])
    return docs.join(affected, is_affected, "left_anti").union(deduplicated)


def _assign_components(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, elements ARRAY<BIGINT>"
    hashed_docs = save(texts.mapInArrow(partial(_compute_signatures, likeness), schema))
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representatives = save_narrow(
        hashed_docs.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    signatures = hashed_docs.join(
        representatives.toDF("digest", "doc_id"), ["doc_id", "digest"], "left_semi"
    )
    signatures = save(
        signatures.dropDuplicates(["doc_id", "digest"]).select("doc_id", "elements")
    )

    edges = _verify_candidates(
        texts, _find_candidate_groups(signatures, likeness.collisions), likeness
    )
    roots = find_connected_components(edges).toDF("original", "root")
    digest_components = save_narrow(representatives.join(roots, "original", "left"))
    assigned_docs = hashed_docs.filter(is_linkable).join(digest_components, "digest")
    all_docs = assigned_docs.unionByName(
        hashed_docs.filter(~is_linkable), allowMissingColumns=True
    )
    component = F.coalesce("root", "original", "doc_id")
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return all_docs.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def _find_candidate_groups(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Group documents connected by pairs that share at least ``min_collisions`` posting keys."""
    postings = signatures.select("doc_id", F.explode("elements").alias("key"))
    posting_counts = save_narrow(
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    shared_keys = (
        postings.join(posting_counts, "key")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "key")))["key"].alias(
                "keys"
            ),
            F.sum("length").alias("centrality"),
        )
    )
    # Singleton posting lists sort first in a document's prefix and do not need to be merged.
    prefix = F.slice("keys", 1, F.size("keys") - min_collisions + 1)
    shared_keys = save_narrow(
        shared_keys.filter(F.size("keys") >= min_collisions).withColumn("keys", prefix)
    )
    members = shared_keys.select(
        F.explode("keys").alias("group"), "doc_id", "centrality"
    )
    member_signatures = save(
        signatures.join(
            prepare_join_side(shared_keys.select("doc_id")), "doc_id", "left_semi"
        )
    )
    candidates = find_spanning_edges(
        members, member_signatures, lambda overlap, *_: overlap >= min_collisions
    )

    groups = find_connected_components(candidates).toDF("doc_id", "group")
    groups = groups.union(groups.select("group", "group").distinct())
    return save_narrow(
        groups.join(shared_keys.select("doc_id", "centrality"), "doc_id")
    )


def _verify_candidates(
    texts: DataFrame, members: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    numerator, denominator = Fraction(str(likeness.similarity)).as_integer_ratio()

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = _build_shingle_sets(
                batch["text"], likeness.shingle_words
            )
            elements = to_list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "elements": elements})

    def is_similar(overlap, size, other_size):
        return denominator * overlap >= numerator * (size + other_size - overlap)

    candidate_docs = texts.join(
        prepare_join_side(members.select("doc_id")), "doc_id", "left_semi"
    )
    shingle_sets = save(
        candidate_docs.mapInArrow(
            shingle_batches, "doc_id BIGINT, elements ARRAY<BIGINT>"
        )
    )
    return find_spanning_edges(members, shingle_sets, is_similar)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = Words(pc.ascii_lower(texts)).shingles(shingle_words)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    unique_indices = np.flatnonzero(mark_run_starts(shingles, owners(offsets)))
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _compute_signatures(
    likeness: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, 128-bit set digest and signature as posting keys."""
    multipliers = permutation_multipliers(likeness.coordinates)
    for batch in split_text_batches(batches):
        shingles, offsets = _build_shingle_sets(batch["text"], likeness.shingle_words)
        has_shingles = np.diff(offsets) > 0
        starts, permuted = offsets[:-1][has_shingles], np.empty_like(shingles)
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles, m, permuted), starts)
            for m in multipliers
        ]
        values = (mix64(np.stack(minhashes, axis=1)) >> 24).view(np.int64)
        keys = values << _COORDINATE_BITS | np.arange(len(multipliers))
        digests = np.zeros((len(batch), 2), np.uint64)
        for half, hashes in enumerate((shingles, mix64(shingles))):
            digests[has_shingles, half] = np.add.reduceat(hashes, starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": to_binary_array(
                    digests.ravel(), 2 * np.arange(len(batch) + 1)
                ),
                "elements": to_list_array(
                    keys.ravel(), sizes_to_offsets(has_shingles * len(multipliers))
                ),
            }
        )
