"""Connecting the matching sets within groups, without listing the pairs of a group.

Every member is first compared with its group's hub, which settles a group of near copies in linear
time. Members that miss the hub are compared with all others, in tiles of a bounded size that each
return a spanning forest. So no connection is lost, however large the group.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    mark_run_starts,
    flatten_lists,
    owners,
    run_offsets,
    rebatch_by_key,
)
from curbcast.llm.tables import save_narrow
from curbcast.operators.joins import task_count

# Whether two sets match, given their overlap and their sizes, as columns or as NumPy arrays.
Match = Callable[..., Column | np.ndarray]

# A tile is two blocks, each of about this many elements and this many sets at most.
BLOCK_ELEMENTS = 2**20
BLOCK_SETS = 2**10

_TILE = ("group", "low_block", "high_block")
_LISTS_AT_ONCE = 2048


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, is_match: Match
) -> DataFrame:
    """Matching pairs ``(left, right)`` that connect just what all matches within groups would.

    ``members`` has ``group``, ``doc_id`` and ``centrality``, of which the greatest makes the hub.
    ``sets`` has ``doc_id`` and ``elements``, an array of distinct integers.
    """
    hub = F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("hub")
    spokes = members.join(save_narrow(members.groupBy("group").agg(hub)), "group")
    spokes = save_narrow(
        spokes.filter("doc_id != hub").select("group", "hub", "doc_id")
    )

    size = F.size("elements").cast("long")
    overlap = F.size(F.array_intersect("elements", "hub_elements")).cast("long")
    linked = is_match(overlap, size, F.size("hub_elements"))
    pairs = spokes.select("hub", "doc_id").distinct()
    pairs = pairs.join(sets, "doc_id").join(sets.toDF("hub", "hub_elements"), "hub")
    tried = save_narrow(
        pairs.select("hub", "doc_id", size.alias("size"), linked.alias("linked"))
    )

    tiles = _assign_tiles(save_narrow(spokes.join(tried, ["hub", "doc_id"])), sets)
    forests = tiles.mapInArrow(
        partial(_find_tile_edges, is_match), "left BIGINT, right BIGINT"
    )
    return save_narrow(forests.union(tried.filter("linked").select("hub", "doc_id")))


def _assign_tiles(spokes: DataFrame, sets: DataFrame) -> DataFrame:
    """Let each block of a group's strays, which missed the hub, meet every block of the group."""
    linked = F.col("linked")
    block = F.col("block")
    other = F.col("other_block")
    share = F.greatest("size", F.lit(BLOCK_ELEMENTS // BLOCK_SETS))

    def blocks_of(chosen: Column) -> Column:
        return F.ceil(F.sum(F.when(chosen, share).otherwise(0)) / BLOCK_ELEMENTS)

    plans = spokes.groupBy("group").agg(
        blocks_of(~linked).alias("strays"),
        blocks_of(linked).alias("settled"),
        F.count("*").alias("n"),
    )
    strays = F.col("strays")
    settled = F.col("settled")
    lot = F.xxhash64("doc_id")
    own = F.when(linked, strays + F.pmod(lot, settled)).otherwise(F.pmod(lot, strays))
    others = F.sequence(
        F.lit(0), F.when(linked, strays).otherwise(strays + settled) - 1
    )
    return (
        spokes.join(save_narrow(plans.filter("strays > 0 AND n > 1")), "group")
        .join(sets, "doc_id")
        .select("*", own.alias("block"), F.explode(others).alias("other_block"))
        .withColumns(
            {"low_block": F.least(block, other), "high_block": F.greatest(block, other)}
        )
        .select(*_TILE, "doc_id", "linked", "elements")
        .repartition(task_count(spokes.sparkSession), *_TILE)
        .sortWithinPartitions(*_TILE)
    )


def _find_tile_edges(
    is_match: Match, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, *_TILE):
        elements, offsets = flatten_lists(batch["elements"])
        settled = batch["linked"].to_numpy(zero_copy_only=False)
        tiles = run_offsets(mark_run_starts(*(batch[key].to_numpy() for key in _TILE)))
        links = []
        for start, stop in pairwise(tiles):
            bounds = offsets[start : stop + 1]
            overlaps = _pairwise_intersection_sizes(
                elements[bounds[0] : bounds[-1]], bounds
            )
            forest = _build_spanning_forest(
                overlaps, np.diff(bounds), settled[start:stop], is_match
            )
            links += [(start + left, start + right) for left, right in forest]
        if links:
            left, right = batch["doc_id"].to_numpy()[np.transpose(links)]
            yield pa.record_batch({"left": left, "right": right})


def _pairwise_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """How many elements any two sets share, merged from the lists of sets that hold each."""
    count = len(offsets) - 1
    order = np.argsort(elements)
    opens = mark_run_starts(elements[order])
    shared = ~(opens & np.append(opens[1:], True))
    holders = owners(offsets)[order[shared]]
    lists = run_offsets(opens[shared])
    overlaps = np.zeros((count, count))
    for first in range(0, len(lists) - 1, _LISTS_AT_ONCE):
        bounds = lists[first : first + _LISTS_AT_ONCE + 1]
        holds = np.zeros((count, len(bounds) - 1), np.float32)
        holds[holders[bounds[0] : bounds[-1]], owners(bounds)] = 1
        overlaps += holds @ holds.T
    return overlaps


def _build_spanning_forest(
    overlaps: np.ndarray, sizes: np.ndarray, settled: np.ndarray, is_match: Match
) -> Iterator[tuple[int, int]]:
    """One link to each set that matches can reach, starting from those already connected."""
    reached = np.flatnonzero(settled).tolist()
    apart = np.flatnonzero(~settled)
    while len(apart):
        if not reached:
            reached, apart = [apart[0]], apart[1:]
        current = reached.pop()
        matches = is_match(overlaps[current, apart], sizes[current], sizes[apart])
        found, apart = apart[matches].tolist(), apart[~matches]
        reached += found
        yield from ((current, other) for other in found)
