"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes arrive in random order and each layer holds a prefix of them,
so a layer is a matrix with one row of neighbours per node, padded with -1, and node 0 is the entry
point. Insertions and queries are vectorised over batches.
"""

import numpy as np

from curbcast.llm.batches import mark_run_starts, positions_in_runs

Layers = list[np.ndarray]

BATCH_SIZE = 256

# Above this node count, beam width must grow by about this power of the count to maintain recall.
_BEAM_NODES, _BEAM_GROWTH = 6000, 0.75

_UPPER_BEAM = 4
_BACK_LINKS_PER_BATCH = 8

# A beam entry packs a descending score, a node id and an "expanded" flag into one sortable integer.
_EMPTY_SLOT = np.int64(2**63 - 1)


def layer_shapes(num_nodes: int, num_links: int) -> list[tuple[int, int]]:
    """Return (node count, neighbours per node) for each layer, from the bottom up."""
    shapes = [(num_nodes, 2 * num_links)]
    while (num_nodes := num_nodes // num_links) > 1:
        shapes.append((num_nodes, num_links))
    return shapes


def unflatten_layers(neighbours: np.ndarray, num_nodes: int, num_links: int) -> Layers:
    shapes = layer_shapes(num_nodes, num_links)
    parts = np.split(
        neighbours, np.cumsum([rows * columns for rows, columns in shapes])
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def build_layers(points: np.ndarray, num_links: int, beam_width: int) -> Layers:
    layers = [
        np.full(shape, -1, np.int32) for shape in layer_shapes(len(points), num_links)
    ]
    start = 1
    while start < len(points):
        limit = min(len(layer) for layer in layers if len(layer) > start)
        new_nodes = np.arange(start, min(2 * start, start + BATCH_SIZE, limit))
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(layers):
            in_layer = start < len(layer)
            nearest = _search_layer(
                points,
                layer,
                points[new_nodes],
                nearest,
                beam_width if in_layer else _UPPER_BEAM,
            )
            if in_layer:
                _connect_nodes(points, layer, new_nodes, nearest, num_links)
        start += len(new_nodes)
    return layers


def scale_beam_width(beam_width: int, num_nodes: int) -> int:
    """Scale ``beam_width`` to the graph size to keep about the recall it has on a small graph."""
    return round(beam_width * max(num_nodes / _BEAM_NODES, 1) ** _BEAM_GROWTH)


def search(
    points: np.ndarray, layers: Layers, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's ``beam_width`` approximate nearest neighbours, padded with -1."""
    nearest = np.zeros((len(queries), 1), np.int32)
    for layer in layers[:0:-1]:
        nearest = _search_layer(points, layer, queries, nearest, _UPPER_BEAM)
    return _search_layer(points, layers[0], queries, nearest, beam_width)


def _scores(points: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.where(nodes >= 0, (points[nodes] @ queries[:, :, None])[:, :, 0], -np.inf)


def _search_layer(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a beam search, expanding each query's best unexpanded node until none remain."""
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    while len(active):
        score_bits = (-_scores(points, candidates, queries[active])).view(np.int32)
        entries = (score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)).astype(
            np.int64
        ) << 32 | candidates << 1
        entries[visited[active[:, None], candidates]] = _EMPTY_SLOT
        visited[active[:, None], candidates] = True
        beams[active] = merged = np.sort(np.hstack([beams[active], entries]))[
            :, :beam_width
        ]
        is_unexpanded = merged & 1 == 0
        still_active = is_unexpanded.any(axis=1)
        active = active[still_active]
        best = is_unexpanded.argmax(axis=1)[still_active]
        beams[active, best] |= 1
        candidates = layer[beams[active, best].astype(np.int32) >> 1]
    return beams.astype(np.int32) >> 1


def _connect_nodes(
    points: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    nearest: np.ndarray,
    num_links: int,
) -> None:
    """Link new nodes bidirectionally to the best of their search results and other new nodes."""
    pairwise_scores = points[new_nodes] @ points[new_nodes].T
    is_earlier = new_nodes[None, :] < new_nodes[:, None]
    nodes = np.hstack([nearest, np.where(is_earlier, new_nodes, -1)])
    scores = np.hstack(
        [
            _scores(points, nearest, points[new_nodes]),
            np.where(is_earlier, pairwise_scores, -np.inf),
        ]
    )
    top_indices = np.argpartition(-scores, nearest.shape[1] - 1)[:, : nearest.shape[1]]
    neighbours = _select_diverse_neighbours(
        points, new_nodes, np.take_along_axis(nodes, top_indices, 1), num_links
    )
    layer[new_nodes, : neighbours.shape[1]] = neighbours

    order = np.argsort(neighbours.ravel(), kind="stable")[
        np.count_nonzero(neighbours < 0) :
    ]
    targets = neighbours.ravel()[order]
    sources = new_nodes[order // neighbours.shape[1]]
    batch_ids, column = np.divmod(
        positions_in_runs(mark_run_starts(targets)), _BACK_LINKS_PER_BATCH
    )
    for in_batch in (batch_ids == batch_id for batch_id in range(batch_ids.max() + 1)):
        nodes, row = np.unique(targets[in_batch], return_inverse=True)
        incoming = np.full((len(nodes), _BACK_LINKS_PER_BATCH), -1)
        incoming[row, column[in_batch]] = sources[in_batch]
        candidates = -np.sort(-np.hstack([layer[nodes], incoming]))
        max_degree = layer.shape[1]
        needs_pruning = candidates[:, max_degree] >= 0
        candidates[needs_pruning, :max_degree] = _select_diverse_neighbours(
            points, nodes[needs_pruning], candidates[needs_pruning], max_degree
        )
        layer[nodes] = candidates[:, :max_degree]


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select the nearest candidates, ranking last any closer to a selected one than to the node."""
    scores = _scores(points, candidates, points[nodes])
    order = np.argsort(-scores, kind="stable")
    candidates, scores = (
        np.take_along_axis(values, order, 1) for values in (candidates, scores)
    )
    candidate_points = points[candidates]
    occludes = np.triu(
        candidate_points @ candidate_points.transpose(0, 2, 1) > scores[:, None, :], 1
    )
    occluded = candidates < 0
    for column in range(candidates.shape[1]):
        occluded |= occludes[:, column] & ~occluded[:, column, None]
    return np.take_along_axis(
        candidates, np.argsort(occluded, kind="stable")[:, :count], 1
    )
