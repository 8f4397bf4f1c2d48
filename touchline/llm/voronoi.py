"""In-memory Voronoi partitioning and set similarity join for one region of ``metric_join``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from touchline.llm.tasks import list_array_from_offsets, from_list_array
from touchline.llm.words import offsets, bounds_to_segment_ids
from touchline.operators.components_in_task import label_components

NUM_PIVOTS = 8
# Splitting replicates rows, so only split if at most this fraction of a region's pairs remains.
MAX_SPLIT_RATIO = 0.8
_MAX_BLOCK_ELEMENTS = 1 << 22
_EPSILON = 1e-9

Sets = Sequence[np.ndarray]


def _intersection_sizes(sets: Sets, columns: slice = slice(None)) -> np.ndarray:
    """Compute the pairwise intersection sizes between ``sets`` and ``sets[columns]``."""
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    is_run_start = np.concatenate([[True], elements[1:] != elements[:-1], [True]])[
        : len(order) + 1
    ]
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_ids = bounds_to_segment_ids(offsets(sizes))[order[is_shared]]
    element_ids = np.cumsum(is_run_start[:-1][is_shared]) - 1

    counts = np.zeros((len(sets), len(sizes[columns])), np.int64)
    block_width = max(_MAX_BLOCK_ELEMENTS // len(sets), 1)
    for start in range(0, element_ids[-1] + 1 if len(element_ids) else 0, block_width):
        block = slice(*np.searchsorted(element_ids, [start, start + block_width]))
        incidence = np.zeros(
            (len(sets), element_ids[block][-1] - start + 1), np.float32
        )
        incidence[set_ids[block], element_ids[block] - start] = 1
        counts += (incidence @ incidence[columns].T).astype(np.int64)
    np.fill_diagonal(counts[columns], sizes[columns])
    return counts


def _jaccard_distances(sets: Sets, pivots: Sets) -> np.ndarray:
    """Compute the Jaccard distance from each set to each pivot."""
    intersections = _intersection_sizes([*sets, *pivots], slice(len(sets), None))[
        : len(sets)
    ]
    return 1 - intersections / (
        np.add.outer(list(map(len, sets)), list(map(len, pivots))) - intersections
    )


def _assign_cells(distances: np.ndarray, percent: int) -> np.ndarray:
    """Return a mask assigning each set to its nearest pivot's cell and to later cells within range.

    If x and y are within r and their nearest pivots are p and q, the triangle inequality gives
    d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r. So both are assigned to whichever of the
    two cells has the higher index.
    """
    max_distance = (
        distances.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + _EPSILON
    )
    is_primary_or_later = np.arange(distances.shape[1]) >= distances.argmin(
        axis=1, keepdims=True
    )
    return (distances <= max_distance) & is_primary_or_later


def assign_cells(members: pa.Table, percent: int, ball_percent: float) -> pa.Table:
    """Replace the ``pivots`` column of a region with each member's ``cells``, primary cell first.

    Also add ``balls``, the pivots whose similarity to the member exceeds ``ball_percent``.
    """
    distances = _jaccard_distances(
        from_list_array(members["elements"]),
        from_list_array(members["pivots"][0].values),
    )
    in_ball = distances < 1 - ball_percent / 100 - _EPSILON
    members = members.drop_columns("pivots")
    for name, mask in (
        ("cells", _assign_cells(distances, percent)),
        ("balls", in_ball),
    ):
        members = members.append_column(
            name, list_array_from_offsets(mask.nonzero()[1], offsets(mask.sum(axis=1)))
        )
    return members


def _links(sets: Sets, is_candidate: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Yield the candidate pairs that meet the similarity threshold, as ``(2, n)`` index arrays."""
    if not is_candidate.any():
        return
    if len(sets) > NUM_PIVOTS:
        pivot_rows = np.random.default_rng(len(sets)).choice(
            len(sets), NUM_PIVOTS, replace=False
        )
        in_cell = _assign_cells(
            _jaccard_distances(sets, [sets[row] for row in pivot_rows]), percent
        )
        if np.square(in_cell.sum(axis=0)).sum() <= MAX_SPLIT_RATIO * len(sets) ** 2:
            for cell, rows in enumerate(map(np.flatnonzero, in_cell.T)):
                is_primary = in_cell[rows].argmax(axis=1) == cell
                cell_candidates = is_candidate[np.ix_(rows, rows)] & (
                    is_primary | is_primary[:, None]
                )
                for pairs in _links(
                    [sets[row] for row in rows], cell_candidates, percent
                ):
                    yield rows[pairs]
            return
    intersections = _intersection_sizes(sets)
    unions = (
        np.add.outer(intersections.diagonal(), intersections.diagonal()) - intersections
    )
    yield np.array(np.nonzero(is_candidate & (100 * intersections >= percent * unions)))


def join_region(members: pa.Table, percent: int) -> pa.Table:
    """Return each matched ``id``, its component ``leader`` and the total ``weight`` of its matches."""
    is_candidate = np.triu(
        _intersection_sizes(from_list_array(members["marks"])) == 0, 1
    )
    pair_batches = _links(from_list_array(members["elements"]), is_candidate, percent)
    pairs = np.concatenate([np.empty((2, 0), np.int64), *pair_batches], axis=1)
    match_weights = np.zeros(len(members), np.int64)
    np.add.at(match_weights, pairs, members["weight"].to_numpy()[pairs[::-1]])
    matched_rows = np.flatnonzero(match_weights)
    leaders = label_components(pairs, len(members))[matched_rows]
    id_columns = [members["id"].take(rows) for rows in (matched_rows, leaders)]
    return pa.table(
        [*id_columns, match_weights[matched_rows]], ["id", "leader", "weight"]
    )
