"""Set similarity join of two bounded batches using R-trees of count vectors (based on Zhang et al., 2018).

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The overlap of two sets
is at most the sum of their element-wise minima; for two bounding boxes, the same bound uses their upper corners.
Subtree pairs that cannot reach the threshold are pruned, and the remaining candidates are verified on the actual sets.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from varve.llm.ragged import RaggedArray, sizes_to_bounds, bounds_to_row_ids
from varve.llm.training import bucket_counts

_FANOUT = 8
# With many tokens per group, unrelated sets have nearly equal counts, so larger sets use more groups.
_TOKENS_PER_GROUP = 4
_GROUP_COUNT_BOUNDS = (8, 2048)
_VALUES_PER_BATCH = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


class _Level(NamedTuple):
    """One tree level: the upper corner of each node's bounding box and its minimum and maximum set sizes."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A bulk-loaded R-tree. Level 0 holds the points in ``order``; node ``i`` covers chunk ``i`` of the level below."""

    def __init__(self, sets: RaggedArray, groups: int, height: int) -> None:
        points = bucket_counts(
            bounds_to_row_ids(sets.bounds),
            (sets.values >> 16) % groups,
            len(sets.sizes),
            groups,
        )
        self.order = _bulk_load_order(
            np.column_stack([sets.sizes, points]),
            np.arange(len(points)),
            _FANOUT**height,
        )
        self.levels = [
            _Level(
                points[self.order].astype(np.int32),
                sets.sizes[self.order],
                sets.sizes[self.order],
            )
        ]
        for _ in range(height):
            child_offsets = np.arange(0, len(self.levels[-1].corner), _FANOUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), self.levels[-1])
            self.levels.append(
                _Level(
                    *(
                        ufunc.reduceat(values, child_offsets)
                        for ufunc, values in reductions
                    )
                )
            )


def candidate_pairs(
    left: RaggedArray, right: RaggedArray | None, threshold_percent: int
) -> Pairs:
    """Return row indices of pairs that survive pruning. If ``right`` is None, self-join ``left``, each pair once."""
    sizes = left.sizes if right is None else np.append(left.sizes, right.sizes)
    groups = int(np.clip(np.median(sizes) // _TOKENS_PER_GROUP, *_GROUP_COUNT_BOUNDS))
    height = next(levels for levels in range(1, 64) if _FANOUT**levels >= len(sizes))
    left_tree = CountTree(left, groups, height)
    right_tree = left_tree if right is None else CountTree(right, groups, height)

    left_idx = right_idx = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    for level in reversed(range(height)):
        left_nodes = left_tree.levels[level]
        right_nodes = right_tree.levels[level]
        left_idx = (left_idx[:, None] * _FANOUT + left_offsets).ravel()
        right_idx = (right_idx[:, None] * _FANOUT + right_offsets).ravel()
        is_valid = (left_idx < len(left_nodes.corner)) & (
            right_idx < len(right_nodes.corner)
        )
        if right is None:
            is_valid &= left_idx <= right_idx if level else left_idx < right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = _may_meet_threshold(
            left_nodes, right_nodes, left_idx, right_idx, threshold_percent
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return left_tree.order[left_idx], right_tree.order[right_idx]


def intersection_sizes(
    sets: RaggedArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of rows. Rows must be non-empty and contain no duplicates."""
    unique_values, codes = np.unique(sets.values, return_inverse=True)
    encoded_sets = RaggedArray(codes, sets.bounds)
    in_left_set = np.zeros(len(unique_values), bool)
    overlaps = np.zeros(len(left_idx), np.int64)
    for row, pair_idx in _group_indices_by_key(left_idx):
        in_left_set[encoded_sets.row(row)] = True
        right_sets = encoded_sets.take(right_idx[pair_idx])
        overlaps[pair_idx] = np.add.reduceat(
            in_left_set[right_sets.values], right_sets.bounds[:-1], dtype=np.int32
        )
        in_left_set[encoded_sets.row(row)] = False
    return overlaps


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold_percent``, using integer arithmetic."""
    return 100 * overlap >= threshold_percent * (size_sum - overlap)


def _may_meet_threshold(
    left: _Level,
    right: _Level,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    max_overlap = np.minimum(left.largest[left_idx], right.largest[right_idx])
    size_sum = left.smallest[left_idx] + right.smallest[right_idx]
    candidate_idx = np.flatnonzero(
        meets_jaccard_threshold(max_overlap, size_sum, threshold_percent)
    )
    batch_size = _VALUES_PER_BATCH // left.corner.shape[1]
    for pair_idx in np.split(
        candidate_idx, range(batch_size, len(candidate_idx), batch_size)
    ):
        minima = np.minimum(
            left.corner.take(left_idx[pair_idx], axis=0),
            right.corner.take(right_idx[pair_idx], axis=0),
        )
        max_overlap[pair_idx] = np.minimum(
            max_overlap[pair_idx], minima.sum(axis=1, dtype=np.int32)
        )
    return meets_jaccard_threshold(max_overlap, size_sum, threshold_percent)


def _bulk_load_order(
    points: np.ndarray, row_idx: np.ndarray, capacity: int
) -> np.ndarray:
    """Order rows to keep bounding boxes compact, recursively splitting at half capacity along the widest dimension."""
    if len(row_idx) <= _FANOUT:
        return row_idx
    row_idx = row_idx[
        np.argsort(
            points[row_idx, np.ptp(points[row_idx], axis=0).argmax()], kind="stable"
        )
    ]
    return np.concatenate(
        [
            _bulk_load_order(points, half, capacity // 2)
            for half in np.split(row_idx, [capacity // 2])
        ]
    )


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    indices_by_key = RaggedArray(np.argsort(keys), sizes_to_bounds(np.bincount(keys)))
    return (
        (key, indices_by_key.row(key)) for key in np.flatnonzero(indices_by_key.sizes)
    )
