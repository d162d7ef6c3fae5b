"""Fixed-radius neighbour search that avoids an all-pairs comparison. Runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_CENTRE_BATCH_SIZE = 32


def count_within_radius(
    centres: np.ndarray, points: np.ndarray, chord: float
) -> np.ndarray:
    """Count the points within distance ``chord`` of each centre. Both arrays hold one coordinate vector per row."""
    counts = np.zeros(len(centres), np.int64)
    for batch, interior, _, in_radius in _partition_centres(centres, points, chord):
        counts[batch] = len(interior) + in_radius.sum(axis=1)
    return counts


def select_within_radius(
    centres: np.ndarray, points: np.ndarray, chord: float, ranks: np.ndarray
) -> np.ndarray:
    """Return the point indices at the given ``ranks`` among each centre's neighbours within distance ``chord``.

    Ranks are zero-based and follow the order of ``points``. An out-of-range rank maps to ``len(points)``.
    """
    selected = np.empty_like(ranks)
    sentinel = len(points)
    for batch, interior, boundary, in_radius in _partition_centres(
        centres, points, chord
    ):
        batch_ranks = ranks[batch]
        boundary_ranks = interior.searchsorted(boundary) + in_radius.cumsum(axis=1) - 1
        is_before = boundary_ranks[:, None, :] < batch_ranks[:, :, None]
        from_interior = np.append(interior, sentinel).take(
            batch_ranks - (in_radius[:, None, :] & is_before).sum(axis=2), mode="clip"
        )
        from_boundary = np.where(
            in_radius[:, None, :] & ~is_before, boundary, sentinel
        ).min(axis=2, initial=sentinel)
        selected[batch] = np.where(
            batch_ranks < 0, sentinel, np.minimum(from_interior, from_boundary)
        )
    return selected


def _partition_centres(
    centres: np.ndarray, points: np.ndarray, chord: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Partition the centres spatially, yielding ``(batch, interior, boundary, in_radius)`` for each leaf.

    ``batch`` indexes the centres, ``interior`` the points within range of all of them, and ``boundary`` the remaining
    candidate points. ``in_radius`` is a mask with one row per centre and one column per boundary point.

    Centres are split repeatedly, as in a k-d tree. Points that are in or out of range of a node's entire bounding box
    are resolved at that node, so pairwise distances are computed only for the boundary points of each leaf.
    """
    stack = [(np.arange(len(centres)), np.arange(0), np.arange(len(points)))]
    while stack:
        batch, interior, boundary = stack.pop()
        batch_centres, candidates = centres[batch], points[boundary]
        low = batch_centres.min(axis=0)
        high = batch_centres.max(axis=0)
        covers_bbox = (np.maximum(candidates - low, high - candidates) ** 2).sum(
            axis=1
        ) <= chord**2
        intersects_bbox = ((candidates - candidates.clip(low, high)) ** 2).sum(
            axis=1
        ) <= chord**2
        interior, boundary = (
            np.sort(np.concatenate([interior, boundary[covers_bbox]]), kind="stable"),
            boundary[intersects_bbox & ~covers_bbox],
        )
        if len(batch) > _CENTRE_BATCH_SIZE and len(boundary):
            halves = np.array_split(
                batch[batch_centres[:, (high - low).argmax()].argsort()], 2
            )
            stack += [(half, interior, boundary) for half in halves]
        else:
            squared_distances = sum(
                (batch_centres[:, [axis]] - points[boundary, axis]) ** 2
                for axis in range(batch_centres.shape[1])
            )
            yield batch, interior, boundary, squared_distances <= chord**2
