"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. Within a bucket, the
intersection of two sets is at most the smaller count and their union is at least the larger. The sum of minima divided
by the sum of maxima is therefore an upper bound on Jaccard similarity, and the corners of a bounding box give an upper
bound for all points inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_MAX_LEAF_POINTS = 32


class CountTree:
    """An R-tree node and its bounding box, bulk-loaded by sorting and splitting points along their widest axis."""

    def __init__(self, points: np.ndarray, member_indices: np.ndarray):
        node_points = points[member_indices]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._members = member_indices
        self._points = node_points
        self._children = []
        if len(member_indices) > _MAX_LEAF_POINTS:
            sorted_indices = member_indices[
                np.argsort(
                    node_points[:, np.argmax(self._high - self._low)], kind="stable"
                )
            ]
            self._children = [
                CountTree(points, child_indices)
                for child_indices in np.array_split(sorted_indices, _FANOUT)
            ]

    def search(
        self, points: np.ndarray, query_indices: np.ndarray, min_percent: int
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (query, member) index pairs whose Jaccard upper bound is at least `min_percent`.

        `query_indices` are indices into `points`.
        """
        query_indices = query_indices[
            _may_meet_threshold(
                points[query_indices], self._low, self._high, min_percent
            )
        ]
        if not len(query_indices):
            return
        for child in self._children:
            yield from child.search(points, query_indices, min_percent)
        if not self._children:
            query_pos, member_pos = np.nonzero(
                _may_meet_threshold(
                    points[query_indices, None], self._points, self._points, min_percent
                )
            )
            yield np.column_stack([query_indices[query_pos], self._members[member_pos]])


def count_vector(token_hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Count a set's token hashes per bucket."""
    return np.bincount(token_hashes % n_buckets, minlength=n_buckets).astype(np.int32)


def _may_meet_threshold(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, min_percent: int
) -> np.ndarray:
    max_intersection = np.minimum(points, high).sum(axis=-1)
    min_union = np.maximum(points, low).sum(axis=-1)
    return 100 * max_intersection >= min_percent * min_union
