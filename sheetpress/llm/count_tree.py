"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper
corner gives an upper bound for all vectors inside it (Zhang et al., "A Transformation-Based
Framework for KNN Set Similarity Search").
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

_FANOUT = 8
_MIN_GROUPS, _MAX_GROUPS = 16, 2_048


def is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector for each set of token hashes.

    Aims for about one token per bucket to keep the overlap bound tight.
    """
    n_buckets = min(max(sum(map(len, sets)) // len(sets), _MIN_GROUPS), _MAX_GROUPS)
    buckets_per_set = (
        (tokens % np.uint64(n_buckets)).astype(np.intp) for tokens in sets
    )
    return np.array(
        [np.bincount(buckets, minlength=n_buckets) for buckets in buckets_per_set],
        np.int32,
    )


class CountTree:
    """A packed R-tree. Each level stores the upper corner and minimum set size of its nodes."""

    def __init__(self, vectors: np.ndarray) -> None:
        sizes = vectors.sum(axis=1)
        self._order = _packing_order(
            np.column_stack([sizes, vectors]), np.arange(len(vectors))
        )
        upper_corners = vectors[self._order]
        min_sizes = sizes[self._order]
        self._levels = [(upper_corners, min_sizes)]
        while len(upper_corners) > _FANOUT:
            starts = np.arange(0, len(upper_corners), _FANOUT)
            upper_corners = np.maximum.reduceat(upper_corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (upper_corners, min_sizes))

    def search(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of all sets whose similarity to ``query`` may meet ``threshold``."""
        query_size = query.sum()
        nodes = np.zeros(1, np.intp)
        for upper_corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            max_overlap = np.minimum(upper_corners[nodes], query).sum(axis=1)
            nodes = nodes[
                is_similar(
                    max_overlap,
                    query_size + np.maximum(min_sizes[nodes], max_overlap),
                    threshold,
                )
            ]
        return self._order[nodes]


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    groups: Sequence[int],
    threshold: Fraction,
    merge_groups: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(i, j, similarity)`` for verified pairs of similar sets in different ``groups``.

    With ``merge_groups``, each match merges its two groups and later pairs between them are skipped
    without verification, so connecting n near-duplicates takes only n - 1 intersections.
    """
    labels = np.array(groups)
    vectors = count_vectors(sets)
    tree = CountTree(vectors)
    for i, vector in enumerate(vectors):
        if (labels[i:] == labels[i]).all():
            return
        candidates = tree.search(vector, threshold)
        for j in candidates[
            (candidates > i) & (labels[candidates] != labels[i])
        ].tolist():
            if labels[j] == labels[i]:
                continue
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            size_sum = len(sets[i]) + len(sets[j])
            if is_similar(overlap, size_sum, threshold):
                yield i, j, overlap / (size_sum - overlap)
                if merge_groups:
                    labels[labels == labels[j]] = labels[i]


def _packing_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the bulk-load order: sort by the widest dimension, split into subtrees and recurse."""
    if len(indices) <= _FANOUT:
        return indices
    split_dim = np.ptp(vectors[indices], axis=0).argmax()
    indices = indices[np.argsort(vectors[indices, split_dim], kind="stable")]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(indices):
        subtree_size *= _FANOUT
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_packing_order(vectors, subtree) for subtree in subtrees])
