"""A hierarchical index of 64-bit fingerprints in Gray order, for Hamming-distance self-joins.

See Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (2015). Neighbours in Gray order share most of their leading bits, even across a carry.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of node pairs per batch, which bounds memory usage during a search.
_FRONTIER = 2**16


class _TreeLevel(NamedTuple):
    """The common fingerprint bits and the bucket range of each node in one tree level."""

    mask: np.ndarray
    pattern: np.ndarray
    first_bucket: np.ndarray
    last_bucket: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def _build_parent_level(level: _TreeLevel) -> _TreeLevel:
    """Build the parent level from the bits shared by each pair of sibling nodes."""
    left = np.arange(0, len(level.mask), 2)
    right = np.minimum(left + 1, len(level.mask) - 1)
    mask = (
        level.mask[left]
        & level.mask[right]
        & ~(level.pattern[left] ^ level.pattern[right])
    )
    pattern = level.pattern[left] & mask
    return _TreeLevel(mask, pattern, level.first_bucket[left], level.last_bucket[right])


class GrayIndex:
    """A binary tree over fingerprints sorted by bucket and Gray rank."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray) -> None:
        codes = fingerprints.view(np.uint64)
        self._order = np.lexsort((gray_rank(codes), buckets))
        codes = codes[self._order]
        buckets = buckets[self._order]
        self._levels = [_TreeLevel(~np.zeros_like(codes), codes, buckets, buckets)]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(_build_parent_level(self._levels[-1]))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all same-bucket fingerprints within `max_distance` bits.

        The tree is joined with itself. A child's mask includes its parent's, so the lower bound on
        the Hamming distance never decreases with depth. Node pairs that already exceed
        `max_distance` are pruned along with their subtrees.
        """
        root = np.zeros(min(len(self._order), 1), np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            mask, pattern, first_bucket, last_bucket = self._levels[height]
            shared_mask = mask[left] & mask[right]
            distances = np.bitwise_count((pattern[left] ^ pattern[right]) & shared_mask)
            is_candidate = (distances <= max_distance) & (
                last_bucket[left] >= first_bucket[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield self._order[left[left < right]], self._order[right[left < right]]
                continue
            left = (2 * left[:, None] + (0, 0, 1, 1)).ravel()
            right = (2 * right[:, None] + (0, 1, 0, 1)).ravel()
            is_valid = (left <= right) & (right < len(self._levels[height - 1].mask))
            left, right = left[is_valid], right[is_valid]
            for start in range(0, len(left), _FRONTIER):
                batch = slice(start, start + _FRONTIER)
                stack.append((height - 1, left[batch], right[batch]))


def _union_sets(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, `roots` holds each set's minimum."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_spanning_edges(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate clusters, at most one edge per fingerprint."""
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in GrayIndex(fingerprints, buckets).close_pairs(max_distance):
        _union_sets(roots, node_ids[left], node_ids[right])
    has_parent = roots != np.arange(len(distinct))
    return distinct[has_parent], distinct[roots[has_parent]]
