"""Vectorised byte-pair encoding (BPE) merges over batches of words."""

import numpy as np

from tallyweir.llm.kernels.arrays import mark_run_starts, lengths_to_offsets

_NO_MERGE = 2**30
_WORD_END = _NO_MERGE + 1


def _find_boundary_symbols(
    merged_ids: np.ndarray, child_ids: np.ndarray, size: int
) -> np.ndarray:
    """Return the first or last base symbol of each token id, or all zeros if any is ambiguous."""
    symbols = np.arange(size)
    symbols[merged_ids] = child_ids
    for _ in range(size.bit_length()):
        symbols = symbols[symbols]
    return (
        symbols
        if (symbols[merged_ids] == symbols[child_ids]).all()
        else np.zeros_like(symbols)
    )


class MergeTable:
    """A vocabulary's BPE merges, stored as sorted pair keys and their ranks."""

    def __init__(self, merges: np.ndarray) -> None:
        """Build the table from (left id, right id, merged id) rows in ascending rank order."""
        left, right, self._merged = merges.astype(np.int64).T
        ranks = np.arange(len(merges))
        # Deduplicate pairs, keeping the rank of the last occurrence.
        keys, last_occurrence = np.unique(
            ((left << 32) | right)[::-1], return_index=True
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[::-1][last_occurrence], _NO_MERGE).astype(
            np.int32
        )

        # The last entry is a sentinel for all higher ids, which do not appear in any merge.
        size = int(merges.max(initial=0)) + 2
        self._first, self._last = (
            _find_boundary_symbols(self._merged, side, size) for side in (left, right)
        )
        boundary_keys = np.unique((self._last[left] << 32) | self._first[right])
        self._seams = np.append(boundary_keys, np.iinfo(np.int64).max)

        max_rank = np.full(size, -1)
        np.maximum.at(max_rank, self._merged, ranks)
        # If true, no merge creates a pair that takes priority over its own remaining occurrences.
        self._ranks_only_rise = bool(
            (np.maximum(max_rank[left], max_rank[right]) < ranks).all()
        )

    def _pieces(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return segment offsets, splitting words between symbols never adjacent in any token.

        No merge can cross a split, so a very long word needs only as many passes as its segments.
        """
        last, first = (
            lookup.take(symbols, mode="clip") for lookup in (self._last, self._first)
        )
        boundary_keys = (last[:-1] << 32) | first[1:]
        is_split = np.zeros(len(symbols) + 1, bool)
        is_split[1:-1] = (
            self._seams[np.searchsorted(self._seams, boundary_keys)] != boundary_keys
        )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = (symbols[positions].astype(np.int64) << 32) | symbols[positions + 1]
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def _mergeable(self, positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Select the positions of lowest-ranked pairs that can be merged in the same pass."""
        if not self._ranks_only_rise:
            return positions[
                mark_run_starts(np.searchsorted(starts, positions, side="right"))
            ]
        # Occurrences overlap in a run such as `aaaa`, so merge every second one.
        run_start = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        return positions[(positions - run_start) % 2 == 0]

    def apply(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise words given as non-empty symbol sequences and return the offsets and tokens.

        Each pass merges the lowest-ranked pair of every word, recomputes ranks only for the
        affected pairs, and removes finished words from the active set.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        segment_offsets = self._pieces(offsets, symbols)
        symbols = symbols.astype(np.int32)
        lengths = np.diff(segment_offsets)
        original_indices = np.arange(len(symbols))
        ranks = np.zeros(len(symbols), np.int32)
        ranks[segment_offsets[1:] - 1] = _WORD_END
        is_new = np.ones(len(symbols), bool)
        while len(lengths):
            stale = np.flatnonzero(
                (is_new | np.roll(is_new, -1)) & (ranks != _WORD_END)
            )
            ranks[stale] = self._rank(symbols, stale)

            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = np.repeat(min_ranks < _NO_MERGE, lengths)
            tokens[original_indices[~is_active]] = symbols[~is_active]
            is_min_rank = is_active & (ranks == np.repeat(min_ranks, lengths))
            positions = self._mergeable(np.flatnonzero(is_min_rank), starts)

            symbols[positions], ranks[positions] = (
                self._merged[ranks[positions]],
                ranks[positions + 1],
            )
            is_new = np.zeros(len(symbols), bool)
            is_new[positions], is_active[positions + 1] = True, False
            merge_counts = np.diff(
                np.searchsorted(positions, starts), append=len(positions)
            )
            lengths = (lengths - merge_counts)[min_ranks < _NO_MERGE]
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            original_indices = original_indices[is_active]
            is_new = is_new[is_active]
        return lengths_to_offsets(tokens >= 0)[offsets], tokens[tokens >= 0]
