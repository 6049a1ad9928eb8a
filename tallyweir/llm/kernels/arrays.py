"""Helpers for variable-length lists stored as flat values and offsets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_element_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first element of each run of equal values."""
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(values)).tolist(), len(values)]
    ):
        yield slice(start, stop)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key and its sorted indices. Keys must be small non-negative integers."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for run in iter_runs(keys[order]):
        yield int(keys[order[run.start]]), order[run]


def compute_sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a composite sort key per row. With multiple columns, values must be non-negative."""
    key = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= 2**63 // radix:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    return key


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flat values of an Arrow list array."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy()), lists.flatten()


def concat_lists(offsets: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate each group of consecutive `lists` delimited by `offsets`."""
    inner_offsets, values = flatten_lists(lists)
    return to_list_array(inner_offsets[offsets], values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
