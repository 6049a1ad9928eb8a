"""Grouping by cumulative weight: a group closes when it reaches a quota, and the sum resets to 0.

Each group boundary depends on the previous one, so a prefix sum is not enough. The work can still
be parallelized over ordered slices. A slice has at most `quota` possible entry levels (the weight
already in the open group), so it is first reduced to a small transition table from entry level to
outcome. Chaining these tables per key gives each slice its actual entry state, after which the
slices assign group numbers independently.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number

from tallyweir.operators.slices import SLICE_COLUMN, SliceBoundaries, with_slice

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUN_START_COLUMN = "_starts_run"
_ENTRY_STATE_COLUMNS = ("_entry_level", "_closed_before")


class _Outcomes(NamedTuple):
    """Transition table from a slice's entry level to its exit level and closed group count.

    Index `i` covers entry levels in `[lowest[i], lowest[i + 1])`. Entry levels below every value in
    `lowest` close no groups and increase by `weight`.
    """

    weight: int
    lowest: Sequence[int]
    level: Sequence[int]
    closed: Sequence[int]

    def enter(self, level: int) -> tuple[int, int]:
        """Return the exit level and the number of closed groups for the given entry level."""
        index = np.searchsorted(self.lowest, level, side="right") - 1
        return (
            (level + self.weight, 0)
            if index < 0
            else (self.level[index], self.closed[index])
        )

    def to_bytes(self) -> bytes:
        return np.hstack(self).astype("<i8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "_Outcomes":
        values = np.frombuffer(data, "<i8")
        return cls(values[0], *np.split(values[1:], 3))


def _advance(
    levels: np.ndarray, cum_weights: np.ndarray, quota: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit level and closed group count per entry level, given cumulative weights."""
    row_indices = np.arange(len(cum_weights))
    next_end = np.searchsorted(cum_weights, cum_weights + quota)
    hops = (next_end < len(cum_weights)).astype(np.int64)
    last_end = np.where(hops, next_end, row_indices)
    # Pointer doubling: `last_end` converges to the last group end reachable from each row.
    while hops[last_end].any():
        hops = hops + hops[last_end]
        last_end = last_end[last_end]
    first_end = np.searchsorted(cum_weights, quota - levels)
    reaches_quota = first_end < len(cum_weights)
    first_end = np.where(reaches_quota, first_end, 0)
    exit_levels = np.where(
        reaches_quota,
        cum_weights[-1] - cum_weights[last_end[first_end]],
        levels + cum_weights[-1],
    )
    return exit_levels, np.where(reaches_quota, hops[first_end] + 1, 0)


def _extend_outcomes(outcomes: _Outcomes, weights: np.ndarray, quota: int) -> _Outcomes:
    """Return `outcomes` extended with subsequent rows that have the given `weights`."""
    cum_weights = weights.cumsum()
    # Each new row adds a threshold: the minimum entry level at which it closes the first group.
    thresholds = np.unique(np.maximum(quota - outcomes.weight - cum_weights, 0))
    thresholds = thresholds[thresholds < quota - outcomes.weight]
    levels, num_closed = _advance(
        np.append(thresholds + outcomes.weight, outcomes.level), cum_weights, quota
    )
    num_closed[len(thresholds) :] += outcomes.closed
    lower_bounds = np.append(thresholds, outcomes.lowest)
    is_changed = (np.diff(levels, prepend=-1) != 0) | (
        np.diff(num_closed, prepend=-1) != 0
    )
    weight = min(outcomes.weight + int(cum_weights[-1]), quota)
    return _Outcomes(
        weight, lower_bounds[is_changed], levels[is_changed], num_closed[is_changed]
    )


def _iter_run_segments(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bool]]:
    """Yield the start and end index of each run segment in `batch`, and whether it starts a run."""
    is_run_start = batch[_RUN_START_COLUMN].to_numpy(zero_copy_only=False)
    offsets = np.union1d([0, len(is_run_start)], np.flatnonzero(is_run_start))
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield start, end, is_run_start[start]


def _summarise_slices(
    batches: Iterable[pa.RecordBatch], names: list[str], quota: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each (key, slice) pair to one row containing its serialized `_Outcomes`."""
    empty_outcomes = _Outcomes(0, *[np.empty(0, np.int64)] * 3)

    def to_batch(slices: list[tuple[pa.RecordBatch, _Outcomes]]) -> pa.RecordBatch:
        serialized = pa.array([outcomes.to_bytes() for _, outcomes in slices])
        return pa.concat_batches([slice_key for slice_key, _ in slices]).append_column(
            "_outcomes", serialized
        )

    slices = []
    for batch in batches:
        weights = batch["_weight"].to_numpy()
        for start, end, is_run_start in _iter_run_segments(batch):
            if is_run_start:
                slices.append((batch.select(names).slice(start, 1), empty_outcomes))
            slice_key, prev_outcomes = slices[-1]
            slices[-1] = slice_key, _extend_outcomes(
                prev_outcomes, weights[start:end], quota
            )
        if len(slices) > 1:
            yield to_batch(slices[:-1])
            slices = slices[-1:]
    if slices:
        yield to_batch(slices)


def _propagate_entry_states(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Scan each key's slices in order, emitting the level and closed group count on entry to each."""
    level = num_closed = 0
    for batch in batches:
        entry_states = np.empty((2, batch.num_rows), np.int64)
        for row_index, row in enumerate(
            batch.select([_RUN_START_COLUMN, "_outcomes"]).to_pylist()
        ):
            if row[_RUN_START_COLUMN]:
                level = num_closed = 0
            entry_states[:, row_index] = level, num_closed
            level, newly_closed = _Outcomes.from_bytes(row["_outcomes"]).enter(level)
            num_closed += newly_closed
        yield pa.record_batch(
            [*batch.select(names).columns, *entry_states],
            [*names, *_ENTRY_STATE_COLUMNS],
        )


def _number(
    batches: Iterable[pa.RecordBatch], names: list[str], quota: int
) -> Iterator[pa.RecordBatch]:
    """Assign group numbers within each slice, starting from the entry state in its first row."""
    level = num_closed = 0
    for batch in batches:
        weights = batch["_weight"].to_numpy()
        group_no = np.empty(len(weights), np.int64)
        for start, end, is_run_start in _iter_run_segments(batch):
            if is_run_start:
                level, num_closed = (
                    batch[name][start].as_py() for name in _ENTRY_STATE_COLUMNS
                )
            cum_weights = weights[start:end].cumsum()
            next_end = np.searchsorted(cum_weights, cum_weights + quota).tolist()
            group_ends = []
            row_index = np.searchsorted(cum_weights, quota - level)
            while row_index < len(cum_weights):
                group_ends.append(row_index)
                row_index = next_end[row_index]
            group_no[start:end] = (
                num_closed
                + 1
                + np.searchsorted(group_ends, np.arange(len(cum_weights)))
            )
            level = (
                cum_weights[-1] - cum_weights[group_ends[-1]]
                if group_ends
                else level + cum_weights[-1]
            )
            num_closed += len(group_ends)
        numbered = batch.select(names).append_column("group_no", pa.array(group_no))
        yield numbered.filter(batch[_ENTRY_STATE_COLUMNS[0]].is_null())


def _sort_and_mark_runs(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Partition by `keys`, sort by `order` (nulls first), and flag the first row of each key."""
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1
    return df.withColumn(_RUN_START_COLUMN, is_first).sortWithinPartitions(*keys, order)


def with_quota_group(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    weight: str,
    quota: int,
    boundaries: SliceBoundaries | None = None,
) -> DataFrame:
    """Add a 1-based `group_no` per key. Each group ends with the row that brings it to `quota`.

    `order` must be unique within a key, and `weight` must be a non-negative integer column.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    capped_weight = least(col(weight).cast("bigint"), lit(quota))
    sliced = with_slice(df, [order], boundaries).withColumn("_weight", capped_weight)
    key_schema = sliced.select(*slice_keys).schema.toDDL()

    outcomes = _sort_and_mark_runs(
        sliced.select(*slice_keys, order, "_weight"), slice_keys, order
    ).mapInArrow(
        partial(_summarise_slices, names=slice_keys, quota=quota),
        f"{key_schema}, _outcomes BINARY",
    )
    entry_states = _sort_and_mark_runs(outcomes, keys, SLICE_COLUMN).mapInArrow(
        partial(_propagate_entry_states, names=slice_keys),
        ", ".join([key_schema, *(f"{name} BIGINT" for name in _ENTRY_STATE_COLUMNS)]),
    )
    unioned = sliced.unionByName(
        entry_states.withColumn("_weight", lit(0)), allowMissingColumns=True
    )
    return _sort_and_mark_runs(unioned, slice_keys, order).mapInArrow(
        partial(_number, names=df.columns, quota=quota),
        f"{df.schema.toDDL()}, group_no BIGINT",
    )
