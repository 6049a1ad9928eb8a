"""Per-key state in Spark's state store, for rows that are already aggregated by key.

Even a hot key has only one row per delivery or window here, so one task per key is not a
bottleneck. A micro-batch reads and writes state only for the keys, or buckets of keys, that it
touches.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyweir.shipping import ship_package
from tallyweir.streaming.batches import Batch

# Maps a key's state (initially None) and its new summaries to its next state and output rows.
# A summary is a tuple of the non-key columns.
StateUpdateFunc = Callable[
    [tuple | None, Sequence[tuple]], tuple[tuple, Sequence[tuple]]
]

# Session config for the number of buckets that a job's keys are hashed into. Fewer buckets make
# large deliveries cheaper; more buckets make small deliveries cheaper.
STATE_BUCKETS = "spark.tallyweir.stateBuckets"

_STATE_COLUMN = "_state"


def get_state_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for `advanced`. It must not change while a job's state exists."""
    return int(spark.conf.get(STATE_BUCKETS, "4096"))


def advanced(
    summaries: DataFrame,
    keys: Sequence[str],
    update_state: StateUpdateFunc,
    state: str,
    output: str,
    buckets: int,
) -> DataFrame:
    """Apply `update_state` per key and stream its output rows along with the `keys`.

    `state` and `output` are DDL schemas. Passing a group to pandas takes milliseconds regardless of
    how small it is, so the keys (strings or integers) are hashed into `buckets` groups. Each group
    is stored as one array per key column and state column.
    """
    ship_package(summaries.sparkSession)
    key_ddl = summaries.select(*keys).schema.toDDL()
    columns = summaries.drop(*keys).columns
    output_schema = StructType.fromDDL(f"{key_ddl}, {output}")
    entry_schema = StructType.fromDDL(f"{key_ddl}, {state}")
    state_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in entry_schema]
    )
    output_columns = pd.Index(output_schema.names)
    num_keys = len(keys)

    def update_bucket(
        group_key: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        is_null = dict(zip(keys, group_key[1:]))
        summaries_by_key = defaultdict(list)
        for pdf in pdfs:
            row_keys = zip(
                *(repeat(None) if is_null[key] else pdf[key].tolist() for key in keys)
            )
            for row_key, summary in zip(
                row_keys, zip(*(pdf[name].tolist() for name in columns))
            ):
                summaries_by_key[row_key].append(summary)

        saved, rows = group_state.getOption or (), []
        states = dict(zip(zip(*saved[:num_keys]), zip(*saved[num_keys:])))
        for row_key, key_summaries in summaries_by_key.items():
            states[row_key], results = update_state(states.get(row_key), key_summaries)
            rows += [(*row_key, *result) for result in results]
        group_state.update(tuple(map(list, (*zip(*states), *zip(*states.values())))))
        if rows:
            yield pd.DataFrame(rows, columns=output_columns, dtype=object)

    # Group null keys separately: pandas loses precision on large integers in columns with nulls.
    group_columns = {
        "_bucket": pmod(xxhash64(*keys), lit(buckets)),
        **{f"_lacks_{key}": isnull(key) for key in keys},
    }
    grouped = summaries.withColumns(group_columns).groupBy(*group_columns)
    return grouped.applyInPandasWithState(
        update_bucket,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def read_states(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each key and its state from the `checkpoint` of a stream that uses `advanced`."""
    bucket_states = (
        spark.read.format("statestore").load(checkpoint).select("value.groupState.*")
    )
    return bucket_states.select(inline(arrays_zip(*bucket_states.columns)))


def union_rows_and_states(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Union `rows`, which are not grouped by key, and their keys' `states` into one stream."""
    return rows.unionByName(
        states.select(struct("*").alias(_STATE_COLUMN)), allowMissingColumns=True
    )


def split_rows_and_states(batch: Batch) -> tuple[DataFrame, DataFrame]:
    """Split a `union_rows_and_states` micro-batch into rows and states, computing it only once."""
    combined = batch.measured(batch.rows)
    is_row = isnull(_STATE_COLUMN)
    return combined.where(is_row).drop(_STATE_COLUMN), combined.where(~is_row).select(
        f"{_STATE_COLUMN}.*"
    )


class _WindowLagProcessor(StatefulProcessor):
    """Stores numeric columns of each key's latest window and adds them to its next as `prev_*`."""

    def __init__(self, columns: Sequence[str]) -> None:
        self._columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = ", ".join(f"{name} DOUBLE" for name in self._columns)
        self._last = handle.getValueState("last", schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        windows = pd.concat(rows).sort_values("window_start", ignore_index=True)
        values = windows[self._columns].astype("float64")
        previous = values.shift()
        if (last := self._last.get()) is not None:
            previous.iloc[0] = list(last)
        self._last.update(tuple(values.iloc[-1].tolist()))
        yield windows.join(previous.add_prefix("prev_"))


def with_lag_columns(
    windows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `prev_<column>` as a double to a stream of closed windows, like a streaming `lag`."""
    ship_package(windows.sparkSession)
    # Pass timestamps as epoch microseconds, because pandas would receive ambiguous local times.
    numeric = windows.withColumn("window_start", unix_micros("window_start"))
    schema = ", ".join(
        [numeric.schema.toDDL(), *(f"prev_{name} DOUBLE" for name in columns)]
    )
    lagged = numeric.groupBy(*keys).transformWithStateInPandas(
        _WindowLagProcessor(columns), schema, outputMode="Append", timeMode="None"
    )
    return lagged.withColumn("window_start", timestamp_micros("window_start"))
