"""Count windows: consecutive fixed-size groups of rows per key, which may span micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    element_at,
    expr,
    inline,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import micros, micros_between
from tallyweir.operators.folds import Folds, count, fold, max_fold, members
from tallyweir.operators.ranking import top_n_per_group
from tallyweir.operators.running import group_no, with_running_aggregates
from tallyweir.sources.delimited import Layout
from tallyweir.sources.feeds import Feed, create_empty_records
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.carried import union_with_state
from tallyweir.streaming.keyed import (
    advanced,
    split_rows_and_states,
    union_rows_and_states,
    read_states,
    get_state_bucket_count,
)
from tallyweir.streaming.native import NativeStreamingJob
from tallyweir.streaming.ordered import BY_SEQ, OrderedBatch


def _advance(
    before: tuple | None, summaries: Sequence[tuple], size: int, columns: Sequence[str]
) -> tuple[tuple, list[tuple]]:
    """Update a key's row count and incomplete group, and emit its previous state, if any."""
    row_count, *buffers = before or (0, *([] for _ in columns))
    seq_index = 1 + columns.index("seq")
    counts, *tails = zip(*sorted(summaries, key=lambda summary: summary[seq_index][0]))
    row_count += sum(counts)
    new_buffers = []
    for values, new_chunks in zip(buffers, tails):
        values = [*values, *np.concatenate(new_chunks).tolist()]
        new_buffers.append(values[len(values) - row_count % size :])
    return (row_count, *new_buffers), [before] if before else []


def _convert_timestamps(
    df: DataFrame, reference_df: DataFrame, convert: Callable[[str], Column]
) -> DataFrame:
    """Convert columns that are timestamps in `reference_df`; pandas would get them in local time."""
    return df.withColumns(
        {
            name: convert(name)
            for name, dtype in reference_df.dtypes
            if dtype == "timestamp"
        }
    )


@dataclass(frozen=True)
class CountWindowAggregator:
    """Splits each key's rows into consecutive groups of `size` and aggregates the complete ones.

    Spark's state store holds each key's running row count (`position`) and the columns of its
    incomplete group as arrays. It receives one summary per key and delivery. The rows themselves
    bypass the state store and are numbered in slices, which spreads a hot key over many tasks.

    `select` filters the valid records and projects the keys, `seq`, numbers and timestamps.
    """

    layout: Layout
    select: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    size: int
    folds: Folds

    def start(
        self,
        spark: SparkSession,
        feed: Feed,
        output: str,
        publish: Callable[[Batch, DataFrame], None],
        every: timedelta | None,
    ) -> list[StreamingQuery]:
        """Call `publish` with the keys, 1-based `batch_no` and aggregates of completed groups."""
        if self.size < 1:
            raise ValueError("a group holds at least one row")
        num_buckets = get_state_bucket_count(spark)
        job = NativeStreamingJob(
            spark, output, every, size=self.size, buckets=num_buckets
        )
        log_schema = self._entries(create_empty_records(spark, self.layout)).schema
        log_df = job.admitted(
            feed,
            self.layout,
            BY_SEQ,
            lambda batch: self._entries(batch.rows),
            log_schema,
        )

        summaries_df = log_df.where("seq IS NULL").select(*self.keys, "_summary.*")
        state_schema = summaries_df.drop(*self.keys).schema
        update_state = partial(_advance, size=self.size, columns=state_schema.names[1:])
        state_df = advanced(
            summaries_df,
            self.keys,
            update_state,
            state_schema.toDDL(),
            state_schema.toDDL(),
            num_buckets,
        )
        combined_df = union_rows_and_states(
            log_df.where("seq IS NOT NULL").drop("_summary"), state_df
        )
        return job.each_batch(
            combined_df,
            lambda batch: publish(batch, self._full(*split_rows_and_states(batch))),
        )

    def _entries(self, records_df: DataFrame) -> DataFrame:
        """Return the selected rows plus a summary per key: its row count and last `size` rows."""
        df = self.select(records_df)
        columns = df.drop(*self.keys).columns
        numeric_df = _convert_timestamps(df, df, unix_micros)
        latest_df = top_n_per_group(numeric_df, self.keys, [desc("seq")], self.size)
        tails_df = fold(
            latest_df,
            self.keys,
            {"_tail": members("seq", *sorted({*columns} - {"seq"}))},
        )
        summary = struct(
            "position", *(col(f"_tail.{name}").alias(name) for name in columns)
        )
        summaries_df = tails_df.join(
            fold(df, self.keys, {"position": count()}), list(self.keys)
        )
        return df.unionByName(
            summaries_df.select(*self.keys, summary.alias("_summary")), True
        )

    def _full(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        columns = df.drop(*self.keys).columns
        numbered_df = with_running_aggregates(
            df, self.keys, ["seq"], {"position": count()}, earlier=state_df
        )
        buffered_df = state_df.select(
            *self.keys, "position", inline(arrays_zip(*columns))
        )
        combined_df = numbered_df.unionByName(
            _convert_timestamps(buffered_df, df, timestamp_micros)
        )
        assigned_df = combined_df.withColumn(
            "batch_no", group_no("position", self.size)
        )
        groups_df = fold(
            assigned_df, [*self.keys, "batch_no"], {"_rows": count(), **self.folds}
        )
        return groups_df.where(col("_rows") == self.size).drop("_rows")


def read_incomplete_groups(spark: SparkSession, output: str) -> DataFrame:
    """Read incomplete groups from a `CountWindowAggregator` job's state, without modifying it."""
    return read_states(spark, f"{output}/checkpoints/results").where("size(seq) > 0")


def group_by_count_or_timeout(
    batch: OrderedBatch,
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    idle_timeout: timedelta,
    columns: Sequence[str],
) -> DataFrame:
    """Group each key's rows in arrival order, closing a group at `size` rows or on timeout.

    Like `CountWindowAggregator`, but a gap longer than `idle_timeout` also closes a group.
    Returns the keys and `members`. State is kept only for keys with an incomplete group.
    """
    order = batch.order
    pending_df = union_with_state(
        batch, "unfinished", df.select(*keys, *order, *columns)
    )
    preceding_aggs = {"_before": count(), "_previous": max_fold("arrived_at")}
    numbered_df = batch.cached(
        with_running_aggregates(
            pending_df, keys, order, preceding_aggs, inclusive=False, cuts=batch.cuts
        ).fillna(0, "_before")
    )
    is_new_session = micros_between("_previous", "arrived_at") > micros(idle_timeout)
    session_aggs = {
        "_spell": max_fold(when(is_new_session, col("_before")).otherwise(0))
    }
    assigned_df = with_running_aggregates(
        numbered_df, keys, order, session_aggs, cuts=batch.cuts
    ).withColumn("_group", expr(f"_before - (_before - _spell) % {size}"))
    groups_df = batch.cached(
        fold(
            assigned_df, [*keys, "_group"], {"members": members(*order, *columns)}
        ).drop("_group")
    )
    idle_micros = micros_between(element_at("members", -1)["arrived_at"], batch.clock)
    is_closed = (F.size("members") == size) | (idle_micros > micros(idle_timeout))
    batch.keep(
        "unfinished", groups_df.where(~is_closed).select(*keys, inline("members"))
    )
    return groups_df.where(is_closed)
