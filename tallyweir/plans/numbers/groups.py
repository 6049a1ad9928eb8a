"""Per-key tumbling count windows, which may span micro-batches.

Sums are exact; a sum that overflows BIGINT is null.
"""

import operator
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.functions.clock import SECOND
from tallyweir.functions.text import format_tuple
from tallyweir.operators.folds import Folds, max_fold, members, min_fold, total
from tallyweir.sinks.logs import read_csv_log, read_log
from tallyweir.sources.feeds import Feed
from tallyweir.sources.layouts import KEYED_NUMBER_LAYOUT
from tallyweir.storage import new_scratch_path
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.groups import (
    CountWindowAggregator,
    group_by_count_or_timeout,
    read_incomplete_groups,
)
from tallyweir.streaming.ordered import BY_ARRIVAL, OrderedBatch, start_ordered

Reducer = Callable[[Column, Column], Column]

REDUCERS: Mapping[str, Reducer] = {"add": operator.add, "max": greatest}

_KEY = ["key_id"]
_MEMBER_AGGS = {"members": members("seq", "value")}
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"
_SUM_LINE_SCHEMA = (
    "key_id BIGINT, batch_no BIGINT, first_seq BIGINT, last_seq BIGINT, total BIGINT"
)
_REDUCE_LINE_SCHEMA = "reducer STRING, key_id BIGINT, batch_no BIGINT, folded BIGINT"


def _reduce_members(reducer: Reducer) -> Column:
    """Reduce a group's values left to right, as decimals so intermediate results can exceed 64 bits."""
    values = col("members.value").cast(f"array<{_WIDE_DECIMAL_TYPE}>")
    remaining_values = F.slice(values, 2, F.size("members"))
    result = aggregate(
        remaining_values,
        values[0],
        lambda acc, value: reducer(acc, value).cast(_WIDE_DECIMAL_TYPE),
    )
    return result.try_cast("bigint")


def _seq_bounds() -> list[Column]:
    bound_indices = {"first_seq": 1, "last_seq": -1}
    return [
        element_at("members.seq", index).alias(name)
        for name, index in bound_indices.items()
    ]


def _total() -> Column:
    return _reduce_members(operator.add).alias("total")


def _build_count_groups(size: int, folds: Folds) -> CountWindowAggregator:
    return CountWindowAggregator(
        KEYED_NUMBER_LAYOUT, lambda df: df.drop("arrived_at"), _KEY, size, folds
    )


def start_group_sums(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: int = 10,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Write `key_id,batch_no,first_seq,last_seq,total` for each complete group to `lines`."""
    sum_aggs = {
        "first_seq": min_fold("seq"),
        "last_seq": max_fold("seq"),
        "total": total(col("value").cast(_WIDE_DECIMAL_TYPE)),
    }

    def write_groups(batch: Batch, groups_df: DataFrame) -> None:
        sums_df = groups_df.withColumn("total", col("total").try_cast("bigint"))
        batch.append_with("lines", sums_df.write.csv)

    return _build_count_groups(size, sum_aggs).start(
        spark, feed, output, write_groups, every
    )


def export_unfinished_groups(
    spark: SparkSession, job_output_path: str, output: str
) -> None:
    """Export each key's pending count and sum as Parquet, from the job state at `job_output_path`."""
    sum_expr = f"aggregate(value, CAST(0 AS {_WIDE_DECIMAL_TYPE}), (so_far, next) -> so_far + next)"
    pending_exprs = [
        "size(value) AS n_pending",
        f"try_cast({sum_expr} AS BIGINT) AS pending_total",
    ]
    read_incomplete_groups(spark, job_output_path).selectExpr(
        *_KEY, *pending_exprs
    ).write.parquet(output)


def start_group_lists(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: int = 10,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Write each complete group's values and sum to `groups`, and as text like `( 1 2 3,6)` to `lines`."""
    members_text = expr(
        "concat(' ', array_join(CAST(members.value AS ARRAY<STRING>), ' ')) AS members"
    )

    def write_groups(batch: Batch, groups_df: DataFrame) -> None:
        output_df = groups_df.select(*_KEY, "batch_no", members_text, _total())
        batch.append_both(
            "groups", "lines", output_df, format_tuple("members", "total")
        )

    return _build_count_groups(size, _MEMBER_AGGS).start(
        spark, feed, output, write_groups, every
    )


def start_group_folds(
    spark: SparkSession,
    feed: Feed,
    output: str,
    reducers: Mapping[str, Reducer] | None = None,
    size: int = 10,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Write `reducer,key_id,batch_no,folded` for each complete group and named reducer to `lines`.

    A reducer combines two columns. Values are reduced in order, so it need not be associative.
    The default reducer is addition.
    """
    result_structs = [
        struct(lit(name).alias("reducer"), _reduce_members(reducer).alias("folded"))
        for name, reducer in (reducers or {"add": operator.add}).items()
    ]

    def write_groups(batch: Batch, groups_df: DataFrame) -> None:
        reduced_df = groups_df.select("*", inline(array(*result_structs)))
        batch.append_with(
            "lines", reduced_df.select("reducer", *_KEY, "batch_no", "folded").write.csv
        )

    return _build_count_groups(size, _MEMBER_AGGS).start(
        spark, feed, output, write_groups, every
    )


def start_group_sums_with_timeout(
    spark: SparkSession,
    feed: Feed,
    output: str,
    size: int = 10,
    idle: timedelta = 2 * SECOND,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each group to `groups` once it is complete or its key is inactive for longer than `idle`.

    Inactivity is measured on the feed's clock, so a group can time out without a new record for its key.
    """
    close_reason = expr(f"if(size(members) = {size}, 'full', 'idle') AS reason")

    def process_batch(batch: OrderedBatch) -> None:
        groups_df = group_by_count_or_timeout(
            batch, batch.rows, _KEY, size, idle, ["value"]
        )
        sums_df = groups_df.select(
            *_KEY, *_seq_bounds(), F.size("members").alias("n"), _total(), close_reason
        )
        batch.append("groups", sums_df)

    return start_ordered(
        spark, feed, KEYED_NUMBER_LAYOUT, BY_ARRIVAL, output, process_batch, every
    )


def count_batch_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and last sequence number of each group of ten consecutive values per key."""
    output = replay(spark, data_dir, start_group_sums, "keyed_number_lines", by="seq")
    return read_csv_log(spark, f"{output}/lines", _SUM_LINE_SCHEMA).drop("first_seq")


def resumable_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-value group sums written by a job that was stopped halfway and restarted.

    Incomplete groups are restored from the job's state, and a failed run is retried three times.
    """
    output = replay(
        spark, data_dir, start_group_sums, "keyed_number_lines", by="seq", deliveries=2
    )
    return read_csv_log(spark, f"{output}/lines", _SUM_LINE_SCHEMA)


def saved_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-key count and sum of unpublished values in a stopped group-sum job's state."""
    job_output_path = replay(
        spark, data_dir, start_group_sums, "keyed_number_lines", by="seq", close=False
    )
    output = new_scratch_path(spark, "unfinished-groups")
    export_unfinished_groups(spark, job_output_path, output)
    return spark.read.parquet(output)


def count_batch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members and sum of each group of ten consecutive values per key."""
    output = replay(spark, data_dir, start_group_lists, "keyed_number_lines", by="seq")
    return read_log(spark, f"{output}/groups")


def count_batch_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every reducer in `REDUCERS` to each group of ten consecutive values per key."""
    start_job = partial(start_group_folds, reducers=REDUCERS)
    output = replay(spark, data_dir, start_job, "keyed_number_lines", by="seq")
    return read_csv_log(spark, f"{output}/lines", _REDUCE_LINE_SCHEMA)


def stream_count_batch_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum groups of ten values per key, flushing partial groups after a two-second idle timeout."""
    start_job = start_group_sums_with_timeout
    output = replay(
        spark, data_dir, start_job, "keyed_number_lines", by="arrived_at", deliveries=2
    )
    return read_log(spark, f"{output}/groups")
