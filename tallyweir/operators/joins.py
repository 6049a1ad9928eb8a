"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from tallyweir.operators.folds import Folds, with_partial_aggregates, max_fold
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import get_max_slices, get_rows_per_slice
from tallyweir.storage import checkpoint_df

# The hot key list is broadcast, so its size is capped. Keys beyond the cap are joined without
# salting, and each accounts for at most 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000
# Broadcast threshold for a `Lookup`, measured by its size when serialized as JSON.
MAX_BROADCAST_BYTES = 64 * 1024**2


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hottest keys with their salt bucket count (`_parts`) and `_left_is_larger` flag."""
    rows_per_bucket = get_rows_per_slice(left.sparkSession)
    max_buckets = get_max_slices(left.sparkSession)
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).unionByName(
        right.select(*keys, lit(False).alias("_is_left"))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            expr("count_if(_is_left) AS _left"),
            expr("count_if(NOT _is_left) AS _right"),
        )
        .withColumn("_work", expr("double(greatest(_left, 1)) * greatest(_right, 1)"))
        .filter(col("_work") > rows_per_bucket)
        .orderBy(desc("_work"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"int(least(ceil(_work / {rows_per_bucket}), {max_buckets})) AS _parts",
            "_left >= _right AS _left_is_larger",
        )
    )


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], is_split: Column
) -> DataFrame:
    """Assign each hot-key row to one salt bucket if `is_split`, otherwise replicate it to all."""
    # The partition id spreads exact duplicates. Unlike a random salt, it is stable across retries.
    row_salt = pmod(F.hash(*df.columns, spark_partition_id()), "_parts")
    salts = (
        when(isnull("_parts"), array(lit(0)))
        .when(is_split, array(row_salt))
        .otherwise(expr("sequence(0, _parts - 1)"))
    )
    joined = df.join(broadcast(hot_keys), list(keys), "left")
    return joined.select(*df.columns, explode(salts).alias("_salt"))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join like `DataFrame.join`, salting hot keys to distribute them across tasks.

    Adaptive query execution only detects skew in input sizes, and misses it entirely when an input
    comes directly from an aggregation. This join also handles keys that are skewed in the output.
    `how` must be `inner`, `left`, `left_semi` or `left_anti`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot_keys = _find_hot_keys(left, right, keys)
    split_left = col("_left_is_larger") if how == "inner" else lit(True)
    return (
        _add_salt(left, hot_keys, keys, split_left)
        .join(_add_salt(right, hot_keys, keys, ~split_left), [*keys, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """The smaller side of a join, checkpointed and measured to choose a join strategy.

    A small table is broadcast to avoid shuffling the other side. Larger tables use a salted join.
    """

    def __init__(
        self, df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self.rows = checkpoint_df(df)
        [[size_bytes]] = self.rows.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).collect()
        self.is_empty = size_bytes is None
        self._is_small = self.is_empty or size_bytes <= max_broadcast_bytes

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `df` (left side) to this lookup table (right side)."""
        if self._is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return salted_join(df, self.rows, keys, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], folds: Folds, spread_by: str
) -> DataFrame:
    """Aggregate `folds` per key and join the results back to each row. Keys must not be null.

    Unlike a window partitioned by key, this splits hot keys by salting on the hash of `spread_by`.
    """
    salt = pmod(F.hash(spread_by), lit(get_max_slices(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    join_keys = [*keys, "_salt"]
    agg_exprs = [agg.combine(name).alias(name) for name, agg in folds.items()]
    aggregates = (
        with_partial_aggregates(salted, folds)
        .groupBy(*keys)
        .agg(collect_set("_salt").alias("_salt"), *agg_exprs)
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(aggregates, join_keys).select(*df.columns, *folds)


def anti_join(df: DataFrame, exclusions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows whose key occurs in `exclusions`."""
    unmatched = Lookup(exclusions.select(*keys).distinct()).join(df, keys, "left_anti")
    return unmatched.select(*df.columns)


def anti_join_as_of(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Drop the rows whose key occurs in `exclusions` at a strictly earlier `time`."""
    earliest_exclusions = Lookup(
        exclusions.groupBy(*keys).agg(F.min(time).alias("_listed_at"))
    )
    return (
        earliest_exclusions.join(df, keys, "left")
        .filter(isnull("_listed_at") | (col("_listed_at") >= col(time)))
        .select(*df.columns)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `value_cols` from the latest matching right row at or before each left row's `time`.

    Ties on `time` are broken by the greatest `value_cols`. Unmatched rows get nulls. To avoid join
    fan-out, both sides are unioned and sorted, and the latest right row is forward-filled.
    """
    versions = right.dropna(subset=list(keys)).select(
        *keys,
        time,
        lit(False).alias("_is_left"),
        struct(time, *value_cols).alias("_version"),
    )
    unioned = left.withColumn("_is_left", lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    # The id is only a tiebreaker, so that slice boundaries can fall between rows with the same
    # timestamp, including exact duplicates.
    indexed = checkpoint_df(unioned.withColumn("_tie", monotonically_increasing_id()))
    filled = with_running_aggregates(
        indexed, keys, [time, "_is_left", "_tie"], {"_version": max_fold("_version")}
    )
    return filled.filter("_is_left").select(
        *left.columns, *(f"_version.{name}" for name in value_cols)
    )
