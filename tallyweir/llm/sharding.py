"""Shuffles rows uniformly into shards of exact sizes using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008): sample how many rows each input
partition sends to each receiver, permute each partition, assign consecutive rows according to those
counts, and permute the rows within each receiver.

Input partitions (`part`) are hash buckets rather than Spark partitions, so routing is deterministic
across task retries. Receivers are ranges of slots within a shard. Large partitions and receivers
are permuted in slices to bound the work per task. Rows are processed by built-in functions only.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from tallyweir.llm.corpus import (
    get_quoted_columns,
    row_hash,
    create_broadcast_table,
    make_temp_column_names,
    salt_duplicate_rows,
)
from tallyweir.llm.kernels.arrays import lengths_to_offsets
from tallyweir.llm.kernels.sampling import sample_contingency_table, split_evenly
from tallyweir.operators.folds import count
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import MAX_SLICES, get_rows_per_slice

# The matrix is broadcast. These limits keep it below 64 MB.
MAX_PARTITIONS = 2048
MAX_SHARDS = 65_536
_MAX_CELLS = MAX_PARTITIONS**2


def _count_partition_rows(hashed_df: DataFrame, num_shards: int) -> np.ndarray:
    """Count rows per hash partition. The partition count is a power of two near sqrt(row count)."""
    counts = np.zeros(MAX_PARTITIONS, np.int64)
    for bucket, num_rows in (
        hashed_df.groupBy(pmod("ticket", lit(MAX_PARTITIONS))).count().collect()
    ):
        counts[bucket] = num_rows
    target_partitions = max(
        1, min(math.isqrt(counts.sum()), MAX_PARTITIONS, _MAX_CELLS // num_shards)
    )
    return counts.reshape(-1, 2 ** (target_partitions.bit_length() - 1)).sum(axis=0)


def _with_shuffled_rank(
    df: DataFrame, group_col: str, order: list[str], max_group_size: int, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the 1-based rank within `group_col`. `order` must start with a hash column."""
    num_slices = min(
        math.ceil(max_group_size / get_rows_per_slice(df.sparkSession)), MAX_SLICES
    )
    boundaries = [[2**64 * i // num_slices - 2**63] for i in range(1, num_slices)]
    return with_running_aggregates(
        df, [group_col], order, {rank_col: count()}, cuts=boundaries
    )


def _assign_destination(ranked_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Add `receiver` by binary search for each row's rank in its partition's cumulative counts."""
    cumulative_counts = [
        {"part": part, "ends": ends}
        for part, ends in enumerate(matrix.cumsum(1).tolist())
    ]
    lookup_df = create_broadcast_table(
        ranked_df.sparkSession, cumulative_counts, "part BIGINT, ends ARRAY<BIGINT>"
    )
    routed_df = ranked_df.join(lookup_df, "part").withColumn("receiver", lit(0))
    for bit in reversed(range((matrix.shape[1] - 1).bit_length())):
        candidate_expr = f"receiver + {2**bit}"
        step_expr = (
            f"if(get(ends, {candidate_expr} - 1) < rank, {candidate_expr}, receiver)"
        )
        routed_df = routed_df.withColumn("receiver", expr(step_expr))
    return routed_df.drop("ends")


def shard_rows(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a 0-based `shard` id and `slot`, the row's contiguous 0-based position in that shard.

    Shard row counts differ by at most one, and every such assignment is equally likely. With fewer
    rows than shards, the trailing shards are empty. Nulls and text length get no special treatment,
    and each duplicate row gets its own slot. The result depends on the rows and the seed, but not
    on the input partitioning.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {num_shards}"
        )
    spark = df.sparkSession
    row_struct = struct(*get_quoted_columns(df))
    hashed_df = df.select(row_struct.alias("row"), row_hash(df, seed).alias("ticket"))
    partition_sizes = _count_partition_rows(hashed_df, num_shards)
    if partition_sizes.max() > get_rows_per_slice(spark) + 2 * np.median(
        partition_sizes
    ):
        hashed_df = salt_duplicate_rows(hashed_df, "ticket")
        partition_sizes = _count_partition_rows(hashed_df, num_shards)

    ranges_per_shard = math.ceil(len(partition_sizes) / num_shards)
    range_sizes = [
        split_evenly(size, ranges_per_shard)
        for size in split_evenly(partition_sizes.sum(), num_shards)
    ]
    matrix = sample_contingency_table(
        partition_sizes, np.concatenate(range_sizes), np.random.default_rng(seed)
    )
    receivers = [
        {
            "receiver": shard * ranges_per_shard + i,
            "shard": shard,
            "first_slot": first_slot,
        }
        for shard, sizes in enumerate(range_sizes)
        for i, first_slot in enumerate(lengths_to_offsets(sizes)[:-1].tolist())
    ]

    partitioned_df = hashed_df.withColumn(
        "part", pmod("ticket", lit(len(partition_sizes)))
    )
    ranked_df = _with_shuffled_rank(
        partitioned_df, "part", ["ticket"], partition_sizes.max(), "rank"
    )
    routed_df = _assign_destination(ranked_df, matrix).withColumn(
        "ticket", xxhash64("ticket", "rank")
    )
    shuffled_df = _with_shuffled_rank(
        routed_df, "receiver", ["ticket", "part", "rank"], range_sizes[0][0], "place"
    )

    shard_col, slot_col = make_temp_column_names(df, "shard", "slot")
    receivers_df = create_broadcast_table(
        spark, receivers, "receiver INT, shard INT, first_slot BIGINT"
    )
    return (
        shuffled_df.join(receivers_df, "receiver")
        .selectExpr(
            "row.*", f"shard AS {shard_col}", f"first_slot + place - 1 AS {slot_col}"
        )
        .withColumns({"shard": col(shard_col), "slot": col(slot_col)})
        .drop(shard_col, slot_col)
    )


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Shard `df` into a new Parquet directory partitioned by `shard`, each file sorted by `slot`."""
    sharded_df = shard_rows(df, num_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
