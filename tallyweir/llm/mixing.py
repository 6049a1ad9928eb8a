"""Mix corpus sources to target weights using a hypergeometric splitting tree.

Each source's documents are assigned word offsets in a seeded random order, repeated for each epoch
until the source's target is reached. That range is split into fixed-size blocks, giving each source
an exact block quota. A tree of multivariate hypergeometric draws distributes the quotas across the
output shards. Each shard takes its own range of every source's permuted blocks and randomizes the
order of its documents.

Only one total per source is collected to the driver. Offsets come from cumulative sums within hash
buckets, so a source of any size is spread over many tasks. Buckets beyond a source's target are
pruned before the shuffle, so little more than the sampled text is shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyweir.llm.corpus import (
    row_hash,
    create_broadcast_table,
    make_temp_column_names,
    text_or_empty,
    salt_duplicate_rows,
    word_count,
)
from tallyweir.llm.kernels.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    splitmix64,
)
from tallyweir.llm.kernels.sampling import (
    sample_contingency_table,
    split_evenly,
    permute,
)
from tallyweir.operators.slices import get_rows_per_slice
from tallyweir.session import get_shuffle_parallelism
from tallyweir.shipping import ship_package
from tallyweir.storage import checkpoint_df

Source = str | None
Weights = Mapping[Source, float]

# The source-by-shard quota matrix is broadcast, so both limits are enforced.
MAX_SOURCES = 100_000
MAX_QUOTAS = 2**25

_MIN_SHARDS = 64
_WORDS_PER_SHARD = 2**25
_SOURCES_SCHEMA = "name STRING, number BIGINT, source_size BIGINT, target DOUBLE"


class MixConfig(NamedTuple):
    """Configuration for a corpus mix.

    `weights` maps sources to weights, or is a function that builds that mapping from the sorted
    sources (null last). Sources without a weight are excluded. The mix targets `share` times the
    corpus word count and includes each document at most `max_epochs` times. `shards` defaults to
    one per 32 million words, with a minimum of 64.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    share: float = 1.0
    max_epochs: int = 3
    shards: int | None = None
    block_words: int = 1024
    seed: int = 0


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that weights the sorted sources by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, float]:
    """Allocate word targets by weight, redistributing any excess over a source's epoch limit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = config.weights(sources) if callable(config.weights) else config.weights
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sources if weights.get(source)
    }
    words_left = Fraction(config.share) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sources, 0.0)
    # Sources reach their epoch limit in this order, so one pass redistributes all the excess.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            words_left * active_weights[source] / weight_left,
            config.max_epochs * sizes[source],
        )
        targets[source], words_left, weight_left = (
            float(target),
            words_left - target,
            weight_left - active_weights[source],
        )
    return targets


def _has_skewed_bucket(buckets: DataFrame) -> bool:
    """Check whether a bucket far exceeds its share of a source's rows, indicating duplicates."""
    spark = buckets.sparkSession
    excess = F.max("rows") - F.sum("rows") / get_shuffle_parallelism(spark)
    skew_by_source = buckets.groupBy("source").agg(excess.alias("excess"))
    return not skew_by_source.filter(
        col("excess") > get_rows_per_slice(spark)
    ).isEmpty()


def _compute_source_sizes(buckets: DataFrame) -> dict[Source, int]:
    totals = buckets.groupBy("source").agg(F.sum("words")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have {MAX_SOURCES} sources; put small ones together first"
        )
    return dict(totals)


def _compute_shard_quotas(targets: Sequence[float], config: MixConfig) -> np.ndarray:
    """Return the number of blocks each source contributes to each shard."""
    num_shards = config.shards or max(
        _MIN_SHARDS, math.ceil(sum(targets) / _WORDS_PER_SHARD)
    )
    if len(targets) * num_shards > MAX_QUOTAS:
        raise ValueError(
            f"{len(targets)} sources allow {MAX_QUOTAS // len(targets)} shards"
        )
    quotas = np.array(
        [math.ceil(target / config.block_words) for target in targets], np.int64
    )
    return sample_contingency_table(
        quotas,
        split_evenly(quotas.sum(), num_shards),
        np.random.default_rng(config.seed),
    )


def _make_shard_assigner(
    spark: SparkSession, quotas: np.ndarray, seed: int
) -> Callable[[Column, Column], Column]:
    """Return a UDF that maps a source id and a list of its blocks to shard ids."""
    ship_package(spark)
    num_shards = quotas.shape[1]
    broadcast_bounds = spark.sparkContext.broadcast(lengths_to_offsets(quotas.ravel()))

    def assign_shards(source_ids: pa.Array, block_lists: pa.Array) -> pa.Array:
        bounds, (offsets, blocks) = broadcast_bounds.value, flatten_lists(block_lists)
        source = source_ids.to_numpy()[get_parent_indices(offsets)]
        start = bounds[source * num_shards]
        end = bounds[(source + 1) * num_shards]
        permuted = start + permute(
            blocks.to_numpy(), end - start, splitmix64(source) ^ seed
        )
        shard = (np.searchsorted(bounds, permuted, side="right") - 1) % num_shards
        return to_list_array(offsets, shard.astype(np.int32))

    # Mark the UDF nondeterministic, or Spark evaluates it a second time to filter out empty lists.
    return arrow_udf(assign_shards, "ARRAY<INT>").asNondeterministic()


def _prune_buckets(
    docs: DataFrame, bucket_offsets: DataFrame, bucket_col: str, metadata_col: str
) -> DataFrame:
    """Keep rows whose bucket starts before its source's target. Broadcasts one row per source."""
    [last_col] = make_temp_column_names(docs, "last")
    within_target = bucket_offsets.filter(
        f"{metadata_col}.opening < {metadata_col}.target"
    ).groupBy(f"{metadata_col}.number")
    last_buckets = broadcast(
        within_target.agg(F.max(bucket_col).alias(last_col)).select(last_col)
    )
    join_condition = f"{bucket_col}.source <=> {last_col}.source AND {bucket_col}.range <= {last_col}.range"
    return docs.join(last_buckets, expr(join_condition), "left_semi")


def _place(
    docs: DataFrame, config: MixConfig, output_col: str, *, keep_all: bool
) -> tuple[DataFrame, int]:
    """Return `docs` with their shard placement in the struct `output_col`, and the shard count.

    Unless `keep_all` is set, documents that are not sampled may be dropped.
    """
    if config.share < 0 or config.max_epochs < 1 or config.block_words < 1:
        raise ValueError(f"not a usable recipe: {config}")
    spark = docs.sparkSession
    hash_col, size_col, bucket_col, metadata_col, midpoint_col = make_temp_column_names(
        docs, "ticket", "size", "bucket", "axis", "middle"
    )
    # Buckets are ranges of the row hash, so the bucket count does not affect document order.
    hash_range = shiftright(
        hash_col, 64 - get_shuffle_parallelism(spark).bit_length() - 1
    )
    bucket_key = struct(col("source").alias("source"), hash_range.alias("range"))

    def assign_buckets(hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
        df = hashed.withColumns(
            {size_col: word_count(text_or_empty()), bucket_col: bucket_key}
        )
        totals = df.groupBy(bucket_col).agg(
            F.sum(size_col).alias("words"), count("*").alias("rows")
        )
        return df, checkpoint_df(totals.select("*", f"{bucket_col}.*"))

    hashed = docs.withColumn(hash_col, row_hash(docs, config.seed))
    bucketed, buckets = assign_buckets(hashed)
    if _has_skewed_bucket(buckets):
        bucketed, buckets = assign_buckets(salt_duplicate_rows(hashed, hash_col))

    sizes = _compute_source_sizes(buckets)
    targets = compute_source_targets(sizes, config)
    quotas = _compute_shard_quotas(list(targets.values()), config)
    source_rows = [
        {
            "name": name,
            "number": source_id,
            "source_size": sizes[name],
            "target": targets[name],
        }
        for source_id, name in enumerate(targets)
    ]
    sources = create_broadcast_table(spark, source_rows, _SOURCES_SCHEMA)
    start_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("words")
    bucket_offsets = buckets.join(sources, expr("source <=> name")).select(
        bucket_col,
        struct("number", "source_size", "target", start_offset.alias("opening")).alias(
            metadata_col
        ),
    )
    if not keep_all:
        bucketed = _prune_buckets(bucketed, bucket_offsets, bucket_col, metadata_col)

    cumulative_window = (
        Window.partitionBy(bucket_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    metadata = col(metadata_col)
    with_midpoints = bucketed.join(
        bucket_offsets.hint("shuffle_hash"), bucket_col
    ).withColumn(
        midpoint_col,
        metadata.opening + F.sum(size_col).over(cumulative_window) - col(size_col) / 2,
    )
    epochs = sequence(lit(0), lit(config.max_epochs - 1))
    midpoints = transform(
        epochs, lambda epoch: col(midpoint_col) + epoch * metadata.source_size
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < metadata.target) & (col(size_col) > 0)
    )
    blocks = transform(sampled, lambda offset: floor(offset / config.block_words))
    placement = struct(
        col(size_col).alias("size"),
        metadata.source_size.alias("source_size"),
        metadata.target.alias("target"),
        _make_shard_assigner(spark, quotas, config.seed)(metadata.number, blocks).alias(
            "shards"
        ),
        xxhash64(hash_col, midpoint_col).alias("ticket"),
    )
    assigned = with_midpoints.withColumn(output_col, placement).drop(
        hash_col, size_col, bucket_col, metadata_col, midpoint_col
    )
    return assigned, quotas.shape[1]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return every document with its sampling plan. `docs` must have a `source` column.

    Adds `size` and `source_size` (in words), `target` (the source's word target), `taken` (words
    sampled) and `shards` (the shard of each copy). Documents are never split, so a source misses
    its target by at most half a document, and its documents' copy counts differ by at most one.

    A null source is treated like any other. Documents without words are never sampled. Duplicate
    rows count separately. The result depends on the rows and the seed, but not on partitioning.
    """
    [placement_col] = make_temp_column_names(docs, "placement")
    assigned, _ = _place(docs, config, placement_col, keep_all=True)
    placement = col(placement_col)
    return assigned.withColumns(
        {
            "size": placement.size,
            "source_size": placement.source_size,
            "target": placement.target,
            "taken": placement.size * size(placement.shards),
            "shards": placement.shards,
        }
    ).drop(placement_col)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix described by `plan_mix`: one row per sampled copy, with the columns of `docs`.

    Each partition is one shard in random order, so a plain write produces one file per shard.
    """
    placement_col, epoch_col, shard_col = make_temp_column_names(
        docs, "placement", "epoch", "shard"
    )
    assigned, num_shards = _place(docs, config, placement_col, keep_all=False)
    return (
        assigned.select(
            "*", posexplode(f"{placement_col}.shards").alias(epoch_col, shard_col)
        )
        .withColumn(placement_col, xxhash64(f"{placement_col}.ticket", epoch_col))
        .repartitionById(num_shards, col(shard_col))
        .sortWithinPartitions(placement_col)
        .drop(placement_col, epoch_col, shard_col)
    )
