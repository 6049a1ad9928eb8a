"""Near-duplicate detection using SimHash and a Gray-order hierarchical index.

Fingerprints within Hamming distance d match on at least one of any d + 1 disjoint sets of bits.
Distinct fingerprints are bucketed on that basis, and buckets that are too large for one task are
split recursively. Each task indexes its buckets, self-joins the index, and emits a spanning forest
instead of all pairs. Connectivity is fully preserved and no results are truncated.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
)

from tallyweir.llm.corpus import row_hash, make_temp_column_names
from tallyweir.llm.kernels.arrays import get_parent_indices
from tallyweir.llm.kernels.gray_index import find_spanning_edges
from tallyweir.llm.kernels.words import hash_shingles
from tallyweir.llm.tasks import apply_kernel, valid_text
from tallyweir.operators.components import connected_components
from tallyweir.operators.folds import min_fold
from tallyweir.operators.joins import Lookup, salted_join, with_group_aggregates
from tallyweir.shipping import ship_package
from tallyweir.storage import checkpoint_df

# A bucket with more distinct fingerprints than this is split.
BUCKET_ROWS = 2**16
MAX_DISTANCE = 16

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BUCKET_EXPR = "xxhash64(mask, fingerprint & mask)"


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    offsets, hashes = hash_shingles(texts, shingle_words)
    bin_offsets = 256 * get_parent_indices(offsets)
    hash_bytes = hashes.astype("<u8").view(np.uint8)
    histograms = (
        np.bincount(bin_offsets + hash_bytes[byte::8], minlength=256 * len(texts))
        for byte in range(8)
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in histograms]
    )
    is_set = 2 * bit_counts > np.diff(offsets)[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def simhash(spark: SparkSession, shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a BIGINT: the bits set in over half of its shingle hashes."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    kernel = partial(_compute_simhashes, shingle_words=shingle_words)
    return apply_kernel(spark, kernel, valid_text(), "BIGINT")


def _split(df: DataFrame, max_distance: int) -> DataFrame:
    """Add `masks`: `mask` ORed with each of `max_distance + 1` round-robin sets of `varying` bits."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    subset_bits = (
        f"filter({varying_bits}, (bit, nth) -> nth % {max_distance + 1} = part)"
    )
    extended_mask = (
        f"aggregate({subset_bits}, mask, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    return df.withColumn(
        "masks",
        expr(f"transform(sequence(0, {max_distance}), part -> {extended_mask})"),
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return `bucket` and `fingerprint` so every near-duplicate pair shares a size-bounded bucket."""
    root_df = fingerprints.sparkSession.sql("SELECT 0L AS mask, -1L AS varying")
    initial_masks = _split(root_df, max_distance).first().masks
    pending_df = fingerprints.withColumn(
        "masks", lit(initial_masks).cast("ARRAY<BIGINT>")
    )
    completed_dfs = []
    while True:
        bucketed_df = pending_df.select("fingerprint", explode("masks").alias("mask"))
        bucketed_df = bucketed_df.withColumn("bucket", expr(_BUCKET_EXPR))
        oversized_df = (
            bucketed_df.groupBy("bucket", "mask").agg(
                expr("count(*) AS n"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            # Above this size, more than `max_distance` bits vary, so every split makes progress.
            .filter(col("n") > max(max_bucket_rows, 2**max_distance))
        )
        splits = Lookup(
            _split(oversized_df, max_distance).select("bucket", "mask", "masks")
        )
        if splits.is_empty:
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df).select(
                "bucket", "fingerprint"
            )
        joined_df = checkpoint_df(splits.join(bucketed_df, ["bucket", "mask"], "left"))
        completed_dfs.append(joined_df.filter("masks IS NULL").drop("masks"))
        pending_df = joined_df.filter("masks IS NOT NULL")


def _search_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find edges in rows sorted by bucket, buffering each batch's last bucket until it is complete."""
    buckets = fingerprints = np.empty(0, np.int64)

    def find_edges(num_rows: int) -> pa.RecordBatch:
        edges = find_spanning_edges(
            fingerprints[:num_rows], buckets[:num_rows], max_distance
        )
        return pa.record_batch(list(edges), ["one", "other"])

    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"]])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"]])
        if len(buckets) and (
            last_bucket_start := np.searchsorted(buckets, buckets[-1])
        ):
            yield find_edges(last_bucket_start)
            buckets, fingerprints = (
                buckets[last_bucket_start:],
                fingerprints[last_bucket_start:],
            )
    yield find_edges(len(buckets))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add `component`, the minimum `fingerprint` reachable in steps of up to `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    ship_package(fingerprints.sparkSession)
    distinct_df = fingerprints.select("fingerprint").distinct()
    edges_df = (
        _assign_buckets(distinct_df, max_distance, max_bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_search_buckets, max_distance=max_distance),
            "one BIGINT, other BIGINT",
        )
    )
    components_df = connected_components(checkpoint_df(edges_df.distinct())).toDF(
        "fingerprint", "component"
    )
    joined_df = salted_join(fingerprints, components_df, ["fingerprint"], "left")
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Null, empty or
    blank text has fingerprint 0, which is matched like any other. Null ids are skipped, so
    `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprint = simhash(docs.sparkSession, shingle_words).alias("fingerprint")
    clustered_df = cluster_fingerprints(
        checkpoint_df(docs.select("doc_id", fingerprint)), max_distance
    )
    grouped_df = with_group_aggregates(
        clustered_df, ["component"], {"component_id": min_fold("doc_id")}, "doc_id"
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, preserving all columns.

    The row with the minimum id is kept. Null ids sort last, and a row hash breaks ties.
    """
    key_col, rank_col = make_temp_column_names(docs, "identity", "rank")
    row_key = struct(
        isnull("doc_id").alias("is_unknown"), "doc_id", row_hash(docs).alias("ticket")
    ).alias(key_col)
    fingerprint = simhash(docs.sparkSession, shingle_words).alias("fingerprint")
    clustered_df = cluster_fingerprints(
        checkpoint_df(docs.select(row_key, fingerprint)), max_distance
    )
    representatives_df = clustered_df.groupBy("component").agg(
        F.min(key_col).alias(key_col)
    )
    return (
        docs.select("*", row_key)
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
        )
        .filter(col(rank_col) == 1)
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
