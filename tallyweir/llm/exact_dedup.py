"""Skew-aware exact deduplication that avoids shuffling large groups of duplicates.

Misra-Gries summaries find the frequent digests. A second pass counts those exactly and selects the
row to keep for each. The result is broadcast, so their duplicates are resolved map-side. All other
digests are shuffled as usual, and none accounts for more than `1 / (counters + 1)` of the rows.
Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    nth_value,
    row_number,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from tallyweir.llm.corpus import (
    ascii_lower,
    row_hash,
    make_temp_column_names,
    text_or_empty,
)
from tallyweir.storage import checkpoint_df

# Counters per Misra-Gries summary, which also bounds the number of broadcast rows.
DEFAULT_NUM_COUNTERS = 4096

_CHUNK_BITS = 16


def text_digest() -> Column:
    """Return the SHA-256 digest of the ASCII-lowercased text."""
    return unhex(sha2(ascii_lower(text_or_empty()), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Hash the texts in one scan. `row_id`, fixed by the checkpoint, distinguishes duplicates."""
    row_id = monotonically_increasing_id().alias("row_id")
    return checkpoint_df(docs.select("doc_id", text_digest().alias("digest"), row_id))


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` hashes, covering all digests with frequency above 1/(counters + 1).

    Summaries are mergeable (Agarwal et al. 2012): sum the counts, subtract the count ranked
    `counters + 1`, and keep those that stay positive. This runs on each chunk of at most
    65,536 consecutive rows, and then once over the summaries of all chunks.
    """
    chunks = digests.select(
        shiftright("row_id", _CHUNK_BITS).alias("chunk"),
        xxhash64("digest").alias("key"),
    )
    counts = (
        chunks.repartition("chunk").groupBy("chunk", "key").agg(count("*").alias("n"))
    )
    merged = (
        _decrement_counters(counts, counters).groupBy("key").agg(F.sum("n").alias("n"))
    )
    top_keys = (
        merged.orderBy(desc("n"), "key").limit(counters + 1).withColumn("chunk", lit(0))
    )
    return _decrement_counters(top_keys, counters).select("key")


def _decrement_counters(counts: DataFrame, counters: int) -> DataFrame:
    rank_window = Window.partitionBy("chunk").orderBy(desc("n"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value("n", counters + 1).over(full_window), lit(0))
    return counts.withColumn("n", col("n") - decrement).filter("n > 0")


def _aggregate_frequent_groups(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact `group_size`, `keep_id` and `keep_row` of the frequent digests."""
    candidates = broadcast(find_frequent_digests(digests, counters))
    return checkpoint_df(
        digests.join(candidates, xxhash64("digest") == col("key"), "left_semi")
        .groupBy("digest")
        .agg(
            count("*").alias("group_size"),
            F.max(struct("doc_id", "row_id")).alias("best"),
        )
        .filter("group_size > 1")
        .selectExpr(
            "digest", "group_size", "best.doc_id AS keep_id", "best.row_id AS keep_row"
        )
    )


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every document.

    Texts are compared ignoring ASCII case, with null treated as empty. The row with the largest id
    is kept, and null ids sort lowest. Exactly one row per group is marked `kept`, even if that id
    is duplicated. Other columns are ignored.
    """
    digests = _compute_digests(docs)
    frequent_groups = broadcast(_aggregate_frequent_groups(digests, counters))
    frequent_rows = digests.join(frequent_groups, "digest")

    window = Window.partitionBy("digest")
    survivor = F.max(struct("doc_id", "row_id")).over(window)
    infrequent_rows = digests.join(frequent_groups, "digest", "left_anti").withColumns(
        {
            "group_size": count("*").over(window),
            "keep_id": survivor.doc_id,
            "keep_row": survivor.row_id,
        }
    )
    return frequent_rows.unionByName(infrequent_rows).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "row_id = keep_row AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the documents that `mark_exact_duplicates` keeps, with all their columns.

    Ties between duplicates with the same id are broken by row hash.
    """
    digest_col, hash_col, survivor_col, rank_col = make_temp_column_names(
        docs, "digest", "ticket", "winner", "rank"
    )
    survivors = _aggregate_frequent_groups(_compute_digests(docs), counters).select(
        col("digest").alias(digest_col), struct("keep_id").alias(survivor_col)
    )
    rank_window = Window.partitionBy(digest_col).orderBy(desc("doc_id"), hash_col)
    return (
        docs.withColumns({digest_col: text_digest(), hash_col: row_hash(docs)})
        .join(broadcast(survivors), digest_col, "left")
        .filter(f"{survivor_col} IS NULL OR {survivor_col}.keep_id <=> doc_id")
        .withColumn(rank_col, row_number().over(rank_window))
        .filter(col(rank_col) == 1)
        .drop(digest_col, hash_col, survivor_col, rank_col)
    )
