"""Vocabulary of a training corpus, with word ids and counts stored in memory-mapped shards."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyweir.llm.kernels.arrays import groups
from tallyweir.llm.kernels.mapped import mmap_arrays, write_arrays
from tallyweir.llm.kernels.packets import pack_columns, aggregate_packets
from tallyweir.llm.kernels.words import hash_strings, split_words
from tallyweir.llm.routing import PACKET_SCHEMA, iter_packets, pack_by_shard
from tallyweir.llm.tasks import iter_slices
from tallyweir.storage import checkpoint_df

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
# Approximate minimum bytes of text per distinct word, reached when no word repeats.
_BYTES_PER_DISTINCT_WORD = 16


class Tokens(NamedTuple):
    """Tokenized texts, encoded as indices into `hashes`, whose last entry is the end token."""

    offsets: np.ndarray
    stream: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize each text into ASCII-lowercased words followed by the end token."""
        offsets, words = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        stream = np.insert(
            encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary)
        )
        hashes = hash_strings(
            pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])
        )
        return cls(offsets + np.arange(len(offsets)), stream, hashes.view(np.int64))


class Vocabulary(NamedTuple):
    """Shard file locations, with the total number of `tokens` and distinct `words`.

    A word is identified by its 64-bit hash, which also determines its shard. Ids are interleaved
    across shards in descending order of count, so frequent words get small ids. Out-of-vocabulary
    words map to id 0.
    """

    folder: str
    files: Sequence[str | None]
    tokens: int
    words: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and count for each word hash, memory-mapping one shard at a time."""
        ids, counts = np.zeros((2, len(hashes)), np.int64)
        sort_order = np.argsort(hashes)
        for shard, indices in groups(hashes[sort_order] % len(self.files)):
            if self.files[shard]:
                rows = sort_order[indices]
                shard_hashes, ranks, counts_by_rank = mmap_arrays(
                    self.folder, self.files[shard]
                )
                positions = np.minimum(
                    np.searchsorted(shard_hashes, hashes[rows]), len(shard_hashes) - 1
                )
                is_known = shard_hashes[positions] == hashes[rows]
                rows = rows[is_known]
                rank = ranks[positions[is_known]].astype(np.int64)
                ids[rows], counts[rows] = (
                    rank * len(self.files) + shard + 1,
                    counts_by_rank[rank],
                )
        return ids, counts

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Convert word counts to probabilities with add-one (Laplace) smoothing."""
        return (counts + 1) / (self.tokens + self.words + 1)

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id."""
        counts = np.zeros(len(ids), np.int64)
        known_indices = np.flatnonzero(ids)
        rank, shard_ids = np.divmod(ids[known_indices] - 1, len(self.files))
        for shard, rows in groups(shard_ids):
            *_, counts_by_rank = mmap_arrays(self.folder, self.files[shard])
            counts[known_indices[rows]] = counts_by_rank[rank[rows]]
        return counts

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        """Return the add-one smoothed unigram probability for each word id."""
        return self.add_one(self.counts(ids))


def _power_of_two_bucket_count(total_size: int, bucket_size: int) -> int:
    """Return the smallest power-of-two number of buckets that can hold `total_size`."""
    return 2 ** (max(total_size - 1, 0) // bucket_size).bit_length()


def _count_words_by_bucket(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Return a packet of word counts per hash bucket, with its `tokens` and `words` totals."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                _, stream, hashes = Tokens.of(batch["text"][rows])
                yield pack_by_shard(hashes % num_buckets, [hashes, np.bincount(stream)])

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hashes, counts = aggregate_packets(iter_packets(batches))
        row = {"shard": key[0], "packet": pack_columns([hashes, counts])}
        yield pa.RecordBatch.from_pylist(
            [row | {"tokens": counts.sum(), "words": len(counts)}]
        )

    by_bucket = texts.mapInArrow(compute_partial_counts, PACKET_SCHEMA).groupBy("shard")
    return by_bucket.applyInArrow(
        merge_partial_counts, f"{PACKET_SCHEMA}, tokens BIGINT, words BIGINT"
    )


def count_words(texts: DataFrame, folder: str, words_per_shard: int) -> Vocabulary:
    """Count the tokens in `text` and write shard files of up to roughly `words_per_shard` words.

    Counting is partitioned by total text size, but the number of files is based on the much smaller
    number of distinct words, so lookups read few files.
    """
    [[total_bytes]] = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").collect()
    num_buckets = _power_of_two_bucket_count(
        total_bytes, _BYTES_PER_DISTINCT_WORD * words_per_shard
    )
    counts = checkpoint_df(_count_words_by_bucket(texts, num_buckets))
    [[num_tokens, num_words]] = (
        counts.groupBy().sum("tokens", "words").fillna(0).collect()
    )
    num_shards = min(
        _power_of_two_bucket_count(num_words, words_per_shard), num_buckets
    )

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hashes, totals = aggregate_packets(iter_packets(batches))
        rank_order = np.argsort(-totals, kind="stable")
        counts_by_rank = totals[rank_order].astype(np.min_scalar_type(totals.max()))
        ranks = np.argsort(rank_order).astype(np.uint32)
        file = write_arrays(folder, f"words-{key[0]}", [hashes, ranks, counts_by_rank])
        yield pa.RecordBatch.from_pylist([{"shard": key[0], "file": file}])

    by_shard = counts.withColumn("shard", counts.shard % num_shards).groupBy("shard")
    files = dict(
        by_shard.applyInArrow(write_shard, "shard BIGINT, file STRING").collect()
    )
    return Vocabulary(
        folder, [files.get(shard) for shard in range(num_shards)], num_tokens, num_words
    )
