"""Bigram counts for hot words, which are so frequent that their n-grams span multiple tries.

The classes of a hot word have disjoint sets of preceding words, so their counts can be summed. The
totals are stored in memory-mapped files, sharded by word and successor.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweir.llm.kernels.arrays import mark_run_starts, groups, splitmix64
from tallyweir.llm.kernels.mapped import mmap_arrays, write_arrays
from tallyweir.llm.kernels.packets import Columns, sum_by_key, aggregate_packets
from tallyweir.llm.routing import Batches, iter_packets, pack_by_shard
from tallyweir.llm.vocabulary import Vocabulary

# Number of low bits that hold the word id in the nearest context. The higher bits hold its class.
ID_BITS = 40


def extract_word_ids(nearest_context: np.ndarray) -> np.ndarray:
    """Extract word ids from nearest-context values by masking off the class bits."""
    return nearest_context & (2**ID_BITS - 1)


class HotWord(NamedTuple):
    """A hot word's id, `total` bigram count, number of distinct `successors` and shard files."""

    word: int
    total: int
    successors: int
    files: Sequence[str | None]

    def probabilities(
        self, ids: np.ndarray, vocabulary: Vocabulary, discount: float
    ) -> np.ndarray:
        """Return the interpolated bigram probability of each word in `ids` given this word."""
        counts = np.zeros(len(ids), np.int64)
        for shard, rows in groups(splitmix64(ids) % len(self.files)):
            if self.files[shard]:
                successor_ids, successor_counts = mmap_arrays(
                    vocabulary.folder, self.files[shard]
                )
                idx = np.minimum(
                    np.searchsorted(successor_ids, ids[rows]), len(successor_ids) - 1
                )
                counts[rows] = np.where(
                    successor_ids[idx] == ids[rows], successor_counts[idx], 0
                )
        backoff = discount * self.successors * vocabulary.unigrams(ids)
        return (np.maximum(counts - discount, 0) + backoff) / self.total


def count_successors(
    ngrams: Columns, vocabulary: Vocabulary, hot_threshold: int, words_per_shard: int
) -> Batches:
    """Yield one trie's partial counts as `PACKET_SCHEMA` batches, plus `word` and `shards`."""
    nearest_context, *earlier_contexts, ids, counts = ngrams
    words = np.unique(
        extract_word_ids(nearest_context[mark_run_starts(nearest_context)])
    )
    frequencies = vocabulary.counts(words)
    context_word_ids = extract_word_ids(nearest_context)
    is_hot = frequencies > hot_threshold
    for word, frequency in zip(words[is_hot].tolist(), frequencies[is_hot].tolist()):
        mask = context_word_ids == word
        if earlier_contexts:
            # Lower orders use continuation counts: one per distinct longer context a word follows.
            _, successor_ids, _ = sum_by_key(
                [earlier_contexts[0][mask], ids[mask], counts[mask]]
            )
            partial_counts = np.unique(successor_ids, return_counts=True)
        else:
            partial_counts = sum_by_key([ids[mask], counts[mask]])
        num_shards = math.ceil(min(frequency, vocabulary.words) / words_per_shard)
        packets = pack_by_shard(
            splitmix64(partial_counts[0]) % num_shards, partial_counts
        )
        packets = packets.append_column("word", pa.repeat(word, len(packets)))
        yield packets.append_column("shards", pa.repeat(num_shards, len(packets)))


def write_hot_words(packets: DataFrame, output_dir: str) -> list[HotWord]:
    """Aggregate the `count_successors` output of all tries into shard files in `output_dir`."""

    def write_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        ids, counts = aggregate_packets(iter_packets(batches))
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        file = write_arrays(
            output_dir, f"successors-{key[0]}-{key[2]}", [ids, downcast_counts]
        )
        row = {"word": key[0], "shards": key[1], "shard": key[2], "file": file}
        yield pa.RecordBatch.from_pylist(
            [row | {"total": counts.sum(), "successors": len(ids)}]
        )

    schema = (
        "word LONG, shards LONG, shard LONG, file STRING, total LONG, successors LONG"
    )
    shard_metadata = packets.groupBy("word", "shards", "shard").applyInArrow(
        write_shard, schema
    )
    shards_by_word = defaultdict(dict)
    for row in shard_metadata.collect():
        shards_by_word[row.word, row.shards][row.shard] = row
    return [
        HotWord(
            word,
            sum(row.total for row in rows.values()),
            sum(row.successors for row in rows.values()),
            [
                rows[shard].file if shard in rows else None
                for shard in range(num_shards)
            ],
        )
        for (word, num_shards), rows in sorted(shards_by_word.items())
    ]
