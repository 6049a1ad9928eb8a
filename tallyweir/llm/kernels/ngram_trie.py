"""One shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini 2017).

Contexts are stored in reverse, most recent word first. Each context has a back-off weight, longer
contexts as its children, and successor words with their interpolated Kneser-Ney probabilities.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyweir.llm.kernels.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    compute_sort_keys,
)
from tallyweir.llm.kernels.elias_fano import EliasFano

# Fixed-point scale for log probabilities, so that sums do not depend on summation order.
LOG_UNIT = 1e-9

# Maps word ids to unigram probabilities.
Unigrams = Callable[[np.ndarray], np.ndarray]
# Maps one-word contexts and word ids to probabilities, for contexts that are split across shards
# and so cannot be smoothed locally. Returns 0 for all other contexts.
Bigrams = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    """Return base-10 log probabilities as integers in units of `LOG_UNIT`."""
    return np.rint(np.log10(probabilities) / LOG_UNIT).astype(np.int64)


class Level(NamedTuple):
    """The sorted child ids of each parent node, stored as two monotonic sequences.

    `pointers` delimits each parent's range. After a leading zero, `ids` stores each id plus one,
    offset by the last value before its range, so a search is relative to its context.
    """

    pointers: EliasFano
    ids: EliasFano

    @classmethod
    def encode(cls, parents: np.ndarray, ids: np.ndarray) -> "Level":
        """Encode nodes sorted by parent and id. Every parent must have at least one child."""
        is_first = mark_run_starts(parents)
        gaps = np.where(is_first, ids + 1, np.diff(ids, prepend=0))
        pointers = np.append(np.flatnonzero(is_first), len(ids))
        return cls(
            EliasFano.encode(pointers), EliasFano.encode(lengths_to_offsets(gaps))
        )

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, id) pair, or -1. Lookups are deduplicated."""
        keys, inverse = np.unique(
            compute_sort_keys([parents, ids]), return_inverse=True
        )
        unique_rows = np.empty(len(keys), np.int64)
        unique_rows[inverse] = np.arange(len(inverse))
        is_first = mark_run_starts(parents[unique_rows])
        unique_parents = parents[unique_rows[is_first]]
        run_ids = np.cumsum(is_first) - 1

        base = self.ids.at(self.pointers.at(unique_parents))
        position, is_match = self.ids.search(base[run_ids] + ids[unique_rows] + 1)
        in_range = position <= self.pointers.at(unique_parents + 1)[run_ids]
        return (position * (is_match & in_range) - 1)[inverse]


class Quantised(NamedTuple):
    """Log values quantised to one-byte indices of equal-width bins and decoded as the bin mean."""

    codes: np.ndarray
    means: np.ndarray

    @classmethod
    def encode(cls, probabilities: np.ndarray) -> "Quantised":
        """Quantise the logarithms of `probabilities`."""
        log_probs = to_log_units(probabilities)
        codes = ((log_probs - log_probs.min()) * 256 // (np.ptp(log_probs) + 1)).astype(
            np.uint8
        )
        means = np.bincount(codes, log_probs) / np.maximum(np.bincount(codes), 1)
        return cls(codes, np.rint(means).astype(np.int64))

    def at(self, index: np.ndarray) -> np.ndarray:
        """Return the dequantised log values at the given indices."""
        return self.means[self.codes[index]]


class Layer(NamedTuple):
    """All contexts of one length, with their back-off weights and successor probabilities."""

    contexts: Level
    backoffs: Quantised
    successors: Level
    probabilities: Quantised


def build_layers(
    contexts: Sequence[np.ndarray],
    words: np.ndarray,
    counts: np.ndarray,
    unigrams: Unigrams,
    discount: float,
    bigrams: Bigrams | None = None,
) -> list[Layer]:
    """Smooth and encode distinct n-grams that are sorted by their context columns and word."""
    nodes = np.zeros(len(words), np.int64)
    parents_by_level = []
    levels = []
    for ids in contexts:
        is_new = mark_run_starts(nodes) | mark_run_starts(ids)
        parents_by_level.append(nodes[is_new])
        levels.append(Level.encode(nodes[is_new], ids[is_new]))
        nodes = np.cumsum(is_new) - 1

    # Lower orders use continuation counts: the number of distinct longer contexts a word follows.
    tables, id_range = [], int(words.max()) + 1
    for parents in parents_by_level[:0:-1]:
        keys, lower_order_rows, continuation_counts = np.unique(
            parents[nodes] * id_range + words, return_inverse=True, return_counts=True
        )
        tables.append((nodes, words, counts, lower_order_rows))
        nodes = keys // id_range
        words = keys % id_range
        counts = continuation_counts
    tables.append((nodes, words, counts, slice(None)))

    layers, probabilities = [], unigrams(words)
    for level in levels:
        nodes, words, counts, lower_order_rows = tables.pop()
        totals = np.bincount(nodes, counts)
        backoffs = discount * np.bincount(nodes) / totals
        discounted = (counts - discount) / totals[nodes]
        probabilities = discounted + backoffs[nodes] * probabilities[lower_order_rows]
        if bigrams and not layers:
            bigram_probs = bigrams(
                contexts[0][mark_run_starts(contexts[0])][nodes], words
            )
            is_split = bigram_probs > 0
            # Successors missing from this shard back off to `bigrams` with a weight of 1.
            probabilities[is_split], backoffs[nodes[is_split]] = (
                bigram_probs[is_split],
                1,
            )
        successors = Level.encode(nodes, words)
        layers.append(
            Layer(
                level,
                Quantised.encode(backoffs),
                successors,
                Quantised.encode(probabilities),
            )
        )
    return layers


def score_ngrams(
    layers: Sequence[Layer],
    contexts: Sequence[np.ndarray],
    words: np.ndarray,
    unigrams: Unigrams,
    bigrams: Bigrams | None = None,
) -> np.ndarray:
    """Return the log probability of each word given its context, in units of `LOG_UNIT`."""
    rows = np.arange(len(words))
    nodes = np.zeros(len(words), np.int64)
    context_matches = []
    for layer, ids in zip(layers, contexts):
        nodes = layer.contexts.find(nodes, ids[rows])
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        context_matches.append((layer, rows, nodes))

    scores = np.zeros(len(words), np.int64)
    is_unmatched = np.ones(len(words), bool)
    for layer, rows, nodes in reversed(context_matches):
        rows, nodes = rows[is_unmatched[rows]], nodes[is_unmatched[rows]]
        successors = layer.successors.find(nodes, words[rows])
        scores[rows] += np.where(
            successors >= 0,
            layer.probabilities.at(successors),
            layer.backoffs.at(nodes),
        )
        is_unmatched[rows] = successors < 0
    fallback_probs = unigrams(words[is_unmatched])
    if bigrams:
        bigram_probs = bigrams(contexts[0][is_unmatched], words[is_unmatched])
        fallback_probs = np.where(bigram_probs > 0, bigram_probs, fallback_probs)
    scores[is_unmatched] += to_log_units(fallback_probs)
    return scores


def to_arrays(nested: Sequence | np.ndarray) -> list[np.ndarray]:
    """Flatten layers into a list of arrays in field order."""
    if isinstance(nested, np.ndarray):
        return [nested]
    return [array for member in nested for array in to_arrays(member)]


def from_arrays(arrays: Sequence[np.ndarray], num_layers: int) -> list[Layer]:
    """Rebuild `num_layers` layers from the output of `to_arrays`."""

    def unflatten(
        target_type: type, source: Iterator[np.ndarray]
    ) -> tuple | np.ndarray:
        if target_type is np.ndarray:
            return next(source)
        return target_type(
            *[
                unflatten(field, source)
                for field in target_type.__annotations__.values()
            ]
        )

    array_iter = iter(arrays)
    return [unflatten(Layer, array_iter) for _ in range(num_layers)]
