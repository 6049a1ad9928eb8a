"""Exact sampling without replacement, and pseudo-random permutations without lookup tables."""

import numpy as np

from tallyweir.llm.kernels.arrays import splitmix64

# NumPy's hypergeometric sampler requires a population smaller than this.
_MAX_POPULATION_SIZE = 10**9
_FEISTEL_ROUNDS = 6


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for a sample without replacement from a population of any size.

    The result follows the multivariate hypergeometric distribution. Large populations are halved by
    a binomial split; the sample either lies within the first half, or includes all of it and
    continues in the second.
    """
    sampled = np.zeros_like(counts)
    while counts.sum() >= _MAX_POPULATION_SIZE:
        half = rng.binomial(counts, 0.5)
        if half.sum() >= sample_size:
            counts = half
        else:
            sampled = sampled + half
            counts = counts - half
            sample_size = sample_size - half.sum()
    return sampled + rng.multivariate_hypergeometric(counts, sample_size)


def split_evenly(total: int, num_parts: int) -> np.ndarray:
    """Split `total` into `num_parts` integers that differ by at most one."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def sample_contingency_table(
    row_sums: np.ndarray, col_sums: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random contingency table with the given row and column sums.

    Recursively bisects the columns, with one `sample_hypergeometric` call per split.
    """
    if len(col_sums) == 1:
        return row_sums[:, None]
    left, right = np.array_split(col_sums, 2)
    sampled = sample_hypergeometric(row_sums, left.sum(), rng)
    return np.hstack(
        [
            sample_contingency_table(sampled, left, rng),
            sample_contingency_table(row_sums - sampled, right, rng),
        ]
    )


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed pseudo-random permutation of `range(size)`.

    Uses cycle walking: a Feistel network over the next power of four is applied until the value is
    in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    result = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(right ^ splitmix64(keys[pending] + round_index)) & mask
            )
        result[pending] = (left << bits) | right
        pending = pending[result[pending].astype(np.int64) >= sizes[pending]]
    return result.astype(np.int64)
