"""Word splitting and shingle hashing for batches of texts."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyweir.llm.kernels.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    get_element_positions,
)

# Use the same seed as Spark's `xxhash64` so that hashes match those computed in SQL.
_SEED = 42


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split `texts` on ASCII whitespace and return the offsets and the non-empty words."""
    offsets, tokens = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return lengths_to_offsets(is_word)[offsets], tokens.filter(is_word).cast(
        pa.string()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(_SEED))
    return np.fromiter(hashes, np.uint64, len(encoded))


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of all `shingle_size`-word shingles, after ASCII lower-casing.

    The words of a shingle are joined by a space. A text with fewer words produces one shorter
    shingle, or none if it has no words.
    """
    word_offsets, words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    text_ids = get_parent_indices(offsets)
    starts = word_offsets[text_ids] + get_element_positions(offsets)
    inner_offsets = lengths_to_offsets(np.minimum(word_counts, shingle_size)[text_ids])
    shingles = to_list_array(
        inner_offsets,
        words.take(
            starts[get_parent_indices(inner_offsets)]
            + get_element_positions(inner_offsets)
        ),
    )
    return offsets, hash_strings(pc.binary_join(shingles, " "))
