"""Document fingerprinting with consistent weighted sampling (Ioffe 2010).

Two signatures match at each position with probability equal to the generalised Jaccard similarity
of the texts' term counts: the sum of the minimum counts over the sum of the maximum counts. Each
term's random numbers are derived from its hash, so no vocabulary or shuffle is needed.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    col,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from tallyweir.llm.corpus import make_temp_column_names
from tallyweir.llm.kernels.arrays import (
    to_list_array,
    mark_run_starts,
    flatten_lists,
    get_parent_indices,
    splitmix64,
)
from tallyweir.llm.kernels.words import hash_shingles
from tallyweir.llm.tasks import iter_slices, valid_text
from tallyweir.shipping import ship_package

_UNIFORMS_PER_SAMPLE = 5
_LOW_32_BITS_MASK = 2**32 - 1


def _hash_to_uniform(hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Map each hash to a uniform value in the open interval (0, 1)."""
    return (
        ((hashes * multiplier) >> 41).astype(np.int32).astype(np.float32) + 0.5
    ) * 2.0**-23


def _compute_signatures(
    texts: pa.Array, samples: int, term_words: int, seed: int
) -> pa.Array:
    offsets, hashes = hash_shingles(texts, term_words)
    encoded = pa.array(hashes).dictionary_encode()
    terms = encoded.dictionary.to_numpy()
    doc_terms, counts = np.unique(
        (get_parent_indices(offsets) << 32) | encoded.indices.to_numpy(),
        return_counts=True,
    )
    # A sample depends only on the term and its weight, so compute it once per distinct pair.
    pairs, pair_indices = np.unique(
        (counts << 32) | (doc_terms & _LOW_32_BITS_MASK), return_inverse=True
    )
    term = terms[pairs & _LOW_32_BITS_MASK]
    log_weight = np.log(pairs >> 32).astype(np.float32)
    doc_starts = np.flatnonzero(mark_run_starts(doc_terms >> 32))
    doc_indices = doc_terms[doc_starts] >> 32
    # Break ties by smallest hash, so results do not depend on the other texts in the slice.
    hash_order = np.argsort(term)
    hash_ranks = np.argsort(hash_order)

    signatures = np.zeros((len(texts), samples), np.int32)
    streams = np.arange(samples * _UNIFORMS_PER_SAMPLE).reshape(samples, -1)
    for sample, multipliers in enumerate(splitmix64(splitmix64(streams) ^ seed) | 1):
        u1, u2, u3, u4, beta = (
            _hash_to_uniform(term, multiplier) for multiplier in multipliers
        )
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)  # Both are Gamma(2, 1) distributed.
        step = np.floor(log_weight / r + beta)
        cost = c * np.exp(r * (beta - step - 1))
        # Positive floats sort like their bit patterns, so one reduction gives both min and argmin.
        sort_keys = (cost.view(np.int32).astype(np.int64) << 32) | hash_ranks
        argmin = hash_order[
            np.minimum.reduceat(sort_keys[pair_indices], doc_starts) & _LOW_32_BITS_MASK
        ]
        signatures[doc_indices, sample] = (
            splitmix64(term[argmin] ^ splitmix64(step[argmin])) >> 33
        )
    return to_list_array(samples * np.arange(len(texts) + 1), signatures.ravel())


def with_signature(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    samples: int = 128,
    term_words: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add a `signature` column of `samples` 31-bit integers computed from `text`.

    Pass `columns` to map other text columns to their signature columns instead. A term is a shingle
    of `term_words` ASCII-lowercased words, weighted by term frequency. Identical texts have
    identical signatures. Null, empty and blank texts get an all-zero signature, so they match only
    each other.
    """
    if samples < 1 or term_words < 1:
        raise ValueError(
            "a signature needs at least one sample, and a term at least one word"
        )
    columns = columns or {"text": "signature"}
    ship_package(docs.sparkSession)

    def fingerprint_batch(text_lists: pa.Array) -> pa.Array:
        offsets, texts = flatten_lists(text_lists)
        encoded = texts.dictionary_encode()
        chunks = (encoded.dictionary[rows] for rows in iter_slices(encoded.dictionary))
        chunk_signatures = [
            _compute_signatures(chunk, samples, term_words, seed) for chunk in chunks
        ]
        return to_list_array(
            offsets, pa.concat_arrays(chunk_signatures).take(encoded.indices)
        )

    [temp_col] = make_temp_column_names(docs, "signatures")
    signatures = arrow_udf(fingerprint_batch, "ARRAY<ARRAY<INT>>")(
        array(*map(valid_text, columns))
    )
    outputs = {output: col(temp_col)[i] for i, output in enumerate(columns.values())}
    return docs.withColumn(temp_col, signatures).withColumns(outputs).drop(temp_col)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of positions at which two signatures match."""
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return size(matches) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    digits = transform(signature, lambda sample: lpad(F.hex(sample), 8, "0"))
    return lower(array_join(digits, ""))
