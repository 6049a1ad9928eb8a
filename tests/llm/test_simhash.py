"""Tests for SimHash fingerprinting and search against brute-force pairwise comparison."""

import itertools

import numpy as np
import pytest
import xxhash

from tallyweir.llm.kernels import gray_index
from tallyweir.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    corpus,
    generate_text,
    with_conflicting_columns,
    words,
)

NEAR_DUPLICATE_ROWS = [
    (100 + n, f"{generate_text(n // 6, 900)} {generate_text(n, n % 6)}", "web")
    for n in range(18)
]
ROWS = [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS]


def _reference_simhash(text):
    tokens = words(text)
    shingles = [
        tokens[start : start + 3]
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _find_pairs_within_distance(fingerprints, max_distance):
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]


def _find_connected_components(fingerprints, max_distance=3):
    """Return each fingerprint's connected component as a set of indices."""
    components = [{index} for index in range(len(fingerprints))]
    for i, j in _find_pairs_within_distance(fingerprints, max_distance):
        if j not in components[i]:
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components


def _generate_clustered_fingerprints():
    """Generate random walks, a dense Hamming ball and values differing only in the top 12 bits."""
    rng = np.random.default_rng(3)
    starts = rng.integers(-(2**63), 2**63, 30)
    steps = np.bitwise_xor.reduce(1 << rng.integers(0, 64, (30, 12, 3)), axis=2)
    steps[:, ::5] ^= 1 << rng.integers(0, 64, (30, 3))
    walks = starts[:, None] ^ np.bitwise_xor.accumulate(steps, axis=1)
    hamming_ball = np.bitwise_or.reduce(1 << rng.integers(0, 64, (150, 3)), axis=1)
    return np.unique(
        [*walks.ravel(), *hamming_ball, *(rng.integers(0, 2**12, 150) << 52 | 12345)]
    )


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(1024, dtype=np.uint64)
    ordered = codes[np.argsort(gray_index.gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_index_pairs_match_brute_force_within_each_bucket(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_FRONTIER", 500)
    fingerprints = _generate_clustered_fingerprints()
    buckets = np.arange(len(fingerprints)) % 2
    batches = gray_index.GrayIndex(fingerprints, buckets).close_pairs(distance)
    actual = sorted(
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    )
    assert actual == [
        (i, j)
        for i, j in _find_pairs_within_distance(fingerprints.tolist(), distance)
        if (i - j) % 2 == 0
    ]


@pytest.mark.parametrize("bucket_rows", [40, 65_536])
def test_splitting_oversized_buckets_preserves_clusters(spark, bucket_rows):
    fingerprints = _generate_clustered_fingerprints().tolist()
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint BIGINT")
    actual = dict(cluster_fingerprints(df, 3, bucket_rows).collect())
    assert actual == {
        fp: fingerprints[min(group)]
        for fp, group in zip(fingerprints, _find_connected_components(fingerprints))
    }


def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    fingerprints = [_reference_simhash(text) for _, text, _ in ROWS]
    groups = [frozenset(group) for group in _find_connected_components(fingerprints)]
    assert len(set(groups)) < len(set(fingerprints))
    min_doc_ids = {
        group: min({ROWS[n][0] for n in group} - {None}, default=None)
        for group in groups
    }

    actual = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in group_near_duplicates(docs).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], fp, min_doc_ids[group])
        for row, fp, group in zip(ROWS, fingerprints, groups)
    )
    deduped_df = drop_near_duplicates(docs)
    assert to_sorted_tuples(deduped_df.select("doc_id").collect()) == to_sorted_tuples(
        [doc_id] for doc_id in min_doc_ids.values()
    )
    assert deduped_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_table_returns_no_groups(spark):
    assert group_near_duplicates(corpus(spark, [])).collect() == []
