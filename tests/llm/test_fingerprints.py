"""Tests for consistent weighted sampling against the exact generalised Jaccard similarity."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyweir.llm.fingerprints import (
    signature_to_hex,
    estimate_similarity,
    with_signature,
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

PAIRS = [
    ("a " * 9 + "b", "a " + "b " * 9),
    ("a", "a " * 1000),
    ("a " * 30, "A " * 40),
    ("a b c", "d e f"),
    (generate_text(1, 400), generate_text(2, 400)),
    (generate_text(1, 400), f"{generate_text(1, 300)} {generate_text(3, 100)}"),
]


def _jaccard(left, right):
    left_counts = Counter(words(left))
    right_counts = Counter(words(right))
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def _estimate_similarities(spark, pairs, **options):
    df = spark.createDataFrame(pairs, "one STRING, other STRING")
    signatures = with_signature(df, {"one": "left", "other": "right"}, **options)
    return [
        similarity
        for [similarity] in signatures.select(
            estimate_similarity(col("left"), col("right"))
        ).collect()
    ]


def test_signature_collision_rate_approximates_weighted_jaccard(spark):
    # With 4,096 samples the standard error is at most 0.008.
    actual = _estimate_similarities(spark, PAIRS, samples=4096)
    assert actual == pytest.approx([_jaccard(*pair) for pair in PAIRS], abs=0.03)


def test_bigrams_are_order_sensitive_and_empty_texts_match_only_each_other(spark):
    pairs = [("a b c", "c b a"), (None, " "), ("", "a")]
    assert _estimate_similarities(spark, pairs) == [1, 1, 0]
    assert _estimate_similarities(spark, pairs, term_words=2) == [0, 1, 0]


def test_signature_depends_only_on_text(spark):
    def collect_signatures(partitions):
        signatures = with_signature(corpus(spark, EDGE_CASE_ROWS, partitions))
        return to_sorted_tuples(
            signatures.select("text", signature_to_hex(col("signature"))).collect()
        )

    baseline = collect_signatures(1)
    assert baseline == collect_signatures(6) and len(baseline) == len(EDGE_CASE_ROWS)
    assert len(set(baseline)) == len({text for _, text, _ in EDGE_CASE_ROWS})
    assert dict(baseline)[None] == "0" * 1024


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_conflicting_columns_preserved(
        with_signature(with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))),
        "signature",
    )
    assert with_signature(corpus(spark, [])).collect() == []
