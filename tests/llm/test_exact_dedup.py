"""Tests for exact deduplication."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from tallyweir.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    corpus,
    lowercase_ascii,
    with_conflicting_columns,
)

HOT = [
    (n, ["Hot", "hOT"][n % 2] if n % 3 == 0 else f"text {n // 5}", "web")
    for n in range(20, 320)
]
ROWS = [*EDGE_CASE_ROWS, *HOT, (318, "HOT", "books"), (None, "hot", None)]


def _expected_rows(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_digest[
            hashlib.sha256(lowercase_ascii(text).encode()).hexdigest()
        ].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_keeps_largest_id_for_frequent_and_rare_digests(spark, counters):
    docs = corpus(spark, ROWS)
    expected = list(_expected_rows(ROWS))
    assert to_sorted_tuples(
        mark_exact_duplicates(docs, counters).collect()
    ) == to_sorted_tuples(expected)
    deduped = _expected_rows(drop_exact_duplicates(docs, counters).collect())
    assert to_sorted_tuples(row[::4] for row in deduped) == to_sorted_tuples(
        row[::4] for row in expected if row[3]
    )


def test_summary_is_bounded_and_contains_all_frequent_digests(spark):
    digest = expr(
        "CASE WHEN id < 1100 THEN -1 WHEN id % 7 = 0 THEN -2 ELSE id % 900 END"
    )
    digests = spark.range(0, 10_000, numPartitions=13).select(
        digest.alias("digest"), monotonically_increasing_id().alias("row_id")
    )
    actual_keys = {
        row.key for row in find_frequent_digests(digests, counters=9).collect()
    }
    frequent_keys = {
        key
        for [key] in digests.filter("digest < 0").select(xxhash64("digest")).collect()
    }
    assert frequent_keys <= actual_keys and len(actual_keys) <= 9


def test_frequent_duplicates_are_removed_before_shuffle(spark, tmp_path, capsys):
    corpus(spark, ROWS).write.parquet(str(tmp_path / "docs"))
    drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs"))).explain()
    plan = capsys.readouterr().out
    shuffle_pos = plan.rindex("Exchange hashpartitioning")
    filter_pos = plan.index("keep_id <=>")
    assert shuffle_pos < filter_pos < plan.index("BroadcastHashJoin")
    assert "Python" not in plan


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
    assert to_sorted_tuples(mark_exact_duplicates(docs).collect()) == to_sorted_tuples(
        _expected_rows(EDGE_CASE_ROWS)
    )
    assert_conflicting_columns_preserved(drop_exact_duplicates(docs))
    assert mark_exact_duplicates(corpus(spark, [])).collect() == []
    assert drop_exact_duplicates(corpus(spark, [])).collect() == []
