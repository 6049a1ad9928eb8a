"""Tests for uniformly shuffling rows into shards of exact sizes."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyweir.llm.corpus import row_hash, salt_duplicate_rows
from tallyweir.llm.sharding import shard_rows, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    corpus,
    with_conflicting_columns,
)

ROWS = [(n, "copy" if n % 3 == 0 else str(n), "web") for n in range(4003)]


@pytest.mark.parametrize(
    "rows, shards",
    [
        (ROWS, 8),
        (ROWS, 1),
        (EDGE_CASE_ROWS, 3),
        (EDGE_CASE_ROWS, 40),
        ([ROWS[0]] * 99, 5),
        ([], 8),
    ],
    ids=["plain", "one", "odd", "sparse", "repeats", "empty"],
)
def test_rows_get_unique_contiguous_slots_in_balanced_shards(spark, rows, shards):
    sharded_rows = shard_rows(corpus(spark, rows), shards).collect()
    assert to_sorted_tuples(row[:3] for row in sharded_rows) == to_sorted_tuples(rows)
    assert to_sorted_tuples(
        (row.slot, row.shard) for row in sharded_rows
    ) == to_sorted_tuples(divmod(n, shards) for n in range(len(rows)))


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def get_assignments(partitions, seed):
        sharded_df = shard_rows(corpus(spark, ROWS, partitions), 8, seed).orderBy(
            "doc_id"
        )
        return np.array(sharded_df.select("shard", "slot").collect())

    baseline = get_assignments(2, seed=1)
    reseeded = get_assignments(2, seed=2)
    assert (baseline == get_assignments(9, seed=1)).all()
    assert abs(np.corrcoef(np.arange(len(ROWS)), baseline[:, 1])[0, 1]) < 0.06
    for left, right in (baseline[:-1, 0], baseline[1:, 0]), (
        baseline[:, 0],
        reseeded[:, 0],
    ):
        pair_counts = np.bincount(8 * left + right, minlength=64)
        # Chi-squared critical value for 49 degrees of freedom at p = 0.0001.
        assert ((pair_counts - pair_counts.mean()) ** 2 / pair_counts.mean()).sum() < 95
    assert max(Counter(baseline[::3, 0]).values()) < 215


def test_plan_avoids_whole_shard_partitions_and_python_udfs(spark, capsys):
    shard_rows(corpus(spark, ROWS), 8).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "SinglePartition", "partitioning(shard")
    )


def test_salting_gives_heavily_duplicated_rows_distinct_keys(spark):
    docs = corpus(spark, [*ROWS, *[ROWS[0]] * 2000])
    salted_df = salt_duplicate_rows(docs.withColumn("ticket", row_hash(docs)), "ticket")
    assert to_sorted_tuples(salted_df.drop("ticket").collect()) == to_sorted_tuples(
        docs.collect()
    )
    assert salted_df.select("ticket").distinct().count() == len(ROWS) + 2000


def test_written_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(corpus(spark, ROWS), str(tmp_path / "out"), 2)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/shard=1/part-*")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    assert sorted(sum(slots_per_file, [])) == list(range(2001))


def test_conflicting_columns_are_preserved_or_replaced(spark):
    docs = corpus(spark, [*EDGE_CASE_ROWS, *[ROWS[0]] * 99])
    assert_conflicting_columns_preserved(
        shard_rows(with_conflicting_columns(docs), 2), "shard", "slot"
    )
