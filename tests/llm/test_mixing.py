"""Tests for mixing sources according to target weights."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyweir.llm.kernels.sampling import (
    sample_contingency_table,
    sample_hypergeometric,
    split_evenly,
    permute,
)
from tallyweir.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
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

RECIPE = MixConfig(cyclic_weights(5, 2, 1), shards=4, block_words=16)
ROWS = [
    (n, generate_text(n, 1 + n % 23), ["a", "b", None][n % 3] if n % 4 == 0 else "hot")
    for n in range(600)
]


def test_excess_target_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"b": 100, "a": 10, None: 600, "c": 290}
    assert compute_source_targets(sizes, RECIPE) == {
        "a": 30,
        "b": 242.5,
        "c": 121.25,
        None: 606.25,
    }
    two_capped_config = MixConfig({"a": 5, "b": 5, "c": 1, None: 1})
    assert compute_source_targets(sizes, two_capped_config) == {
        "a": 30,
        "b": 300,
        "c": 335,
        None: 335,
    }
    assert compute_source_targets(sizes, MixConfig({"a": 1})) == {
        "a": 30,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_contingency_table_preserves_marginals_and_is_hypergeometric():
    row_totals = np.array([50, 0, 30, 20])
    column_totals = split_evenly(100, 7)
    rng = np.random.default_rng(1)
    samples = np.array(
        [sample_contingency_table(row_totals, column_totals, rng) for _ in range(2000)]
    )
    assert (samples.sum(axis=2) == row_totals).all() and (
        samples.sum(axis=1) == column_totals
    ).all()
    assert samples[:, 0, 6].mean() == pytest.approx(7, abs=0.15)
    assert samples[:, 0, 6].var() == pytest.approx(14 * 0.25 * 86 / 99, rel=0.1)


def test_hypergeometric_sampling_preserves_distribution_above_one_billion_items():
    population = np.array([10**10, 3 * 10**10])
    rng = np.random.default_rng(2)
    samples = np.array(
        [sample_hypergeometric(population, 3 * 10**10, rng) for _ in range(1500)]
    )
    assert (samples.sum(axis=1) == 3 * 10**10).all()
    assert samples[:, 0].var() == pytest.approx(3e10 * 0.25 * 0.75 * 0.25, rel=0.12)


@pytest.mark.parametrize("size", [1, 2, 17, 1024, 5000])
def test_block_permutation_is_bijective_and_depends_on_key(size):
    blocks = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(blocks, sizes, np.full(size, key, np.uint64)) for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(blocks)
    assert size < 17 or (first != second).mean() > 0.7


@pytest.mark.parametrize(
    "rows",
    [ROWS, EDGE_CASE_ROWS, ROWS + [ROWS[5]] * 300],
    ids=["plain", "odd", "repeats"],
)
def test_each_source_is_within_half_a_document_of_its_target(spark, rows):
    plan_rows = plan_mix(corpus(spark, rows), RECIPE).collect()
    assert to_sorted_tuples(row[:3] for row in plan_rows) == to_sorted_tuples(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    for source, target in compute_source_targets(sizes, RECIPE).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], target)
        }
        assert all(
            row.taken == len(words(row.text)) * len(row.shards) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = [len(row.shards) for row in source_rows if row.size]
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)
        assert not any(row.shards for row in source_rows if not row.size)


def test_mix_matches_plan_with_balanced_shuffled_shards_for_any_partitioning(spark):
    plan_rows = plan_mix(corpus(spark, ROWS), RECIPE).collect()
    mixed_df = mix_sources(corpus(spark, ROWS[::-1], partitions=7), RECIPE)
    actual = mixed_df.withColumn("shard", spark_partition_id()).collect()
    expected = [(row.doc_id, shard) for row in plan_rows for shard in row.shards]
    assert to_sorted_tuples(
        (row.doc_id, row.shard) for row in actual
    ) == to_sorted_tuples(expected)
    for shard in range(4):
        shard_rows = [row for row in actual if row.shard == shard]
        words_per_shard = sum(row.taken for row in plan_rows) / 4
        assert sum(len(words(row.text)) for row in shard_rows) == pytest.approx(
            words_per_shard, rel=0.15
        )
        assert (
            sum(
                prev.source != curr.source
                for prev, curr in zip(shard_rows, shard_rows[1:])
            )
            > len(shard_rows) / 2
        )


def _max_shuffle_rows(plan):
    """Return the maximum number of rows written by any exchange in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        return _max_shuffle_rows(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
        )
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_counts = [
        _max_shuffle_rows(children.apply(i)) for i in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


def test_small_mix_shuffles_few_unsampled_rows(spark, tmp_path):
    corpus(spark, ROWS).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    config = RECIPE._replace(weights={"hot": 1, None: 1}, share=0.1)
    expected = [row[:3] for row in plan_mix(docs, config).collect() for _ in row.shards]
    mixed_df = mix_sources(docs, config)
    assert to_sorted_tuples(mixed_df.collect()) == to_sorted_tuples(expected)
    shuffled_count = _max_shuffle_rows(mixed_df._jdf.queryExecution().executedPlan())
    assert 0 < len(expected) <= shuffled_count < len(ROWS) / 5


def test_conflicting_columns_and_empty_tables(spark):
    docs = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
    assert_conflicting_columns_preserved(plan_mix(docs, RECIPE), "size")
    mixed_df = mix_sources(docs, RECIPE)
    assert mixed_df.columns == docs.columns
    assert_conflicting_columns_preserved(mixed_df)
    assert plan_mix(corpus(spark, []), RECIPE).collect() == []
    assert mix_sources(corpus(spark, [(1, None, None)]), RECIPE).collect() == []
