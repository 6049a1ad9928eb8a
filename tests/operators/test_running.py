"""Tests for running aggregates and the range slicing that parallelizes them."""

import random
from collections import Counter

import pytest

from tallyweir.operators.folds import count, max_fold, total
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slices import (
    SLICE_COLUMN,
    compute_range_boundaries,
    compute_hot_key_boundaries,
    get_max_slices,
    with_slice,
)

AGGREGATES = {"n": count(), "sum": total("value"), "high": max_fold("value")}


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("cuts", [[], [[-5], [50], [51], [999]], None], ids=str)
def test_results_are_independent_of_slice_boundaries(spark, inclusive, cuts):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), seq, seq * 37 % 11) for seq in range(200)
    ]
    values_by_key, expected = {"a": [100, 1]}, []
    for key, seq, value in rows:
        previous_values = values_by_key.get(key, [])
        values_by_key[key] = [*previous_values, value]
        values = values_by_key[key] if inclusive else previous_values
        aggregates = (len(values), sum(values), max(values)) if values else (None,) * 3
        expected.append((key, seq, value, *aggregates))

    df = spark.createDataFrame(rng.sample(rows, 200), "key STRING, seq INT, value INT")
    initial_state_df = spark.createDataFrame(
        [("a", 2, 101, 100), ("gone", 1, 1, 1)], ["key", *AGGREGATES]
    )
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["seq"],
        AGGREGATES,
        inclusive=inclusive,
        earlier=initial_state_df,
        cuts=cuts,
    )
    assert result_df.orderBy("seq").collect() == expected


@pytest.mark.parametrize(
    "position", ["id", "id * id * id", "0"], ids=["even", "sparse", "tied"]
)
def test_slices_are_balanced_regardless_of_sort_key_distribution(spark, position):
    df = spark.range(20_000).selectExpr(
        f"timestamp_micros({position}) AS time", "id AS seq"
    )
    sizes = dict(
        with_slice(df, ["time", "seq"]).groupBy(SLICE_COLUMN).count().collect()
    )
    assert sorted(sizes) == list(range(get_max_slices(spark)))
    assert max(sizes.values()) < 2.5 * 20_000 / len(sizes)


def test_small_inputs_are_not_sliced(spark):
    assert (
        compute_range_boundaries(spark.range(10), ["id"])
        == compute_range_boundaries(spark.range(0), ["id"], slices=3)
        == []
    )


def test_rejects_unsupported_sort_key_type(spark):
    with pytest.raises(TypeError, match="whole number or a time"):
        compute_range_boundaries(spark.range(1).selectExpr("'a' AS name"), ["name"])


def test_only_hot_keys_are_sliced_and_all_keys_resume_from_state(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id % 1500) AS key", "id AS seq"
    )
    is_hot, boundaries = compute_hot_key_boundaries(df, ["key"], ["seq"])
    assert boundaries and df.filter(is_hot).select("key").distinct().collect() == [
        (None,)
    ]

    initial_state_df = spark.createDataFrame(
        [(None, 50), (1, 7)], "key BIGINT, n BIGINT"
    )
    expected_counts = Counter(dict(initial_state_df.collect()))
    result_df = with_running_aggregates(
        df, ["key"], ["seq"], {"n": count()}, earlier=initial_state_df
    )
    for key, _, n in result_df.orderBy("seq").collect():
        expected_counts[key] += 1
        assert n == expected_counts[key]
    assert expected_counts.total() == 3057
