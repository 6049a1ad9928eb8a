"""Tests for set similarity and grouping by connected components."""

import itertools
import random

import pytest

from tallyweir.operators.components import connected_components
from tallyweir.operators.similarity import find_similar_pairs
from tallyweir.plans.trades.relations import group_by_shared_alerts


@pytest.mark.parametrize("min_shared, min_jaccard", [(3, 0.5), (1, 0.25)])
def test_similar_pairs_match_brute_force(spark, min_shared, min_jaccard):
    rng = random.Random(5)
    sets = {n: {0, *rng.sample(range(16), rng.randrange(9))} for n in range(120)}
    expected = [
        [left, right]
        for left, right in itertools.combinations(sets, 2)
        if (shared := len(sets[left] & sets[right])) >= min_shared
        and shared >= min_jaccard * len(sets[left] | sets[right])
    ]
    df = spark.createDataFrame(
        [(n, list(items)) for n, items in sets.items()], ["id", "items"]
    )
    actual = find_similar_pairs(df, min_shared, min_jaccard).collect()
    assert expected and sorted(map(sorted, actual)) == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((150, n) for n in range(100, 140)),
        (200, 201),
    ]
    expected = {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 140), 150], 100),
        201: 200,
    }
    edges_df = spark.createDataFrame(edges, ["one", "other"])
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_groups_stocks_with_identical_or_transitively_similar_alerts(spark):
    alerts = {
        "A": [1, 2, 3],
        "B": [1, 2, 3],
        "C": range(1, 7),
        "D": [4, 5, 6],
        "E": [7, 8, 9],
    }
    rows = [
        (stock, window, 2.0 ** sum(alert <= window for alert in windows))
        for stock, windows in alerts.items()
        for window in range(10)
    ]
    trades = spark.createDataFrame(
        rows, "stock STRING, window INT, price DOUBLE"
    ).selectExpr("stock", "timestamp_seconds(300 * window) AS ts", "price")
    assert sorted(group_by_shared_alerts(trades).collect()) == [
        ("A", 3, 2, "A", 4),
        ("B", 3, 2, "A", 4),
        ("C", 6, 3, "A", 4),
        ("D", 3, 1, "A", 4),
    ]
