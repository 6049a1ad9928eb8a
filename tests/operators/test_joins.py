"""Skew-resistant joins return the same results as standard joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyweir.operators.joins import (
    Lookup,
    as_of_join,
    anti_join,
    anti_join_as_of,
    salted_join,
)
from tallyweir.session import default_settings


@pytest.fixture
def sides(spark):
    left = [(1, n % 5) for n in range(60)] + [(2, 0)] * 3 + [(3, n) for n in range(30)]
    right = [(1, 0), (1, 0), (4, 0)] + [(2, n) for n in range(40)]
    return (
        spark.createDataFrame([*left, *[(None, 0)] * 20], "key INT, a INT"),
        spark.createDataFrame([*right, (None, 0)], "key INT, b INT"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(sides, how):
    left, right = sides
    salted = salted_join(left, right, ["key"], how)
    assert Counter(salted.collect()) == Counter(left.join(right, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(4000).selectExpr("1 AS key", "id")
    right = spark.range(2).selectExpr("int(id) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, shuffle_join_conf):
        joined = (
            salted_join(left, right, ["key"]).select(spark_partition_id()).collect()
        )
    assert len(joined) == 4000
    assert max(Counter(joined).values()) < 2400


@pytest.mark.parametrize("limit, is_salted", [(10**6, False), (10, True)])
def test_lookup_is_broadcast_only_within_size_limit(sides, capsys, limit, is_salted):
    left, right = sides
    joined = Lookup(right, max_broadcast_bytes=limit).join(left, ["key"], "left")
    joined.explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted
    assert Counter(joined.collect()) == Counter(
        left.join(right, "key", "left").collect()
    )


def test_anti_join_and_as_of_variant_exclude_matching_rows(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 3), ("b", 9)], "id STRING, time INT"
    )
    exclusions_df = spark.createDataFrame([("a", 2), ("a", 5), ("c", 0)], df.schema)
    assert anti_join(df, exclusions_df, ["id"]).collect() == [("b", 9)]
    filtered_df = anti_join_as_of(df, exclusions_df, ["id"], "time")
    assert sorted(filtered_df.collect()) == [("a", 1), ("a", 2), ("b", 9)]


def test_as_of_join_uses_latest_version_at_or_before_timestamp(spark):
    left = spark.createDataFrame(
        [(1, 4), (1, 5), (1, 9), (None, 9)], "id INT, time INT"
    )
    versions = [(1, 5, "a"), (1, 5, "b"), (1, 8, "c"), (1, 10, "d"), (None, 0, "e")]
    right = spark.createDataFrame(versions, "id INT, time INT, name STRING")
    joined = as_of_join(left, right, ["id"], "time", ["name"])
    assert set(joined.collect()) == {
        (1, 4, None),
        (1, 5, "b"),
        (1, 9, "c"),
        (None, 9, None),
    }
