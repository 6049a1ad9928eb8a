"""Trailing aggregates match a Python reference and shuffle rows once. All data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, timestamp_micros

from tallyweir.functions.clock import SECOND, micros
from tallyweir.operators.folds import count, max_fold, min_fold, total
from tallyweir.operators.slices import ROWS_PER_SLICE_CONF
from tallyweir.operators.trailing import with_trailing_aggregates
from tallyweir.session import default_settings

SPAN_MICROS = micros(10 * SECOND)
AGGREGATES = {
    "n": count(),
    "total": total("value"),
    "low": min_fold("value"),
    "high": max_fold("value"),
}


@pytest.fixture(autouse=True)
def slices_of_100(spark):
    """Set the slice size so that blocks with more than 25 rows count as skewed."""
    original_value = spark.conf.get(ROWS_PER_SLICE_CONF)
    spark.conf.set(ROWS_PER_SLICE_CONF, 100)
    yield
    spark.conf.set(ROWS_PER_SLICE_CONF, original_value)


def _run_trailing_aggregation(spark, rows):
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, micros BIGINT, value INT")
    timestamped_df = df.withColumn("ts", timestamp_micros("micros"))
    return with_trailing_aggregates(
        timestamped_df, ["key"], "ts", 10 * SECOND, AGGREGATES, spread_by="seq"
    ).drop("ts")


def _expected_rows(rows):
    valid_rows = [row for row in rows if None not in row[1:3]]
    for seq, key, time, value in valid_rows:
        window_values = [
            row[3]
            for row in valid_rows
            if row[1] == key and time - SPAN_MICROS < row[2] <= time
        ]
        values = [number for number in window_values if number is not None]
        aggregates = (sum(values), min(values), max(values)) if values else (None,) * 3
        yield seq, key, time, value, len(window_values), *aggregates


def _generate_boundary_rows():
    """Generate a few rows per block at and around bucket boundaries, before and after the epoch."""
    times = [
        SPAN_MICROS * bucket + offset
        for bucket in range(-14, 14)
        for offset in (-1, 0, 1)
    ]
    return [(seq, "calm", time, seq * 37 % 101) for seq, time in enumerate(times)]


def _generate_bursty_rows():
    """Generate a hot key with skewed blocks between sparse ones, plus nulls and duplicates."""
    rng = random.Random(1)
    seconds = [
        *range(-200, 200, 7),
        *[59] * 60,
        *[-120] * 60,
        *rng.choices(range(-9, 9), k=90),
    ]
    rng.shuffle(seconds)
    rows = [
        (seq, "busy", micros(second * SECOND), rng.choice([None, *range(-9, 9)]))
        for seq, second in enumerate(seconds)
    ]
    rows_with_nulls = [
        (1, None, 0, 1),
        (2, "busy", None, 1),
        (None, "busy", 0, 1),
        (None, "lone", 0, None),
    ]
    return [*rows, *rows[::9], *rows_with_nulls, *_generate_boundary_rows()]


@pytest.mark.parametrize(
    "make_rows", [list, _generate_boundary_rows, _generate_bursty_rows]
)
def test_trailing_aggregates_match_python_reference(spark, make_rows):
    rows = make_rows()
    assert Counter(
        map(tuple, _run_trailing_aggregation(spark, rows).collect())
    ) == Counter(_expected_rows(rows))


def test_rows_are_shuffled_once_and_not_joined(spark, capsys):
    _run_trailing_aggregation(spark, _generate_boundary_rows()).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_skewed_timestamp_is_distributed_across_partitions(spark):
    rows = [(seq, "busy", 0, 1) for seq in range(1600)]
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, large_input_conf):
        actual = (
            _run_trailing_aggregation(spark, rows)
            .select(spark_partition_id(), "n")
            .collect()
        )
    assert [n for _, n in actual] == [1600] * 1600
    assert max(Counter(partition_id for partition_id, _ in actual).values()) <= 800
