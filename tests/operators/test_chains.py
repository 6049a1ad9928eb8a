"""Tests that operators with sequential dependencies match a reference loop."""

import itertools
import random
from datetime import timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyweir.operators.clipping import find_sigma_clipped_rows
from tallyweir.operators.quotas import with_quota_group
from tallyweir.operators.rollover import compute_periods, with_period


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@example(choices=[1], quota=7, seed=0)
@example(choices=[0, 0, 1], quota=500, seed=0)
@example(choices=[0, 3, 2**31 - 1], quota=10, seed=0)
@given(
    choices=st.lists(st.integers(0, 60), min_size=1, max_size=6),
    quota=st.integers(1, 3000),
    seed=st.integers(0, 99),
)
def test_quota_groups(spark, choices, quota, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("aaab"), seq, rng.choice(choices)) for seq in range(8000)]
    running_total = dict.fromkeys("ab", 0)
    group_no = dict.fromkeys("ab", 1)
    expected = []
    for key, seq, weight in rows:
        expected.append((key, seq, weight, group_no[key]))
        running_total[key] += weight
        if running_total[key] >= quota:
            running_total[key], group_no[key] = 0, group_no[key] + 1
    df = spark.createDataFrame(rows, "key STRING, seq INT, weight INT")
    result_df = with_quota_group(df, ["key"], "seq", "weight", quota)
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "gaps_ms",
    [[0, 7, 31, 90] * 300 + [19_999, 20_000], [5_000, 15_000, 20_000]],
    ids=["busy", "calm"],
)
def test_periods_roll_over_on_max_age_or_idle_timeout(spark, gaps_ms):
    times = list(
        itertools.accumulate(random.Random(3).choices(gaps_ms, k=6000), initial=-70_000)
    )
    expected = [(times[0], 1)]
    period_start = times[0]
    period_no = 1
    for prev_time, time in itertools.pairwise(times):
        if time - period_start >= 30_000 or time - prev_time >= 20_000:
            period_start, period_no = time, period_no + 1
        expected.append((time, period_no))
    df = spark.createDataFrame([(time,) for time in times], "ms BIGINT").selectExpr(
        "'a' AS key", "ms", "timestamp_millis(ms) AS time"
    )
    max_age = timedelta(seconds=30)
    idle_timeout = timedelta(seconds=20)
    result_df = with_period(
        df,
        compute_periods(df, ["key"], "time", max_age, idle_timeout),
        ["key"],
        "time",
        max_age,
    )
    assert sorted(result_df.select("ms", "period_no").collect()) == expected


def test_sigma_clipping_iterates_until_masked_outliers_are_found(spark):
    rows_with_outliers = [("a", 100.0)] * 50 + [
        ("a", 10.0**power) for power in (3, 5, 7, 9)
    ]
    rows_within_tolerance = [("b", 100.0)] * 50 + [("b", 100.5)]
    df = spark.createDataFrame(
        rows_with_outliers + rows_within_tolerance, "key STRING, value DOUBLE"
    )
    outliers_df = find_sigma_clipped_rows(
        df, ["key"], "value", deviations=3.5, min_fraction=0.01
    )
    assert sorted(outliers_df.collect()) == [
        ("a", 1e3, 4),
        ("a", 1e5, 3),
        ("a", 1e7, 2),
        ("a", 1e9, 1),
    ]
