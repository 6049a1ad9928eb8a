"""Open and close values are exact across the full range of the ordering column."""

import random

import pytest

from tallyweir.functions.clock import DAY, MINUTE, micros
from tallyweir.operators.ends import aggregate_windows_with_open_close
from tallyweir.operators.folds import count


@pytest.mark.parametrize("size", [MINUTE, DAY], ids=str)
def test_open_close_values_match_sorted_reference(spark, capsys, size):
    rng, width = random.Random(3), micros(size)
    boundary_seqs = {
        sign * 2**bit + offset
        for sign in (1, -1)
        for bit in range(63)
        for offset in (-1, 0, 1)
    }
    timestamps = [
        -width,
        -1,
        *(i * width + offset for i in range(9) for offset in (0, 1, width - 1)),
    ]
    rows = [
        (rng.choice("ab"), rng.choice(timestamps), seq, rng.random())
        for seq in [*sorted(boundary_seqs), -(2**63), 2**63 - 1]
    ]
    windows = {}
    for key, timestamp, _, value in sorted(rows):
        windows.setdefault((key, timestamp // width), []).append(value)

    df = spark.createDataFrame(rows, "key STRING, us BIGINT, seq BIGINT, value DOUBLE")
    timestamped_df = df.selectExpr("*", "timestamp_micros(us) AS ts")
    result_df = aggregate_windows_with_open_close(
        timestamped_df, ["key"], "ts", size, "seq", "value", {"n": count()}
    )
    actual = (
        result_df.orderBy("key", "window_start")
        .select("open_value", "close_value", "n")
        .collect()
    )
    assert actual == [
        (values[0], values[-1], len(values)) for values in windows.values()
    ]

    result_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
