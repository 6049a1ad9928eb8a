"""A hot key does not multiply the cost of computing periods."""

import random
from datetime import timedelta
from itertools import accumulate

import pyarrow as pa

from tallyweir.operators import rollover


def test_only_hot_keys_are_reprocessed_and_passes_are_bounded(spark, monkeypatch):
    rng = random.Random(1)
    hot_key_millis = list(accumulate(rng.randint(1, 250) for _ in range(60_000)))
    millis_by_key = {
        "busy": hot_key_millis,
        "quiet": list(range(0, hot_key_millis[-1], 7000)),
    }
    expected = []
    for key, times in millis_by_key.items():
        starts = times[:1]
        for time in times:
            if time >= starts[-1] + 30_000:
                starts.append(time)
        expected += [
            (key, period_no, start) for period_no, start in enumerate(starts, 1)
        ]

    original_events = rollover._events
    keys_per_pass = []

    def spy_on_events(cells, *args):
        keys_per_pass.append(
            {row.key for row in cells.select("key").distinct().collect()}
        )
        return original_events(cells, *args)

    monkeypatch.setattr(rollover, "_events", spy_on_events)
    df = spark.createDataFrame(
        pa.table({"key": [*millis_by_key], "millis": [*millis_by_key.values()]})
    )
    exploded_df = df.selectExpr(
        "key", "explode(transform(millis, n -> timestamp_millis(n))) AS time"
    )
    periods_df = rollover.compute_periods(
        exploded_df, ["key"], "time", timedelta(seconds=30), timedelta(seconds=10)
    )
    actual = periods_df.selectExpr(
        "key", "period_no", "unix_millis(opened_at)"
    ).collect()
    assert sorted(actual) == expected
    assert keys_per_pass[0] == {"busy", "quiet"} and set().union(
        *keys_per_pass[1:]
    ) == {"busy"}
    assert len(keys_per_pass) <= 5
