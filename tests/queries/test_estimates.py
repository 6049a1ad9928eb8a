"""Approximate query results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support.compare import group_by_key, collect_rows, query_reference_rows


def _assert_approx_quantile(estimate, values, quantile, rank_error):
    min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
    assert (
        estimate
        in sorted(values)[
            min_rank - 1 : math.ceil((quantile + rank_error) * len(values))
        ]
    )


def _assert_approx_distinct_count(estimate, values):
    exact = len(set(values))
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.query("approx_trade_quantiles")
def test_daily_quantiles(result, duck):
    daily_trades = group_by_key(
        query_reference_rows(duck, "plausible_trades"), "stock", "trade_date"
    )
    estimates = group_by_key(collect_rows(result), "stock", "trade_date")
    assert estimates.keys() == daily_trades.keys()
    for key, trades in daily_trades.items():
        assert sorted(row["pct"] for row in estimates[key]) == [1, 50, 99]
        for row in estimates[key]:
            assert row["n_trades"] == len(trades)
            for column in ("price", "volume"):
                values = [trade[column] for trade in trades]
                _assert_approx_quantile(row[column], values, row["pct"] / 100, 0.005)


@pytest.mark.query("approx_feed_delay")
def test_feed_delay(result, duck):
    delays_by_hour = defaultdict(list)
    for trade in query_reference_rows(duck, "valid_trades"):
        hour = trade["arrived_at"].replace(minute=0, second=0, microsecond=0)
        delays_by_hour[hour].append(
            (trade["arrived_at"] - trade["ts"]) // timedelta(milliseconds=1)
        )
    for row in collect_rows(result):
        delays = delays_by_hour.pop(row["hour_start"])
        assert (row["n_trades"], row["max_delay_ms"]) == (len(delays), max(delays))
        for column, quantile in {
            "p50_ms": 0.5,
            "p99_ms": 0.99,
            "p999_ms": 0.999,
        }.items():
            _assert_approx_quantile(row[column], delays, quantile, 0.0005)
    assert not delays_by_hour


@pytest.mark.query("approx_distinct_words")
def test_vocabulary_sizes(result, duck):
    words_by_channel = defaultdict(list)
    for row in query_reference_rows(duck, "word_occurrences"):
        words_by_channel[row["channel"]].append(row["word"])
        words_by_channel[None].append(row["word"])
    for row in collect_rows(result):
        words = words_by_channel.pop(row["channel"])
        assert row["n_words"] == len(words)
        _assert_approx_distinct_count(row["distinct_words"], words)
    assert not words_by_channel


@pytest.mark.query("approx_frequent_words")
def test_frequent_words(result, duck):
    counts = Counter(
        {
            row["word"]: row["n"]
            for row in query_reference_rows(duck, "word_count_stream")
        }
    )
    n_words = counts.total()
    estimates = collect_rows(result)
    for row in estimates:
        assert row["n_words"] == n_words
        assert (
            abs(row["estimate"] - counts[row["word"]])
            <= n_words / 2000
            <= counts[row["word"]]
        )
    frequent_words = {word for word, n in counts.items() if n >= n_words / 1000}
    assert frequent_words <= {row["word"] for row in estimates}


@pytest.mark.query("approx_active_keys")
def test_active_keys(result, duck):
    keys_by_window = defaultdict(list)
    for row in query_reference_rows(duck, "valid_keyed_numbers"):
        latest_start = int(row["arrived_at"].timestamp()) // 10 * 10
        for start in range(latest_start - 50, latest_start + 1, 10):
            keys_by_window[start].append(row["key_id"])
    for row in collect_rows(result):
        keys = keys_by_window.pop(row["window_start"].timestamp())
        assert row["n_lines"] == len(keys)
        _assert_approx_distinct_count(row["active_keys"], keys)
    assert not keys_by_window
