"""Queries that cannot be expressed in plain SQL match a row-by-row Python reference."""

import itertools
import statistics
from datetime import timedelta
from operator import itemgetter

import pytest

from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    collect_rows,
    query_reference_rows,
)


def _load_sorted_trades(duck, order):
    return sorted(query_reference_rows(duck, "plausible_trades"), key=itemgetter(order))


@pytest.mark.query("trade_volume_bars")
def test_volume_bars(result, duck):
    expected = []
    for (stock,), trades in group_by_key(
        _load_sorted_trades(duck, "seq"), "stock"
    ).items():
        bar, bar_numbers = [], itertools.count(1)
        for trade in trades:
            bar.append(trade)
            volume = sum(row["volume"] for row in bar)
            prices = [row["price"] for row in bar]
            if volume >= 10_000:
                expected.append(
                    {
                        "stock": stock,
                        "bar_no": next(bar_numbers),
                        "first_seq": bar[0]["seq"],
                        "last_seq": trade["seq"],
                        "open_price": prices[0],
                        "close_price": prices[-1],
                        "max_price": max(prices),
                        "min_price": min(prices),
                        "n_trades": len(bar),
                        "total_volume": volume,
                    }
                )
                bar = []
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.query("smoothed_max_price")
def test_smoothed_maximum(result, duck):
    expected, ema_by_stock = [], {}
    for (stock, minute), trades in group_by_key(
        _load_sorted_trades(duck, "ts"), "stock", "minute_start"
    ).items():
        max_price = max(trade["price"] for trade in trades)
        ema = (
            0.1 * max_price + 0.9 * ema_by_stock[stock]
            if stock in ema_by_stock
            else max_price
        )
        ema_by_stock[stock] = ema
        expected.append(
            {
                "stock": stock,
                "window_start": minute,
                "max_price": max_price,
                "smoothed": ema,
            }
        )
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.query("price_outlier_clipping")
def test_outlier_clipping(result, duck):
    ticks = [
        {
            "seq": trade["seq"],
            "stock": trade["stock"],
            "window_start": trade["minute_start"]
            - timedelta(minutes=trade["ts"].minute % 15),
            "price": trade["price"],
        }
        for trade in _load_sorted_trades(duck, "seq")
    ]
    expected = []
    for remaining in group_by_key(ticks, "stock", "window_start").values():
        for round_no in itertools.count(1):
            prices = [tick["price"] for tick in remaining]
            mean = statistics.fmean(prices)
            max_deviation = max(3.5 * statistics.pstdev(prices), 0.01 * mean)
            outliers = [
                tick for tick in remaining if abs(tick["price"] - mean) > max_deviation
            ]
            if not outliers:
                break
            expected += [{**tick, "round_no": round_no} for tick in outliers]
            remaining = [
                tick for tick in remaining if abs(tick["price"] - mean) <= max_deviation
            ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.query("rolling_text_sink")
def test_rolling_archive(result, duck):
    query = "SELECT * FROM text_lines WHERE line IS NOT NULL ORDER BY arrived_at, seq"
    lines_by_channel = group_by_key(
        duck.sql(query).to_arrow_table().to_pylist(), "channel"
    )
    expected = []
    for (channel,), lines in lines_by_channel.items():
        files = [[lines[0]]]
        for line in lines[1:]:
            age, idle_time = (
                line["arrived_at"] - files[-1][index]["arrived_at"] for index in (0, -1)
            )
            if age >= timedelta(minutes=15) or idle_time >= timedelta(minutes=5):
                files.append([])
            files[-1].append(line)
        expected += [
            {
                "channel": channel,
                "file_no": file_no,
                "first_seq": file[0]["seq"],
                "last_seq": file[-1]["seq"],
                "n_lines": len(file),
                "n_bytes": sum(len(line["line"].encode()) + 1 for line in file),
            }
            for file_no, file in enumerate(files, 1)
        ]
    assert_same_rows(collect_rows(result), expected)
