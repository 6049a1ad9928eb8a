"""Tests for efficient late-data handling in the streaming stock analysis. All data is synthetic."""

from functools import partial

import pytest

from tallyweir.operators.joins import MAX_BROADCAST_BYTES, Lookup
from tallyweir.plans.trades import live
from tallyweir.streaming.batches import Batch
from tests.support.compare import collect_rows
from tests.support.feeds import Job, at


def _make_trade(offset_seconds, price=100, stock=None):
    return 0, f"{at(offset_seconds):%d/%m/%Y,%H:%M:%S},{price},1", stock


def test_lookup_contains_only_open_minutes_and_minutes_with_late_trades(
    spark, tmp_path, monkeypatch
):
    lookups = []

    def spy_lookup(df):
        lookups.append(Lookup(df))
        return lookups[-1]

    monkeypatch.setattr(live, "Lookup", spy_lookup)
    job = Job(spark, tmp_path, live.start_stock_analysis)
    job.feed.send(
        *(_make_trade(60 * minute) for minute in range(40)),
        _make_trade(130, 999),
        close=True,
    )
    job.run()
    assert job.table("reports", "max_price") == [(100,)] * 40
    assert sorted(row["pane"] for row in collect_rows(lookups[0].rows)) == [
        at(120),
        at(60 * 39),
    ]


def test_tracks_peak_prices_without_rescanning_batch(
    spark, tmp_path, monkeypatch, capsys
):
    original_append_both = Batch.append_both

    def explain_and_append(batch, log, text_log, df, line):
        df.explain()
        original_append_both(batch, log, text_log, df, line)

    monkeypatch.setattr(Batch, "append_both", explain_and_append)
    job = Job(spark, tmp_path, live.start_stock_analysis)
    job.feed.send(*(_make_trade(second) for second in range(60)), _make_trade(300, 120))
    job.run()
    plan = capsys.readouterr().out
    assert job.table("alerts", "seq") == [(61,)]
    assert "Window" in plan and "Join" not in plan and "InMemoryTableScan" not in plan


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0])
def test_handles_late_duplicate_and_null_records_across_restarts(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(live, "Lookup", partial(Lookup, max_broadcast_bytes=limit))
    job = Job(spark, tmp_path, live.start_stock_analysis)

    def send_and_run(*trades):
        rows = [(seq, *_make_trade(*trade)[1:]) for seq, *trade in trades]
        job.feed.resend([dict(zip(("seq", "line", "stock"), row)) for row in rows])
        job.run()

    # Trade 3 is late for its one-minute window but not for its five-minute window.
    # A record with the same `seq` as the trade that closed its window is late.
    send_and_run(
        (1, 0, 90),
        (2, 60, 95),
        (3, 10, 100),
        (4, 300, 120),
        (4, 300, 120),
        (4, 70, 999),
    )
    job.feed.resend([{"seq": 5}])
    job.run()
    job.feed.send()
    send_and_run(
        (6, 20, 999), (7, 310, 110), (8, 600, 60), (9, 320, 999), (10, 0, 5, "B")
    )
    job.feed.send(close=True)
    job.run()

    assert job.table("reports", "stock", "window_start", "last_seq", "max_price") == [
        ("B", at(0), 10, 5),
        ("DEFAULT", at(0), 1, 90),
        ("DEFAULT", at(60), 2, 95),
        ("DEFAULT", at(300), 7, 120),
        ("DEFAULT", at(600), 8, 60),
    ]
    assert job.table("alerts", "seq", "prev_max", "curr_max", "peak_ts") == [
        (4, 100, 120, at(300)),
        (4, 100, 120, at(300)),
        (7, 100, 120, at(300)),
        (8, 120, 60, at(600)),
    ]
    assert job.table("quarantine", "seq", "status") == [(5, "short")]
