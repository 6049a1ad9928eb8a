"""Tests for queries with implementation-dependent output, such as chunk IDs or number formats."""

import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tallyweir.plans.purchases.windows import live_clock_windows
from tests.support.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_rows,
    query_reference_rows,
)

MESSAGE_PATTERN = re.compile(
    r"Large Change Detected of (\S+) \((\S+) - (\S+)\) at (\S+)"
)


def _format_timestamp(timestamp):
    return f"{timestamp:%Y-%m-%dT%H:%M:%S}".removesuffix(":00")


@pytest.mark.query("price_alerts_per_window")
def test_alert_messages_round_trip_exactly(result, duck):
    assert_matches_reference(result.drop("line"), duck, "window_alerts")
    for row in collect_rows(result):
        *numbers, timestamp = MESSAGE_PATTERN.fullmatch(row["line"]).groups()
        assert list(map(float, numbers)) == [
            row["change_pct"],
            row["prev_max"],
            row["curr_max"],
        ]
        assert timestamp == _format_timestamp(row["peak_ts"])


@pytest.mark.query("labelled_update_sink")
def test_update_log_final_values_match_reference(result, duck):
    assert result.dtypes[-1] == ("update_no", "bigint")
    assert_matches_reference(result.drop("update_no"), duck, "labelled_current_values")


@pytest.mark.query("sql_rollup_change_stream")
def test_final_streaming_rollup_matches_batch_rollup(result, duck):
    assert result.dtypes[-1] == ("update_no", "bigint")
    assert_matches_reference(result.drop("update_no"), duck, "category_profit_sql")


@pytest.mark.query("buffered_sink_delivery")
def test_chunks_contain_each_purchase_exactly_once(result, duck):
    delivered = collect_rows(result)
    chunk_sizes = Counter(row["chunk_id"] for row in delivered)
    assert all(
        row.pop("chunk_size") == chunk_sizes[row.pop("chunk_id")] <= 100
        for row in delivered
    )
    expected = [
        {name: row[name] for name in ("seq", "product", "amount")}
        for row in query_reference_rows(duck, "valid_purchases")
    ]
    assert_same_rows(delivered, expected)


def test_processing_time_windows_cover_every_purchase_during_the_run(
    spark, data_dir, duck
):
    started_at = datetime.now(timezone.utc)
    windows = collect_rows(live_clock_windows(spark, data_dir))
    counts, totals = Counter(), Counter()
    for row in windows:
        assert row["window_end"] - row["window_start"] == timedelta(seconds=2)
        assert started_at < row["window_end"] and row["window_start"] <= datetime.now(
            timezone.utc
        )
        counts[row["month_name"]] += row["n"]
        totals[row["month_name"]] += row["total"]
    for row in query_reference_rows(duck, "valid_purchases"):
        counts[row["month_name"]] -= 1
        totals[row["month_name"]] -= row["amount"]
    assert not any(counts.values()) and not any(totals.values())
