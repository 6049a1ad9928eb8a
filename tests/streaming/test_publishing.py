"""Tests for streaming output and emission timing. Each `run` is a restart; all data is synthetic."""

import itertools
import time
from datetime import timedelta

from tallyweir.plans.numbers.groups import (
    start_group_folds,
    start_group_lists,
    start_group_sums_with_timeout,
)
from tallyweir.plans.numbers.windows import start_event_time_sums
from tallyweir.plans.people.live import start_interval_matches, start_window_matches
from tallyweir.plans.purchases.chunks import start_chunked_delivery
from tallyweir.plans.purchases.live_totals import start_labelled_updates
from tallyweir.plans.purchases.rollups import start_sql_rollup
from tallyweir.plans.purchases.windows import (
    start_live_clock_windows,
    start_purchase_sessions,
    start_purchase_windows,
)
from tallyweir.plans.staff.live import start_people_headcounts, start_row_headcounts
from tallyweir.plans.text.archives import start_rolling_archive
from tallyweir.plans.text.words import start_running_word_counts
from tallyweir.plans.trades.feed_health import start_resend_filter, start_silence_alarms
from tallyweir.plans.trades.live import start_stock_analysis
from tests.support.feeds import Job, at


def _purchase_line(amount):
    return f"01-06-2024,June,Category1,Pen,{amount}"


def _employee_line(employee_id, department_id):
    return f"{employee_id},Name,Clerk,Stores,{department_id}"


def test_stock_analysis_text_output_across_restart(spark, tmp_path):
    job = Job(spark, tmp_path, start_stock_analysis)
    first_batch = ["08:00:05,100,200", "08:00:40,80,400", "08:05:00,75,300"]
    job.feed.send(
        *(f"02/01/2024,{trade}" for trade in first_batch), "date,time,price,volume"
    )
    job.run()
    drop_alert = "Large Change Detected of -25.0 (100.0 - 75.0) at 2024-01-02T08:05"
    assert job.lines("alert_lines") == [drop_alert]
    assert len(job.lines("report_lines")) == 1

    second_batch = [
        "08:05:20,70,50",
        "08:04:00,999,1",
        "08:05:50,100,150",
        "08:10:30,125,600",
    ]
    job.feed.send(*(f"02/01/2024,{trade}" for trade in second_batch), close=True)
    job.run()
    rise_alert = "Large Change Detected of 25.0 (100.0 - 125.0) at 2024-01-02T08:10:30"
    assert sorted(job.lines("alert_lines")) == [drop_alert, drop_alert, rise_alert]
    assert sorted(job.lines("report_lines")) == [
        "2024-01-02T08:00:05-2024-01-02T08:00:40\t100.0\t80.0\t400\t200\t0.0\t0.0",
        "2024-01-02T08:05-2024-01-02T08:05:50\t100.0\t70.0\t300\t50\t0.0\t-25.0",
        "2024-01-02T08:10:30-2024-01-02T08:10:30\t125.0\t125.0\t600\t600\t25.0\t100.0",
    ]
    assert job.table("quarantine", "line", "status") == [
        ("date,time,price,volume", "bad_time")
    ]


def test_event_time_window_closes_on_first_event_of_later_window(spark, tmp_path):
    job = Job(spark, tmp_path, start_event_time_sums)
    job.feed.send("1000,1", "500,2", "2000,4")
    job.run()
    assert job.table("windows", "total") == [(3,)]
    job.feed.send("1999,8", "3999,16", close=True)
    job.run()
    assert job.table("windows", "total") == [(3,), (20,)]


def test_session_spans_batches_and_closes_on_heartbeat(spark, tmp_path):
    job = Job(spark, tmp_path, start_purchase_sessions)
    job.feed.send((0, _purchase_line(1)), (1, "not a purchase"))
    job.run()
    assert job.table("sessions", "total") == []
    job.feed.send((1, _purchase_line(2)), (3, _purchase_line(4)), until=10)
    job.run()
    assert job.table("sessions", "session_end", "total") == [(at(2), 3), (at(4), 4)]
    assert job.table("quarantine", "line") == [("not a purchase",)]


def test_quarantines_records_behind_watermark(spark, tmp_path):
    job = Job(spark, tmp_path, start_purchase_windows)
    job.feed.send((0, _purchase_line(1)), (61, _purchase_line(2)))
    job.run()
    job.feed.send(
        (1, _purchase_line(4)),
        (59.999, _purchase_line(8)),
        (60, _purchase_line(16)),
        close=True,
    )
    job.run()
    assert job.table("windows", "window_start", "total") == [(at(0), 1), (at(60), 18)]
    late_rows = [(_purchase_line(amount), "out_of_order") for amount in (4, 8)]
    assert job.table("quarantine", "line", "status") == late_rows


def test_records_read_seconds_apart_get_separate_processing_time_windows(
    spark, tmp_path
):
    job = Job(
        spark, tmp_path, start_live_clock_windows, every=timedelta(milliseconds=100)
    )
    queries = job.start()
    try:
        for delay_seconds, amount in (0, 1), (2, 2):
            time.sleep(delay_seconds)
            job.feed.send(_purchase_line(amount))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert [total for _, total in job.table("windows", "window_start", "total")] == [
        1,
        2,
    ]


def test_processing_time_advances_within_batch(spark, tmp_path):
    job = Job(spark, tmp_path, start_live_clock_windows, size=timedelta(milliseconds=1))
    job.feed.send(*[_purchase_line(1)] * 20_000)
    job.run()
    counts = [n for (n,) in job.table("windows", "n")]
    assert len(counts) > 1 and sum(counts) == 20_000


def test_sql_rollup_passes_updates_to_downstream_transform(spark, tmp_path):
    sql = "WITH own AS (TABLE purchases_csv) SELECT product, max(profit) top FROM own GROUP BY 1;"
    job = Job(
        spark, tmp_path, start_sql_rollup, sql=sql, then=lambda df: df.filter("top > 1")
    )
    for amount in 1, 7:
        job.feed.send(_purchase_line(amount))
        job.run()
    assert job.lines("lines") == ["(Pen,7)"]


def test_group_state_survives_restart(spark, tmp_path):
    job = Job(spark, tmp_path, start_group_lists, size=5)
    for values in range(1, 8), range(8, 13):
        job.feed.send(*(f"1,{value}" for value in values))
        job.run()
    assert job.lines("lines") == ["( 1 2 3 4 5,15)", "( 6 7 8 9 10,40)"]


def test_running_word_counts_resume_after_restart(spark, tmp_path):
    job = Job(spark, tmp_path, start_running_word_counts)
    for line in "b a b", "B":
        job.feed.send(line)
        job.run()
    counts = job.table("occurrences", "seq", "pos", "word", "running_count")
    assert counts == [(1, 1, "b", 1), (1, 2, "a", 1), (1, 3, "b", 2), (2, 1, "b", 3)]


def test_reducer_receives_values_in_order(spark, tmp_path):
    reducers = {"digits": lambda acc, value: acc * 10 + value}
    job = Job(spark, tmp_path, start_group_folds, reducers=reducers, size=3)
    job.feed.send("1,3", "1,1", "1,2", "1,9")
    job.run()
    assert job.lines("lines") == ["digits,1,1,312"]


def test_idle_group_times_out_without_new_record_for_its_key(spark, tmp_path):
    job = Job(spark, tmp_path, start_group_sums_with_timeout)
    job.feed.send((0, "1,5"), until=2)
    job.run()
    assert job.table("groups", "total") == []
    job.feed.send((2.001, "2,7"))
    job.run()
    assert job.table("groups", "total", "reason") == [(5, "idle")]


def test_only_changed_labels_are_logged(spark, tmp_path):
    job = Job(spark, tmp_path, start_labelled_updates)
    for amount in 5, 7:
        job.feed.send(_purchase_line(amount))
        job.run()
    changelog = job.table("updates", "batch", "label", "current_value")
    assert changelog == [(1, "Minimum", 5), (1, "Sum", 5), (2, "Sum", 12)]


def test_sender_receives_each_chunk_in_one_call(spark, tmp_path):
    def send(chunk_id, records):
        (tmp_path / f"sent-{chunk_id}").write_text(
            str([record.amount for record in records])
        )

    job = Job(spark, tmp_path, start_chunked_delivery, chunk_size=3, send=send)
    job.feed.send(*map(_purchase_line, range(7)))
    job.run()
    sent_chunks = [path.read_text() for path in sorted(tmp_path.glob("sent-*"))]
    assert sent_chunks == ["[0, 1, 2]", "[3, 4, 5]", "[6]"]


def test_buffers_employee_rows_while_resignation_feed_lags(spark, tmp_path):
    job = Job(spark, tmp_path, start_row_headcounts, feeds=2)
    employees, resignations = job.feeds
    employees.send(
        *((second, _employee_line("E1", "D1")) for second in (1, 2, 3)), close=True
    )
    resignations.send(until=1)
    job.run()
    assert job.lines("lines") == ["D1 -> 1"]
    resignations.send((2, _employee_line("E1", "D1")), close=True)
    job.run()
    assert job.lines("lines") == ["D1 -> 1", "D1 -> 2"]


def test_emits_zero_headcount_when_department_becomes_empty(spark, tmp_path):
    job = Job(spark, tmp_path, start_people_headcounts, feeds=2)
    employees, resignations = job.feeds
    employees.send(
        _employee_line("E1", "D1"),
        _employee_line("E2", "D1"),
        _employee_line("E3", "D3"),
    )
    job.run()
    employees.send(_employee_line("E1", "D2"), _employee_line("E3", "D3"))
    resignations.send(_employee_line("E2", "D9"))
    job.run()
    changelog = job.table("headcounts", "batch", "department_id", "headcount")
    assert changelog == [(1, "D1", 2), (1, "D3", 1), (2, "D1", 0), (2, "D2", 1)]


def test_two_sided_salted_join_emits_each_pair_once_across_batches(spark, tmp_path):
    job = Job(spark, tmp_path, start_window_matches, feeds=2)
    persons, locations = job.feeds
    names, places = ["Ada", "Bo"], ["Mill", "Quay"]
    person_ids = [1] * 9 + [2] + [3] * 30 + [4]
    location_ids = [1] * 9 + [2] * 30 + [3, 4]
    for name, place in zip(names, places):
        persons.send(*(f"{person_id},{name}" for person_id in person_ids))
        locations.send(*(f"{person_id},{place}" for person_id in location_ids))
        job.run()
    matched_ids = [
        left for left in person_ids for right in location_ids if left == right
    ]
    pairs = job.table("pairs", "person_id", "person_name", "place")
    assert pairs == sorted(itertools.product(matched_ids, names, places))


def test_buffers_unmatched_location_until_join_interval_expires(spark, tmp_path):
    job = Job(spark, tmp_path, start_interval_matches, feeds=2)
    persons, locations = job.feeds
    locations.send((0, "1,Quay"), (0, "2,Mill"), until=500)
    persons.send(until=100)
    job.run()
    assert job.table("matches", "place") == []
    persons.send((100, "1,Ada"), (100.001, "2,Bo"), until=500)
    locations.send(until=500)
    job.run()
    assert job.table("matches", "place", "person_name") == [
        ("Mill", None),
        ("Quay", "Ada"),
    ]


def test_silence_alarm_fires_once_before_feed_resumes(spark, tmp_path):
    job = Job(spark, tmp_path, start_silence_alarms)
    for lines in [(0, "", "A"), (301, "", "B")], [(400, "", "B")], [(500, None, "A")]:
        job.feed.send(*lines)
        job.run()
    changelog = job.table("silences", "batch", "stock", "alarm_at", "resumed_at")
    assert changelog == [(1, "A", at(300), None), (3, "A", at(300), at(500))]


def test_duplicate_refreshes_dedup_ttl_and_expired_state_is_evicted(spark, tmp_path):
    job = Job(spark, tmp_path, start_resend_filter)
    for lines in [(0, "x"), (0, "y"), (300, "x")], [(600, "x"), (901, "x")]:
        job.feed.send(*lines)
        job.run()
    assert job.table("kept", "seq") == [(1,), (2,), (5,)]
    assert job.table("state/recent/version=2", "line") == [("x",)]


def test_archive_files_are_published_complete_and_in_order(spark, tmp_path):
    rolling_policy = {
        "max_age": timedelta(seconds=15),
        "max_idle": timedelta(seconds=10),
    }
    job = Job(spark, tmp_path, start_rolling_archive, **rolling_policy)
    job.feed.send((0, "é", "c"), (5, "", "c"), (6, None, "c"))
    job.run()
    assert job.lines("files") == []
    job.feed.send((14, "b", "c"), (15, "a", "c"), until=25)
    job.run()
    files = sorted((job.output / "files").rglob("part-*"))
    assert [path.read_bytes() for path in files] == ["é\n\nb\n".encode(), b"a\n"]


def test_open_file_lines_are_spooled_once_until_file_closes(spark, tmp_path):
    rolling_policy = {
        "max_age": timedelta(seconds=60),
        "max_idle": timedelta(seconds=10),
    }
    job = Job(spark, tmp_path, start_rolling_archive, **rolling_policy)
    for start in 0, 20:
        job.feed.send(
            *((second, str(second), "c") for second in range(start, start + 20))
        )
        job.run()
    assert job.table("spool", "seq") == [(seq,) for seq in range(1, 41)]
    assert len(job.table("state/open_files/version=2", "since")) == 8
    job.feed.send(close=True)
    job.run()
    [part_file] = (job.output / "files").rglob("part-*")
    assert part_file.read_text().split() == [str(second) for second in range(40)]
