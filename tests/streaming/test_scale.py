"""Tests for key skew handling and minimal state access in small batches. All data is synthetic."""

from collections import Counter

import pyarrow as pa

from tallyweir.operators import running
from tallyweir.plans.people.live import start_interval_matches, start_window_matches
from tallyweir.plans.staff.live import start_roster_merge, start_row_headcounts
from tallyweir.plans.text.words import start_frequent_words
from tests.support.feeds import Job, at


def _employee_line(number):
    return f"E{number},Name,Clerk,Stores,D1"


def test_small_batch_updates_its_keys_without_scanning_state_store(spark, tmp_path):
    job = Job(spark, tmp_path, start_roster_merge, feeds=2)
    stored_ids = range(-1_000_000, 0)
    arrival_times = pa.repeat(pa.scalar(at(0)), len(stored_ids))
    lines = [_employee_line(number) for number in stored_ids]
    job.feed.resend(
        pa.table({"seq": list(stored_ids), "arrived_at": arrival_times, "line": lines})
    )
    job.run()
    job.feed.send(*((1, line) for line in lines[::100_000]))
    *_, merge_query = job.start()
    merge_query.awaitTermination()

    [state_operator] = merge_query.lastProgress.stateOperators
    assert merge_query.lastProgress.numInputRows == state_operator.numRowsUpdated == 10
    assert state_operator.customMetrics["rocksdbGetCount"] < 100
    assert state_operator.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert job.table("roster/batch=2", "first_seen") == [(at(0),)] * 10


def test_single_department_backlog_is_range_partitioned(spark, tmp_path, monkeypatch):
    job = Job(spark, tmp_path, start_row_headcounts, feeds=2)
    employees, resignations = job.feeds
    employees.send(*((1, _employee_line(number)) for number in range(400)))
    job.run()

    original_with_slice = running.with_slice
    boundary_counts = []

    def spy_with_slice(df, order, boundaries):
        boundary_counts.append(len(boundaries))
        return original_with_slice(df, order, boundaries)

    monkeypatch.setattr(running, "with_slice", spy_with_slice)
    resignations.send(until=1)
    job.run()
    assert job.table("headcounts", "seq", "headcount") == [
        (n, n) for n in range(1, 401)
    ]
    assert min(boundary_counts) >= 8


def _get_cell_salts(job, cell):
    entries = job.table("admitted", "coalesce(cell, -1)", "coalesce(salt, -1)")
    cell_ids = sorted({cell_id for cell_id, _ in entries} - {-1})
    return {salt for cell_id, salt in entries if cell_id == cell_ids[cell]}


def test_new_hot_key_is_salted_from_next_window_without_losing_matches(spark, tmp_path):
    job = Job(spark, tmp_path, start_window_matches, feeds=2)
    persons, locations = job.feeds
    for second, num_locations in (0, 1), (50, 200), (100, 20):
        persons.send((second, "1,Ada"))
        locations.send(*[(second, "1,Quay")] * num_locations)
        job.run()
    assert Counter(job.table("pairs", "window_start")) == {
        (at(0),): 2 * 201,
        (at(100),): 20,
    }
    assert (
        len(_get_cell_salts(job, cell=0)) == 1
        and len(_get_cell_salts(job, cell=1)) >= 8
    )


def test_interval_join_salts_both_sides_without_duplicating_unmatched_rows(
    spark, tmp_path
):
    job = Job(spark, tmp_path, start_interval_matches, feeds=2)
    persons, locations = job.feeds
    persons.send(*((i / 10, "1,Ada") for i in range(200)), close=True)
    locations.send((119.9, "1,Quay"), (120, "1,Mill"), (5, "1,Pier"), close=True)
    job.run()
    match_counts = Counter(job.table("matches", "place", "person_seq IS NULL"))
    assert match_counts == {("Quay", False): 1, ("Mill", True): 1, ("Pier", False): 200}
    assert len(_get_cell_salts(job, cell=1)) >= 8


def test_frequent_word_estimates_stay_within_error_bounds_after_eviction(
    spark, tmp_path
):
    job = Job(spark, tmp_path, start_frequent_words, one_in=20)
    for start in 0, 2000:
        job.feed.send(
            *(
                f"the w{n} x{n} y{n} {'often' * (n % 3 == 0)}"
                for n in range(start, start + 2000)
            )
        )
        job.run()
    estimates = dict(job.table("frequent/version=2", "word", "estimate"))
    num_words = 4 * 4000 + 1334
    assert estimates.keys() == {"the", "often"}
    assert all(
        0 <= estimates[word] - n <= num_words / 40
        for word, n in {"the": 4000, "often": 1334}.items()
    )
