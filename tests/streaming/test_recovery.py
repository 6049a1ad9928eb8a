"""Tests for exactly-once output under failures, redeliveries and restarts."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tallyweir import storage
from tallyweir.plans.numbers.groups import export_unfinished_groups, start_group_sums
from tallyweir.plans.people.live import start_window_matches
from tallyweir.plans.purchases.live_totals import read_daily_totals, start_daily_totals
from tallyweir.plans.staff.live import read_roster, start_roster_merge
from tallyweir.plans.text.words import start_word_counts
from tallyweir.plans.trades.stored_report import start_report_upserts, get_report_table
from tallyweir.sinks.versions import list_versions
from tallyweir.sources.layouts import TEXT_LAYOUT
from tallyweir.sources.tables import SCHEMAS
from tallyweir.streaming import batches
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.ordered import BY_SEQ, start_ordered
from tallyweir.streaming.runs import run_with_retries
from tests.support.compare import collect_rows
from tests.support.feeds import Feed, Job, at, text_lines


def _fail_once(monkeypatch, suffix, after_the_move):
    """Patch `storage.move` to fail the first time its target path ends with `suffix`."""
    original_move = storage.move
    pending_failures = [suffix]

    def flaky_move(spark, source, target):
        should_fail = (
            target.endswith(suffix) and pending_failures and pending_failures.pop()
        )
        if after_the_move or not should_fail:
            original_move(spark, source, target)
        if should_fail:
            raise OSError("made-up outage")

    monkeypatch.setattr(storage, "move", flaky_move)
    return pending_failures


@pytest.mark.parametrize(
    "lost", ["lines/batch=2", "admitted/batch=2", "progress/2.json"]
)
def test_retry_completes_partially_published_batch(spark, tmp_path, monkeypatch, lost):
    pending_failures = _fail_once(monkeypatch, lost, after_the_move=False)
    job = Job(spark, tmp_path, start_group_sums, size=3)
    for values in (1, 2), (4, 8), (16, 32):
        job.feed.send(*(f"1,{value}" for value in values))
        run_with_retries(job.start)
    assert not pending_failures
    assert job.lines("lines") == ["1,1,1,3,7", "1,2,4,6,56"]


def test_published_but_uncommitted_update_is_logged_once(spark, tmp_path, monkeypatch):
    pending_failures = _fail_once(monkeypatch, "counts/batch=1", after_the_move=True)
    job = Job(spark, tmp_path, start_word_counts)
    for line in "a b a", "A":
        job.feed.send(line)
        run_with_retries(job.start)
    assert not pending_failures
    assert job.table("counts", "batch", "word", "n") == [
        (1, "a", 2),
        (1, "b", 1),
        (2, "a", 3),
    ]


def test_backfills_from_archive_then_continues_with_live_feed(spark, tmp_path):
    archive = Feed(tmp_path / "archive")

    def start_job(session, feed, output):
        return start_group_sums(session, [str(archive.folder), feed], output, size=3)

    job = Job(spark, tmp_path, start_job)
    archive.resend(
        [{"seq": seq, "arrived_at": at(seq), "line": "1,1"} for seq in range(-4, 0)]
    )
    job.run()
    job.feed.send("1,2", "1,4")
    job.run()
    assert job.lines("lines") == ["1,1,-4,-2,3", "1,2,-1,2,7"]


def test_quarantines_records_after_end_of_feed(spark, tmp_path):
    job = Job(spark, tmp_path, start_group_sums, size=2)
    job.feed.send("1,1", "1,2", "1,4", close=True)
    job.run()
    job.feed.send("1,8")
    job.run()
    assert job.lines("lines") == ["1,1,1,2,3"]
    assert job.table("quarantine", "line", "status") == [("1,8", "out_of_order")]


@pytest.mark.parametrize("deliveries", [1, 2, 5])
def test_placeholder_date_is_not_treated_as_end_of_feed(spark, tmp_path, deliveries):
    rows = [
        {"seq": seq, "arrived_at": at(seq), "line": f"{seq % 2},1"}
        for seq in range(100)
    ]
    rows[3]["arrived_at"] = datetime(9999, 12, 31, tzinfo=timezone.utc)
    Feed(tmp_path / "keyed_number_lines.parquet").resend(rows)
    options = {"by": "seq", "deliveries": deliveries}
    output = replay(
        spark, str(tmp_path), start_group_sums, "keyed_number_lines", **options
    )
    group_starts = [
        (key, group, 20 * group + key) for key in (0, 1) for group in range(5)
    ]
    expected = [
        f"{key},{group + 1},{seq},{seq + 18},10" for key, group, seq in group_starts
    ]
    assert sorted(text_lines(f"{output}/lines")) == expected


def test_rejects_resume_with_different_window_size(spark, tmp_path):
    job = Job(spark, tmp_path, start_window_matches, feeds=2)
    job.run()
    paths = [str(path) for path in (*(feed.folder for feed in job.feeds), job.output)]
    with pytest.raises(ValueError, match="use a new folder"):
        start_window_matches(spark, *paths, size=timedelta(seconds=5))


def test_exporting_group_state_leaves_job_resumable(spark, tmp_path):
    job = Job(spark, tmp_path, start_group_sums, size=3)
    job.feed.send("1,1", "1,2", "2,4", "2,8", "2,16")
    job.run()
    contents_before = {
        path: path.read_bytes() for path in job.output.rglob("*") if path.is_file()
    }
    export_unfinished_groups(spark, str(job.output), str(tmp_path / "export"))
    assert spark.read.parquet(str(tmp_path / "export")).collect() == [(1, 2, 3)]
    assert contents_before == {path: path.read_bytes() for path in contents_before}
    job.feed.send("1,32")
    job.run()
    assert job.lines("lines") == ["2,1,3,5,28", "1,1,1,6,35"]


def _job_with_step(spark, tmp_path, process_batch, every=None):
    def start_job(session, feed, output):
        return start_ordered(
            session, feed, TEXT_LAYOUT, BY_SEQ, output, process_batch, every
        )

    return Job(spark, tmp_path, start_job)


def test_job_fails_after_three_retries(spark, tmp_path):
    attempts = []

    def fail_batch(batch):
        attempts.append(batch.number)
        raise OSError("made-up outage")

    job = _job_with_step(spark, tmp_path, fail_batch)
    job.feed.send("line")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_with_retries(job.start)
    assert attempts == [1] * 4
    assert not spark.streams.active


def test_expires_only_old_snapshots_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "KEPT_SNAPSHOTS", 2)
    job = _job_with_step(
        spark,
        tmp_path,
        lambda batch: batch.replace("last", batch.rows),
        timedelta(milliseconds=50),
    )
    for num_deliveries in 1, 3:
        [query] = job.start()
        for _ in range(num_deliveries):
            job.feed.send("line")
            query.processAllAvailable()
        query.stop()
    assert list_versions(spark, str(job.output / "last")) == [1, 3, 4]


def test_late_trade_rewrites_only_affected_partitions_once(spark, tmp_path):
    rows = [(day, "A", at(day * 86_400), 100.0, 1) for day in (-1, 1, 2)]
    history_df = spark.createDataFrame(rows, SCHEMAS["trades"])
    job = Job(spark, tmp_path, start_report_upserts, history=history_df)
    delivery = job.feed.send((0, "02/01/2024,08:00:00,200,1", "A"))
    job.run()
    job.feed.resend(delivery)
    job.run()

    report_df = get_report_table(spark, str(job.output)).read().orderBy("window_start")
    assert report_df.select("n_trades", "price_change_pct", "origin").collect() == [
        (1, 0.0, "history"),
        (1, 100.0, "feed"),
        (1, -50.0, "history"),
        (1, 0.0, "history"),
    ]
    rewritten_partitions = sorted(
        path.name for path in job.output.glob("report/version=[12]/day=*")
    )
    assert rewritten_partitions == ["day=2024-01-02", "day=2024-01-03"]
    assert job.table("quarantine", "line", "status") == [
        (delivery[0]["line"], "out_of_order")
    ]


def test_daily_totals_count_redelivered_rows_once(spark, tmp_path):
    rows = [
        (day, date(2024, 6, day), "June", "Category1", "Pen", 100) for day in (1, 2)
    ]
    history_df = spark.createDataFrame(rows, SCHEMAS["purchases"])
    job = Job(spark, tmp_path, start_daily_totals, history=history_df)
    delivery = job.feed.send(
        *(f"0{day}-06-2024,June,Category1,Pen,5" for day in (2, 3))
    )
    job.run()
    job.feed.resend(delivery)
    job.run()
    totals_df = read_daily_totals(spark, str(job.output)).orderBy("purchase_date")
    assert totals_df.select("total", "n_from_feed").collect() == [
        (100, 0),
        (105, 1),
        (5, 1),
    ]


def test_roster_retains_early_resignations_and_ignores_redeliveries(spark, tmp_path):
    job = Job(spark, tmp_path, start_roster_merge, feeds=2)
    employees, resignations = job.feeds
    resignations.send((1, "E2,Bo,Clerk,Stores,D1"), (1, "E9,Cy,Clerk,Stores,D1"))
    first_delivery = employees.send((2, "E1,Ada,Clerk,Stores,D1"))
    job.run()
    employees.send((3, "E1,Ada,Chief,Stores,D1"), (4, "E2,Bo,Clerk,Stores,D1"))
    job.run()
    employees.resend(first_delivery)
    job.run()
    roster_df = read_roster(spark, str(job.output)).orderBy("employee_id")
    actual = collect_rows(roster_df.select("designation", "first_seen", "resigned_at"))
    assert [tuple(row.values()) for row in actual] == [
        ("Chief", at(2), None),
        ("Clerk", at(4), at(1)),
    ]
