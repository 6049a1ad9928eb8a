"""Keys that share a state bucket keep independent state. All test data is synthetic."""

import pytest

from tallyweir.plans.staff.live import start_people_headcounts
from tallyweir.session import default_settings
from tallyweir.streaming import keyed
from tallyweir.streaming.native import NativeStreamingJob
from tests.support.feeds import Job


def _employee_line(employee_no, department):
    return f"E{employee_no},Name,Clerk,Stores,{department}"


def test_employees_share_state_buckets_but_update_independently(spark, tmp_path):
    job = Job(spark, tmp_path, start_people_headcounts, feeds=2)
    employees, resignations = job.feeds
    employees.send(*(_employee_line(number, "D1") for number in range(10_000)))
    *_, headcount_query = job.start()
    headcount_query.awaitTermination()
    rows_updated = {
        op.operatorName: op.numRowsUpdated
        for op in headcount_query.lastProgress.stateOperators
    }
    assert rows_updated["applyInPandasWithState"] <= 4096

    employees.send(*(_employee_line(number, "D2") for number in range(300)))
    job.run()
    employees.send(*(_employee_line(number, "D1") for number in range(1000, 1300)))
    resignations.send(*(_employee_line(number, "D9") for number in range(200, 700)))
    job.run()
    assert job.table("headcounts", "batch", "department_id", "headcount") == [
        (1, "D1", 10_000),
        (2, "D1", 9700),
        (2, "D2", 300),
        (3, "D1", 9300),
        (3, "D2", 200),
    ]


def test_resume_fails_when_bucket_count_changes(spark, tmp_path):
    job = Job(spark, tmp_path, start_people_headcounts, feeds=2)
    job.run()
    with default_settings(spark, {keyed.STATE_BUCKETS: "7"}):
        with pytest.raises(ValueError, match="use a new folder"):
            job.run()


def test_large_and_null_keys_in_same_bucket_do_not_collide(spark, tmp_path):
    def update_total(state, summaries):
        return (sum(seq for [seq] in [state or (0,), *summaries]),), []

    def start_job(spark, feed, output):
        lines = spark.readStream.schema("seq BIGINT, line STRING").parquet(feed)
        numbers = lines.selectExpr("bigint(line) AS id", "seq")
        sums = keyed.advanced(
            numbers, ["id"], update_total, "total BIGINT", "total BIGINT", buckets=1
        )
        return NativeStreamingJob(spark, output, None).append("sums", sums)

    job = Job(spark, tmp_path, start_job)
    large_id = 2**60
    for ids in [str(large_id), str(large_id + 1), None], [str(large_id), None]:
        job.feed.send(*ids)
        job.run()
    states = keyed.read_states(spark, f"{job.output}/checkpoints/results").collect()
    assert len(states) == 3 and dict(states) == {
        large_id: 1 + 4,
        large_id + 1: 2,
        None: 3 + 5,
    }
