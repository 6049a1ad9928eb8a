"""Streaming rosters and headcounts built from the employee and resignation feeds."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyweir.operators.folds import Folds, fold, max_fold, merge, min_fold, total
from tallyweir.operators.joins import Lookup, anti_join_as_of
from tallyweir.plans.staff.roster import (
    DEPARTMENT_KEY,
    EMPLOYEE_ID,
    HEADCOUNT_AGGS,
    STAFF_TABLES,
    format_headcount_line,
)
from tallyweir.sinks.logs import read_latest, read_log
from tallyweir.sources.feeds import Feed, create_empty_records
from tallyweir.sources.layouts import EMPLOYEE_LAYOUT, read_records
from tallyweir.streaming.backfill import replay
from tallyweir.streaming.batches import Batch
from tallyweir.streaming.carried import (
    emit_final_rows,
    with_stateful_running_aggregates,
    union_with_state,
)
from tallyweir.streaming.keyed import (
    advanced,
    split_rows_and_states,
    union_rows_and_states,
    get_state_bucket_count,
)
from tallyweir.streaming.native import NativeStreamingJob
from tallyweir.streaming.ordered import (
    ANY_ORDER,
    BY_ARRIVAL,
    OrderedBatch,
    start_ordered,
)

_IS_EMPLOYEE = "feed = 'employees'"
_DETAIL_COLUMNS = ["employee_name", "designation", "department", "department_id"]
_RESIGNATION_AGGS = {"resigned_at": min_fold(f"if({_IS_EMPLOYEE}, NULL, arrived_at)")}
# Only min and max are used, so merging is order-independent and idempotent.
_ROSTER_AGGS = {
    "latest": max_fold(
        f"if({_IS_EMPLOYEE}, struct(seq, {', '.join(_DETAIL_COLUMNS)}), NULL)"
    ),
    "first_seen": min_fold(f"if({_IS_EMPLOYEE}, arrived_at, NULL)"),
    **_RESIGNATION_AGGS,
}
# A resignation takes precedence over any employee record; otherwise the highest `seq` wins.
_EMPLOYEE_STATUS_AGGS = {
    "standing": max_fold(
        f"struct(NOT {_IS_EMPLOYEE} AS has_resigned, seq, department_id)"
    )
}
_EMPLOYEE_STATUS_COLUMNS = {
    "has_resigned": "BOOLEAN",
    "seq": "BIGINT",
    "department_id": "STRING",
}


def _build_staff_stream(
    job: NativeStreamingJob,
    feeds: tuple[Feed, Feed],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    emit_ready_rows: Callable[
        [OrderedBatch, DataFrame], DataFrame
    ] = lambda _, rows: rows,
) -> DataFrame:
    """Build a stream by applying `transform` to each batch of employee and resignation records."""
    feeds_by_name = dict(zip(("employees", "resignations"), feeds))
    schema = transform(
        create_empty_records(job.spark, EMPLOYEE_LAYOUT).withColumn("feed", lit(""))
    ).schema

    def transform_batch(batch: OrderedBatch) -> DataFrame:
        return emit_ready_rows(batch, transform(batch.rows))

    return job.admitted(feeds_by_name, EMPLOYEE_LAYOUT, order, transform_batch, schema)


def _make_employee_aggregator(folds: Folds) -> Callable[[DataFrame], DataFrame]:
    return partial(fold, keys=EMPLOYEE_ID, folds=folds)


def start_active_employees(
    spark: SparkSession,
    employees: Feed,
    output: str,
    resigned: DataFrame,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append employee rows whose `employee_id` is not in the `resigned` table to `active`.

    The table is read once at startup, and the job is stateless.
    """
    resigned_lookup = Lookup(resigned.select(*EMPLOYEE_ID).distinct())

    def process_batch(batch: Batch) -> None:
        batch.append(
            "active", resigned_lookup.join(batch.rows, EMPLOYEE_ID, "left_anti")
        )

    return start_ordered(
        spark, employees, EMPLOYEE_LAYOUT, ANY_ORDER, output, process_batch, every
    )


def _emit_final_employee_rows(batch: OrderedBatch, rows: DataFrame) -> DataFrame:
    """Emit final rows, buffering each employee row until no earlier resignation can arrive."""
    is_final = ~expr(_IS_EMPLOYEE) | (col("arrived_at") <= batch.clock)
    return emit_final_rows(
        batch, "waiting", union_with_state(batch, "waiting", rows), is_final
    )


def _publish_headcounts(batch: Batch) -> None:
    rows, resigned = split_rows_and_states(batch)
    employees = rows.filter(_IS_EMPLOYEE).drop("feed")
    resignations = resigned.withColumnRenamed("resigned_at", "arrived_at")
    active = anti_join_as_of(employees, resignations, EMPLOYEE_ID, "arrived_at")
    headcounts = with_stateful_running_aggregates(
        batch, "departments", active, DEPARTMENT_KEY, BY_ARRIVAL, HEADCOUNT_AGGS
    )
    formatted = headcounts.drop("arrived_at").withColumn(
        "line", format_headcount_line()
    )
    batch.append_both("headcounts", "lines", formatted, "line")


def start_row_headcounts(
    spark: SparkSession,
    employees: Feed,
    resignations: Feed,
    output: str,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Count employee rows per department, excluding those that arrive after a resignation.

    Each new count is appended to `headcounts` and, as text, to `lines`. A row is buffered until
    both feeds reach its arrival time, so the result does not depend on which feed is read first.
    """
    job = NativeStreamingJob(spark, output, every)
    columns = [*BY_ARRIVAL, *EMPLOYEE_ID, *DEPARTMENT_KEY, "feed"]
    events = _build_staff_stream(
        job,
        (employees, resignations),
        BY_ARRIVAL,
        lambda rows: rows[columns],
        _emit_final_employee_rows,
    )
    # Employee rows are aggregated too, so update mode re-emits the first resignation for their IDs.
    resigned = fold(events, EMPLOYEE_ID, _RESIGNATION_AGGS).filter(
        "resigned_at IS NOT NULL"
    )
    return job.each_batch(
        union_rows_and_states(events, resigned), _publish_headcounts, "update"
    )


def start_roster_merge(
    spark: SparkSession,
    employees: Feed,
    resignations: Feed,
    output: str,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Upsert each batch into the table read by `read_roster`.

    A batch appends an updated row for each ID it contains, without reading any other IDs.
    """
    job = NativeStreamingJob(spark, output, every)
    changes = _build_staff_stream(
        job,
        (employees, resignations),
        ANY_ORDER,
        _make_employee_aggregator(_ROSTER_AGGS),
    )
    return job.log_updates("roster", merge(changes, EMPLOYEE_ID, _ROSTER_AGGS))


def read_roster(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest row per employee, excluding IDs that appear only in resignations."""
    return (
        read_latest(spark, f"{output}/roster", EMPLOYEE_ID)
        .filter("latest IS NOT NULL")
        .selectExpr(
            *EMPLOYEE_ID,
            *(f"latest.{name}" for name in _DETAIL_COLUMNS),
            "latest.seq AS last_seq",
            "first_seen",
            "resigned_at",
        )
    )


def _get_active_department(
    has_resigned: bool, _seq: int, department_id: str
) -> str | None:
    return None if has_resigned else department_id


def _compute_headcount_deltas(
    before: tuple | None, standings: Sequence[tuple]
) -> tuple[tuple, list[tuple]]:
    """Return an employee's highest-precedence status and the headcount deltas per department."""
    after = max(*standings, before or ())
    old_dept = _get_active_department(*before) if before else None
    new_dept = _get_active_department(*after)
    deltas = [] if old_dept == new_dept else [(old_dept, -1), (new_dept, 1)]
    return after, [(department, delta) for department, delta in deltas if department]


def start_people_headcounts(
    spark: SparkSession,
    employees: Feed,
    resignations: Feed,
    output: str,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Log each update to a department's active employee count to `headcounts`.

    Counts decrease when an employee transfers or resigns. A count of 0 retracts the department.
    """
    num_buckets = get_state_bucket_count(spark)
    job = NativeStreamingJob(spark, output, every, buckets=num_buckets)
    statuses = _build_staff_stream(
        job,
        (employees, resignations),
        ANY_ORDER,
        _make_employee_aggregator(_EMPLOYEE_STATUS_AGGS),
    )
    deltas = advanced(
        statuses.select(*EMPLOYEE_ID, "standing.*"),
        EMPLOYEE_ID,
        _compute_headcount_deltas,
        state=", ".join(map(" ".join, _EMPLOYEE_STATUS_COLUMNS.items())),
        output="department_id STRING, change BIGINT",
        buckets=num_buckets,
    )
    return job.log_updates(
        "headcounts", fold(deltas, DEPARTMENT_KEY, {"headcount": total("change")})
    )


def stream_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed roster rows, anti-joined against a static resignation list."""
    resigned = read_records(spark, data_dir, "resignation_lines")
    start_job = partial(start_active_employees, resigned=resigned)
    output = replay(spark, data_dir, start_job, "employee_lines", by="seq")
    return read_log(spark, f"{output}/active").select("seq", *EMPLOYEE_LAYOUT.names)


def department_headcount_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running row count per department, excluding employees who had already resigned."""
    output = replay(
        spark,
        data_dir,
        start_row_headcounts,
        *STAFF_TABLES,
        by="arrived_at",
        deliveries=2,
    )
    return read_log(spark, f"{output}/headcounts")


def employee_roster_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster table after upserting all batches from both feeds."""
    output = replay(
        spark,
        data_dir,
        start_roster_merge,
        *STAFF_TABLES,
        by="arrived_at",
        deliveries=3,
    )
    return read_roster(spark, output)


def stream_headcount_with_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct active employees per department at the end of both feeds."""
    output = replay(
        spark,
        data_dir,
        start_people_headcounts,
        *STAFF_TABLES,
        by="arrived_at",
        deliveries=2,
    )
    headcounts = read_latest(spark, f"{output}/headcounts", DEPARTMENT_KEY)
    return headcounts.filter("headcount > 0").drop("update_no")
