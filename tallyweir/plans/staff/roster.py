"""Batch analyses of the full roster and resignation data. IDs are matched exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, lit

from tallyweir.operators.folds import count
from tallyweir.operators.histories import history
from tallyweir.operators.joins import anti_join, anti_join_as_of
from tallyweir.operators.running import with_running_aggregates
from tallyweir.sinks.loads import validate_and_quarantine
from tallyweir.sources.layouts import EMPLOYEE_LAYOUT, read_records
from tallyweir.sources.text_files import read_lines
from tallyweir.storage import checkpoint_df

EMPLOYEE_ID = ["employee_id"]
DEPARTMENT_KEY = ["department_id"]
HEADCOUNT_AGGS = {"headcount": count()}
STAFF_TABLES = ("employee_lines", "resignation_lines")


def compute_attrition(employees: DataFrame, resignations: DataFrame) -> DataFrame:
    """Compute row counts, distinct employee counts and the attrition rate per department."""
    resigned = resignations.select(*EMPLOYEE_ID, lit(True).alias("resigned")).distinct()
    return (
        employees.groupBy(*DEPARTMENT_KEY, *EMPLOYEE_ID)
        .agg(F.count("*").alias("n"))
        .join(resigned, EMPLOYEE_ID, "left")
        .groupBy(*DEPARTMENT_KEY)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(resigned, 0, n)) AS active_rows"),
            expr("count(*) AS n_people"),
            expr("count(resigned) AS resigned_people"),
        )
        .withColumn("attrition_rate", expr("resigned_people / n_people"))
    )


def format_headcount_line() -> Column:
    """Format a department's headcount as text, e.g. `D7 -> 12`."""
    return format_string("%s -> %s", *DEPARTMENT_KEY, "headcount")


def compute_active_headcounts(
    employees: DataFrame, resignations: DataFrame
) -> DataFrame:
    """Compute a running row count per department, excluding IDs with any resignation."""
    rows = employees.select("seq", *EMPLOYEE_ID, *DEPARTMENT_KEY)
    active = checkpoint_df(anti_join(rows, resignations, EMPLOYEE_ID))
    return with_running_aggregates(
        active, DEPARTMENT_KEY, ["seq"], HEADCOUNT_AGGS
    ).withColumn("line", format_headcount_line())


def write_active_headcounts(
    spark: SparkSession,
    employees_path: str,
    resignations_path: str,
    output: str,
    source_format: str = "parquet",
) -> None:
    """Run `compute_active_headcounts` on line tables or text files and write it to `lines`."""
    inputs = [
        validate_and_quarantine(
            read_lines(spark, source, source_format), EMPLOYEE_LAYOUT, output, feed
        )
        for feed, source in {
            "employees": employees_path,
            "resignations": resignations_path,
        }.items()
    ]
    compute_active_headcounts(*inputs).select("line").write.text(f"{output}/lines")


def build_change_history(employees: DataFrame) -> DataFrame:
    """Return each employee's designation and department history with validity intervals."""
    return history(
        employees, EMPLOYEE_ID, ["designation", *DEPARTMENT_KEY], "seq", "arrived_at"
    )


def read_staff(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the valid employee and resignation records."""
    return [read_records(spark, data_dir, name) for name in STAFF_TABLES]


def active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster rows whose ID has no resignation, regardless of arrival time."""
    return anti_join(*read_staff(spark, data_dir), EMPLOYEE_ID).select(
        "seq", *EMPLOYEE_LAYOUT.names
    )


def active_department_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running row count per department with all resignations known up front."""
    return compute_active_headcounts(*read_staff(spark, data_dir))


def employees_before_resignation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster rows that arrived no later than the employee's first resignation, if any."""
    active = anti_join_as_of(*read_staff(spark, data_dir), EMPLOYEE_ID, "arrived_at")
    return active.select("seq", "arrived_at", *EMPLOYEE_LAYOUT.names)


def department_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, distinct employee counts and the attrition rate per department."""
    return compute_attrition(*read_staff(spark, data_dir))


def employee_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's position history, derived from their successive roster rows."""
    return build_change_history(read_records(spark, data_dir, "employee_lines"))
