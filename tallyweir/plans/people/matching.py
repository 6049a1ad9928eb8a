"""Batch joins of persons and locations. IDs are compared numerically."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyweir.functions.clock import SECOND, window_start
from tallyweir.functions.text import format_tuple
from tallyweir.operators.histories import history
from tallyweir.operators.joins import as_of_join, salted_join
from tallyweir.operators.windows import assign_tumbling_windows
from tallyweir.sinks.loads import validate_and_quarantine
from tallyweir.sources.layouts import LOCATION_LAYOUT, PERSON_LAYOUT, read_records
from tallyweir.sources.text_files import read_lines

PERSON_ID = ["person_id"]
PEOPLE_TABLES = ("person_lines", "location_lines")
JOIN_WINDOW = 100 * SECOND


def _matches(
    persons_df: DataFrame, locations_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Include `seq` so that otherwise identical rows of a hot key get different salts.
    return salted_join(
        persons_df.select(*keys, "person_name", col("seq").alias("person_seq")),
        locations_df.select(*keys, "place", "seq"),
        keys,
    ).select(*keys, "person_name", "place")


def join_persons_locations(persons_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Inner-join on person ID. Inputs are not deduplicated, so duplicate rows fan out."""
    return _matches(persons_df, locations_df, PERSON_ID)


def join_within_windows(
    persons_df: DataFrame, locations_df: DataFrame, size: timedelta = JOIN_WINDOW
) -> DataFrame:
    """Like `join_persons_locations`, but also join on the arrival-time window, `window_start`."""
    windowed_dfs = [
        assign_tumbling_windows(df, "arrived_at", size)
        for df in (persons_df, locations_df)
    ]
    return _matches(*windowed_dfs, ["window_start", *PERSON_ID])


def format_match_line() -> Column:
    """Format a joined row as text, e.g. `(7,Ada,Lisbon)`."""
    return format_tuple(*PERSON_ID, "person_name", "place")


def write_all_matches(
    spark: SparkSession,
    persons_path: str,
    locations_path: str,
    output: str,
    source_format: str = "parquet",
) -> None:
    """Join two line tables, or sets of text files, on person ID and write the matches to `lines`."""
    joined_df = join_persons_locations(
        validate_and_quarantine(
            read_lines(spark, persons_path, source_format),
            PERSON_LAYOUT,
            output,
            "persons",
        ),
        validate_and_quarantine(
            read_lines(spark, locations_path, source_format),
            LOCATION_LAYOUT,
            output,
            "locations",
        ),
    )
    joined_df.select(format_match_line()).write.text(f"{output}/lines")


def reconcile_window_join(
    persons_df: DataFrame, locations_df: DataFrame, size: timedelta = JOIN_WINDOW
) -> DataFrame:
    """Count the pairs a window join matches and misses per person ID, without running the join."""
    combined_df = persons_df.selectExpr(
        *PERSON_ID, "arrived_at", "true AS is_person"
    ).union(locations_df.selectExpr(*PERSON_ID, "arrived_at", "false"))
    status_expr = """
        CASE WHEN person_rows = 0 THEN 'no_person' WHEN location_rows = 0 THEN 'no_location'
             WHEN window_pairs > 0 THEN 'matched' ELSE 'missed' END"""
    return (
        combined_df.groupBy(*PERSON_ID, window_start("arrived_at", size))
        .agg(
            expr("count_if(is_person) AS persons"),
            expr("count_if(NOT is_person) AS places"),
        )
        .groupBy(*PERSON_ID)
        .agg(
            expr("sum(persons) AS person_rows"),
            expr("sum(places) AS location_rows"),
            expr("sum(persons * places) AS window_pairs"),
        )
        .selectExpr(
            "*",
            "person_rows * location_rows - window_pairs AS missed_pairs",
            f"{status_expr} AS status",
        )
    )


def with_name_at_arrival(persons_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Enrich each distinct location report with the person's latest name as of its arrival time."""
    names_df = persons_df.withColumnRenamed("seq", "person_seq")
    enriched_df = as_of_join(
        locations_df.distinct(),
        names_df,
        PERSON_ID,
        "arrived_at",
        ["person_seq", "person_name"],
    )
    return enriched_df.select(
        "seq", *PERSON_ID, "place", "arrived_at", "person_name", "person_seq"
    )


def _read_people(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_records(spark, data_dir, table_name) for table_name in PEOPLE_TABLES]


def person_location_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join persons and locations on person ID, regardless of arrival time."""
    return join_persons_locations(*_read_people(spark, data_dir))


def person_location_window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 100-second window join over archived data, without streaming state."""
    return join_within_windows(*_read_people(spark, data_dir)).withColumn(
        "line", format_match_line()
    )


def person_location_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched IDs and the number of pairs the 100-second window join misses."""
    return reconcile_window_join(*_read_people(spark, data_dir))


def location_names_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location report with the person's name as of its arrival time."""
    return with_name_at_arrival(*_read_people(spark, data_dir))


def person_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each person's consecutive reports from the same place into stays."""
    reports_df = read_records(spark, data_dir, "location_lines").distinct()
    stays_df = history(reports_df, PERSON_ID, ["place"], "seq", "arrived_at")
    return stays_df.toDF(
        *PERSON_ID, "stay_no", "place", "arrived_at", "left_at", "n_reports"
    )
