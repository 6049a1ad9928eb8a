"""Batch-load raw lines into a typed table, quarantining the invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweir import storage
from tallyweir.session import run_concurrently
from tallyweir.sources.delimited import (
    STATUS_OK,
    Layout,
    get_valid_rows,
    clear_parsed_lines,
    parse,
    get_rejected_rows,
)

RECORDS = "records"
QUARANTINE = "quarantine"


def _parse_and_materialise(path: str, lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse `lines` and materialise the result as Parquet to avoid reparsing on each read."""
    parsed = clear_parsed_lines(parse(lines, layout), layout)
    parsed.write.parquet(path)
    return lines.sparkSession.read.schema(parsed.schema).parquet(path)


def validate_and_quarantine(
    lines: DataFrame, layout: Layout, output: str, feed_name: str | None = None
) -> DataFrame:
    """Write the invalid lines to `<output>/quarantine` and return the valid ones as typed rows.

    Jobs with several inputs pass `feed_name` to partition the quarantine by a `feed` column.
    """
    parsed = _parse_and_materialise(
        storage.new_scratch_path(lines.sparkSession, "parsed"), lines, layout
    )
    quarantine_path = f"{output}/{QUARANTINE}" + (
        f"/feed={feed_name}" if feed_name else ""
    )
    get_rejected_rows(parsed, layout).write.parquet(quarantine_path)
    return get_valid_rows(parsed, layout)


def _append_missing(rows: DataFrame, table: str, identity: str) -> None:
    spark = rows.sparkSession
    if storage.exists(spark, table):
        min_id, max_id = rows.agg(F.min(identity), F.max(identity)).first()
        # The range filter is pushed down to the Parquet scan, skipping non-overlapping loads.
        existing = spark.read.schema(rows.schema).parquet(table)
        existing_ids = (
            existing.filter(col(identity).between(min_id, max_id))
            .select(identity)
            .distinct()
        )
        rows = rows.join(existing_ids, identity, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(table)


def load(lines: DataFrame, layout: Layout, output: str, identity: str = "seq") -> None:
    """Append valid `lines` to `<output>/records` and invalid ones to `<output>/quarantine`.

    The load is idempotent: rows whose `identity` was written by an earlier load are skipped.
    """
    with storage.temporary_folder(lines.sparkSession, "load") as temp_dir:
        parsed = _parse_and_materialise(f"{temp_dir}/parsed", lines, layout)
        tables = {
            RECORDS: get_valid_rows(parsed, layout),
            QUARANTINE: get_rejected_rows(parsed, layout),
        }
        append_actions = [
            partial(_append_missing, rows, f"{output}/{name}", identity)
            for name, rows in tables.items()
        ]
        run_concurrently(lines.sparkSession, append_actions)


def read_load_results(spark: SparkSession, output: str) -> DataFrame:
    """Union the typed table and the quarantine, returning one row per line with its status."""
    valid_df = spark.read.parquet(f"{output}/{RECORDS}").withColumn(
        "status", lit(STATUS_OK)
    )
    return valid_df.unionByName(
        spark.read.parquet(f"{output}/{QUARANTINE}"), allowMissingColumns=True
    )
