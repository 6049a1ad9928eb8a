"""Uniquely named temporary views over headerless CSV data."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyweir import storage
from tallyweir.sources.delimited import Layout, records

# Strings are quoted where needed and never trimmed, so they round-trip unchanged.
_LOSSLESS_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    view_name = f"csv_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def source_table(lines: DataFrame, layout: Layout) -> AbstractContextManager[str]:
    """Register a typed, context-managed view of the batch or streaming `lines` matching `layout`.

    Spark's CSV reader validates only the columns a query uses, so column pruning affects which
    rows it returns. This view has the same rows for every query.
    """
    return _temp_view(records(lines.select("line"), layout))


def result_table(
    spark: SparkSession, path: str, schema: str
) -> AbstractContextManager[str]:
    """Register a context-managed CSV view to insert into. Empty strings are read back as null."""
    storage.make_folder(spark, path)
    return _temp_view(
        spark.read.schema(schema).options(**_LOSSLESS_CSV_OPTIONS).csv(path)
    )
