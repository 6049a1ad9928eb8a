"""Read plain text files with line numbers."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from tallyweir.operators.joins import Lookup
from tallyweir.sources.tables import LINE_SCHEMA
from tallyweir.storage import checkpoint_df


def with_file_metadata(text_df: DataFrame, *columns: str) -> DataFrame:
    """Return each `line` of a batch or streaming text scan with its `file` and `split_start`."""
    metadata_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
    ]
    return text_df.selectExpr(*metadata_exprs, "value AS line", *columns)


def with_line_no(
    lines_df: DataFrame, series: Column, file_order: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `line_no` per `series` of files, ordered by `file_order` and then file name.

    Expects the output of `with_file_metadata`. Large files are read in parallel splits. A line's
    number is its position in its split plus the line count of all preceding splits, which avoids
    sorting the text itself.
    """
    # Checkpoint to scan the files only once, as Spark may choose different splits on a rescan.
    scanned_df = checkpoint_df(
        lines_df.withColumn("_id", monotonically_increasing_id())
    )
    split_keys = [*file_order, "file", "split_start"]
    running_count = F.sum("_lines").over(
        Window.partitionBy("series").orderBy(*split_keys)
    )
    offsets = Lookup(
        scanned_df.groupBy(*split_keys)
        .agg(count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .withColumn("series", series)
        .select(
            *split_keys, "series", (running_count - col("_last_id")).alias("_offset")
        )
    )
    numbered_df = offsets.join(scanned_df, split_keys).withColumn(
        "line_no", expr("_id + _offset")
    )
    return numbered_df.drop("file", "split_start", "_id", "_offset")


def read_numbered_lines(
    spark: SparkSession, path: str, series: Column | None = None
) -> DataFrame:
    """Recursively read the text files under `path` as `line`, `series` and `line_no`.

    Each file is numbered separately unless `series`, an expression on `file`, groups several.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    return with_line_no(
        with_file_metadata(text_df), col("file") if series is None else series
    )


def read_lines(
    spark: SparkSession, source: str, source_format: str = "parquet"
) -> DataFrame:
    """Read the input of a batch job from a `parquet` line table or plain `text` files.

    Text files are ordered by name, and `arrived_at` is set to the read time for all their lines.
    """
    if source_format == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(source)
    if source_format != "text":
        raise ValueError(f"lines come as 'parquet' or 'text', not as {source_format!r}")
    lines_df = read_numbered_lines(spark, source, series=lit(""))
    now = lit(datetime.now(timezone.utc))
    return lines_df.select(col("line_no").alias("seq"), now.alias("arrived_at"), "line")
