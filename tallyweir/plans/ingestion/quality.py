"""Data quality monitoring for raw lines: hourly metrics and rejection reasons."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyweir.functions.clock import HOUR, window_start
from tallyweir.sources.delimited import STATUS_OK, parse
from tallyweir.sources.layouts import LAYOUTS
from tallyweir.sources.tables import read_table


def compute_line_quality(lines_df: DataFrame) -> DataFrame:
    """Count blank, short, overlong and distinct lines per `feed` and arrival hour.

    The `expected` column holds the expected number of fields per line for that feed.
    """
    hour_start = window_start("arrived_at", HOUR).alias("hour_start")
    comma_count_expr = "octet_length(line) - octet_length(replace(line, ','))"
    return (
        lines_df.groupBy(
            "feed", hour_start, "expected", expr("nullif(line, '') AS line")
        )
        .agg(count("*").alias("copies"))
        .withColumn("surplus", expr(f"{comma_count_expr} + 1 - expected"))
        .groupBy("feed", "hour_start")
        .agg(
            expr("sum(copies) AS n_lines"),
            expr("sum(if(line IS NULL, copies, 0)) AS n_blank"),
            expr("sum(if(surplus < 0, copies, 0)) AS n_short"),
            expr("sum(if(surplus > 0, copies, 0)) AS n_extra"),
            expr("count(line) AS n_distinct"),
            expr("max(char_length(line)) AS max_chars"),
        )
    )


def count_rejection_reasons(parsed_df: DataFrame) -> DataFrame:
    """Count rejected lines per `feed` and reason, with the `seq` of the first occurrence."""
    feed_total = F.sum("n_lines").over(Window.partitionBy("feed"))
    return (
        parsed_df.groupBy("feed", "status")
        .agg(count("*").alias("n_lines"), F.min("seq").alias("first_seq"))
        .withColumn("share", col("n_lines") / feed_total)
        .filter(col("status") != STATUS_OK)
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine reasons for each parsed feed, showing what producers need to fix."""
    feed_dfs = [
        parse(read_table(spark, data_dir, name), layout)
        .drop(*layout.names)
        .withColumn("feed", lit(name))
        for name, layout in LAYOUTS.items()
        if layout.fields
    ]
    return count_rejection_reasons(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly line quality metrics for every comma-separated feed."""
    feed_dfs = [
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS feed", f"{layout.width} AS expected", "arrived_at", "line"
        )
        for name, layout in LAYOUTS.items()
        if layout.width > 1
    ]
    return compute_line_quality(reduce(DataFrame.union, feed_dfs))
