"""Key skew reporting: find each feed's hot keys to guide cluster sizing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyweir.operators.ranking import top_n_per_group
from tallyweir.sources.layouts import read_records

# The grouping key used by each feed's jobs.
GROUPING_KEYS = {
    "trade_lines": "stock",
    "purchase_lines": "month_name",
    "employee_lines": "department_id",
    "resignation_lines": "employee_id",
    "person_lines": "person_id",
    "location_lines": "person_id",
    "keyed_number_lines": "key_id",
    "text_lines": "channel",
}


def rank_hot_keys(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` keys of each `feed` by row count. `key` must not be null."""
    # Each feed's total has a null key and ranks first, so a single pass over the data is enough.
    counts_df = df.groupingSets([["feed", "key"], ["feed"]], "feed", "key").agg(
        count("*").alias("n_lines")
    )
    ranked_df = top_n_per_group(
        counts_df, ["feed"], [desc("n_lines"), "key"], limit + 1
    )
    feed_total = F.max("n_lines").over(Window.partitionBy("feed"))
    return (
        ranked_df.withColumn("share", col("n_lines") / feed_total)
        .filter("key IS NOT NULL")
        .selectExpr("feed", "pos - 1 AS pos", "key", "n_lines", "share")
    )


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keys of each keyed feed, with their share of its valid lines."""
    feed_dfs = [
        read_records(spark, data_dir, name).selectExpr(
            f"'{name}' AS feed", f"string({key}) AS key"
        )
        for name, key in GROUPING_KEYS.items()
    ]
    return rank_hot_keys(reduce(DataFrame.union, feed_dfs))
