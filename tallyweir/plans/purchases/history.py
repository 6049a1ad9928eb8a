"""Purchase history reports. Strings are compared exactly; duplicates and refunds are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, grouping_id, lit, trunc, year

from tallyweir.functions.changes import percent_change
from tallyweir.operators.ranking import top_n_per_group
from tallyweir.sources.tables import read_table

FEATURED_CATEGORY = "Category5"


def nest_purchases(
    purchases_df: DataFrame, category: str = FEATURED_CATEGORY
) -> DataFrame:
    """Nest each purchase in `category` in a struct, with a `weight` of 1 for counting."""
    return purchases_df.filter(col("category") == category).selectExpr(
        "seq",
        "struct(purchase_date, month_name, category, product, amount AS profit) AS purchase",
        "1 AS weight",
    )


def summarise_months(purchases_df: DataFrame) -> DataFrame:
    """Return the count, sum, mean and min/max purchases per month name, breaking ties by lowest `seq`."""
    non_null_filter = "FILTER (WHERE amount IS NOT NULL)"
    return (
        purchases_df.groupBy("month_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(amount) AS n_amounts"),
            expr("sum(amount) AS total"),
            expr(f"min(struct(amount, seq, product)) {non_null_filter} AS low"),
            expr(
                f"max(struct(amount, ~seq AS earliness, product)) {non_null_filter} AS high"
            ),
        )
        .selectExpr(
            "month_name",
            "n_rows",
            "n_amounts",
            "total",
            "try_divide(total, n_amounts) AS average",
            "low.amount AS min_amount",
            "low.seq AS min_seq",
            "low.product AS min_product",
            "high.amount AS max_amount",
            "~high.earliness AS max_seq",
            "high.product AS max_product",
        )
    )


def compute_subtotals(purchases_df: DataFrame) -> DataFrame:
    """Aggregate amounts over a month/category cube, with `grain` identifying the aggregation level."""
    base_totals_df = (
        purchases_df.filter("amount IS NOT NULL")
        .groupBy("month_name", "category")
        .agg(count("*").alias("n"), F.sum("amount").alias("total"))
    )
    grain = lit(["month_category", "month", "category", "all"])[
        grouping_id().cast("int")
    ]
    return (
        base_totals_df.cube("month_name", "category")
        .agg(grain.alias("grain"), F.sum("n").alias("n"), F.sum("total").alias("total"))
        .selectExpr(
            "grain", "month_name", "category", "n", "total", "total / n AS average"
        )
    )


def rank_top_products(purchases_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by profit per month and category, with their share of the group total."""
    group_keys = ["month_name", "category"]
    valid_df = purchases_df.dropna(subset=[*group_keys, "product", "amount"])
    product_totals_df = valid_df.groupBy(*group_keys, "product").agg(
        count("*").alias("n"), F.sum("amount").alias("total")
    )
    group_totals_df = valid_df.groupBy(*group_keys).agg(F.sum("amount").alias("whole"))
    return (
        top_n_per_group(
            product_totals_df, group_keys, [desc("total"), "product"], limit
        )
        .join(group_totals_df, group_keys)
        .selectExpr(
            *group_keys,
            "pos",
            "product",
            "n",
            "total",
            "try_divide(total, whole) AS share",
        )
    )


def compute_category_trends(purchases_df: DataFrame) -> DataFrame:
    """Compute monthly and YTD totals per category, with month-over-month and year-over-year change."""
    month_index = expr("12 * year(month_start) + month(month_start)")
    category_window = Window.partitionBy("category").orderBy(month_index)
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(
        month_index
    )
    change_cols = {
        name: percent_change(
            "total",
            F.max("total").over(category_window.rangeBetween(-lag_months, -lag_months)),
        )
        for name, lag_months in {"month_change_pct": 1, "year_change_pct": 12}.items()
    }
    return (
        purchases_df.dropna(subset=["purchase_date", "category", "amount"])
        .groupBy("category", trunc("purchase_date", "month").alias("month_start"))
        .agg(F.sum("amount").alias("total"))
        .withColumns({"year_to_date": F.sum("total").over(ytd_window), **change_cols})
    )


def category_purchases_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the featured category's purchases as nested structs."""
    return nest_purchases(read_table(spark, data_dir, "purchases"))


def monthly_final_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's count, sum, average, and smallest and largest purchase."""
    return summarise_months(read_table(spark, data_dir, "purchases"))


def purchase_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by month and category, with subtotals for each dimension and a grand total."""
    return compute_subtotals(read_table(spark, data_dir, "purchases"))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable products per month and category."""
    return rank_top_products(read_table(spark, data_dir, "purchases"))


def category_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category profit by calendar month, with month-over-month and year-over-year change."""
    return compute_category_trends(read_table(spark, data_dir, "purchases"))
