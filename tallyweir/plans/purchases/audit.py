"""Data quality checks for purchases that parse but would distort monthly results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from tallyweir.functions.clock import utc_date
from tallyweir.sources.layouts import read_records


def find_misdated_purchases(purchases_df: DataFrame) -> DataFrame:
    """Return purchases whose date does not match `month_name` or is after their UTC arrival date."""
    expected_month = date_format("purchase_date", "MMMM")
    return purchases_df.select(
        "seq",
        "purchase_date",
        "month_name",
        expected_month.alias("expected_month"),
        "amount",
        (col("month_name") != expected_month).alias("month_mismatch"),
        (col("purchase_date") > utc_date("arrived_at")).alias("future_date"),
    ).filter("month_mismatch OR future_date")


def purchase_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase records with a mismatched month or a date later than their arrival."""
    return find_misdated_purchases(read_records(spark, data_dir, "purchase_lines"))
