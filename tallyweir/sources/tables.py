"""Schemas and readers for archived feed lines and the typed trade and purchase history tables."""

from pyspark.sql import DataFrame, SparkSession

# The receiver adds `seq` (arrival order) and `arrived_at` (ingestion time) to every line.
LINE_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, line STRING"

SCHEMAS = {
    "trades": "seq BIGINT, stock STRING, ts TIMESTAMP, price DOUBLE, volume INT",
    "purchases": (
        "seq BIGINT, purchase_date DATE, month_name STRING, category STRING, product STRING, "
        "amount INT"
    ),
    "trade_lines": f"{LINE_SCHEMA}, stock STRING",
    "text_lines": f"{LINE_SCHEMA}, channel STRING",
    "purchase_lines": LINE_SCHEMA,
    "employee_lines": LINE_SCHEMA,
    "resignation_lines": LINE_SCHEMA,
    "person_lines": LINE_SCHEMA,
    "location_lines": LINE_SCHEMA,
    "keyed_number_lines": LINE_SCHEMA,
    "timed_number_lines": LINE_SCHEMA,
    "number_lines": "file_name STRING, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
