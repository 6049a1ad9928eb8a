"""Route numbers to text output partitioned by label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyweir.sinks.loads import validate_and_quarantine
from tallyweir.sources.layouts import NUMBER_LAYOUT
from tallyweir.sources.tables import table_path
from tallyweir.storage import new_scratch_path


def write_by_label(
    df: DataFrame, label_col: Column, line_col: Column, output: str
) -> None:
    """Write `line_col` as text to the partitions `<output>/label=<label>` in a single pass."""
    df.select(label_col.alias("label"), line_col.cast("string")).write.partitionBy(
        "label"
    ).text(output)


def route_by_parity(
    spark: SparkSession, source_path: str, output: str, source_format: str = "parquet"
) -> None:
    """Send the numbers of a line table or of text files to `numbers/label=even` and `label=odd`."""
    lines_df = spark.read.load(source_path, source_format).withColumnRenamed(
        "value", "line"
    )
    numbers_df = validate_and_quarantine(lines_df, NUMBER_LAYOUT, output)
    parity = expr("if(number % 2 = 0, 'even', 'odd')")
    write_by_label(numbers_df, parity, col("number"), f"{output}/numbers")


def even_odd_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid number with its parity label, read back from the output partitions."""
    output = new_scratch_path(spark, "parity")
    route_by_parity(spark, table_path(data_dir, "number_lines"), output)
    routed_df = spark.read.schema("number INT, label STRING").csv(f"{output}/numbers")
    return routed_df.select("label", "number")
