"""Stream a job's output to the console."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.storage import new_scratch_path
from tallyweir.streaming.batches import start_query


def start_printing(
    spark: SparkSession, table: str, rows: int = 20, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Print up to `rows` new rows per micro-batch from a job's Parquet output, which must exist."""

    def show_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.show(rows, truncate=False)

    stream_df = spark.readStream.schema(spark.read.parquet(table).schema).parquet(table)
    writer = stream_df.writeStream.foreachBatch(show_batch)
    return [start_query(spark, writer, new_scratch_path(spark, "printing"), every)]
