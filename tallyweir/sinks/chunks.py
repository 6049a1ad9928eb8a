"""Split records into chunks for consumers with a batch size limit."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    floor,
    format_string,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

# Called on the executors with a chunk's id and records.
Sender = Callable[[str, list[Row]], None]


def chunk_records(
    records: DataFrame, id_col: str, size: int, num_writers: int
) -> DataFrame:
    """Return one row per chunk, with a `chunk_id` and an array of at most `size` `records`.

    Records are hash-partitioned on the unique column `id_col` into `num_writers` buckets. Each
    bucket is chunked in order, so only its last chunk can be partial. Chunking is deterministic.
    """
    if size < 1:
        raise ValueError("a chunk holds at least one record")
    row_number = F.row_number().over(Window.partitionBy("_writer").orderBy(id_col))
    return (
        records.withColumn("_writer", pmod(xxhash64(id_col), lit(num_writers)))
        .withColumn("_chunk", floor((row_number - 1) / size))
        .groupBy("_writer", "_chunk")
        .agg(
            format_string("%s..%s", F.min(id_col), F.max(id_col)).alias("chunk_id"),
            sort_array(collect_list(struct(*records.columns))).alias("records"),
        )
        .drop("_writer", "_chunk")
    )


def send_chunks(chunks: DataFrame, send: Sender) -> None:
    """Call `send` at least once per chunk. A retried task resends its chunks with the same ids."""

    def send_partition(partition: Iterable[Row]) -> None:
        for chunk in partition:
            send(chunk.chunk_id, chunk.records)

    chunks.foreachPartition(send_partition)
