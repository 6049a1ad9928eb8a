"""Write series of numbered text files, with the lines sorted within each file."""

import os
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, min_by, regexp_extract, when

from tallyweir import storage
from tallyweir.operators.joins import Lookup
from tallyweir.session import get_shuffle_parallelism, run_concurrently

_FILE_KEYS = ["series", "file_no"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Spark's directory name for an empty or null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _write_to_store(ranges: DataFrame, folder: str) -> list[str]:
    """Write one part file per task and output file with Spark's writer, and return their paths."""
    ranges.write.option("maxRecordsPerFile", 0).partitionBy(*_FILE_KEYS).text(folder)
    return ranges.sparkSession.read.text(folder, recursiveFileLookup=True).inputFiles()


def _write_to_mount(ranges: DataFrame, folder: str) -> list[str]:
    """Write like `_write_to_store`, but return only each task's first and last part files.

    On a mounted filesystem, Hadoop without its native library spawns a process for every
    directory, file and checksum it creates. To avoid that, tasks write directly to a staging
    directory, which is renamed once they all finish. Part files are committed atomically and named
    by partition id, so a retried task only overwrites its own output.
    """
    spark = ranges.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    series = when(col("series") != "", col("series")).otherwise(_HIVE_DEFAULT_PARTITION)
    lines_with_path = ranges.select(
        concat(lit("series="), series, lit("/file_no="), "file_no").alias("file"),
        concat("line", lit("\n")).cast("binary").alias("line"),
    )

    def write_partition(
        batches: Iterator[pa.RecordBatch], root: str
    ) -> Iterator[pa.RecordBatch]:
        part_name = f"part-{TaskContext.get().partitionId():05}.txt"
        temp_name = f"_{uuid.uuid4().hex}"
        rows = chain.from_iterable(
            zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            for batch in batches
        )
        first_and_last_parts = []
        for subdir, lines in groupby(rows, itemgetter(0)):
            os.makedirs(f"{root}/{subdir}", exist_ok=True)
            with open(f"{root}/{subdir}/{temp_name}", "xb") as part_file:
                part_file.writelines(map(itemgetter(1), lines))
            os.replace(part_file.name, f"{root}/{subdir}/{part_name}")
            first_and_last_parts[1:] = [f"{subdir}/{part_name}"]
        yield pa.record_batch({"part": pa.array(first_and_last_parts, pa.string())})

    boundary_parts = []

    def write_to_staging(staging_dir: str) -> None:
        storage.make_folder(spark, staging_dir)
        write_fn = partial(
            write_partition, root=storage.mounted_path(spark, staging_dir)
        )
        boundary_parts.extend(
            row.part
            for row in lines_with_path.mapInArrow(write_fn, "part STRING").collect()
        )

    storage.publish_once(spark, folder, write_to_staging)
    return boundary_parts


def write_series(lines: DataFrame, order: Sequence[str], folder: str) -> None:
    """Write each `series` and `file_no` as one UTF-8 file in `series=<name>/file_no=<number>`.

    Lines are range-partitioned evenly across tasks, regardless of file boundaries. The parts of a
    file that spans several tasks are then concatenated; there are fewer such files than tasks.
    `folder` must not exist, `series` must be a valid directory name, and `line` must not be null.
    """
    spark = lines.sparkSession
    sorted_lines = (
        lines.withColumn("file_no", lpad(col("file_no").cast("string"), 12, "0"))
        .repartitionByRange(get_shuffle_parallelism(spark), *_FILE_KEYS, *order)
        .sortWithinPartitions(*_FILE_KEYS, *order)
        .select(*_FILE_KEYS, "line")
    )
    write_fn = (
        _write_to_mount if storage.mounted_path(spark, folder) else _write_to_store
    )
    parts_by_file = defaultdict(list)
    for part_path in write_fn(sorted_lines, folder):
        *_, series, file_no, part_name = part_path.split("/")
        partition_id = int(part_name.removesuffix(".txt").split("-")[1])
        parts_by_file[series, file_no].append(
            (partition_id, f"{folder}/{series}/{file_no}/{part_name}")
        )
    multipart_files = [
        [path for _, path in sorted(parts)]
        for parts in parts_by_file.values()
        if len(parts) > 1
    ]
    run_concurrently(
        spark, [partial(storage.concatenate, spark, parts) for parts in multipart_files]
    )


def escape_leading_bom(lines: DataFrame, order: str) -> DataFrame:
    """Duplicate a byte order mark (BOM) at the start of a file, because readers strip the first."""
    first_lines = lines.groupBy(*_FILE_KEYS).agg(
        F.min(order).alias(order),
        min_by(col("line").startswith(_BYTE_ORDER_MARK), order).alias("_is_marked"),
    )
    bom_lookup = Lookup(first_lines.filter("_is_marked"))
    if bom_lookup.is_empty:
        return lines
    escaped_line = concat(
        when(col("_is_marked"), _BYTE_ORDER_MARK).otherwise(""), "line"
    )
    return (
        bom_lookup.join(lines, [*_FILE_KEYS, order], "left")
        .withColumn("line", escaped_line)
        .drop("_is_marked")
    )


def series_from_path(path_col: Column | str) -> Column:
    """Extract the series name from the path of a file written by `write_series`."""
    return regexp_extract(path_col, "series=([^/]+)/file_no=[0-9]+/[^/]+$", 1)
