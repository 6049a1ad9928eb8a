"""Utilities for the cluster's shared file system: scratch space and commits by atomic rename."""

import atexit
import json
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyweir.session import is_local


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return `path` as a local file system path, or None on HDFS or an object store."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def task_path(spark: SparkSession, path: str) -> str:
    """Return a path that tasks can open without Hadoop: the mounted path, or else the full URI."""
    fs, hadoop_path = _resolve(spark, path)
    return mounted_path(spark, path) or fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _assemble_in_tasks(spark: SparkSession, parts: Sequence[str], whole: str) -> None:
    """Merge mounted parts into a hidden staging file, one task each, and rename it to `whole`."""
    staging_path = posixpath.join(
        posixpath.dirname(whole), f"_draft-{uuid.uuid4().hex}"
    )
    mounted_staging_path = mounted_path(spark, staging_path)
    *offsets, total_size = accumulate(
        (size_in_bytes(spark, part) for part in parts), initial=0
    )
    # Bypass Hadoop, which would create a checksum file that the tasks' writes would invalidate.
    with open(mounted_staging_path, "xb") as staging_file:
        staging_file.truncate(total_size)

    def copy_part(part_and_offset: tuple[str, int]) -> None:
        part, offset = part_and_offset
        with open(part, "rb") as source, open(mounted_staging_path, "r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target, 1024**2)

    part_offsets = [
        (mounted_path(spark, part), offset) for part, offset in zip(parts, offsets)
    ]
    spark.sparkContext.parallelize(part_offsets, len(part_offsets)).foreach(copy_part)
    move(spark, staging_path, whole)


def concatenate(spark: SparkSession, parts: Sequence[str]) -> None:
    """Merge part files that the caller has just written to one directory into a single file.

    HDFS only relinks their blocks. On a mounted file system, tasks copy the parts in parallel. On
    any other store, the bytes are copied sequentially through one stream.
    """
    fs, first_part = _resolve(spark, parts[0])
    hadoop = spark._jvm.org.apache.hadoop
    remaining_parts = spark.sparkContext._gateway.new_array(
        hadoop.fs.Path, len(parts) - 1
    )
    for index, part in enumerate(parts[1:]):
        remaining_parts[index] = _resolve(spark, part)[1]
    if fs.hasPathCapability(first_part, "fs.capability.paths.concat"):
        fs.concat(first_part, remaining_parts)
        return
    stem, extension = posixpath.splitext(parts[0])
    merged_path = f"{stem}.whole{extension}"
    if mounted_path(spark, merged_path):
        _assemble_in_tasks(spark, parts, merged_path)
    else:
        with closing(
            fs.create(_resolve(spark, merged_path)[1], False)
        ) as output_stream:
            for part in (first_part, *remaining_parts):
                with closing(fs.open(part)) as input_stream:
                    hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, 1024**2, False
                    )
    for part in (first_part, *remaining_parts):
        fs.delete(part, False)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not exist yet."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a new JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by `write_json`."""
    return json.loads(read_bytes(spark, path))


class CreatedPath:
    """A handle to a path that this module has just created. No other paths are ever deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files, self._path = _resolve(spark, path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._files.delete(self._path, True)


def publish_once(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> CreatedPath | None:
    """Call `write` with a hidden staging path, then rename the result to `path`.

    The commit is atomic for readers. If `path` already exists, a previous attempt succeeded:
    leave it unchanged, discard the staged output and return None.
    """
    staging_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    write(staging_path)
    if exists(spark, path):
        CreatedPath(spark, staging_path).remove()
        return None
    move(spark, staging_path, path)
    return CreatedPath(spark, path)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder that `spark.checkpoint.dir` names. Only local mode can do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyweir-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared checkpoint directory."""
    return posixpath.join(
        _get_checkpoint_folder(spark), "tallyweir", f"{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared checkpoint directory and delete it on exit."""
    folder = new_scratch_path(spark, label)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        CreatedPath(spark, folder).remove()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so it is computed once and survives executor loss."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
