"""Array files that tasks write to and memory-map from the shared file system."""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    if directory.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), directory
    return fs.FileSystem.from_uri(directory)


def write_arrays(directory: str, prefix: str, arrays: Sequence[np.ndarray]) -> str:
    """Write `arrays` to an Arrow file and return its name, which is unique across task attempts."""
    filesystem, path = _resolve_filesystem(directory)
    name = f"{prefix}-{uuid.uuid4().hex}.arrow"
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(index) for index in range(len(columns))])
    with filesystem.open_output_stream(f"{path}/{name}") as sink:
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
    return name


def mmap_arrays(directory: str, name: str) -> list[np.ndarray]:
    """Memory-map a file's arrays (zero-copy). Unmounted storage falls back to a regular read."""
    filesystem, path = _resolve_filesystem(directory)
    with filesystem.open_input_file(f"{path}/{name}") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return [column.values.to_numpy() for column in batch.columns]
