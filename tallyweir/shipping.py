"""Distribute this package to the Python workers on the executors."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyweir.storage import new_scratch_path, task_path, write_bytes

_ARCHIVE = "tallyweir-code.zip"
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, even on executors where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(task_path(spark, path))
