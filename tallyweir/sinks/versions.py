"""Versioned tables in which each write adds an immutable `version=N` directory.

A writer can therefore read version N - 1 while writing version N. Writes are idempotent: writing
an existing version again, as a restarted job does, is a no-op.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweir import storage
from tallyweir.functions.clock import utc_date

_VERSION_COLUMN = "version"
_DAY_COLUMN = "day"


def _version_path(table_path: str, version: int) -> str:
    return f"{table_path}/{_VERSION_COLUMN}={version}"


def list_versions(
    spark: SparkSession, table_path: str, before: int | None = None
) -> list[int]:
    """Return the published versions in ascending order, optionally only those below `before`."""
    partition_specs = (
        name.partition("=") for name in storage.list_folder(spark, table_path)
    )
    versions = [
        int(value) for column, _, value in partition_specs if column == _VERSION_COLUMN
    ]
    return sorted(version for version in versions if before is None or version < before)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<{schema.simpleString()}>)) LIMIT 0"
    )


def write_version(
    df: DataFrame, table_path: str, version: int
) -> storage.CreatedPath | None:
    """Publish `df` as the given version of the table."""
    path = _version_path(table_path, version)
    return storage.publish_once(df.sparkSession, path, df.write.parquet)


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest version of a table in which each version is a full snapshot."""
    versions = list_versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {table_path}")
    return spark.read.parquet(_version_path(table_path, versions[-1]))


def read_version(
    spark: SparkSession, table_path: str, version: int, schema: StructType
) -> DataFrame:
    """Read a single version. Only the initial version, 0, may be missing; it then reads as empty."""
    path = _version_path(table_path, version)
    if version == 0 and not storage.exists(spark, path):
        return _create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


class DailyTable:
    """A large table partitioned by UTC day, where each version stores only changed partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._time = time

    def read(
        self, days: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read `days` (`yyyy-MM-dd`, default all) as of the latest version, below `before` if set."""
        paths_by_day = {}
        for version in reversed(list_versions(self._spark, self._path, before)):
            if days is not None and paths_by_day.keys() >= set(days):
                break
            version_dir = _version_path(self._path, version)
            for name in storage.list_folder(self._spark, version_dir):
                column, _, day = name.partition("=")
                if column == _DAY_COLUMN and (days is None or day in days):
                    paths_by_day.setdefault(day, f"{version_dir}/{name}")
        if not paths_by_day:
            return _create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths_by_day.values())

    def replace_days(self, df: DataFrame, version: int) -> None:
        """Publish a version that fully replaces each day partition present in `df`."""
        partitioned_df = df.withColumn(_DAY_COLUMN, utc_date(self._time)).hint(
            "rebalance", _DAY_COLUMN
        )
        path = _version_path(self._path, version)
        storage.publish_once(
            self._spark, path, partitioned_df.write.partitionBy(_DAY_COLUMN).parquet
        )
