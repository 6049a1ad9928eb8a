"""Corpus table readers and column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType

from tallyweir.operators.joins import MAX_HOT_KEYS
from tallyweir.operators.slices import get_rows_per_slice
from tallyweir.session import get_shuffle_parallelism
from tallyweir.sources.tables import table_path
from tallyweir.storage import checkpoint_df, new_scratch_path, size_in_bytes, write_json

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024**2
# Minimum on-disk input size that justifies a separate task.
_BYTES_PER_TASK = 1024**2
# Shuffling the texts is only worthwhile if it increases parallelism by at least this factor.
_MIN_PARALLELISM_GAIN = 4


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus for expensive per-document work, repartitioning if most cores would be idle.

    This only applies to inputs made up of a few small files. A corpus with at least one row group
    per four cores is never repartitioned.
    """
    docs = read_documents(spark, data_dir)
    size = size_in_bytes(spark, table_path(data_dir, "documents"))
    num_partitions = min(spark.sparkContext.defaultParallelism, size // _BYTES_PER_TASK)
    max_splits = num_partitions // _MIN_PARALLELISM_GAIN
    should_repartition = (
        0 < size <= max_splits * _ROW_GROUP_BYTES
        and len(docs.inputFiles()) <= max_splits
    )
    return docs.repartition(num_partitions) if should_repartition else docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: `doc_id`, `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def create_broadcast_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Broadcast already size-checked rows via a JSON file, avoiding literals and Python tasks."""
    path = f"{new_scratch_path(spark, 'table')}/rows.json"
    write_json(spark, path, rows)
    return broadcast(spark.read.json(path, schema=schema, multiLine=True))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    # On plain ASCII, `lower` gives the same result as `translate` many times faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == char_length(text), lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    """Return the number of words in `text`."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def get_quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns. Unlike a random number, it is stable across retries."""
    values = []
    for field, value in zip(df.schema, get_quoted_columns(df)):
        is_hashable = isinstance(field.dataType, (BinaryType, NumericType))
        values += [isnull(value), value if is_hashable else value.cast("string")]
    return xxhash64(lit(seed), *values)


def salt_duplicate_rows(df: DataFrame, hash_col: str) -> DataFrame:
    """Salt the `row_hash` in `hash_col` so each copy of a heavily duplicated row has its own hash.

    These rows are counted, deduplicated and then exploded back in indexed slices, so the result
    does not depend on the input partitioning.
    """
    count_col, index_col = make_temp_column_names(df, "copies", "nth")
    slice_size = get_rows_per_slice(df.sparkSession)
    counts = (
        df.groupBy(hash_col)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > slice_size)
    )
    hot_keys = broadcast(
        checkpoint_df(counts.sort(desc(count_col), hash_col).limit(MAX_HOT_KEYS))
    )
    salted = (
        df.join(hot_keys, hash_col)
        .dropDuplicates([hash_col])
        .withColumn(
            index_col, expr(f"explode(sequence(0, {count_col} - 1, {slice_size}))")
        )
        .repartition(get_shuffle_parallelism(df.sparkSession), hash_col, index_col)
        .withColumn(
            index_col,
            expr(
                f"explode(sequence({index_col}, least({index_col} + {slice_size}, {count_col}) - 1))"
            ),
        )
        .withColumn(hash_col, xxhash64(hash_col, index_col))
    )
    return df.join(hot_keys, hash_col, "left_anti").union(
        salted.drop(count_col, index_col)
    )


def make_temp_column_names(df: DataFrame, *labels: str) -> list[str]:
    """Return a temporary column name for each label, avoiding collisions with columns of `df`."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + label in existing_names for label in labels):
        prefix += "_"
    return [prefix + label for label in labels]
