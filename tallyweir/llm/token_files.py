"""Stores token ids as Parquet list columns, laid out for selective reads.

A token directory contains two tables. `tokens` has one row per document, sorted by id across and
within files: `doc_id`, `part`, `offset` within the part, `n_tokens` and `token_ids`. `parts` has
one row per file, with the file's global token offset.

Token ids are dictionary or delta encoded, and the other columns are delta encoded. Row groups and
pages have a configured size and are indexed, so reading a subset of documents fetches only their
pages, and metadata-only queries never read the token ids.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, xxhash64
from tokenizers import Tokenizer

from tallyweir.llm.kernels.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
)
from tallyweir.llm.tasks import iter_slices, valid_text
from tallyweir.llm.tokenizing import (
    Encoder,
    FastPreTokenizer,
    WordCache,
    supports_wordwise_encoding,
    read_tokenizer,
)
from tallyweir.shipping import ship_package

_ENCODED_SCHEMA = "doc_id BIGINT, offset BIGINT, n_tokens BIGINT, token_ids ARRAY<INT>"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, part INT"
_PARTS_SCHEMA = "part INT, part_start BIGINT, part_tokens BIGINT"


class FileLayout(NamedTuple):
    """Parquet settings that control token id encoding and read granularity."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding}")
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes all integer columns that are not dictionary encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class _CachedTokenizer:
    """A tokenizer loaded once per Python worker and reused, along with its cache, across tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._is_wordwise = supports_wordwise_encoding(tokenizer_json)
        self._split_plain = FastPreTokenizer(tokenizer_json)

    @cached_property
    def encode(self) -> Encoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenize = self._split_plain
        tokenize = tokenizer.model.tokenize

        def encode_text(text: str) -> list[int]:
            if pieces := pre_tokenize(text):
                return [token.id for piece in pieces for token in tokenize(piece)]
            return tokenizer.encode(text, add_special_tokens=False).ids

        def encode_batch(texts: pa.Array) -> pa.ListArray:
            ids = [encode_text(text) for text in texts.to_numpy(zero_copy_only=False)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            return to_list_array(
                lengths_to_offsets(lengths),
                np.fromiter(chain.from_iterable(ids), np.int32),
            )

        return WordCache(encode_batch) if self._is_wordwise else encode_batch


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize each text, append `eos_token_id`, and write the ids to a new `output_dir`.

    Null or empty text produces only `eos_token_id`. Null document ids sort first, rows with the
    same id are ordered by text hash, and duplicate rows are preserved. Other columns are dropped.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        _CachedTokenizer(read_tokenizer(spark, tokenizer_path))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                offsets, ids = flatten_lists(
                    broadcast_tokenizer.value.encode(batch["text"][row_slice])
                )
                ids_with_eos = np.insert(ids.to_numpy(), offsets[1:], eos_token_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_list_array(offsets, ids_with_eos),
                    }
                )
                tokens_written += len(ids_with_eos)

    texts_df = docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
    (
        texts_df.repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
        .withColumn("part", spark_partition_id())
        .write.options(**layout.writer_options())
        .parquet(f"{output_dir}/tokens")
    )
    part_sizes_df = (
        _read_tokens(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    part_sizes_df.withColumn("part_start", part_start).write.parquet(
        f"{output_dir}/parts"
    )


def _read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{token_dir}/tokens")


def _parts(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{token_dir}/parts")


def _with_global_offset(tokens_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Add the global token offset `start`. The broadcast table has only one row per writer task."""
    joined_df = tokens_df.join(broadcast(parts_df), "part")
    return joined_df.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "token_ids"
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids`.

    Supports predicate pushdown on `doc_id` and column pruning.
    """
    return _with_global_offset(_read_tokens(spark, token_dir), _parts(spark, token_dir))


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read only the documents whose global token offset is in the range [`start`, `stop`)."""
    parts_df = _parts(spark, token_dir).filter(
        f"part_start < {stop} AND part_start + part_tokens > {start}"
    )
    [[first, last]] = parts_df.agg(F.min(struct("*")), F.max(struct("*"))).collect()
    predicate = "false"
    if first:
        predicate = (
            f"(part > {first.part} OR part = {first.part} AND offset >= {start - first.part_start})"
            f" AND (part < {last.part} OR part = {last.part} AND offset < {stop - last.part_start})"
        )
    return _with_global_offset(
        _read_tokens(spark, token_dir).filter(predicate), parts_df
    )
