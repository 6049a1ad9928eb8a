"""Queries that run the operators on a full stored corpus with their production settings."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tallyweir.llm.bpe import encode_and_decode
from tallyweir.llm.corpus import (
    read_documents,
    read_labels,
    read_repartitioned_documents,
    text_or_empty,
)
from tallyweir.llm.exact_dedup import mark_exact_duplicates
from tallyweir.llm.kernels.arrays import flatten_lists
from tallyweir.llm.language_model import score_documents, train_language_model
from tallyweir.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tallyweir.llm.sharding import shard_rows
from tallyweir.llm.simhash import group_near_duplicates
from tallyweir.llm.tasks import apply_kernel
from tallyweir.llm.token_files import read_token_files, write_token_files
from tallyweir.llm.tokenizing import get_tokenizer_path
from tallyweir.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    train_toxicity,
    with_toxicity,
)
from tallyweir.storage import new_scratch_path

MIX_CONFIG = MixConfig(cyclic_weights(5, 2, 1), share=1.0, max_epochs=3)
NUM_SHARDS = 8
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# DuckDB SQL equivalent of `exact_copy_groups`.
EXACT_COPY_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       text_sha256
FROM (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix and its assigned shards."""
    plan_df = plan_mix(read_repartitioned_documents(spark, data_dir), MIX_CONFIG)
    shards = concat_ws(" ", col("shards").cast("ARRAY<STRING>")).alias("shards")
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", shards)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and position in eight shuffled shards of equal row counts."""
    sharded_df = shard_rows(
        read_documents(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    docs = read_repartitioned_documents(spark, data_dir)
    model = train_language_model(
        docs.filter(~is_held_out(7)), new_scratch_path(spark, "ngrams")
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id to keep."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    grouped_df = group_near_duplicates(
        read_repartitioned_documents(spark, data_dir),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return grouped_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labels of 3/4 of the corpus."""
    labels = read_labels(spark, data_dir).filter(~is_held_out(4))
    return train_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    model = corpus_toxicity_model(spark, data_dir)
    return with_toxicity(read_repartitioned_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def _compute_checksums(id_lists: pa.Array) -> pa.Array:
    offsets, ids = flatten_lists(id_lists)
    uint32_ids = ids.to_numpy().astype("<u4")
    checksums = [
        zlib.crc32(uint32_ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.array(checksums, pa.int64())


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the token files and a checksum of the ids read back."""
    token_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        token_dir,
        get_tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
    )
    checksum = apply_kernel(
        spark, _compute_checksums, col("token_ids"), "BIGINT"
    ).alias("ids_crc32")
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def round_trip_digests() -> dict[str, Column]:
    """Return columns for the token count and the SHA-256 digests of `token_ids` and `decoded`."""
    return {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(" ", col("token_ids").cast("ARRAY<STRING>")), 256),
        "decoded_sha256": sha2("decoded", 256),
    }


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip_df = encode_and_decode(
        read_repartitioned_documents(spark, data_dir), get_tokenizer_path(TOKENIZER)
    )
    digests = round_trip_digests()
    return round_trip_df.withColumns(digests).select("doc_id", *digests)
