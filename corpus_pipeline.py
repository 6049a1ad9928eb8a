"""Build tokenised training data from raw documents: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. Null texts
are treated as empty, ids and sources may be null, empty input gives empty output, and extra columns
pass through. See the operators' docstrings for how ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyweir.llm import queries
from tallyweir.llm.bpe import encode_and_decode
from tallyweir.llm.corpus import read_documents
from tallyweir.llm.exact_dedup import drop_exact_duplicates
from tallyweir.llm.mixing import mix_sources
from tallyweir.llm.simhash import drop_near_duplicates
from tallyweir.llm.tokenizing import get_tokenizer_path
from tallyweir.llm.toxicity import drop_toxic
from tallyweir.session import build_session
from tallyweir.storage import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, queries.corpus_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id."""
    return mix_sources(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids`, token count, and encoding and decoding digests."""
    tokenized = encode_and_decode(docs, get_tokenizer_path(queries.TOKENIZER))
    return tokenized.withColumns(queries.round_trip_digests()).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, writing each result to shared storage."""
    scratch_dir = new_scratch_path(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
