"""Train an n-gram language model on a full corpus and score documents with it.

The model uses interpolated Kneser-Ney smoothing over add-one unigrams, without pruning. It is
sharded into many small Elias-Fano tries. The shard key is the word preceding the predicted word, so
each prediction reads a single shard. Tasks build the shards and write them to the model folder.
Scoring shuffles n-grams to a task that memory-maps their shard and returns per-document sums;
`routing` keeps both shuffles cheap for any number of shards. Tries are never collected or
broadcast, and each task holds at most one.

A hot word, with more than `context_tokens` occurrences, would skew its shard. As a context, it is
salted with the hash of the preceding word, which keeps every longer context in one shard. Its
bigram counts are aggregated across all salts before smoothing (`hot_words`) and memory-mapped
alongside the trie, so salting does not change any probability. N-gram counts are pre-aggregated
before the shuffle, and lookup requests for a shard are distributed across several tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweir.llm import routing
from tallyweir.llm.hot_words import (
    ID_BITS,
    HotWord,
    count_successors,
    extract_word_ids,
    write_hot_words,
)
from tallyweir.llm.kernels import ngram_trie
from tallyweir.llm.kernels.arrays import get_parent_indices, get_element_positions
from tallyweir.llm.kernels.mapped import mmap_arrays, write_arrays
from tallyweir.llm.kernels.packets import (
    Columns,
    pack_columns,
    aggregate_packets,
    unpack,
)
from tallyweir.llm.routing import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    PACKET_SCHEMA,
    Batches,
    Routes,
)
from tallyweir.llm.tasks import iter_slices, valid_text
from tallyweir.llm.vocabulary import Tokens, Vocabulary, count_words
from tallyweir.session import get_shuffle_parallelism
from tallyweir.shipping import ship_package
from tallyweir.storage import (
    exists,
    make_folder,
    read_json,
    task_path,
    temporary_folder,
    write_json,
)

SHARD_TOKENS = 1_000_000
CONTEXT_TOKENS = 500_000

_SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)
_SHARD_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "packet": pa.list_(pa.binary()),
        "word": pa.int64(),
        "shards": pa.int64(),
        "file": pa.string(),
    }
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class LanguageModel(NamedTuple):
    """Model parameters and file names. Empty shards have no trie file."""

    vocabulary: Vocabulary
    order: int
    context_tokens: int
    tries: Sequence[str | None]
    discount: float
    hot_words: Sequence[HotWord]

    def ngrams(
        self, tokens: Tokens, ids: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return each token's context ids, nearest first, followed by its own id.

        Texts are left-padded with end-of-text tokens. The first column also encodes the salt.
        """
        positions = get_element_positions(tokens.offsets)
        end_token = len(tokens.hashes) - 1
        preceding = [
            np.where(positions >= distance, np.roll(tokens.stream, distance), end_token)
            for distance in range(1, max(self.order, 3))
        ]
        num_salts = np.maximum(-(-counts // self.context_tokens), 1)
        salt = tokens.hashes[preceding[1]] % num_salts[preceding[0]]
        nearest_ids, *earlier_ids = (
            ids[column] for column in preceding[: self.order - 1]
        )
        return [(salt << ID_BITS) | nearest_ids, *earlier_ids, ids[tokens.stream]]

    def bigrams(self, context_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return bigram probabilities for hot-word contexts, ignoring salt, and 0 otherwise."""
        words = extract_word_ids(context_ids)
        probabilities = np.zeros(len(ids))
        for index in np.flatnonzero(
            np.isin([hot.word for hot in self.hot_words], words)
        ):
            hot = self.hot_words[index]
            mask = words == hot.word
            probabilities[mask] = hot.probabilities(
                ids[mask], self.vocabulary, self.discount
            )
        return probabilities

    def open_shard(self, shard: int) -> Callable[[Columns], np.ndarray]:
        """Memory-map a shard's trie and return a function computing n-gram costs in `LOG_UNIT`."""
        layers, vocabulary = [], self.vocabulary
        if file := self.tries[shard]:
            layers = ngram_trie.from_arrays(
                mmap_arrays(vocabulary.folder, file), self.order - 1
            )

        def compute_costs(ngrams: Columns) -> np.ndarray:
            sort_indices = np.argsort(ngrams[0])
            *contexts, words = (column[sort_indices] for column in ngrams)
            scores = ngram_trie.score_ngrams(
                layers, contexts, words, vocabulary.unigrams, self.bigrams
            )
            costs = np.empty(len(words), np.int64)
            costs[sort_indices] = -scores
            return costs

        return compute_costs


def _count_ngrams(batches: Batches, model: LanguageModel, routes: Routes) -> Batches:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            tokens = Tokens.of(batch["text"][rows])
            ngrams = model.ngrams(tokens, *model.vocabulary.look_up(tokens.hashes))
            yield routes.counts([*ngrams, np.ones(len(tokens.stream), np.int64)])


def _aggregate_shard_counts(
    texts: DataFrame,
    model: LanguageModel,
    temp_dir: str,
    shard_tokens: int,
    fan_out: int,
) -> DataFrame:
    """Write each `shard`'s n-grams to a `file`. Rows without one hold `count_successors` output."""
    spark = texts.sparkSession
    routes = Routes.to(len(model.tries), fan_out)
    folder = task_path(spark, temp_dir)

    def aggregate_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        ngrams = aggregate_packets(routing.iter_packets(batches))
        packed = [np.frombuffer(column, np.uint8) for column in pack_columns(ngrams)]
        file = write_arrays(folder, f"ngrams-{key[0]}", packed)
        yield pa.RecordBatch.from_pylist(
            [{"shard": key[0], "file": file}], _SHARD_COUNTS_SCHEMA
        )
        for batch in count_successors(
            ngrams, model.vocabulary, model.context_tokens, shard_tokens
        ):
            yield batch.append_column("file", pa.nulls(len(batch))).cast(
                _SHARD_COUNTS_SCHEMA
            )

    packets = texts.mapInArrow(
        partial(_count_ngrams, model=model, routes=routes), PACKET_SCHEMA
    )
    by_shard = routing.route_counts(packets, routes).groupBy("shard")
    shard_counts = by_shard.applyInArrow(
        aggregate_shard, from_arrow_schema(_SHARD_COUNTS_SCHEMA)
    )
    shard_counts.write.parquet(f"{temp_dir}/tallied")
    return spark.read.schema(shard_counts.schema).parquet(f"{temp_dir}/tallied")


def _write_tries(
    shard_files: DataFrame, model: LanguageModel, folder: str
) -> list[str | None]:
    vocabulary = model.vocabulary

    def write_trie(table: pa.Table) -> pa.Table:
        [shard], [name] = table["shard"].to_pylist(), table["file"].to_pylist()
        *contexts, words, counts = unpack(
            [array.tobytes() for array in mmap_arrays(folder, name)]
        )
        layers = ngram_trie.build_layers(
            contexts, words, counts, vocabulary.unigrams, model.discount, model.bigrams
        )
        file = write_arrays(
            vocabulary.folder, f"trie-{shard}", ngram_trie.to_arrays(layers)
        )
        return pa.table({"shard": [shard], "file": [file]})

    # Repartition explicitly, or Spark would coalesce these tiny rows into a single task.
    num_partitions = get_shuffle_parallelism(shard_files.sparkSession)
    by_shard = shard_files.repartition(num_partitions, "shard").groupBy("shard")
    files = dict(
        by_shard.applyInArrow(write_trie, "shard BIGINT, file STRING").collect()
    )
    return [files.get(shard) for shard in range(len(model.tries))]


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as counts are written, unless the user configured otherwise."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value or "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def train_language_model(
    docs: DataFrame,
    output: str,
    order: int = 3,
    discount: float = 0.9,
    shard_tokens: int = SHARD_TOKENS,
    context_tokens: int = CONTEXT_TOKENS,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train on all `docs` and save the model to `output`, a new folder accessible to executors.

    Each text is tokenized into words, with A-Z lowercased, plus an end-of-text token. Null or empty
    text yields only that token, and duplicate rows are counted separately. A model trained on no
    documents has an empty vocabulary and scores every text as 0. Only the `text` column is read.
    `fan_out` affects the shuffles, not the model.
    """
    spark = docs.sparkSession
    if order < 2 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be at least 2, and the discount above 0 and at most 1"
        )
    if exists(spark, output):
        raise FileExistsError(output)
    ship_package(spark)
    make_folder(spark, output)
    texts = docs.select(valid_text().alias("text"))
    with _enable_shuffle_cleanup(spark), temporary_folder(spark, "ngrams") as temp_dir:
        vocabulary = count_words(texts, task_path(spark, output), shard_tokens)
        trie_placeholders = [None] * math.ceil((vocabulary.tokens or 1) / shard_tokens)
        model = LanguageModel(
            vocabulary, order, context_tokens, trie_placeholders, discount, []
        )
        shard_counts = _aggregate_shard_counts(
            texts, model, temp_dir, shard_tokens, fan_out
        )
        hot_words = write_hot_words(
            shard_counts.where("file IS NULL"), vocabulary.folder
        )
        model = model._replace(hot_words=hot_words)
        shard_files = shard_counts.select("shard", "file").dropna()
        model = model._replace(
            tries=_write_tries(shard_files, model, task_path(spark, temp_dir))
        )
    # Only files in the manifest belong to the model, so orphans from failed attempts are harmless.
    manifest = model._replace(vocabulary=vocabulary._asdict())._asdict()
    write_json(spark, f"{output}/model.json", manifest)
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by `train_language_model` from `folder`, even if it has been moved."""
    manifest = read_json(spark, f"{folder}/model.json")
    vocabulary = Vocabulary(
        **manifest["vocabulary"] | {"folder": task_path(spark, folder)}
    )
    hot_words = [HotWord(*fields) for fields in manifest["hot_words"]]
    return LanguageModel(
        **manifest | {"vocabulary": vocabulary, "hot_words": hot_words}
    )


def _emit_lookup_requests(
    batches: Batches, model: LanguageModel, routes: Routes
) -> Batches:
    """Route each slice's n-grams to their shards, tagged with their document index in the slice."""
    slices = (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))
    for sender, batch_slice in zip(routing.generate_sender_ids(), slices):
        tokens = Tokens.of(batch_slice["text"])
        ids, counts = model.vocabulary.look_up(tokens.hashes)
        ngrams = model.ngrams(tokens, ids, counts)
        starts = tokens.offsets[:-1]
        base_scores = np.log10(model.vocabulary.add_one(counts))[tokens.stream]
        doc_stats = [
            batch_slice["doc_id"].fill_null(0).to_numpy(),
            batch_slice["doc_id"].is_null().to_numpy(zero_copy_only=False),
            np.diff(tokens.offsets),
            np.add.reduceat((counts > 0)[tokens.stream], starts, dtype=np.int64),
            np.add.reduceat(base_scores, starts).view(np.int64),
        ]
        yield from routes.questions(
            sender, doc_stats, [get_parent_indices(tokens.offsets), *ngrams]
        )


def _aggregate_scores(mail: pa.Table) -> pa.Table:
    """Aggregate one slice's lookup responses into per-document scores."""
    (doc_ids, is_null, n_tokens, n_known, base_bits), costs = routing.sum_by_requester(
        mail
    )
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null.astype(bool)),
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": base_bits.view(np.float64),
            "score": -costs * ngram_trie.LOG_UNIT,
        }
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row of `docs`.

    `score` is the model's log10 probability of the text, including its end-of-text token, and
    `base_score` is the same under add-one unigrams alone. `n_known` counts in-vocabulary tokens.
    Null or empty text is scored as a single end-of-text token. Rows with null or duplicate ids are
    preserved. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    routes = Routes.to(len(model.tries), fan_out)
    requests = (
        docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
        # Sort so that a retried task produces the same slice boundaries and ids.
        .sortWithinPartitions("doc_id", "text").mapInArrow(
            partial(_emit_lookup_requests, model=model, routes=routes), MESSAGE_SCHEMA
        )
    )
    responses = routing.run_distributed_lookup(requests, routes, model.open_shard)
    return responses.groupBy("sender").applyInArrow(_aggregate_scores, _SCORES_SCHEMA)
