"""Tests for Elias-Fano n-gram tries and their scores against a dictionary-based reference."""

import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm.kernels import ngram_trie, packets
from tallyweir.llm.kernels.elias_fano import EliasFano
from tallyweir.llm.language_model import (
    load_language_model,
    score_documents,
    train_language_model,
)
from tallyweir.llm.routing import Routes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    corpus,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.failures import simulate_executor_loss

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_text(n, 60, vocabulary=40)) for n in range(150)),
]
HELD_OUT_ROWS = [
    (
        -n,
        f"{generate_text(-n, 20, vocabulary=40)} novel{n} {generate_text(n + 900, 20)}",
    )
    for n in range(1, 30)
]
NUMBERS = st.one_of(st.integers(0, 50), st.integers(0, 2**60))


class _ReferenceKneserNeyModel:
    """Reference interpolated Kneser-Ney model that stores all counts in dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(token for text in texts for token in [*words(text), ""])
        self.slots = self.counts.total() + len(self.counts) + 1
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.ngrams(text):
                for length in range(len(context), 0, -1):
                    self.followers[context[:length]][token] += 1
                    if self.followers[context[:length]][token] > 1:
                        break

    def ngrams(self, text):
        tokens = [""] * self.order + words(text) + [""]
        for i in range(self.order, len(tokens)):
            yield tuple(tokens[i - offset] for offset in range(1, self.order)), tokens[
                i
            ]

    def probability(self, context, token):
        if not context:
            return (self.counts[token] + 1) / self.slots
        backoff_prob = self.probability(context[:-1], token)
        counts = self.followers.get(context)
        if not counts:
            return backoff_prob
        return (
            max(counts[token] - 0.9, 0) + 0.9 * len(counts) * backoff_prob
        ) / counts.total()

    def score(self, text, context_length):
        ngrams = self.ngrams(text)
        return sum(
            math.log10(self.probability(context[:context_length], token))
            for context, token in ngrams
        )


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, min_size=1, max_size=300), st.lists(NUMBERS))
def test_elias_fano_access_and_successor_search(values, extra_queries):
    values = np.sort(values)
    encoded = EliasFano.encode(values)
    queries = np.array([*values, *(values + 1), *extra_queries])
    assert (encoded.at(np.arange(len(values))) == values).all()
    positions, is_equal = encoded.search(queries)
    assert (positions == np.searchsorted(values, queries)).all()
    assert (is_equal == np.isin(queries, values)).all()


def test_packet_aggregation_is_unaffected_by_intermediate_merges(monkeypatch):
    monkeypatch.setattr(packets, "_ROWS_BEFORE_MERGING", 50)
    batches = np.random.default_rng(0).integers(0, 3, (40, 30, 4)) * [
        2**40,
        2**30,
        2**20,
        1,
    ]
    expected = Counter()
    for *key, count in batches.reshape(-1, 4).tolist():
        expected[tuple(key)] += count
    *columns, counts = packets.aggregate_packets(
        packets.pack_columns(batch.T) for batch in batches
    )
    assert list(zip(zip(*columns), counts)) == sorted(expected.items())


def test_trie_is_compact_and_probabilities_sum_to_one():
    ids = (1000 ** np.random.default_rng(0).random((3, 200_000))).astype(np.int64)
    *contexts, tokens, counts = packets.sum_by_key([*ids, np.ones(200_000, np.int64)])

    def uniform_probs(token_ids):
        return np.full(len(token_ids), 1 / 1000)

    arrays = ngram_trie.to_arrays(
        ngram_trie.build_layers(contexts, tokens, counts, uniform_probs, 0.9)
    )
    assert sum(array.nbytes for array in arrays) < 5 * len(tokens)
    for context in (1, 1), (3, 999), (998, 2), (0, 1):
        query_contexts = [np.full(1000, word) for word in context]
        log_probs = ngram_trie.score_ngrams(
            ngram_trie.from_arrays(arrays, 2),
            query_contexts,
            np.arange(1000),
            uniform_probs,
        )
        assert (10 ** (log_probs * ngram_trie.LOG_UNIT)).sum() == pytest.approx(
            1, abs=0.01
        )


@pytest.mark.parametrize(
    "order, context_tokens", [(3, 10**6), (3, 200), (2, 200), (5, 10**6), (5, 200)]
)
def test_scores_match_reference_model_within_quantisation_error(
    spark, tmp_path, order, context_tokens
):
    options = {"order": order, "shard_tokens": 400, "context_tokens": context_tokens}
    model = train_language_model(
        with_conflicting_columns(corpus(spark, TRAINING_ROWS)),
        f"{tmp_path}/model",
        **options,
    )
    reference = _ReferenceKneserNeyModel([row[1] for row in TRAINING_ROWS], order)
    assert len(model.tries) > 20 and len(model.vocabulary.files) > 1
    assert model.vocabulary.tokens == reference.counts.total()

    rows = [*TRAINING_ROWS, *HELD_OUT_ROWS]
    actual = score_documents(
        with_conflicting_columns(corpus(spark, rows, partitions=5)), model
    ).collect()
    expected = []
    for doc_id, text, *_ in rows:
        in_vocab = [token in reference.counts for token in [*words(text), ""]]
        expected.append(
            (
                doc_id,
                len(in_vocab),
                sum(in_vocab),
                reference.score(text, 0),
                reference.score(text, order),
            )
        )
    for row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3] == pytest.approx(expected_row[3])
        assert row[4] == pytest.approx(
            expected_row[4], rel=1e-3, abs=0.02 * math.sqrt(row[1])
        )


def test_splitting_hot_words_preserves_scores(spark, tmp_path):
    training_docs = corpus(spark, TRAINING_ROWS[-150:])
    docs = corpus(spark, [*TRAINING_ROWS[-150:], *HELD_OUT_ROWS])
    unsplit_model = train_language_model(
        training_docs, f"{tmp_path}/whole", context_tokens=10**6
    )
    train_language_model(
        training_docs, f"{tmp_path}/split", shard_tokens=30, context_tokens=200
    )
    split_model = load_language_model(spark, f"{tmp_path}/split")
    expected, actual = (
        sorted(score_documents(docs, model).collect())
        for model in (unsplit_model, split_model)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row.score == pytest.approx(
            expected_row.score, abs=0.02 * math.sqrt(row.n_tokens)
        )
    assert (
        not unsplit_model.hot_words
        and max(len(hot.files) for hot in split_model.hot_words) > 1
    )


@pytest.mark.parametrize(
    "shards, hops", [(1, 1), (2048, 1), (2049, 2), (15_000_000, 3)]
)
def test_routes_respect_fan_out_limit(shards, hops):
    routes = Routes.to(shards, fan_out=2048)
    keys = np.arange(100_000)
    assert len(routes.strides) == hops
    sources = np.zeros(len(keys), np.int64)
    for hop in range(hops):
        destinations = routes.address(keys, hop)
        edges = set(zip(sources.tolist(), destinations.tolist()))
        assert len(edges) == len(set(destinations.tolist()))
        assert max(Counter(source for source, _ in edges).values()) <= 2048
        sources = destinations
    assert (sources == Routes(shards, [1]).address(keys, 0)).all()


def test_multi_hop_routing_preserves_scores_even_after_executor_loss(spark, tmp_path):
    training_docs = corpus(spark, TRAINING_ROWS)
    docs = corpus(spark, [*TRAINING_ROWS, *HELD_OUT_ROWS], partitions=5)
    direct_model = train_language_model(
        training_docs, f"{tmp_path}/direct", shard_tokens=400
    )
    relayed_model = train_language_model(
        training_docs, f"{tmp_path}/relayed", shard_tokens=400, fan_out=5
    )
    assert len(Routes.to(len(relayed_model.tries), fan_out=5).relays) == 2
    expected = to_sorted_tuples(score_documents(docs, direct_model).collect())
    scores_df = score_documents(docs, relayed_model, fan_out=5)
    assert to_sorted_tuples(scores_df.collect()) == expected
    simulate_executor_loss(spark)
    assert to_sorted_tuples(scores_df.collect()) == expected
    assert score_documents(corpus(spark, []), relayed_model, fan_out=5).collect() == []


def test_copied_model_scores_held_out_text_above_reversed_text(spark, tmp_path):
    sentences = [
        f"the {generate_text(n, 1)} sat on a {generate_text(-n - 7, 1)} all day"
        for n in range(320)
    ]
    train_language_model(corpus(spark, enumerate(sentences[20:])), f"{tmp_path}/model")
    model = load_language_model(
        spark, shutil.copytree(tmp_path / "model", f"{tmp_path}/a copy")
    )
    reversed_sentences = [
        " ".join(sentence.split()[::-1]) for sentence in sentences[:20]
    ]
    scores = sorted(
        score_documents(
            corpus(spark, enumerate(sentences[:20] + reversed_sentences)), model
        ).collect()
    )
    for original_row, reversed_row in zip(scores, scores[20:]):
        assert original_row.score > original_row.base_score > reversed_row.score


def test_empty_tables(spark, tmp_path):
    model = train_language_model(corpus(spark, []), f"{tmp_path}/model")
    assert score_documents(corpus(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(corpus(spark, []), model).collect() == []
