"""Toxicity scoring based on fuzzy lexicon matches, weighted by context.

Levenshtein automata over a trie of the lexicon match terms even when they are misspelled. The words
around a match distinguish quotations and reported speech from direct address. The lexicon and
weights are learned from a bounded sample of labeled documents. Scoring reads only the text column
and requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    char_length,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    inline_outer,
    left,
    lit,
    log,
    lower,
    split,
    transform,
    when,
    xxhash64,
)

from tallyweir.llm.kernels.arrays import flatten_lists, get_parent_indices
from tallyweir.llm.kernels.lexicon import Term
from tallyweir.llm.kernels.mentions import MENTIONS_TYPE, MentionFinder
from tallyweir.llm.kernels.noisy_or import (
    MAX_EDITS,
    MentionFeatures,
    Weights,
    fit_weights,
)
from tallyweir.llm.tasks import apply_kernel, valid_text
from tallyweir.session import get_shuffle_parallelism
from tallyweir.storage import checkpoint_df

DEFAULT_THRESHOLD = 0.3
# Upper bounds on the labeled training sample and on the learned allowlist, respectively.
SAMPLE_ROWS = 20_000
MAX_TERMS = 2_000

_CONTEXT_FLAGS = ("is_quoted", "is_reported", "is_addressed")
_LETTERS_PER_EDIT = 4
_STEM_LENGTHS = range(3, 9)
# A term that mostly co-occurs with an already selected term is dropped, unless it is also
# significant on the texts that no selected term covers.
_MAX_OVERLAP = 0.75


class ToxicityModel(NamedTuple):
    """A lexicon, an allowlist of harmless words similar to its terms, and the match weights."""

    terms: Sequence[Term]
    harmless: Sequence[str]
    window: int
    weights: Weights


def _parse_term(entry: str) -> Term:
    """Parse a lexicon entry: either `word`, which allows one edit per four letters, or `stem*`."""
    text = entry.lower().removesuffix("*")
    if entry.endswith("*"):
        return Term(text, is_stem=True)
    return Term(text, min(len(text) // _LETTERS_PER_EDIT, MAX_EDITS))


def model_from_lexicon(
    lexicon: Sequence[str], harmless: Sequence[str] = (), window: int = 8
) -> ToxicityModel:
    """Build an untrained model with default weights from single words and `stem*` entries."""
    terms = [_parse_term(entry) for entry in lexicon]
    return ToxicityModel(terms, list(harmless), window, Weights.prior(len(terms)))


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct (`text`, `toxic`) pairs, with their hash as `example`."""
    sampled_labels = (
        labels.select("doc_id", (col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", valid_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = checkpoint_df(
        texts.select(xxhash64("text", "toxic").alias("example"), "toxic", "text")
        .dropDuplicates(["example"])
        .repartition(get_shuffle_parallelism(docs.sparkSession), "example", "toxic")
    )
    # Reapply the limit, since the join fans out when several texts share a doc_id.
    example_ids = examples.select("example").sort("example").limit(max_rows)
    return examples.join(broadcast(example_ids), "example")


def _log_likelihood_ratio(n_toxic: int, n_clean: int, base_rate: float) -> float:
    """Return the log-likelihood ratio for a term's toxic rate exceeding `base_rate`."""
    if n_toxic <= max(n_clean, base_rate * (n_toxic + n_clean)):
        return 0.0
    class_stats = ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    return sum(
        n * math.log(n / (n_toxic + n_clean) / expected)
        for n, expected in class_stats
        if n
    )


def _iter_candidate_terms(
    sample: DataFrame, toxic_examples: np.ndarray, base_rate: float, least: float
) -> Iterator[tuple[str, int, int]]:
    """Yield (entry, clean count, bitset of toxic texts) for each mostly toxic word and stem.

    Candidates must occur in `least` or more toxic texts. Words come before stems, each sorted by
    descending `_log_likelihood_ratio`. The driver fetches one partition at a time.
    """
    words = F.filter(
        array_distinct(split(lower("text"), r"[^\p{L}\p{N}]+")),
        lambda word: char_length(word).between(3, 32),
    )

    def with_stems(word: Column) -> Column:
        stems = [
            when(char_length(word) > n, concat(left(word, lit(n)), lit("*")))
            for n in _STEM_LENGTHS
        ]
        return array(word, *stems)

    entries = explode(array_distinct(flatten(transform(words, with_stems))))
    occurrences = sample.select("example", "toxic", entries.alias("entry")).dropna()
    mostly_toxic = (
        occurrences.groupBy("entry")
        .agg(expr("count_if(toxic) AS n_toxic"), expr("count_if(NOT toxic) AS n_clean"))
        .filter(f"n_toxic > n_clean AND n_toxic >= {least}")
    )
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    llr = sum(
        when(n > 0, n * log(n / (n_toxic + n_clean) / expected)).otherwise(0.0)
        for n, expected in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    candidates = (
        occurrences.filter("toxic")
        .join(mostly_toxic.filter(n_toxic > base_rate * (n_toxic + n_clean)), "entry")
        .groupBy("entry", "n_toxic", "n_clean")
        .agg(collect_list("example").alias("examples"))
        .orderBy(col("entry").endswith("*"), -llr, -char_length("entry"), "entry")
    )
    for row in candidates.toLocalIterator():
        mask = np.zeros(len(toxic_examples), bool)
        mask[np.searchsorted(toxic_examples, row.examples)] = True
        yield row.entry, row.n_clean, int.from_bytes(np.packbits(mask).tobytes(), "big")


def _learn_lexicon(sample: DataFrame, labels_by_id: dict[int, bool]) -> list[str]:
    """Select words and stems significantly associated with toxicity, skipping redundant ones."""
    toxic_examples = np.sort(
        [example for example, is_toxic in labels_by_id.items() if is_toxic]
    )
    if len(toxic_examples) in (0, len(labels_by_id)):
        return []
    base_rate = len(toxic_examples) / len(labels_by_id)
    # Correct for multiple comparisons: in a larger sample, more words look toxic by chance.
    min_llr = math.log(len(labels_by_id)) + 2.5

    selected: dict[str, int] = {}
    covered_bits = 0
    candidates = _iter_candidate_terms(
        sample, toxic_examples, base_rate, least=min_llr / -math.log(base_rate)
    )
    for entry, n_clean, toxic_bits in candidates:
        overlap = max(
            ((toxic_bits & other).bit_count() for other in selected.values()), default=0
        )
        support_bits = (
            toxic_bits
            if overlap <= _MAX_OVERLAP * toxic_bits.bit_count()
            else toxic_bits & ~covered_bits
        )
        has_shorter_stem = any(
            f"{entry[:length]}*" in selected for length in range(len(entry))
        )
        if (
            _log_likelihood_ratio(support_bits.bit_count(), n_clean, base_rate)
            >= min_llr
            and not has_shorter_stem
        ):
            selected[entry] = toxic_bits
            covered_bits |= toxic_bits
    return list(selected)


def _build_mention_features(
    mentions: pa.Table, text_ids: np.ndarray, counts: np.ndarray
) -> MentionFeatures:
    edits = mentions["edits"].to_numpy()
    word_ids = mentions["word"].combine_chunks().dictionary_encode().indices.to_numpy()
    exact_match_text_ids = np.unique(((text_ids << 32) | word_ids)[edits == 0]) >> 32
    exact_word_counts = np.bincount(
        exact_match_text_ids, minlength=text_ids.max(initial=0) + 1
    )
    has_other_exact_match = exact_word_counts[text_ids] > (edits == 0)
    context = np.column_stack(
        [mentions[name].to_numpy() for name in _CONTEXT_FLAGS]
    ).astype(float)
    return MentionFeatures(
        text_ids,
        mentions["term"].to_numpy(),
        edits,
        has_other_exact_match,
        context,
        counts,
    )


def _exclude_words(mentions: pa.Table, words: Sequence[str]) -> pa.Table:
    return mentions.filter(~pc.field("word").isin(pa.array(words, pa.string())))


def _learn_allowlist(mentions: pa.Table, entries: Sequence[str]) -> list[str]:
    """Return the inexact matches that occur in multiple clean texts and in fewer toxic ones.

    Words seen in only one clean text remain matches, so that training can estimate the false
    positive rate of unseen inexact matches.
    """
    inexact_matches = _exclude_words(mentions, entries)
    occurrences = inexact_matches.group_by(["word", "toxic", "example"]).aggregate([])
    doc_counts = Counter(
        zip(occurrences["word"].to_pylist(), occurrences["toxic"].to_pylist())
    )
    candidates = [
        (-count, word)
        for (word, is_toxic), count in doc_counts.items()
        if not is_toxic and count > max(doc_counts[word, True], 1)
    ]
    return [word for _, word in sorted(candidates)[:MAX_TERMS]]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    window: int = 8,
) -> ToxicityModel:
    """Train a model on `labels` (`doc_id`, `toxic`), extending `lexicon` and fitting the weights.

    Up to `sample_rows` labels are sampled by a hash of the id, and texts are deduplicated. Labels
    with a null or no matching document are ignored; conflicting labels are both kept. Terms are
    only learned if there are both toxic and clean examples. All texts without a match get the same
    score.
    """
    sample = _sample_labeled_texts(docs, labels, sample_rows)
    labels_by_id = dict(sorted(sample.select("example", "toxic").collect()))
    entries = list(
        dict.fromkeys([*map(str.lower, lexicon), *_learn_lexicon(sample, labels_by_id)])
    )
    model = model_from_lexicon(entries, window=window)

    group_cols = ["example", "toxic", "word", "term", "edits", *_CONTEXT_FLAGS]
    mentions_df = _score_toxicity(sample, model).select(
        "example", "toxic", inline_outer("mentions")
    )
    mentions = mentions_df.dropna().groupBy(group_cols).count().toArrow()
    allowlist = _learn_allowlist(mentions, entries)
    mentions = _exclude_words(mentions, allowlist).sort_by(
        [(name, "ascending") for name in group_cols]
    )
    text_ids = np.searchsorted(list(labels_by_id), mentions["example"].to_numpy())
    features = _build_mention_features(mentions, text_ids, mentions["count"].to_numpy())
    weights = fit_weights(
        features, np.array(list(labels_by_id.values()), float), len(model.terms)
    )
    return model._replace(harmless=allowlist, weights=weights)


def _broadcast_mention_finder(docs: DataFrame, model: ToxicityModel) -> Broadcast:
    """Broadcast a finder so that each Python worker reuses cached automaton states across tasks."""
    finder = MentionFinder(model.terms, model.harmless, model.window)
    return docs.sparkSession.sparkContext.broadcast(finder)


def _score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `mentions`, which explains the score with each match's word, position, term and context."""
    finder = _broadcast_mention_finder(docs, model)

    def find_mentions(texts: pa.Array) -> pa.Array:
        return finder.value.find(texts)

    mentions = apply_kernel(
        docs.sparkSession, find_mentions, valid_text(), MENTIONS_TYPE
    )
    return docs.withColumn("mentions", mentions)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    finder = _broadcast_mention_finder(docs, model)
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        offsets, mentions = flatten_lists(finder.value.find(texts))
        table = pa.Table.from_struct_array(mentions)
        features = _build_mention_features(
            table, get_parent_indices(offsets), np.ones(len(mentions))
        )
        return pa.array(weights.scores(features, len(texts)))

    return apply_kernel(docs.sparkSession, score_batch, valid_text(), "DOUBLE")


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with the probability (0 to 1) that the text is toxic.

    Identical texts get the same score. Null and empty texts are scored as having no matches.
    """
    return docs.withColumn("toxicity", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents with toxicity below `threshold`, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)
