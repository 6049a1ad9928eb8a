"""Tests for fuzzy lexicon matching and toxicity scoring. All insults and labels are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm.kernels.arrays import lengths_to_offsets
from tallyweir.llm.kernels.lexicon import Automaton, Term
from tallyweir.llm.toxicity import (
    DEFAULT_THRESHOLD,
    drop_toxic,
    model_from_lexicon,
    train_toxicity,
    _score_toxicity,
    with_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    corpus,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "blockhead", "numbskull", "dünkopf"]
MODEL = model_from_lexicon([*INSULTS, "grobl*"], harmless=["nitwig"])
SPELLINGS = st.text("abé", min_size=1, max_size=6)
TERMS = st.builds(Term, SPELLINGS, st.integers(0, 2), st.just(False))
STEMS = st.builds(Term, SPELLINGS, st.just(0), st.just(True))


def _edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def _find_nearest_term(word, terms):
    candidates = [
        (
            _edit_distance(word[: len(term.text)] if term.is_stem else word, term.text),
            term.is_stem,
            index,
        )
        for index, term in enumerate(terms)
    ]
    return min(
        (
            candidate
            for candidate in candidates
            if candidate[0] <= terms[candidate[2]].max_edits
        ),
        default=(0, 0, -1),
    )[::-2]


@settings(deadline=None, database=None)
@given(
    st.lists(TERMS | STEMS, max_size=6),
    st.lists(st.text("abéz", min_size=1, max_size=12)),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    code_points = np.array([ord(char) for char in "".join(words)], np.uint32)
    offsets = lengths_to_offsets([len(word) for word in words])
    matches = Automaton(terms).match(code_points, offsets[:-1], offsets[1:])
    assert list(zip(*matches)) == [_find_nearest_term(word, terms) for word in words]


def _score_texts(spark, texts, model=MODEL):
    return [
        row.toxicity
        for row in sorted(
            with_toxicity(corpus(spark, enumerate(texts), 1), model).collect()
        )
    ]


def test_flags_misspelled_insults_but_not_quotations(spark):
    toxic_texts = [
        "You NITWIT!",
        "what a n1twit",
        "you bl*ckhead",
        "DÜNKOPF",
        "such groblings, it's true, isn't it",
        f'{generate_text(1, 20_000)} "fine" numbskull "fine"',
    ]
    harmless_texts = [
        'The witness said "you nitwit" and left.',
        "The word “blockhead” is old.",
        "Im Brief steht „Dünkopf“.",
        "a nitwig in a nutshell",
    ]
    assert (
        min(_score_texts(spark, toxic_texts))
        >= DEFAULT_THRESHOLD
        > max(_score_texts(spark, harmless_texts))
    )


def test_mentions_include_positions_and_context_stops_at_document_boundary(spark):
    docs = corpus(spark, enumerate(['you said "so', "é nitwitt", 'ha" you']), 1)
    _, middle_row, _ = sorted(
        _score_toxicity(docs.sortWithinPartitions("doc_id"), MODEL).collect()
    )
    assert middle_row.mentions == [("nitwitt", 2, 0, 1, False, False, False)]


def _make_labelled_row(number):
    insult = (
        INSULTS[number // 7 % 4] if number % 7 == 0 else "nitwik" * (number % 5 == 0)
    )
    return (
        number,
        f"{generate_text(number, 30)} {insult} {generate_text(number + 5000, 9)}",
        None,
    )


def test_trained_model_classifies_held_out_documents_correctly(spark):
    # Many near-duplicates of one toxic text must not cause its harmless words to be learned as toxic.
    near_duplicates = [(-n, f"quaint zebra nitwit {n}", None) for n in range(1, 200)]
    rows = [
        *map(_make_labelled_row, range(900)),
        *near_duplicates,
        (1000, "quaint zebra", None),
    ]
    label_rows = [
        (doc_id, int(doc_id < 0 or doc_id % 7 == 0))
        for doc_id, *_ in rows
        if doc_id < 700
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (None, 1), (1, None), (5000, 1)], "doc_id BIGINT, toxic INT"
    )
    docs = with_conflicting_columns(corpus(spark, rows))
    model = train_toxicity(docs, labels_df, sample_rows=800)
    assert {term.text for term in model.terms} == set(INSULTS) and model.harmless == [
        "nitwik"
    ]
    non_toxic_rows = (
        drop_toxic(docs.filter("doc_id >= 700"), model).select("doc_id").collect()
    )
    assert sorted(doc_id for [doc_id] in non_toxic_rows) == [
        *(n for n in range(700, 900) if n % 7),
        1000,
    ]


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark):
    # These words and their stems produce over 25,000 candidates that outrank the rarer insults.
    long_text = " ".join(f"{n:04}filler" for n in range(4500))
    near_duplicates = [(-n, f"{long_text} nitwit {n}", None) for n in range(1, 41)]
    rows = [*map(_make_labelled_row, range(700)), *near_duplicates]
    label_rows = [(doc_id, int(doc_id < 0 or doc_id % 7 == 0)) for doc_id, *_ in rows]
    labels_df = spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT")
    model = train_toxicity(corpus(spark, rows), labels_df)
    assert {term.text for term in model.terms} == set(INSULTS)
    assert min(_score_texts(spark, INSULTS, model)) >= DEFAULT_THRESHOLD


@pytest.mark.parametrize("marks", [[], [(4, 0), (11, 0), (11, 1), (1, 0)], [(9, 1)]])
def test_edge_case_rows_with_uninformative_labels_are_not_dropped(spark, marks):
    docs = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
    model = train_toxicity(
        docs, spark.createDataFrame(marks, "doc_id BIGINT, toxic INT")
    )
    scored_df = with_toxicity(docs, model)
    [[score]] = scored_df.select("toxicity").distinct().collect()
    assert 0 < score < DEFAULT_THRESHOLD
    assert_conflicting_columns_preserved(scored_df, "toxicity")
    assert to_sorted_tuples(
        row[:3] for row in drop_toxic(docs, model).collect()
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert drop_toxic(corpus(spark, []), model).collect() == []
