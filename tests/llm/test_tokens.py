"""Tests for byte-pair encoding and token files, using the tokenizers library as the reference."""

import random
import string
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweir.llm.bpe import BpeCodec, decode_ids, encode_and_decode, encode_texts
from tallyweir.llm.kernels.merges import MergeTable
from tallyweir.llm.token_files import (
    FileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tallyweir.llm.tokenizing import WordCache, get_tokenizer_path
from tallyweir.session import default_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    corpus,
    generate_text,
    with_conflicting_columns,
)

WORD_BPE, BYTE_BPE = NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic fragments that often expose bugs in normalisers, pre-tokenizers and merges.
EDGE_CASE_TEXTS = [
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|>".split(),
    *"It's 'LL aaaaa ... 1²3 ΟΔΟΣ İ ǅ Größe, ÿ×þ?!".split(),
    *["J\N{COMBINING CARON}", "\N{COMBINING ACUTE ACCENT}"],
    *["\x85", "\xa0", "\x1c", " ", "\n\n", "a"],
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, " ".join(EDGE_CASE_TEXTS), None),
    (21, "".join(EDGE_CASE_TEXTS), None),
    (22, " ".join(f"a{chr(code_point)}." for code_point in range(0x250)), None),
    (23, "".join(random.Random(0).choices("etaoinshr", k=3000)), None),
]


@cache
def _load_reference_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def _load_codec(name):
    return BpeCodec(Path(get_tokenizer_path(name)).read_text("utf-8"))


def _ids(name, text):
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", NAMES)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=6)).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    encoded = _load_codec(name).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, "acgt", "的一是不了人我在有他"]
)
def test_encoding_matches_reference_for_very_long_word(name, letters):
    word = "".join(random.Random(0).choices(letters, k=60_000))
    assert _load_codec(name).encode(pa.array([word])).to_pylist() == [_ids(name, word)]


def _reference_bpe_merge(merges, symbols):
    table = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while candidates := [
        (table[p], i) for i, p in enumerate(pairwise(symbols)) if p in table
    ]:
        (_, merged), i = min(candidates)
        symbols = [*symbols[:i], merged, *symbols[i + 2 :]]
    return symbols


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(3, 8)), max_size=10
    ),
    st.lists(st.integers(0, 3) | st.just(20), min_size=1, max_size=30),
)
def test_merge_table_matches_reference_implementation(merges, symbols):
    table = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
    _, tokens = table.apply(np.array([0, len(symbols)]), np.array(symbols))
    assert tokens.tolist() == _reference_bpe_merge(merges, symbols)


def test_newly_created_higher_priority_pair_is_merged_next():
    a, b, ab, aba = range(4)
    table = MergeTable(np.array([[ab, a, aba], [a, b, ab]]))
    offsets, tokens = table.apply(np.array([0, 4, 5]), np.array([a, b, a, b, a]))
    assert (offsets.tolist(), tokens.tolist()) == ([0, 2, 3], [aba, b, a])


def test_word_cache_eviction_does_not_change_results():
    encode = WordCache(_load_codec(WORD_BPE).encode, capacity=30)
    for seed in range(20):
        text = generate_text(seed, 5 * seed)
        assert encode(pa.array([text, ""])).to_pylist() == [_ids(WORD_BPE, text), []]


@pytest.mark.parametrize("name", NAMES)
def test_document_encoding_and_decoding_match_reference(spark, name):
    docs = with_conflicting_columns(corpus(spark, ROWS))
    path = get_tokenizer_path(name)
    expected_ids = [_ids(name, text) for _, text, _ in ROWS]
    expected_texts = _load_reference_tokenizer(name).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert name == WORD_BPE or expected_texts == [text or "" for _, text, _ in ROWS]
    for result_df in encode_and_decode(docs, path), decode_ids(
        encode_texts(docs, path), path
    ):
        actual = result_df.select("doc_id", "token_ids", "decoded").collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(
            zip([row[0] for row in ROWS], expected_ids, expected_texts)
        )
        assert_conflicting_columns_preserved(result_df, "token_ids", "decoded")
    assert encode_and_decode(corpus(spark, []), path).collect() == []


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    df = spark.createDataFrame(
        [([64, None, -1, 10**6, 172],), (None,)], "token_ids ARRAY<INT>"
    )
    decoded = decode_ids(df, get_tokenizer_path(BYTE_BPE)).collect()
    assert [row.decoded for row in decoded] == ["a\N{REPLACEMENT CHARACTER}", ""]


@pytest.mark.parametrize(
    "name, encoding, in_file",
    [
        (WORD_BPE, "dictionary", "RLE_DICTIONARY"),
        (BYTE_BPE, "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_token_files_support_full_and_range_reads(
    spark, tmp_path, capsys, name, encoding, in_file
):
    rows = [*ROWS, *((n, generate_text(n, 200), None) for n in range(100, 400))]
    output_dir = f"{tmp_path}/out"
    layout = FileLayout(encoding, row_group_bytes=16_384, page_rows=8)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(corpus(spark, rows)),
            output_dir,
            get_tokenizer_path(name),
            1,
            layout,
        )

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, [*_ids(name, text), 1]) for doc_id, text, _ in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row.doc_id for row in actual[2:]),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        np.cumsum([len(row[3]) for row in actual])
    )
    range_df = read_token_range(spark, output_dir, actual[30].start, actual[250].start)
    assert range_df.orderBy("start").collect() == actual[30:250]
    assert read_token_range(spark, output_dir, 10**12, 10**13).collect() == []

    footers = [pq.read_metadata(path) for path in tmp_path.glob("out/tokens/part-*")]
    assert len(footers) > 1 and all(footer.num_row_groups > 1 for footer in footers)
    doc_id_chunk, token_ids_chunk = (
        footers[0].row_group(1).column(index) for index in (0, 3)
    )
    assert (
        in_file in token_ids_chunk.encodings
        and "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index
    read_token_files(spark, output_dir).filter("doc_id = 200").select("start").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,200)" in plan and "token_ids" not in plan


def test_empty_table_produces_empty_token_files(spark, tmp_path):
    write_token_files(
        corpus(spark, []), f"{tmp_path}/out", get_tokenizer_path(WORD_BPE), 1
    )
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
