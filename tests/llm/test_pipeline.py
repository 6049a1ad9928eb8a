"""Tests for the report queries and the pipeline on stored corpora."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyweir.llm import queries
from tallyweir.llm.corpus import read_documents, read_labels
from tallyweir.llm.tokenizing import get_tokenizer_path
from tallyweir.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    corpus,
    lowercase_ascii,
    with_conflicting_columns,
    words,
)
from tests.support.failures import simulate_executor_loss


@pytest.fixture(scope="module")
def sample(sample_root):
    return f"{sample_root}/sf0.01"


def test_exact_copy_groups_match_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample, "documents")).create_view("documents")
        expected = conn.sql(queries.EXACT_COPY_GROUPS_SQL).fetchall()
    assert to_sorted_tuples(
        queries.exact_copy_groups(spark, sample).collect()
    ) == to_sorted_tuples(expected)


def test_checksums_match_texts_and_token_ids(spark, sample):
    texts = dict(read_documents(spark, sample).select("doc_id", "text").collect())
    for row in queries.document_shards(spark, sample).collect():
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = []
    start = 0
    for doc_id in sorted(texts):
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id]).ids, queries.EOS_TOKEN_ID], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(queries.token_file_index(spark, sample).collect()) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    held_out = queries.language_model_scores(spark, sample).filter("held_out").collect()
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_toxicity_is_predicted_for_held_out_documents(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(read_labels(spark, data_dir), "doc_id")
    confusion_matrix = Counter(
        map(tuple, labelled_df.select("toxic", "predicted").collect())
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] > 0.98 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


@pytest.mark.parametrize("report", [queries.source_mix, queries.document_shards])
def test_sampling_is_deterministic_after_executor_loss(spark, sample_root, report):
    result_df = report(spark, f"{sample_root}/sf0.001")
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    docs = read_documents(spark, sample)
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = results

    assert (
        set(raw) > set(filtered) > set(exact_deduped) >= set(near_deduped) > set(mixed)
    )
    assert sorted(lowercase_ascii(row.text) for row in exact_deduped) == sorted(
        {lowercase_ascii(row.text) for row in filtered}
    )
    assert 1 < max(Counter(mixed).values()) <= 3
    word_counts = [
        sum(len(words(row.text)) for row in rows) for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.03)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in encoded
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, tmp_path, rows):
    with_conflicting_columns(corpus(spark, rows)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    labels_df = spark.createDataFrame(
        [(row[0], 0) for row in rows], "doc_id BIGINT, toxic INT"
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() == (not rows)
    assert result_df.filter("doc_id IN (1, 2, 3, 4)").isEmpty()
    if rows:
        assert_conflicting_columns_preserved(result_df, "token_ids", "decoded")
