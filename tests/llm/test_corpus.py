"""Tests for reading a stored corpus."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyweir.llm.corpus import read_repartitioned_documents
from tallyweir.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples, corpus


@pytest.mark.parametrize(
    "files, bytes_per_task, is_shuffled",
    [(1, 100, True), (3, 100, False), (1, 10**6, False)],
)
def test_repartitions_only_when_most_cores_would_be_idle(
    spark, tmp_path, monkeypatch, capsys, files, bytes_per_task, is_shuffled
):
    corpus(spark, EDGE_CASE_ROWS, files).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    monkeypatch.setattr("tallyweir.llm.corpus._BYTES_PER_TASK", bytes_per_task)
    docs = read_repartitioned_documents(spark, str(tmp_path))
    actual = docs.withColumn("task", spark_partition_id()).collect()
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert (len({row.task for row in actual}) == 8) == is_shuffled
    docs.explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled
