"""Tests for writing series of partitioned text files. All test data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from tallyweir import storage
from tallyweir.sinks.text_series import write_series


def _read_folder_contents(folder):
    files = folder.rglob("part-*")
    return sorted(
        (path.parent.relative_to(folder).as_posix(), path.read_bytes())
        for path in files
    )


def test_write_to_mount_avoids_sidecar_files_and_file_listing(
    spark, tmp_path, monkeypatch
):
    lines_df = spark.range(900).selectExpr(
        "id", "'a' AS series", "id DIV 3 AS file_no", "string(id) AS line"
    )
    monkeypatch.setattr(
        type(lines_df), "inputFiles", lambda _: pytest.fail("all files were listed")
    )
    write_series(lines_df, ["id"], f"{tmp_path}/with space")
    assert _read_folder_contents(tmp_path / "with space") == [
        (
            f"series=a/file_no={start // 3:012}",
            f"{start}\n{start + 1}\n{start + 2}\n".encode(),
        )
        for start in range(0, 900, 3)
    ]
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 300


def test_output_is_identical_on_mounted_and_non_mounted_storage(
    spark, tmp_path, monkeypatch
):
    texts = ["", "é😀", " a\r\nb ", "\ufeff\0"]
    rows = [(-seq, "big", 1, f"{seq}{texts[seq % 4]}") for seq in range(600)]
    rows += [
        (seq, name, seq // 3, texts[seq % 4])
        for name in ("", "small")
        for seq in range(7)
    ]
    lines_df = spark.createDataFrame(
        rows, "seq BIGINT, series STRING, file_no BIGINT, line STRING"
    )
    write_series(lines_df, ["seq"], f"{tmp_path}/mount")
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    write_series(lines_df, ["seq"], f"{tmp_path}/store")
    assert len(_read_folder_contents(tmp_path / "mount")) == 7
    assert _read_folder_contents(tmp_path / "mount") == _read_folder_contents(
        tmp_path / "store"
    )


def test_write_series_is_atomic_and_does_not_overwrite(spark, tmp_path):
    base_df = spark.range(9).selectExpr("id", "'a' AS series", "id AS file_no")
    failing_df = base_df.selectExpr(
        "*", "if(id < 8, 'x', raise_error('made-up outage')) AS line"
    )
    with pytest.raises(PySparkException, match="made-up outage"):
        write_series(failing_df, ["id"], f"{tmp_path}/files")
    assert not (tmp_path / "files").exists()

    write_series(base_df.selectExpr("*", "'old' AS line"), ["id"], f"{tmp_path}/files")
    with pytest.raises(FileExistsError):
        write_series(
            base_df.selectExpr("*", "'new' AS line"), ["id"], f"{tmp_path}/files"
        )
    assert [content for _, content in _read_folder_contents(tmp_path / "files")] == [
        b"old\n"
    ] * 9
