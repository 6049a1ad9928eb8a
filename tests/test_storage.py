"""Tests for scratch storage and atomic publishing."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyweir import storage
from tallyweir.session import default_settings
from tallyweir.sources.feeds import deliver


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark = Mock(**{"conf.get.return_value": None})
    spark.sparkContext = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(spark, "work")
    spark.conf.get.return_value = "hdfs:///shared"
    assert storage.new_scratch_path(spark, "work").startswith("hdfs:///shared/")


def test_concatenate_uses_one_task_per_part_on_mounted_storage(spark, tmp_path):
    contents = ["é\n".encode() * 500_000, b"", b"middle\n", b"last\n"]
    part_paths = [f"{tmp_path}/part {index}.txt" for index in range(len(contents))]
    for part_path, content in zip(part_paths, contents):
        storage.write_bytes(spark, part_path, content)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    storage.concatenate(spark, part_paths)
    [merged_file] = tmp_path.iterdir()
    assert (
        merged_file.name == "part 0.whole.txt"
        and merged_file.read_bytes() == b"".join(contents)
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = set(tracker.getJobIdsForGroup()) - previous_job_ids
    [stage_id] = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == len(part_paths)


def test_failed_write_publishes_nothing(spark, tmp_path):
    def fail_after_partial_write(staging_path):
        Path(staging_path).write_text("half")
        raise OSError("made-up outage")

    with pytest.raises(OSError):
        storage.publish_once(spark, str(tmp_path / "result"), fail_after_partial_write)
    assert not (tmp_path / "result").exists()


def test_named_delivery_is_idempotent_and_leaves_no_staging_files(spark, tmp_path):
    for row_count in 2, 3:
        deliver(spark.range(row_count), str(tmp_path), name="monday")
    assert [path.name for path in tmp_path.iterdir()] == ["delivery-monday"]
    assert spark.read.parquet(str(tmp_path / "delivery-monday")).count() == 2


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(user_key)
    with default_settings(spark, {user_key: "99", unset_key: "99"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (
            original_value,
            "99",
        )
    assert spark.conf.get(unset_key, None) is None
