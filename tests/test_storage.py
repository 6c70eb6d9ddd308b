"""Tests for checkpoint directories, temporary session settings and glob-based reads."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linktally.operators.partitioning import number_rows
from linktally.sources.storage import (
    ensure_checkpoint_dir,
    read_matching,
    session_settings,
)
from tests.helpers import part_files


def unconfigured_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(unconfigured_session(master, None))


def test_checkpoint_dir_is_read_from_session_config():
    session = unconfigured_session("yarn", "hdfs:///shared")
    ensure_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files_before = set(part_files(ensure_checkpoint_dir(spark)))
    numbered_df, _ = number_rows(spark.range(5), ["id"], "place")
    assert set(part_files(ensure_checkpoint_dir(spark))) - files_before
    assert numbered_df.count() == 5


def test_session_settings_are_restored_after_error(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    with pytest.raises(OSError), session_settings(
        spark, dict.fromkeys(config_keys, "3")
    ):
        assert list(map(spark.conf.get, config_keys)) == ["3", "3"]
        raise OSError
    assert [spark.conf.get(key, None) for key in config_keys] == ["8", None]


def test_read_matching_limits_file_listing_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    pattern = f"{tmp_path}/*_wanted"
    assert read_matching(spark, pattern, "id bigint").collect() == []
    num_tables = 40 + 2 * sc.defaultParallelism
    for i in range(num_tables + 1):
        (table_dir := tmp_path / f"{i}_{'wanted' if i else 'other'}").mkdir()
        pq.write_table(pa.table({"id": [i]}), table_dir / "part-0.parquet")

    sc.setJobGroup(str(tmp_path), "listing")
    try:
        matched_df = read_matching(spark, pattern, "id bigint")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(1, num_tables + 1)
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(str(tmp_path))
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == 2 * sc.defaultParallelism
