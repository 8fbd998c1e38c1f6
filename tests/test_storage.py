"""Tests for resolving checkpoint and working directories."""

from unittest.mock import Mock

import pytest

from aislecast.storage import get_shared_folder, new_work_folder


def _make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_folders_are_unique_and_under_checkpoint_dir():
    session = _make_mock_session("yarn", "hdfs://shared/checkpoints/")
    first, second = (new_work_folder(session, "reports") for _ in range(2))
    assert first.startswith("hdfs://shared/checkpoints/reports-") and first != second


@pytest.mark.parametrize(
    ("in_use", "moves"), [("file:/mnt/shared/1f", 0), ("file:/scratch/1f", 1)]
)
def test_checkpoint_dir_follows_session_config(in_use, moves):
    session = _make_mock_session("yarn", "file:///mnt/shared")
    session.sparkContext.getCheckpointDir.return_value = in_use
    get_shared_folder(session)
    assert session.sparkContext.setCheckpointDir.call_count == moves


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_mock_session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    session = _make_mock_session("local[4]", None)
    checkpoint_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
