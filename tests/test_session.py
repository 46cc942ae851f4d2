"""Tests for resolving the checkpoint directory used for intermediate results."""

from types import SimpleNamespace

import pytest

from ordergate.session import CHECKPOINT_SETTING, get_shared_folder


def session(master: str, conf: dict[str, str], checkpoint_dirs: list[str]):
    """Return a minimal SparkSession stub that records calls to setCheckpointDir."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    cluster_session = session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}, checkpoint_dirs
    )
    assert [get_shared_folder(cluster_session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session(master, {}, []))
