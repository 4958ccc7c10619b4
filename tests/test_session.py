from pathlib import Path
from unittest.mock import Mock

import pytest

from roadwatch.session import ensure_checkpoint_dir


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared")
    assert ensure_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_session("yarn", None))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    assert Path(ensure_checkpoint_dir(make_session("local[4]", None))).is_dir()
