"""Tests for scratch directory resolution and Spark configuration precedence."""

from unittest.mock import Mock

import pytest

from glyphmill.session import apply_default_settings
from glyphmill.sources.filesystem import qualify
from glyphmill.sources.scratch import materialize, shared_folder


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    """Return a mock SparkSession with no checkpoint directory set."""
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_tables_are_written_to_shared_folder(spark):
    scratch_dir = shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(scratch_dir in file for file in files)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", {}))

    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_mock_session("local[2]", {})
    shared_folder(local_session)
    (temp_dir,) = tmp_path.iterdir()
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(str(temp_dir))


def test_paths_without_scheme_resolve_to_default_filesystem():
    session = Mock()
    session.sql().first().value = "hdfs://namenode:8020/"
    assert qualify(session, "/data/digits/") == "hdfs://namenode:8020/data/digits"
    assert qualify(session, "file:/data") == "file:/data"
    with pytest.raises(ValueError, match="absolute"):
        qualify(session, "digits")


def test_defaults_do_not_override_explicit_settings(spark):
    assert apply_default_settings(spark, {"spark.sql.shuffle.partitions": "1"}) == []
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
