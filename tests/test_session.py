"""Tests for Spark session settings and scratch storage of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hoplake.errors import LakeError
from hoplake.scratch import materialize, get_scratch_root, workspace
from hoplake.session import session_settings, temporary_settings


def list_input_files(df) -> list[Path]:
    return [Path(file.removeprefix("file:")) for file in df.inputFiles()]


def test_s3a_settings_require_endpoint_and_exclude_credentials():
    assert not any("s3a" in key for key in session_settings())
    settings = session_settings("https://store.example")
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "https://store.example"
    assert not any(key.endswith(".key") for key in settings)


def test_temporary_settings_preserve_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    external_files = list_input_files(materialize(spark.range(3), "outside"))
    with workspace(spark):
        workspace_files = list_input_files(materialize(spark.range(3), "inside"))
    assert workspace_files[0].is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert external_files[0].exists() and not workspace_files[0].exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
