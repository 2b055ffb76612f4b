from unittest.mock import Mock

import pytest

from visitloom import Workspace
from visitloom.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    session_settings,
    get_checkpoint_dir,
)


def mock_spark_session(master, settings, checkpoint_dir=None):
    context = Mock(master=master, getCheckpointDir=lambda: checkpoint_dir)
    return Mock(sparkContext=context, conf=settings)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark_session("yarn", {}))
    assert get_checkpoint_dir(mock_spark_session("local[2]", {}))


@pytest.mark.parametrize(
    ("checkpoints", "moved"),
    [(None, True), ("file:/tmp/1", True), ("hdfs://host/shared/1", False)],
)
def test_checkpoint_dir_is_set_from_session_config(checkpoints, moved):
    session = mock_spark_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoints
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    assert session.sparkContext.setCheckpointDir.called == moved


def test_scratch_workspaces_have_unique_roots_under_checkpoint_dir(spark):
    first = Workspace.scratch(spark)
    second = Workspace.scratch(spark)
    assert first.root != second.root
    assert first.root.startswith(get_checkpoint_dir(spark))


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, workspace):
    materialized_df = materialize(workspace.save_table("numbers", spark.range(5)))
    workspace.save_table("numbers", spark.range(0))
    assert materialized_df.count() == 5


def test_session_settings_are_temporary_and_preserve_explicit_config(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, {unset_key: "7", configured_key: "7"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("7", "8")
    assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("0", "8")


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
