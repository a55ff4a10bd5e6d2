"""Tests for shared checkpoint storage and parallel step execution."""

from unittest import mock

import pytest

from crewhouse import session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in session.materialize(spark.range(3), "numbers").inputFiles()
    )
    assert session.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)


def test_all_parallel_steps_finish_before_error_propagates(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
