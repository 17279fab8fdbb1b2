from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from tallyhouse import workspace
from tallyhouse.sources import files
from tests.support import assert_rows


def test_materialize_writes_to_configured_shared_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    shared_dir = spark.conf.get(workspace.SHARED_DIR_SETTING)
    assert materialized_df.inputFiles() and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


@pytest.mark.parametrize("rows", [0, 5])
def test_materialize_with_metrics_returns_row_count(spark, rows):
    materialized_df, metrics = workspace.materialize_with_metrics(
        spark.range(rows), "x", count("*")
    )
    assert metrics == [rows] == [materialized_df.count()]


def test_working_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), workspace.working_tables(
        spark, "job"
    ) as materialize:
        written_files = materialize(spark.range(3), "numbers").inputFiles()
        assert files.exists(spark, written_files[0])
        raise ZeroDivisionError
    assert not files.exists(spark, written_files[0])
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"


def test_remove_temp_subdir_rejects_caller_owned_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        files.remove_temp_subdir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0}
        )
