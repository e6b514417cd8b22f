"""Tests that scratch data uses shared storage and cleanup only removes library-owned directories."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reelmart.scratch import materialize, scratch_folder, scratch_scope
from reelmart.session import run_concurrently, configure, temporary_settings
from tests.helpers import to_sorted_tuples


@pytest.fixture
def shared_folder(spark, tmp_path):
    """Use a temporary directory as the session's checkpoint directory."""
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield tmp_path


def test_materialize_writes_to_checkpoint_dir_and_prevents_recomputation(
    spark, shared_folder
):
    materialized_df = materialize(
        spark.range(5).select(F.expr("uuid()").alias("token"))
    )
    assert all(str(shared_folder) in path for path in materialized_df.inputFiles())
    assert to_sorted_tuples(materialized_df) == to_sorted_tuples(
        materialized_df.select("token")
    )


def test_scratch_scope_removes_only_its_own_directories(spark, shared_folder):
    (shared_folder / "somebody-else").mkdir()
    existing_df = materialize(spark.range(2))
    existing_paths = set(shared_folder.iterdir())
    with scratch_scope():
        run_concurrently(
            spark, lambda: materialize(spark.range(3)), lambda: materialize(existing_df)
        )
        assert len(set(shared_folder.iterdir()) - existing_paths) == 2
    assert set(shared_folder.iterdir()) == existing_paths
    assert existing_df.count() == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "step")


def test_configure_preserves_caller_settings(spark):
    key = "spark.sql.parquet.outputTimestampType"
    with temporary_settings(spark, {key: "INT96"}):
        assert configure(spark).conf.get(key) == "INT96"
    assert spark.conf.get(key) == "TIMESTAMP_MICROS"
