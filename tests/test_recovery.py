"""Test checkpoint storage and recovery from executor loss."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gaugeflow.plans import bus_logs, learning
from gaugeflow.plans.sql import build_statement
from gaugeflow.session import (
    AQE_CONFIG_KEY,
    checkpoint_with_partitioning,
    default_settings,
    get_shared_folder,
    new_work_folder,
)
from tests.building import CLUSTER_LIKE_CONFIG, simulate_executor_loss
from tests.comparing import assert_matches_sql


def make_fake_cluster_session(config: dict) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=config, sparkContext=context)


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_folder(session, "rejects").startswith(
        "hdfs:///shared/gaugeflow/rejects-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


@pytest.mark.parametrize(
    "settings", [{}, {AQE_CONFIG_KEY: "true"}, {AQE_CONFIG_KEY: "false"}]
)
def test_checkpoint_preserves_partitioning_and_session_config(spark, capsys, settings):
    with default_settings(spark, settings):
        checkpointed_df = checkpoint_with_partitioning(spark.range(9).repartition("id"))
        with pytest.raises(PySparkException, match="unreadable"):
            checkpoint_with_partitioning(
                checkpointed_df.selectExpr("raise_error('unreadable')")
            )
        assert spark.conf.get(AQE_CONFIG_KEY, None) == settings.get(AQE_CONFIG_KEY)
        checkpointed_df.groupBy("id").count().explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        bus_logs.diagnose_full_logs,
        bus_logs.interpolate_gaps,
        learning.threshold_curve,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, data_dir, query):
    with default_settings(spark, CLUSTER_LIKE_CONFIG):
        result_df = query(spark, data_dir)
        for _ in range(2):
            simulate_executor_loss(spark)
            assert_matches_sql(result_df, build_statement(query.__name__), data_dir)
