"""Test named queries against their SQL equivalents and check their physical plans."""

import re
from pathlib import Path

import pytest

from gaugeflow import plans
from gaugeflow.cli.queries import QUERIES
from gaugeflow.session import default_settings
from tests.building import CLUSTER_LIKE_CONFIG
from tests.comparing import assert_matches_sql

SQL_RELATION_NAMES = {file.stem for file in Path(plans.__file__).parent.rglob("*.sql")}
CASES = {name: name for name in QUERIES if name in SQL_RELATION_NAMES} | {
    "stream_score_messages": "score_sensor_messages",
    "stream_window_word_count": "window_word_count",
}
UNSCALABLE_OPERATORS = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)
FRAME_SHUFFLE_KEYS = [
    "log_id, frame_id, word",
    "log_id, (unix_millis(ts) - pmod(unix_millis(ts), 120000))",
]


def test_stored_uploads_match_posted_bytes(spark, data_dir):
    expected_sql = """
        SELECT upload_id, strlen(body) AS body_bytes, sha256(body) AS body_sha256
        FROM can_uploads WHERE body IS NOT NULL
    """
    stored_df = QUERIES["store_uploads"](spark, data_dir)
    assert_matches_sql(stored_df.drop("stored_path"), expected_sql, data_dir)


@pytest.mark.parametrize(
    "name, n_shuffles, n_python_steps, unread_column",
    [
        ("sensor_window_series", 1, 0, "payload"),
        ("device_hourly_series", 1, 1, "publish_time"),
        ("frame_outcomes", 1, 0, "row_no"),
        ("kernel_model_quality", 1, 1, "remark"),
        ("team_scores", 1, 0, "file_name"),
        ("parse_game_events", 0, 0, "file_name"),
    ],
)
def test_plans_minimize_shuffles_and_python_udfs_and_prune_columns(
    spark, data_dir, capsys, name, n_shuffles, n_python_steps, unread_column
):
    QUERIES[name](spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count(" Exchange "), plan.count("ArrowEvalPython")) == (
        n_shuffles,
        n_python_steps,
    )
    assert unread_column not in plan


@pytest.mark.parametrize(
    "name, shuffle_keys",
    [
        ("interpolate_gaps", ["log_id, block", "log_id, series", "log_id, block"]),
        ("fault_probability_series", [*FRAME_SHUFFLE_KEYS, "log_id", "log_id, block"]),
        (
            "diagnose_full_logs",
            [*FRAME_SHUFFLE_KEYS, "log_id", "log_id, block", *["log_id"] * 3],
        ),
    ],
)
def test_log_points_stay_partitioned_by_time_block(
    spark, small_data_dir, capsys, monkeypatch, name, shuffle_keys
):
    """Shuffle keys are listed in execution order, including shuffles before a checkpoint."""
    actual_keys = []

    def record_shuffle_keys(df):
        df.explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        actual_keys.extend(
            reversed(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan))
        )
        return df

    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpoint(record_shuffle_keys(df))
    )
    with default_settings(spark, CLUSTER_LIKE_CONFIG):
        record_shuffle_keys(QUERIES[name](spark, small_data_dir))
    assert actual_keys == shuffle_keys


@pytest.mark.parametrize(
    "name", ["drop_repeated_frames", "merge_signal_table", "validate_uploads"]
)
def test_codegen_methods_stay_under_jit_size_limit(spark, data_dir, capsys, name):
    """The JVM does not JIT-compile methods over 8,000 bytes, making scans several times slower."""
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
