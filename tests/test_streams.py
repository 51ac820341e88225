"""Test streaming jobs across micro-batch boundaries, restarts and replays."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from gaugeflow.learning.scoring import UserModel
from gaugeflow.operators.uploads import with_body_digest
from gaugeflow.operators.windows import SlidingWindows
from gaugeflow.plans.served import (
    load_diagnoser,
    load_kernel_model,
    load_signal_catalog,
)
from gaugeflow.plans.sql import build_statement
from gaugeflow.sources.tables import read_table, stream_path
from gaugeflow.streaming import diagnosis, messages, totals, windows
from gaugeflow.streaming.output import OutputConfig
from tests.building import (
    at,
    make_envelope,
    write_stream_file,
    encode_required_payload,
    collect_sorted,
    make_sensor_message,
    table,
)
from tests.comparing import assert_matches_sql


def delete_last_commits(output: OutputConfig) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in Path(output.folder).glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@dataclass
class StreamReplayer:
    """Stream a table to a job as three files, simulating a crash and restart after the second."""

    spark: SparkSession
    data_dir: str
    inbox: Path
    output: OutputConfig

    def __call__(self, name: str, start) -> DataFrame:
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet")
        is_broker_source = "publish_time" in rows.column_names
        if is_broker_source:
            rows = rows.sort_by(
                [("publish_time", "ascending"), ("message_id", "ascending")]
            )
        chunk_size = len(rows) // 3

        def run_job() -> DataFrame:
            return start(
                stream_path(self.spark, str(self.inbox), name, files_per_batch=1)
            ).wait()

        write_stream_file(self.inbox, rows[:chunk_size])
        write_stream_file(self.inbox, rows[chunk_size : 2 * chunk_size])
        run_job()
        delete_last_commits(self.output)
        # Broker sources also redeliver all earlier messages.
        write_stream_file(
            self.inbox, rows if is_broker_source else rows[2 * chunk_size :]
        )
        return run_job()

    def check(self, result_df: DataFrame, relation: str) -> None:
        assert_matches_sql(result_df, build_statement(relation), self.data_dir)


@pytest.fixture
def output(tmp_path):
    return OutputConfig(str(tmp_path / "output"), snapshot_every=2)


@pytest.fixture
def replay(spark, small_data_dir, tmp_path, output):
    return StreamReplayer(spark, small_data_dir, tmp_path / "inbox", output)


def test_show_prints_rows_once_without_extra_query(spark, tmp_path, capsys):
    write_stream_file(
        tmp_path / "inbox",
        table(spark, "work_messages", [make_envelope(1, 0, "shown once")]),
    )
    stream_df = stream_path(spark, f"{tmp_path}/inbox", "work_messages")
    job = messages.start_envelope_decoding(
        stream_df, OutputConfig(f"{tmp_path}/out put", show=True)
    )
    job.wait()
    assert len(job.queries) == capsys.readouterr().out.count("shown once") == 1


def test_user_model_scores_only_valid_messages(spark, output, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(3, 50)).astype(np.float32)
    np.save(tmp_path / "weights.npy", np.arange(50.0))
    rows = [
        (n, at(0), encode_required_payload(7, n, *vector))
        for n, vector in enumerate(vectors)
    ]
    rows += [
        rows[0],
        (8, at(0), None),
        (9, at(0), encode_required_payload(7, 9, *[np.nan] * 50)),
    ]
    write_stream_file(tmp_path / "inbox", table(spark, "wide_messages", rows))

    def load_model(path):
        return (
            lambda matrix, weights=np.load(path): np.asarray_chkfinite(matrix) @ weights
        )

    models = {"prediction": UserModel(f"{tmp_path}/weights.npy", load_model)}
    stream_df = stream_path(spark, f"{tmp_path}/inbox", "wide_messages")
    scored_rows = collect_sorted(
        messages.start_scoring(stream_df, models, output).wait()
    )
    assert [row[-1] for row in scored_rows] == pytest.approx(vectors @ np.arange(50.0))


@pytest.mark.parametrize("forget_after", [None, "1 hour"])
def test_scoring(spark, replay, output, forget_after):
    models = {"prediction": load_kernel_model(spark, replay.data_dir)}

    def start(df):
        return messages.start_scoring(df, models, output, forget_after=forget_after)

    replay.check(replay("wide_messages", start), "score_sensor_messages")


def test_envelope_decoding(replay, output):
    result_df = replay(
        "work_messages", lambda df: messages.start_envelope_decoding(df, output)
    )
    replay.check(result_df, "stream_decode_envelopes")


def test_diagnoses_and_archive(spark, replay, output):
    diagnoser = load_diagnoser(spark, replay.data_dir)
    result_df = replay(
        "can_uploads", lambda df: diagnosis.start_diagnosis(df, diagnoser, output)
    )
    replay.check(result_df, "stream_diagnose_uploads")
    archive_df = diagnosis.read_diagnoses(spark, output, "archive")
    replay.check(with_body_digest(archive_df), "archive_by_verdict")


def test_latest_signals(spark, replay, output):
    catalog = load_signal_catalog(spark, replay.data_dir)
    result_df = replay(
        "can_frames", lambda df: totals.start_latest_signals(df, catalog, output)
    )
    replay.check(result_df, "stream_latest_signals")


def test_word_counts(replay, output):
    result_df = replay("text_lines", lambda df: totals.start_word_counts(df, output))
    replay.check(result_df, "window_word_count")


def test_reads_new_file_with_old_modification_time(spark, output, tmp_path):
    input_dir = tmp_path / "inbox"
    for file_index, mtime in enumerate([2e9, 1e9]):
        write_stream_file(
            input_dir,
            table(spark, "text_lines", [(file_index, "a.txt", at(5), "word")]),
        )
        os.utime(input_dir / f"{file_index}.parquet", (mtime, mtime))
        lines_df = stream_path(spark, str(input_dir), "text_lines")
        counts_df = totals.start_word_counts(lines_df, output).wait()
    assert collect_sorted(counts_df) == [(at(0), "word", 2)]


def test_publish_time_closes_windows_while_job_runs(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = stream_path(spark, str(input_dir), "sensor_messages")
    window_spec = SlidingWindows(size=10, period=10, lateness=20)
    series_job = windows.start_window_series(
        stream_df, OutputConfig(f"{tmp_path}/a", "0 seconds"), window_spec
    )
    corrections_job = windows.start_late_corrections(
        stream_df, OutputConfig(f"{tmp_path}/b", "0 seconds"), window_spec
    )
    combined_job = series_job.alongside(corrections_job)

    def publish_and_process(*rows):
        write_stream_file(input_dir, table(spark, "sensor_messages", rows))
        for query in combined_job.queries:
            query.processAllAvailable()

    def read_output(name):
        return collect_sorted(
            spark.read.parquet(f"{tmp_path}/a/windows/{name}").drop("version")
        )

    try:
        future_message = make_sensor_message(2, 101, 8, 31_536_000, 9.0, None)
        late_message = make_sensor_message(3, 120, 7, 101, 2.0, None)
        publish_and_process(
            make_sensor_message(1, 100, 7, 105, 1.0, None), future_message, late_message
        )
        assert collect_sorted(corrections_job.result()) == [
            (3, at(100), 7, 2.0, None, 2)
        ]

        before_cutoff = make_sensor_message(4, 129.999, 7, 100, 3.0, None)
        at_cutoff = make_sensor_message(5, 130, 7, 100, 4.0, None)
        publish_and_process(late_message, before_cutoff, at_cutoff)
        assert [
            (row[0], row[-1]) for row in collect_sorted(corrections_job.result())
        ] == [(3, 2), (4, 3)]
        first_window = (7, at(100), at(110), [3.0, 2.0, 1.0], [None] * 3)
        future_window = (8, at(31_536_000), at(31_536_010), [9.0], [None])
        assert (read_output("rows"), collect_sorted(series_job.result())) == (
            [],
            [first_window, future_window],
        )

        # A message with a deliberately corrupt payload still advances the watermark.
        invalid_message = (6, at(131), "optional", b"\xff")
        publish_and_process(invalid_message)
        assert (read_output("rows"), collect_sorted(series_job.result())) == (
            [first_window],
            [first_window, future_window],
        )
        assert [
            row[:4] for row in read_output("messages/*/status=rejected/*.parquet")
        ] == [invalid_message]
    finally:
        combined_job.stop()
