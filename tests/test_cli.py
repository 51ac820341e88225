"""End-to-end tests of the CLI commands on the smallest dataset."""

import json
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from gaugeflow.cli import main
from gaugeflow.plans.sql import build_statement
from tests.building import collect_sorted
from tests.comparing import assert_matches_sql, run_sql

DIAGNOSER_ARGS = (
    "--catalog {data}/can_signals.parquet --model {data}/fault_model.parquet"
)
KERNEL_MODEL_ARGS = "--model {data}/kernel_model.parquet"
ORDERS_ARGS = "--tables {out}/store --first-orders {data}/app_order.parquet"
CATALOG_ARGS = "--catalog {data}/can_signals.parquet"
EVENT_TABLE_PATHS = ("store/events",)

# Each case lists the command, its input table, extra options, an output table, and the SQL
# relation that defines the expected rows of that output.
CLI_CASES = [
    (
        "sensor-windows",
        "sensor_messages",
        "--size 10",
        "windows",
        "sensor_window_series",
    ),
    (
        "score-messages",
        "wide_messages",
        KERNEL_MODEL_ARGS,
        "status=ok",
        "score_sensor_messages",
    ),
    ("intake-logs", "can_uploads", "", "checks", "validate_uploads"),
    ("diagnose-uploads", "can_uploads", DIAGNOSER_ARGS, "results", "diagnose_uploads"),
    ("diagnose-logs", "can_frames", DIAGNOSER_ARGS, "results", "diagnose_full_logs"),
    ("resample-logs", "can_frames", CATALOG_ARGS, "series", "resample_signals"),
    ("merge-orders", "work_messages", ORDERS_ARGS, *EVENT_TABLE_PATHS),
    (
        "stream-diagnoses",
        "can_uploads",
        DIAGNOSER_ARGS,
        "diagnoses/replies",
        "stream_diagnose_uploads",
    ),
    (
        "stream-signals",
        "can_frames",
        CATALOG_ARGS,
        "*/rows_changes",
        "stream_latest_signals",
    ),
    ("stream-orders", "work_messages", ORDERS_ARGS, *EVENT_TABLE_PATHS),
    ("stream-envelopes", "work_messages", "--show", "texts", "stream_decode_envelopes"),
]


@pytest.fixture
def run(spark, small_data_dir, tmp_path):
    return lambda command: main(
        shlex.split(command.format(data=small_data_dir, out=tmp_path))
    )


@pytest.fixture
def check(spark, small_data_dir, tmp_path):
    def assert_output_matches(output_path, relation, where="true"):
        sql = f"SELECT * FROM ({build_statement(relation)}) WHERE {where}"
        actual_df = spark.read.parquet(f"{tmp_path}/{output_path}").filter(where)
        expected = run_sql(sql, small_data_dir)
        assert expected.num_rows
        assert_matches_sql(actual_df.select(expected.column_names), sql, small_data_dir)

    return assert_output_matches


def test_export_table_round_trips(spark, run, small_data_dir, tmp_path):
    run("export-table --input {data}/fault_model.parquet --output {out}")
    source_df = spark.read.parquet(f"{small_data_dir}/fault_model.parquet")
    assert collect_sorted(
        spark.read.json(f"{tmp_path}/json/*", source_df.schema)
    ) == collect_sorted(source_df)


def test_runs_named_query(spark, run, tmp_path):
    run("query team_scores --tables {data} --output {out}/teams")
    assert spark.read.parquet(f"{tmp_path}/teams").columns == [
        "team_name",
        "total_score",
    ]


def test_log_file_round_trips_through_diagnose_and_unpack(run, tmp_path):
    # Synthetic CAN log with two frames.
    log = b"Recvtime,ID,data\r\n2024-03-04 00:00:00,336,0x00\r\n2024-03-04 00:00:02,336,0x01"
    (tmp_path / "7.csv").write_bytes(log)
    run(
        f"diagnose-uploads --csv-files --input {{out}}/*.csv --output {{out}}/done {DIAGNOSER_ARGS}"
    )
    run(
        "unpack-logs --input {out}/done/archive --output {out}/files --where 'upload_id = 7'"
    )
    assert [file.read_bytes() for file in tmp_path.glob("files/*/7/None_*.csv")] == [
        log
    ]


def test_commands_process_text_files(spark, run, tmp_path):
    (tmp_path / "a.csv").write_text("ann,red,10,1500\n")
    (tmp_path / "a.json").write_text('{\n "Some name": "x"\n}')
    run("word-count --input {out}/*.csv --output {out}/words")
    run("user-scores --input {out}/*.csv --output {out}/scores")
    run("load-json --input {out}/*.json --output {out}/json")
    run("stream-word-count --text-files --input {out}/*.csv --output {out}/live")
    lines = {
        row.value
        for row in spark.read.text(
            [f"{tmp_path}/words", f"{tmp_path}/scores"]
        ).collect()
    }
    assert lines == {"ann: 1", "red: 1", "user: ann, total_score: 10"}
    assert (
        spark.read.parquet(f"{tmp_path}/json/members").first().member_name
        == "Some name"
    )
    assert spark.read.parquet(f"{tmp_path}/live/word_counts/rows_changes").count() == 2


def test_loads_layout_from_avro_schema_file(spark, run, tmp_path):
    field_types = {"id": "int", "ts": "int", "volts": "float", "amps": "float"}
    fields = [
        {"name": name, "type": field_type} for name, field_type in field_types.items()
    ]
    (tmp_path / "schema.avsc").write_text(
        json.dumps({"type": "record", "fields": fields})
    )
    run(
        "ingest-messages --input {data}/sensor_messages.parquet --output {out}/records "
        "--layout required={out}/schema.avsc"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/records").filter("volts IS NOT NULL").count()
        > 0
    )


def test_publish_train_and_serve(spark, run, tmp_path):
    run("publish-messages --input {data}/inspections.parquet --output {out}/feed")
    run("train-kernel --input {data}/inspections.parquet --output {out}/model")
    run(
        "stream-scores --input {out}/feed/status=ok --model {out}/model --output {out}/live"
    )
    scores_df = spark.read.parquet(f"{tmp_path}/live/scores").filter(
        "prediction IS NOT NULL"
    )
    assert scores_df.count() == spark.read.parquet(f"{tmp_path}/feed/status=ok").count()


def test_register_train_and_predict(spark, run, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "id,x,y\n" + "".join(f"{n},{n},{2 * n}\n" for n in range(99))
    )
    run("register-dataset --name 'Straight line' --location {out}/csv")
    model_args = "--dataset 'Straight line' --models {out}/models --name 'Line model'"
    task_args = "--key id --target y --inputs x --task regression"
    run(f"train-tabular {model_args} {task_args} --fractions .6 .2 .2 --patience 2")
    run(f"predict {model_args} --output {{out}}/predicted")
    predictions_df = spark.read.parquet(f"{tmp_path}/predicted")
    assert predictions_df.filter("abs(prediction - y) < 1").count() == 99


def test_trains_on_string_labels_from_dataset_registered_by_another_process(
    spark, run, tmp_path
):
    lines = [f"{n},{n % 6},{'yes' if n % 2 else 'no'}\n" for n in range(300)]
    (tmp_path / "a.csv").write_text("".join(["id,code,y\n", *lines]))
    register_args = (
        f"--name Codes --location {tmp_path}/a.csv --registry {tmp_path}/names"
    )
    command = [
        sys.executable,
        "-m",
        "gaugeflow",
        "register-dataset",
        *register_args.split(),
    ]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=600)

    model_args = (
        "--dataset Codes --registry {out}/names --models {out}/models --name Parity"
    )
    task_args = "--key id --target y --inputs code --kinds code=category --task binary"
    run(f"train-tabular {model_args} {task_args} --patience 2")
    run(f"predict {model_args} --output {{out}}/predicted")
    predictions_df = spark.read.parquet(f"{tmp_path}/predicted")
    assert predictions_df.filter("(prediction[1] > 0.5) = (y = 'yes')").count() == 300
