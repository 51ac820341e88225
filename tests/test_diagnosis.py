"""Tests for CAN log uploads and fault diagnosis. All logs, valid or malformed, are synthetic."""

import hashlib
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from gaugeflow.jobs import logs
from gaugeflow.jobs.diagnosis import (
    Diagnoser,
    _split_upload_groups,
    diagnose_and_archive,
    diagnose_logs,
    retrain_fault_model,
)
from gaugeflow.learning.bundle import ModelBundle, ScalingParams
from gaugeflow.learning.classifiers import FEATURE_LIST_FILE, ScaledClassifier
from gaugeflow.operators.diagnosis import build_archive_entries
from gaugeflow.operators.uploads import (
    validate_headers,
    explode_header_columns,
    parse_upload_rows,
)
from gaugeflow.plans.served import load_signal_catalog
from gaugeflow.session import default_settings, create_small_dataframe
from gaugeflow.sources.catalog import Signal, SignalCatalog
from gaugeflow.sources.files import stream_whole_files
from gaugeflow.sources.storage import write_json
from gaugeflow.sources.tables import read_path, read_table
from gaugeflow.streaming.diagnosis import read_diagnoses, start_file_diagnosis
from gaugeflow.streaming.output import OutputConfig
from tests.building import (
    CLUSTER_LIKE_CONFIG,
    at,
    write_stream_file,
    collect_sorted,
    table,
)

CATALOG = SignalCatalog(
    (
        Signal("Volts", 1, 0, 8, 1),
        Signal("State", 2, 0, 8, 1, choices={0: "Idle", 1: "Pre-Charge"}),
        Signal("Door", 3, 0, 8, 1),
        Signal("OverallChargerSerial", 807, 0, 8, 1),
    )
)
VOLTS_ONLY_DIAGNOSER = Diagnoser(
    CATALOG, ModelBundle({"volts": ScalingParams(0, 1)}, {"volts": 1.0}, 0.0)
)


def make_uploads_df(spark, bodies):
    return table(
        spark, "can_uploads", [(i, at(90), body, None) for i, body in enumerate(bodies)]
    )


def body(*rows):
    lines = [
        f"1970-01-01 00:00:{second:06.3f},{frame},0x{x:02x}"
        for second, frame, x in rows
    ]
    return "\n".join(["Recv time,ID,data", *lines])


def test_parses_each_log_using_its_own_header(spark):
    bodies = [
        '\ufeff \r\n\n"a,b", da ta,ID,Recvtime,ID\r\nx,"d""1", i ,t,other\r\n   \nx,,i\n\tx,cut\r',
        "ID,Data,Recvtime\n1,2,3",
        "ID,data,Recvtime",
        "  \n ",
        None,
    ]
    uploads_df = make_uploads_df(spark, bodies)
    assert collect_sorted(parse_upload_rows(validate_headers(uploads_df))) == [
        (0, 0, "t", " i ", 'd"1'),
        (0, 1, None, "i", None),
        (0, 2, None, None, "cut\r"),
    ]
    assert collect_sorted(
        explode_header_columns(uploads_df).filter("upload_id NOT IN (1, 2)")
    ) == [
        (0, 0, "a,b", "a,b", True),
        (0, 1, " da ta", "data", True),
        (0, 2, "ID", "ID", True),
        (0, 3, "Recvtime", "Recvtime", True),
        (0, 4, "ID", "ID", False),
    ]


def test_invalid_logs_are_quarantined_with_reason(spark, tmp_path):
    bodies = [None, "ID\n1", "data,ID", body((1, 1, 1)) + "\nbad", "ID,data,Recvtime"]
    assert collect_sorted(
        logs.validate_logs(make_uploads_df(spark, bodies), f"{tmp_path}/q")
    ) == [
        (0, "no_id", 0, None),
        (1, "no_data", 1, None),
        (2, "no_time", 0, None),
        (3, "ok", 2, 1),
        (4, "ok", 0, 0),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/q").select(
        "upload_id", "reason", "body"
    )
    assert collect_sorted(quarantined_df) == [
        (0, "no_id", None),
        (1, "no_data", "ID\n1"),
        (2, "no_time", "data,ID"),
    ]


def test_store_logs_preserves_bytes_and_is_idempotent(spark, tmp_path):
    bodies = ["\ufeffé\r\n\n", "", "same", "same"]
    first_run = collect_sorted(
        logs.store_logs(make_uploads_df(spark, [*bodies, None]), f"{tmp_path}/logs")
    )
    assert [(size, digest) for _, _, size, digest in first_run] == [
        (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for text in bodies
    ]
    assert all(str(tmp_path) in path for _, path, _, _ in first_run)
    assert (
        collect_sorted(
            logs.store_logs(make_uploads_df(spark, bodies), f"{tmp_path}/logs")
        )
        == first_run
    )


def test_log_files_are_read_unchanged(spark, tmp_path):
    text = "\ufeffID,data,Recvtime\r\n1,2,3\n"
    (tmp_path / "17.csv").write_bytes(text.encode())
    assert collect_sorted(
        logs.read_log_files(spark, str(tmp_path)).drop("uploaded_at")
    ) == [(17, text)]


def test_builds_per_second_feature_vectors(spark):
    scaler = {
        "volts": ScalingParams(1, 2),
        "state_pre_charge": ScalingParams(0, 1),
        "state_7": ScalingParams(0, 1),
        "absent": ScalingParams(10, 2),
    }
    model = ModelBundle(scaler, dict.fromkeys([*scaler, "door"], 1.0), 0.0)
    duplicate_frame = (4.5, 1, 11)
    log = body(
        (0, 3, 1), (0.5, 1, 11), (2.5, 1, 31), (1, 2, 1), (3, 2, 7), duplicate_frame
    )
    validated_df = validate_headers(make_uploads_df(spark, [log]))
    parsed_df = parse_upload_rows(validated_df).withColumnRenamed("upload_id", "log_id")
    assert collect_sorted(
        Diagnoser(CATALOG, model).seconds(parsed_df).select("ts", model.model_input())
    ) == [
        (at(1), [7.5, 1.0, 0.0, -5.0, 0.0]),
        (at(2), [12.5, 0.5, 0.5, -5.0, 0.0]),
        (at(3), [15.0, 0.0, 1.0, -5.0, 0.0]),
    ]


def test_incremental_diagnosis_writes_results_archive_and_malformed_rows(
    spark, tmp_path, monkeypatch
):
    faulty_log = body((9, 807, 5), (0, 807, 6), (0.5, 1, 3), (1.5, 3, 0))
    bodies = [
        faulty_log,
        faulty_log + "\nbroken,row\r\n1970-01-01 00:00:30,1,0x00",
        body((0.5, 1, 0), (1, 3, 0)),
        body((1, 1, 3), (1.9, 1, 4), (5, 807, 7)),
        body((1, 1, 3)) + "\n2024-03-04 00:00:00,1,0x04",
        body((1, 807, 8)),
        "Time,ID,data\n1970-01-01 00:00:01,807,0x01",
    ]
    diagnoser = replace(VOLTS_ONLY_DIAGNOSER, threshold_pct=50.0, rows_per_upload=5)
    diagnose_and_archive(make_uploads_df(spark, bodies[:2]), diagnoser, str(tmp_path))
    original_parse = Diagnoser.parse_uploads
    parsed_ids = []

    def spy_parse_uploads(self, uploads):
        parsed_ids.extend(row.upload_id for row in uploads.collect())
        return original_parse(self, uploads)

    monkeypatch.setattr(Diagnoser, "parse_uploads", spy_parse_uploads)
    tables = diagnose_and_archive(
        make_uploads_df(spark, bodies), diagnoser, str(tmp_path)
    )
    assert sorted(parsed_ids) == [2, 3, 4, 5, 6]

    high_fault_pct = pytest.approx(100 / (1 + math.exp(-3)))
    assert collect_sorted(tables.results) == [
        (0, "ok", 5, high_fault_pct, "ISO Fault"),
        (1, "ok", 5, high_fault_pct, "ISO Fault"),
        (2, "ok", None, 50.0, "Random"),
        (3, "too_short", 7, None, None),
        (4, "too_long", None, None, None),
        (5, "too_short", 8, None, None),
        (6, "no_time", None, None, None),
    ]
    assert collect_sorted(tables.archive) == [
        (0, "ISO Fault", "5_1970_01_01_00_01.csv", bodies[0]),
        (1, "ISO Fault", "5_1970_01_01_00_01.csv", bodies[1]),
        (2, "Random", "None_1970_01_01_00_01.csv", bodies[2]),
    ]
    assert (tmp_path / "archive" / "verdict=ISO Fault").is_dir()
    assert logs.unpack_archive(tables.archive, f"{tmp_path}/log files") == 3
    unpacked_path = (
        tmp_path / "log files" / "ISO Fault" / "1" / "5_1970_01_01_00_01.csv"
    )
    assert unpacked_path.read_bytes() == bodies[1].encode()
    assert collect_sorted(tables.malformed) == [(1, 4, "broken", "row", None, "bad_id")]


def test_archive_join_does_not_shuffle_log_bodies(spark, tmp_path, capsys):
    (tmp_path / "1.csv").write_text(body((0, 1, 1)))
    results_df = spark.range(2).selectExpr(
        "id upload_id", "'ok' status", "id serial", "'x' verdict"
    )
    with default_settings(spark, CLUSTER_LIKE_CONFIG):
        build_archive_entries(
            logs.read_log_files(spark, str(tmp_path)), results_df
        ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and " Exchange " not in plan


def test_upload_groups_are_bounded_and_include_each_upload_once(spark, tmp_path):
    uploads_df = make_uploads_df(spark, ["x"] * 400)
    for predicate in ("upload_id < 300", "upload_id >= 300"):
        write_stream_file(tmp_path, uploads_df.filter(predicate))
    for source_df in (uploads_df, read_path(spark, str(tmp_path), "can_uploads")):
        groups = [
            collect_sorted(group.select("upload_id"))
            for group in _split_upload_groups(source_df, 200)
        ]
        assert max(map(len, groups)) <= 230 and sorted(sum(groups, [])) == [
            *zip(range(400))
        ]


@pytest.mark.parametrize("center", ["center", "q50"])
def test_diagnoses_with_saved_scaler_and_mllib_or_custom_classifier(
    spark, tmp_path, center
):
    scaler_path = f"{tmp_path}/scaler"
    model_path = f"{tmp_path}/model"
    schema = f"feature string, {center} double, spread double"
    create_small_dataframe(spark, [("volts", 10.0, 4.0)], schema).write.parquet(
        scaler_path
    )
    inputs = np.array([[0, 0], [0, 2.5], [0, 5]])
    if center == "center":
        train_df = spark.range(40).selectExpr(
            "array(0D, id / 8) AS x", "int(id > 18) AS label"
        )
        train_df = train_df.withColumn("features", array_to_vector("x"))
        pipeline = Pipeline(
            stages=[RandomForestClassifier(numTrees=3, maxDepth=1)]
        ).fit(train_df)
        pipeline.save(model_path)
        (forest,) = pipeline.stages
        loader = None
        expected = [forest.predictProbability(Vectors.dense(x))[1] for x in inputs]
    else:
        loader = lambda _: lambda rows: np.tanh(rows.sum(1))
        expected = np.tanh(inputs.sum(1))
    write_json(spark, f"{model_path}/{FEATURE_LIST_FILE}", ["door", "volts"])

    diagnoser = Diagnoser(
        CATALOG, ScaledClassifier.load(spark, scaler_path, model_path, loader)
    )
    result = diagnoser.uploads(
        make_uploads_df(spark, [body((0, 1, 0), (1, 3, 9), (3, 1, 30))])
    ).first()
    assert result.fault_pct == pytest.approx(100 * np.mean(expected))


def test_stream_diagnoses_each_new_log_file_once(spark, tmp_path):
    log = "\ufeff" + body((0.5, 1, 0), (1, 3, 0)) + "\r\n"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    output = OutputConfig(f"{tmp_path}/out")
    for files in ({"a b+c.csv": log, "blank.csv": " \n"}, {"7.csv": log}):
        for name, text in files.items():
            (input_dir / name).write_bytes(text.encode())
        stream_df = stream_whole_files(spark, str(input_dir))
        result_df = start_file_diagnosis(stream_df, VOLTS_ONLY_DIAGNOSER, output).wait()
    assert collect_sorted(result_df.drop("upload_id")) == [
        ("7.csv", "ok", None, 50.0, "Random"),
        ("a b+c.csv", "ok", None, 50.0, "Random"),
        ("blank.csv", "no_id", None, None, None),
    ]
    assert collect_sorted(read_diagnoses(spark, output, "archive").select("body")) == [
        (log,),
        (log,),
    ]


def test_retrained_model_ranks_held_out_uploads_and_scores_match_in_serving(
    spark, data_dir, tmp_path
):
    uploads_df = read_table(spark, data_dir, "can_uploads")
    catalog = load_signal_catalog(spark, data_dir)
    scored_rows = collect_sorted(
        retrain_fault_model(uploads_df, catalog, f"{tmp_path}/bundle")
    )
    held_out = [
        (label, pct)
        for _, split, label, pct in scored_rows
        if split in ("validation", "test")
    ]
    concordant = [
        a > b
        for label_a, a in held_out
        if label_a
        for label_b, b in held_out
        if not label_b
    ]
    assert sum(concordant) / len(concordant) >= 0.7

    bundle = ModelBundle.load(spark, f"{tmp_path}/bundle")
    assert bundle.weights["state_9"] != 0
    diagnoses_df = Diagnoser(catalog, bundle).uploads(uploads_df)
    assert collect_sorted(
        diagnoses_df.filter("status = 'ok'").select("upload_id", "fault_pct")
    ) == [(upload_id, pytest.approx(pct)) for upload_id, _, _, pct in scored_rows]
