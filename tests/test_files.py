"""Tests that outputs round-trip unchanged and that reruns replace data without deleting files.

All player data, malformed lines and malformed documents are synthetic.
"""

import json
import math
import random
from datetime import UTC, date, datetime

import pytest

from gaugeflow.jobs import games, logs, text
from gaugeflow.operators.scores import parse_lines, sum_scores
from gaugeflow.session import collect_bounded, default_settings, create_small_dataframe
from gaugeflow.sources import datasets
from gaugeflow.sources import storage
from gaugeflow.sources.brokers import to_message_table
from gaugeflow.sources.files import (
    export_table,
    read_export,
    read_whole_files,
    stream_whole_files,
)
from gaugeflow.sources.versions import KeyedTable, VersionedFolder
from tests.building import at, collect_sorted, table

SECONDS_PER_DAY = 86_400


def test_counts_words_in_files_matching_glob(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("To be\r\nto be, été\n".encode())
    (tmp_path / "b.TXT").write_text("ignored")
    text.write_word_counts(spark, f"{tmp_path}/*.txt", f"{tmp_path}/out")
    word_counts = collect_sorted(text.read_word_counts(spark, f"{tmp_path}/out"))
    assert [line for _, _, line in word_counts] == ["To: 1", "be: 2", "t: 1", "to: 1"]


def test_user_scores_skip_and_count_malformed_lines(spark, tmp_path):
    valid_lines = [
        "ann,red,10,1500,ignored",
        "ann,red,-3,2000\r",
        '"b,c",blue, 7 ,3000',
        ",blue,1,4000",
    ]
    malformed_lines = ["dan,red,1.5,5000", "dan,red,1", "", '"dan,red,1,5000']
    (tmp_path / "events.csv").write_bytes(
        "\n".join(valid_lines + malformed_lines).encode()
    )
    _, n_errors = games.write_user_scores(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")
    assert collect_sorted(spark.read.text(f"{tmp_path}/out")) == [
        ("user: , total_score: 1",),
        ("user: ann, total_score: 7",),
        ("user: b,c, total_score: 7",),
    ]
    report = json.loads((tmp_path / "out" / "_report.json").read_text())
    assert n_errors == report["parse_errors"] == 4


@pytest.mark.parametrize("reader", [read_whole_files, stream_whole_files])
def test_large_files_are_spread_across_partitions(spark, tmp_path, reader):
    sizes = [50_000] * 40 + [100] * 360
    partitions = []
    (input_dir := tmp_path / "inbox").mkdir()
    for i, size in enumerate(sizes):
        (input_dir / f"{i}.csv").write_text("x" * size)

    def record_partitions(batch_df, *_):
        partitions.extend(
            batch_df.rdd.map(lambda file: len(file.body)).glom().collect()
        )

    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "300000",
        "spark.sql.files.minPartitionNum": "1",
    }
    with default_settings(spark, spark_conf):
        files_df = reader(spark, str(input_dir))
        if files_df.isStreaming:
            writer = files_df.writeStream.foreachBatch(record_partitions).trigger(
                availableNow=True
            )
            writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
        else:
            record_partitions(files_df)
    assert sorted(size for partition in partitions for size in partition) == sorted(
        sizes
    )
    assert max(map(sum, partitions)) <= 300_000 and len(partitions) <= 15
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_upload_id_filter_prunes_log_files(spark, tmp_path):
    for i in range(4):
        (tmp_path / f"{i}.csv").write_text("ID,data,Recvtime")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        filtered_df = logs.read_log_files(spark, str(tmp_path)).filter(
            "upload_id % 2 = 1"
        )
        assert filtered_df.rdd.getNumPartitions() == filtered_df.count() == 2


def test_sum_scores_tolerates_intermediate_int64_overflow(spark):
    scores = [("a", 2**63 - 1), ("a", 5), ("a", -10), ("b", 2**63 - 1), ("b", 1)]
    lines = [
        (i, "f", at(0), f"u,{team},{score},1") for i, (team, score) in enumerate(scores)
    ]
    totals_df = sum_scores(
        parse_lines(table(spark, "game_lines", lines).coalesce(1)), "team"
    )
    assert collect_sorted(totals_df) == [("a", 2**63 - 6), ("b", None)]


def test_daily_rerun_overwrites_only_that_day(spark, tmp_path):
    def make_lines_df(*events):
        rows = [
            (i, "f", at(received), f"u,t,{score},{ms}")
            for i, (received, score, ms) in enumerate(events)
        ]
        return table(spark, "game_lines", rows)

    output_dir = str(tmp_path)
    day1 = date(1970, 1, 1)
    day2 = date(1970, 1, 2)
    games.write_daily_scores(
        make_lines_df(
            (SECONDS_PER_DAY - 0.001, 1, 0),
            (SECONDS_PER_DAY, 2, 5),
            (0, 4, SECONDS_PER_DAY * 1000),
            (0, 8, -1),
        ),
        output_dir,
    )
    assert collect_sorted(games.read_daily_scores(spark, output_dir)) == [
        (day1, "u", 1, 2),
        (day2, "u", 4, 0),
    ]
    games.write_daily_scores(
        make_lines_df((0, 16, 0), (0, 32, SECONDS_PER_DAY * 1000)), output_dir, day2
    )
    assert collect_sorted(games.read_daily_scores(spark, output_dir)) == [
        (day1, "u", 1, 2),
        (day2, "u", 32, 0),
    ]
    games.write_daily_scores(make_lines_df(), output_dir, day1)
    assert collect_sorted(games.read_daily_scores(spark, output_dir)) == [
        (day2, "u", 32, 0)
    ]
    games.write_daily_scores(make_lines_df(), output_dir, day2)
    assert collect_sorted(games.read_daily_scores(spark, output_dir)) == []


def test_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    earliest = datetime.min.replace(tzinfo=UTC)
    latest = datetime.max.replace(tzinfo=UTC)
    orders = [
        (-(2**63), 2**63 - 1, None, -1, earliest, latest, None, 0),
        (1, None, None, None, at(1710037800.000001), None, None, None),
    ]
    orders_df = table(spark, "app_order", orders)
    export_table(orders_df.union(orders_df), str(tmp_path))
    export_table(orders_df, str(tmp_path))
    for file_format in ("csv", "json"):
        exported_df = read_export(spark, str(tmp_path), file_format, orders_df.schema)
        assert collect_sorted(exported_df) == [
            (file_format, *order) for order in orders
        ]


def test_registered_dataset_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices('\r\n"\\, \ta#é\0', k=rng.randint(1, 6)))
        for _ in range(1500)
    ]
    texts += ["null", "NaN", "\ufeff", "x" * 200_000, None]
    numbers = [None, math.inf, -math.inf, 5e-324, 0.1 + 0.2, math.nan]
    rows = [(i, value, numbers[i % 6], value) for i, value in enumerate(texts)]
    source_df = create_small_dataframe(
        spark, rows, "n int, first string, x double, last string"
    )
    for subdir, df in (("old", source_df.limit(1)), ("new", source_df)):
        datasets.write_dataset_files(df, f"{tmp_path}/{subdir}")
        datasets.register_dataset(
            spark, "Odd values", f"{tmp_path}/{subdir}", source_df.schema
        )
    loaded_rows = collect_sorted(datasets.load_dataset(spark, "Odd values"))
    assert list(map(repr, loaded_rows)) == list(map(repr, rows))
    assert list((tmp_path / "old").glob("*.csv"))
    with pytest.raises(ValueError, match="taken"):
        datasets.register_dataset(
            spark, "odd-values", f"{tmp_path}/old", source_df.schema
        )


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    documents = [
        (1, '{"a": "x", "a": 1, "b": 1, "b": "y", "B": "z"}'),
        (2, '{"a": "x", "cut'),
        (3, "{}"),
    ]
    documents_df = create_small_dataframe(spark, documents, "n int, document string")
    assert collect_sorted(
        text.load_documents(documents_df, "n", f"{tmp_path}/broken")
    ) == [
        (1, "B", "z"),
        (1, "b", "y"),
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/broken")) == [documents[1]]


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"):
        with folder.new_version(tag="slow"), folder.new_version(tag="fast"):
            pass
    assert [version.tag for version in folder.versions()] == ["fast"]


def test_writer_lists_version_history_only_once(spark, tmp_path, monkeypatch):
    list_calls, list_names = [], storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    folder = VersionedFolder(spark, str(tmp_path))
    schema = "key int, value int"
    keyed_table = KeyedTable(folder, "rows", schema, ["key"], snapshot_every=3)
    for i in range(5):
        with folder.new_version() as version:
            keyed_table.write_changes(
                create_small_dataframe(spark, [(i % 3, i)], schema), version
            )
    assert (
        collect_sorted(keyed_table.read()) == [(0, 3), (1, 4), (2, 2)]
        and len(list_calls) == 1
    )


def test_reader_sees_new_versions_after_failed_commit(spark, tmp_path):
    reader = VersionedFolder(spark, str(tmp_path))
    assert reader.versions() == []
    # Simulate a writer that crashed after writing its notice file but before its commit marker.
    storage.write_json(spark, f"{tmp_path}/_notices/0", {})
    assert reader.versions() == []
    for version_number in (0, 7):
        with VersionedFolder(spark, str(tmp_path)).new_version(
            version_number
        ) as version:
            assert version not in reader.versions()
        assert reader.latest() == version


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "the model")


def test_converts_kafka_records_to_message_tables(spark):
    records_df = create_small_dataframe(
        spark,
        [(2, 1, at(5), b"Spark", [("a", b"old"), ("a", b"new")])],
        "partition int, offset bigint, timestamp timestamp, value binary, "
        "headers array<struct<key: string, value: binary>>",
    )
    assert collect_sorted(to_message_table(records_df, "work_messages")) == [
        (65538, at(5), "U3Bhcms=", '{"a":"new"}')
    ]
    assert collect_sorted(to_message_table(records_df, "sensor_messages")) == [
        (65538, at(5), "optional", b"Spark")
    ]
