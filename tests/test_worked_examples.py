"""Test queries on small synthetic datasets against hand-computed results."""

import pyarrow.parquet as pq
import pytest
from gaugeflow.operators.diagnosis import with_reply
from gaugeflow.session import create_small_dataframe
from tests.building import (
    at,
    make_envelope,
    encode_required_payload,
    collect_sorted,
    make_sensor_message,
    table,
    make_work_log,
)


def make_signal_row(name, frame_id, is_kept=True, factor=1.0, choices=None):
    layout = (0, 8, "little", False, False)
    return name, frame_id, 1, is_kept, *layout, factor, 0.0, choices, None, None


def time(seconds):
    return f"1970-01-01 00:00:{seconds:09.6f}"


def make_upload_row(upload_id, posted_seconds, serial, raw_volts):
    frames = [(0, 807, serial), (0, 1, raw_volts), (1, 2, 0)][serial is None :]
    lines = [
        f"{time(second)},{frame_id},0x{byte:02x}" for second, frame_id, byte in frames
    ]
    return upload_id, at(posted_seconds), "\n".join(["Recvtime,ID,data", *lines]), None


def make_wide_message_row(message_id, publish_seconds, ts, feature_value):
    return (
        message_id,
        at(publish_seconds),
        encode_required_payload(7, ts, *[feature_value] * 50),
    )


FRAMES = [
    (1, 5, "1", "0x02"),
    (1, 5, "0x1", "0x03"),
    (1, 4, "1", "0x09"),
    (1, 1, "2", "0x01"),
    (1, 1, "807", "0x05"),
    (1, 1, "3", "0x"),
    (1, 9, "1", "0x"),
    (1, 7.000001, "16", "0x"),
    (1, 9, "016", "0x"),
    (2, 2, "0X10", "0x00"),
    (2, 2, "0b10000", "0x00"),
    (2, 3, "2", "0x07"),
]
TABLES = {
    "can_signals": [
        make_signal_row("Volts", 1, factor=0.5),
        make_signal_row("State", 2, choices=[(1, "On")]),
        make_signal_row("Debug", 3, is_kept=False),
        make_signal_row("OverallChargerSerial", 807),
    ],
    "can_frames": [
        (log_id, n, time(s), *fields) for n, (log_id, s, *fields) in enumerate(FRAMES)
    ],
    # The fault probability is 1 / (1 + exp(1 - volts)).
    "fault_model": [("volts", 0, True, 0.0, 1.0, True, 1.0)],
    "can_uploads": [
        make_upload_row(1, 9, 5, 8),
        make_upload_row(2, 9, 5, 2),
        make_upload_row(3, 1, 5, 8),
        make_upload_row(4, 1, None, 8),
    ],
    "sensor_messages": [
        make_sensor_message(1, 0, 7, 5, 1.0, None),
        make_sensor_message(1, 0, 7, 5, 1.0, None),
        make_sensor_message(2, 0, 7, 64, 1.0, 2.0),
        (3, at(0), "required", encode_required_payload(-1, 5, 1.0, 2.0)),
        (4, at(0), "optional", b"\x02"),
    ],
    # The decision value is 0.05 - 1 at the origin, and 0.05 far from it.
    "kernel_model": [(0, -1.0, [0.0] * 50)],
    "wide_messages": [
        make_wide_message_row(1, 50, 50, 0.0),
        make_wide_message_row(1, 50, 50, 0.0),
        make_wide_message_row(2, 79, 50, 100.0),
    ],
    "app_order": [
        (4, 10, 1, 1, None, None, None, 1),
        (8, 10, 1, 1, at(1), None, 5, 1),
        (6, None, 1, 1, None, None, 0, 1),
    ],
    "work_messages": [
        make_envelope(1, 3, make_work_log(10, 30, 31, 2)),
        make_envelope(2, 1, make_work_log(10, 40, 41, -1)),
        make_envelope(2, 1, make_work_log(10, 40, 41, -1)),
        make_envelope(3, 2, make_work_log(99, 50, 51, 3, suit=7)),
        make_envelope(4, 2, make_work_log(20, 60, 61, 4)),
        make_envelope(5, 0, make_work_log(20, 70, 71, 0)),
    ],
    "events": [
        (
            1,
            '{"a": [1], "a": {"b.c": [100000000000000000001, 1.5e1, null]}, "": "\\u00e9"}',
        ),
        (2, "true"),
        (2, "true"),
        *[
            (3, invalid_json)
            for invalid_json in ("[NaN]", "{} x", "{'a': 1}", "", None)
        ],
    ],
    "text_lines": [(1, "a", None, "it's a-a " * 1000), (2, "b", None, "A B B B B")],
}


@pytest.fixture(scope="module")
def examples_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    for name, rows in TABLES.items():
        pq.write_table(table(spark, name, rows).toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_reply_formats_fault_probability(spark):
    results_df = create_small_dataframe(
        spark, [(None,), (7.0,), (99.996,)], "fault_pct double"
    )
    assert [reply for _, reply in collect_sorted(with_reply(results_df))] == [
        None,
        "Probability of faulty ISO Board: 7.00 %",
        "Probability of faulty ISO Board: 100.00 %",
    ]
