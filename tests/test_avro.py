import json
import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.functions.avro import AvroSchema, decode_batch, encode_batch
from gaugeflow.jobs import sensors as jobs
from gaugeflow.operators.sensor_messages import SENSOR_LAYOUTS, decode_feature_vectors
from gaugeflow.session import create_small_dataframe
from gaugeflow.sources.tables import read_path
from tests.building import (
    at,
    encode_optional_payload,
    encode_required_payload,
    collect_sorted,
    table,
)

REQUIRED = SENSOR_LAYOUTS["required"]
OPTIONAL = SENSOR_LAYOUTS["optional"]
INT32_VALUES = st.integers(-(2**31), 2**31 - 1)
SENSOR_VALUES = st.none() | st.floats(width=32, allow_nan=False)


def decode(payloads, schema):
    records = decode_batch(pa.array(payloads, pa.binary()), schema).to_pylist()
    return [record and tuple(record.values()) for record in records]


def test_decodes_known_payloads():
    assert decode([bytes.fromhex("02 8001 0000803F 0000003F")], REQUIRED) == [
        (1, 64, 1.0, 0.5)
    ]
    assert decode([bytes.fromhex("01 02 00 000020C0 02")], OPTIONAL) == [
        (-1, 1, -2.5, None)
    ]
    assert decode([bytes.fromhex("8200 8080808000 02 02")], OPTIONAL) == [
        (1, 0, None, None)
    ]


# Synthetic payloads that are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "02 02 02",
        "02 02 02 02 00",
        "02 02 01 02",
        "02 02 04 02",
        "02 02 02 00 0000",
        "FFFFFFFF1F 02 02 02",
        "8080808080 00 02 02 02",
    ],
)
def test_malformed_payload_decodes_to_null_without_affecting_other_records(text):
    valid_payload = encode_optional_payload(3, 4, 1.5, None)
    payloads = [bytes.fromhex(text), valid_payload, None, bytes.fromhex(text)]
    assert decode(payloads, OPTIONAL) == [None, (3, 4, 1.5, None), None, None]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(INT32_VALUES, INT32_VALUES, SENSOR_VALUES, SENSOR_VALUES), min_size=1
    )
)
def test_batch_codec_matches_per_record_codec(records):
    payloads = pa.array(
        [b"skipped", *[encode_optional_payload(*record) for record in records]]
    )[1:]
    decoded = decode_batch(payloads, OPTIONAL)
    assert [tuple(record.values()) for record in decoded.to_pylist()] == records
    assert encode_batch(decoded, OPTIONAL).to_pylist() == payloads.to_pylist()


def test_parses_schema_from_json():
    fields = [{"name": "a", "type": ["null", "int"]}, {"name": "b", "type": "float"}]
    schema = AvroSchema.from_json(json.dumps({"fields": fields}))
    records = pa.array(
        [{"a": None, "b": 1.0}, {"a": 1, "b": 1.0}, {"a": 1, "b": None}, None]
    )
    encoded = [
        payload and payload.hex()
        for payload in encode_batch(records, schema).to_pylist()
    ]
    assert encoded == ["000000803f", "02020000803f", None, None]
    with pytest.raises(ValueError, match="unsupported"):
        AvroSchema.from_json(json.dumps({"fields": [{"name": "a", "type": "string"}]}))


@pytest.fixture
def messages(spark):
    valid_row = (1, at(5), "required", encode_required_payload(-1, 1, -2.5, math.inf))
    wrong_layout_row = (2, at(6), "optional", valid_row[3])
    rows = [
        valid_row,
        valid_row,
        wrong_layout_row,
        (3, at(7), "other", valid_row[3]),
        (4, at(8), "required", None),
    ]
    return table(spark, "sensor_messages", rows)


def test_ingest_counts_deliveries_and_preserves_rejected_payloads(messages, tmp_path):
    jobs.ingest(messages, str(tmp_path / "records"))
    stored_df = jobs.ingest(messages, str(tmp_path / "records"))
    raw_payload = encode_required_payload(-1, 1, -2.5, math.inf)
    columns = [
        "message_id",
        "deliveries",
        "status",
        "event_time",
        "sensor1",
        "sensor2",
        "payload",
    ]
    assert collect_sorted(stored_df.select(columns)) == [
        (1, 2, "ok", at(1), -2.5, None, None),
        (2, 1, "rejected", None, None, None, raw_payload),
        (3, 1, "rejected", None, None, None, raw_payload),
        (4, 1, "rejected", None, None, None, None),
    ]


def test_reencoding_is_idempotent(spark, messages, tmp_path):
    first_pass_rows = collect_sorted(
        jobs.reencode_messages(messages, "optional", f"{tmp_path}/a")
    )
    reencoded_df = read_path(spark, f"{tmp_path}/a/status=ok", "sensor_messages")
    assert first_pass_rows == [
        (1, at(5), "optional", bytes.fromhex("010200000020C002"))
    ]
    assert (
        collect_sorted(
            jobs.reencode_messages(reencoded_df, "optional", f"{tmp_path}/b")
        )
        == first_pass_rows
    )


def test_published_records_round_trip_without_duplicates(spark, tmp_path):
    values = [float(n) for n in range(50)]
    inspections_df = create_small_dataframe(
        spark,
        [
            (1, 1, at(64.9), values),
            (2, -5, at(-0.5), values),
            (3, 2**31, at(1), values),
            (4, 1, at(2**31), values),
            (5, 1, at(1), values[1:]),
            (6, 1, at(1), [math.nan, *values[1:]]),
            (7, 1, at(1), [None, *values[1:]]),
            (8, None, None, None),
        ],
        "inspection_id bigint, device_id bigint, inspected_at timestamp, sensors array<float>",
    )
    jobs.publish_inspections(
        inspections_df.filter("inspection_id = 1"), f"{tmp_path}/feed"
    )
    jobs.publish_inspections(inspections_df, f"{tmp_path}/feed")
    published_df = read_path(spark, f"{tmp_path}/feed/status=ok", "wide_messages")
    assert collect_sorted(decode_feature_vectors(published_df)) == [
        (1, 1, 64, values),
        (2, -5, -1, values),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/feed").groupBy("status").count()
    ) == [
        ("bad_device", 2),
        ("bad_time", 1),
        ("incomplete_sensors", 3),
        ("ok", 2),
    ]
