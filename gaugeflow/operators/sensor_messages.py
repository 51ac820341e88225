"""Schemas, decoding, encoding and size statistics for binary sensor messages.

A message table has ``message_id``, ``publish_time`` and ``payload``, plus ``layout`` when a feed
has multiple schemas. Delivery is at-least-once, so rows with the same message id are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.avro import AvroField, AvroSchema, decode_batch, to_avro
from gaugeflow.functions.numbers import finite_or_null, is_complete_vector
from gaugeflow.operators.columns import evaluate_once

# Every record starts with a device id and an epoch-second timestamp. All other fields are sensors.
HEADER_FIELDS = (AvroField("id", "int"), AvroField("ts", "int"))

SENSOR_LAYOUTS = {
    "required": AvroSchema(
        (*HEADER_FIELDS, AvroField("sensor1", "float"), AvroField("sensor2", "float"))
    ),
    "optional": AvroSchema(
        (
            *HEADER_FIELDS,
            AvroField("sensor1", "float", null_branch=1),
            AvroField("sensor2", "float", null_branch=1),
        )
    ),
}
WIDE_SCHEMA = AvroSchema(
    (*HEADER_FIELDS, *(AvroField(f"sensorname{n}", "float") for n in range(50)))
)


def get_sensor_names(schema: AvroSchema) -> list[str]:
    """Return the sensor field names in schema order."""
    return [name for name in schema.names if name not in ("id", "ts")]


def get_common_sensors(layouts: Mapping[str, AvroSchema]) -> list[str]:
    """Return a feed's sensor names, checking that all layouts have the same fields and types."""
    first, *others = layouts.values()
    if any(schema.ddl != first.ddl for schema in others):
        raise ValueError(
            "all layouts of a feed must have the same field names and types"
        )
    return get_sensor_names(first)


def _decode_by_layout(
    layouts: Mapping[str, AvroSchema], only: list[str] | None = None
) -> Column:
    """Decode each payload once with its layout's schema, in a single Arrow UDF call."""
    first, *_ = layouts.values()
    output_schema = AvroSchema(
        tuple(f for f in first.fields if only is None or f.name in only)
    )

    def decode(layout_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        layout_ids = layout_ids.fill_null(0).to_numpy()
        batches = []
        positions = np.zeros(len(payloads), np.int64)
        for layout_id, schema in enumerate(layouts.values(), start=1):
            row_indices = np.flatnonzero(layout_ids == layout_id)
            positions[row_indices] = sum(map(len, batches)) + np.arange(
                len(row_indices)
            )
            batches.append(decode_batch(payloads.take(row_indices), schema))
        records = pa.concat_arrays(batches).take(
            pa.array(positions, mask=layout_ids == 0)
        )
        columns = [records.field(name) for name in output_schema.names]
        return pa.StructArray.from_arrays(
            columns, output_schema.names, mask=records.is_null()
        )

    layout_id = F.array_position(F.lit(list(layouts)), F.col("layout"))
    return F.arrow_udf(decode, f"struct<{output_schema.ddl}>")(layout_id, "payload")


def decode_messages(
    messages: DataFrame, layouts: Mapping[str, AvroSchema] = SENSOR_LAYOUTS
) -> DataFrame:
    """Add ``status``, ``id``, ``ts`` and the sensor columns to batch or streaming messages.

    The status is ``rejected``, and the fields are null, unless the payload is exactly one record
    of the message's layout. NaN and infinite sensor values become null.
    """
    record = F.col("record")
    return evaluate_once(messages, record=_decode_by_layout(layouts)).select(
        *messages.columns,
        F.expr("if(record IS NULL, 'rejected', 'ok') AS status"),
        "record.id",
        "record.ts",
        *[
            finite_or_null(record[name]).alias(name)
            for name in get_common_sensors(layouts)
        ],
    )


def decode_valid_records(
    messages: DataFrame, layouts: Mapping[str, AvroSchema] = SENSOR_LAYOUTS
) -> DataFrame:
    """Decode messages and keep the valid ones. Redeliveries are not deduplicated."""
    return decode_messages(messages, layouts).filter("status = 'ok'").drop("status")


def decode_matrix(
    payloads: pa.Array, schema: AvroSchema
) -> tuple[pa.StructArray, np.ndarray]:
    """Decode an Arrow batch into records and a float64 matrix with one column per sensor.

    Null values, and all values of an invalid payload, are NaN in the matrix.
    """
    records = decode_batch(payloads, schema)
    columns = [
        records.field(name).to_numpy(zero_copy_only=False)
        for name in get_sensor_names(schema)
    ]
    with np.errstate(invalid="ignore"):
        matrix = np.array(columns).T.astype(np.float64, order="C")
    matrix[records.is_null().to_numpy(zero_copy_only=False)] = np.nan
    return records, matrix


def decode_feature_vectors(
    messages: DataFrame, schema: AvroSchema = WIDE_SCHEMA
) -> DataFrame:
    """Return ``message_id, id, ts, features`` per valid message; missing values are null."""

    @F.arrow_udf("id int, ts int, features array<double>")
    def decode_features(payloads: pa.Array) -> pa.Array:
        records, matrix = decode_matrix(payloads, schema)
        values = pa.array(matrix.ravel(), mask=~np.isfinite(matrix).ravel())
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        features = pa.ListArray.from_arrays(offsets, values)
        fields = [records.field("id"), records.field("ts"), features]
        return pa.StructArray.from_arrays(
            fields, ["id", "ts", "features"], mask=records.is_null()
        )

    return (
        evaluate_once(messages, record=decode_features("payload"))
        .filter("record IS NOT NULL")
        .select("message_id", "record.*")
    )


def clear_valid_payloads(messages: DataFrame) -> DataFrame:
    """Set the payload to null where the status is ``ok``, so only rejected payloads are stored."""
    return messages.withColumn("payload", F.expr("if(status = 'ok', NULL, payload)"))


def conform_to_schema(
    df: DataFrame,
    device_col: str,
    time_col: str,
    vector_col: str,
    schema: AvroSchema = WIDE_SCHEMA,
) -> DataFrame:
    """Add ``id`` and ``ts`` as 32-bit integers, and ``misfit``, the rejection reason if any."""
    typed = df.withColumns(
        {
            "id": F.col(device_col).try_cast("int"),
            "ts": F.unix_seconds(time_col).try_cast("int"),
        }
    )
    rejection_reason = (
        F.when(F.isnull("id"), "bad_device")
        .when(F.isnull("ts"), "bad_time")
        .when(
            ~is_complete_vector(vector_col, len(get_sensor_names(schema))),
            "incomplete_sensors",
        )
    )
    return typed.withColumn("misfit", rejection_reason)


def encode_vector_payload(vector_col: str, schema: AvroSchema = WIDE_SCHEMA) -> Column:
    """Encode ``id``, ``ts`` and an array of sensor values in schema order as an Avro payload."""
    sensors = (
        f"get({vector_col}, {n}) AS {name}"
        for n, name in enumerate(get_sensor_names(schema))
    )
    return to_avro(F.expr(f"struct(id, ts, {', '.join(sensors)})"), schema)


def summarize_payload_sizes(
    messages: DataFrame, layouts: Mapping[str, AvroSchema]
) -> DataFrame:
    """Count distinct valid messages and summarize their payload sizes per layout and device."""
    return (
        evaluate_once(messages, record=_decode_by_layout(layouts, only=["id"]))
        .filter("record IS NOT NULL")
        .selectExpr(
            "layout", "record.id", "message_id", "octet_length(payload) AS n_bytes"
        )
        .distinct()
        .groupBy("layout", "id")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("n_bytes").alias("min_bytes"),
            F.max("n_bytes").alias("max_bytes"),
            F.sum("n_bytes").alias("total_bytes"),
        )
    )
