"""Schemas and batch and streaming readers for the service's input tables.

Timestamps are stored in UTC without a time zone. Reading them as ``timestamp`` yields the correct
instants regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.files import create_file_stream_reader

SCHEMAS = {
    "can_frames": "log_id bigint, row_no bigint, recv_time string, can_id string, can_data string",
    "can_uploads": "upload_id bigint, uploaded_at timestamp, body string, found_faulty int",
    "can_signals": (
        "signal_name string, frame_id bigint, frame_bytes int, is_kept boolean, start_bit int, "
        "bit_length int, byte_order string, is_signed boolean, is_float boolean, "
        "value_factor double, value_offset double, "
        "choices array<struct<code: int, choice: string>>, selector_name string, selector_code int"
    ),
    "fault_model": (
        "feature string, feature_no int, in_scaler boolean, center double, spread double, "
        "in_model boolean, weight double"
    ),
    "sensor_messages": "message_id bigint, publish_time timestamp, layout string, payload binary",
    "wide_messages": "message_id bigint, publish_time timestamp, payload binary",
    "kernel_model": "vector_no bigint, coef double, support array<double>",
    "inspections": (
        "inspection_id bigint, device_id bigint, inspected_at timestamp, site_kind string, "
        "firmware string, is_outdoor boolean, ambient_c double, humidity_pct double, "
        "service_hours double, plug_cycles bigint, remark string, self_test_risk double, "
        "sensors array<float>, faulty int, fault_kind string, life_days double"
    ),
    "work_messages": (
        "message_id bigint, publish_time timestamp, data_b64 string, attributes_json string"
    ),
    "app_order": (
        "id bigint, riga bigint, status int, priority int, actual_start timestamp, "
        "actual_end timestamp, progress bigint, suit_id bigint"
    ),
    "events": "event_id bigint, props string",
    "game_lines": "line_id bigint, file_name string, received_at timestamp, line_text string",
    "text_lines": "line_id bigint, file_name string, event_time timestamp, line_text string",
}


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table_name>.parquet``."""
    return read_path(spark, get_table_path(data_dir, table_name), table_name)


def stream_path(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, oldest first."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Streaming equivalent of :func:`read_table`. File order is not guaranteed."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return stream_path(spark, get_table_path(data_dir, f"{{{table_name}}}"), table_name)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
