"""Helpers for building small test inputs and collecting results. All data is synthetic."""

from __future__ import annotations

import base64
import os
import struct
import time
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.session import create_small_dataframe
from gaugeflow.sources.tables import SCHEMAS

# Disable broadcast joins and partition coalescing so small tables get the plans of large ones.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first, with timestamps in UTC."""
    arrow_table = df.toArrow()
    sort_keys = [
        (f.name, "ascending")
        for f in arrow_table.schema
        if not pa.types.is_nested(f.type)
    ]
    sorted_table = arrow_table.sort_by(sort_keys, null_placement="at_start")
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def apply_column_function(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"n int, x {data_type}"
    ).repartition(1)
    return (
        df.select("n", column_fn(df.x).alias("y"))
        .toArrow()
        .sort_by("n")["y"]
        .to_pylist()
    )


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as if every executor were lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def write_stream_file(source_dir: Path, data: DataFrame | pa.Table) -> None:
    """Add one Parquet file to the source directory of a file stream."""
    source_dir.mkdir(exist_ok=True)
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    file_index = len(list(source_dir.iterdir()))
    temp_path = source_dir / f".{file_index}"
    pq.write_table(arrow_table, temp_path)
    # The file source orders files by modification time, so each file in a test needs its own.
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(source_dir / f"{file_index}.parquet")


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(zigzag % 128 + 128)
        zigzag //= 128
    return bytes([*encoded, zigzag])


def encode_required_payload(device: int, ts: int, *sensors: float) -> bytes:
    return (
        encode_varint(device)
        + encode_varint(ts)
        + struct.pack(f"<{len(sensors)}f", *sensors)
    )


def encode_optional_payload(device: int, ts: int, *sensors: float | None) -> bytes:
    fields = [b"\x02" if x is None else b"\x00" + struct.pack("<f", x) for x in sensors]
    return encode_varint(device) + encode_varint(ts) + b"".join(fields)


def make_sensor_message(
    message_id: int, publish_time: float, device: int, ts: int, *sensors
) -> tuple:
    return (
        message_id,
        at(publish_time),
        "optional",
        encode_optional_payload(device, ts, *sensors),
    )


def make_envelope(message_id: int, publish_time: float, text: str) -> tuple:
    return message_id, at(publish_time), base64.b64encode(text.encode()).decode(), None


def make_work_log(order, start, end, quantity, suit=9, employee="4", task="1") -> str:
    return (
        f"{{order: {order}, start: {start}, end: {end}, quantity: {quantity}, suit: {suit}, "
        f"employee: {employee}, task: {task}}}"
    )
