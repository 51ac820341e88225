"""Queries over binary sensor messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs import sensors as jobs
from gaugeflow.operators.gaps import fill_sensor_values
from gaugeflow.operators.sensor_messages import (
    SENSOR_LAYOUTS,
    WIDE_SCHEMA,
    decode_feature_vectors,
    get_common_sensors,
    summarize_payload_sizes,
    decode_valid_records,
)
from gaugeflow.operators.windows import (
    SlidingWindows,
    aggregate_hourly_series,
    build_lateness_report,
)
from gaugeflow.plans.served import load_kernel_model
from gaugeflow.session import new_work_folder
from gaugeflow.sources.tables import read_table, stream_table
from gaugeflow.streaming import windows as live
from gaugeflow.streaming.messages import start_scoring
from gaugeflow.streaming.output import OutputConfig

SENSORS = get_common_sensors(SENSOR_LAYOUTS)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_records(_messages(spark, data_dir))


def sensor_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build time-ordered sensor series per device over 10-second windows with a 1-second slide."""
    return jobs.build_windowed_series(
        _messages(spark, data_dir), new_work_folder(spark, "messages")
    )


def device_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records into aligned, time-ordered arrays per device and hour."""
    return aggregate_hourly_series(_records(spark, data_dir), SENSORS)


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's late records and those dropped with 20 seconds of allowed lateness."""
    return build_lateness_report(_records(spark, data_dir))


def fill_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor values per device and second, linearly interpolating missing values in time."""
    return fill_sensor_values(_records(spark, data_dir), SENSORS)


def ingest_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two-sensor messages into a typed table that retains the raw payload of rejects."""
    ingested_df = jobs.ingest(
        _messages(spark, data_dir), new_work_folder(spark, "sensor-records")
    )
    return ingested_df.select(
        "message_id", "deliveries", "status", "id", "event_time", *SENSORS
    )


def reencode_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode messages of both layouts as ``optional`` so one consumer can read them all."""
    reencoded_df = jobs.reencode_messages(
        _messages(spark, data_dir), "optional", new_work_folder(spark, "feed")
    )
    return reencoded_df.select("message_id", "payload")


def message_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message counts and payload sizes per layout and device."""
    wide_df = read_table(spark, data_dir, "wide_messages").withColumn(
        "layout", F.lit("wide")
    )
    narrow_sizes_df = summarize_payload_sizes(
        _messages(spark, data_dir), SENSOR_LAYOUTS
    )
    return narrow_sizes_df.unionByName(
        summarize_payload_sizes(wide_df, {"wide": WIDE_SCHEMA})
    )


def sensor_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode 50-sensor messages into device, timestamp and a feature vector in schema order."""
    return decode_feature_vectors(
        read_table(spark, data_dir, "wide_messages").distinct()
    )


def score_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed kernel classifier's decision value for each 50-sensor message."""
    messages_df = read_table(spark, data_dir, "wide_messages")
    return jobs.score(
        messages_df,
        load_kernel_model(spark, data_dir),
        new_work_folder(spark, "scores"),
    )


def publish_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode inspections as 50-sensor messages and publish them for the scoring jobs."""
    inspections_df = read_table(spark, data_dir, "inspections")
    return jobs.publish_inspections(
        inspections_df, new_work_folder(spark, "feed")
    ).selectExpr(
        "message_id AS inspection_id",
        "payload",
        "octet_length(payload) AS payload_bytes",
    )


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed kernel classifier's decision value for each message as it arrives."""
    messages_df = stream_table(spark, data_dir, "wide_messages")
    models = {"prediction": load_kernel_model(spark, data_dir)}
    return start_scoring(
        messages_df, models, OutputConfig(new_work_folder(spark, "scores"))
    ).wait()
