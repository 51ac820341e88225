"""Batch jobs over stored sensor messages.

Jobs write results and rejects to the same folder, partitioned by ``status``, so messages are
decoded only once. Results go to ``status=ok``; rejects keep their raw payload. Reruns append only
the messages that are not already in the folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.avro import AvroSchema, to_avro
from gaugeflow.learning.scoring import VectorModel, score_messages
from gaugeflow.operators.sensor_messages import (
    SENSOR_LAYOUTS,
    WIDE_SCHEMA,
    decode_messages,
    conform_to_schema,
    clear_valid_payloads,
    get_common_sensors,
    encode_vector_payload,
)
from gaugeflow.operators.windows import SlidingWindows, aggregate_window_series
from gaugeflow.sources.files import append_new_rows

Layouts = Mapping[str, AvroSchema]


def build_windowed_series(
    messages_df: DataFrame,
    folder: str | None = None,
    windows: SlidingWindows = SlidingWindows(),
    layouts: Layouts = SENSOR_LAYOUTS,
) -> DataFrame:
    """Return each device's time series per sliding window.

    If ``folder`` is given, the decoded messages are appended to it, with invalid ones in separate
    partitions, and the series are built from all valid messages in the folder.
    """
    decoded_df = decode_messages(messages_df, layouts)
    if folder:
        decoded_df = _append_messages(clear_valid_payloads(decoded_df), folder)
    return aggregate_window_series(
        decoded_df.filter("status = 'ok'"), get_common_sensors(layouts), windows
    )


def ingest(
    messages_df: DataFrame, folder: str, layouts: Layouts = SENSOR_LAYOUTS
) -> DataFrame:
    """Deduplicate, decode and store messages with their ``event_time`` and ``deliveries`` count."""
    deduplicated_df = messages_df.groupBy(messages_df.columns).agg(
        F.count("*").alias("deliveries")
    )
    decoded_df = decode_messages(deduplicated_df, layouts).selectExpr(
        "* EXCEPT (ts)", "timestamp_seconds(ts) AS event_time"
    )
    return _append_messages(clear_valid_payloads(decoded_df), folder)


def score(
    messages_df: DataFrame,
    model: VectorModel,
    folder: str,
    schema: AvroSchema = WIDE_SCHEMA,
) -> DataFrame:
    """Store a ``prediction`` per distinct message and return the successfully scored messages."""
    scored_df = score_messages(messages_df.distinct(), {"prediction": model}, schema)
    stored_df = _append_messages(clear_valid_payloads(scored_df), folder)
    return stored_df.filter("status = 'ok'").select(
        "message_id", "id", "ts", "prediction"
    )


def reencode_messages(
    messages_df: DataFrame,
    target_layout: str,
    folder: str,
    layouts: Layouts = SENSOR_LAYOUTS,
) -> DataFrame:
    """Re-encode messages in ``target_layout``; ``<folder>/status=ok`` is the new message feed."""
    schema = layouts[target_layout]
    is_valid = F.expr("status = 'ok'")
    payload = to_avro(F.struct(*schema.names), schema)
    reencoded_df = decode_messages(messages_df.distinct(), layouts).select(
        "message_id",
        "publish_time",
        F.when(is_valid, target_layout).otherwise(F.col("layout")).alias("layout"),
        F.when(is_valid, payload).otherwise(F.col("payload")).alias("payload"),
        "status",
    )
    return _append_messages(reencoded_df, folder).filter(is_valid).drop("status")


def publish_inspections(
    inspections_df: DataFrame, folder: str, schema: AvroSchema = WIDE_SCHEMA
) -> DataFrame:
    """Publish each inspection's device, time and sensors as a message keyed by inspection ID.

    ``<folder>/status=ok`` is a feed for the scoring jobs. Records that do not match the schema are
    stored with the rejection reason as their status. Returns all messages in the feed.
    """
    validated_df = conform_to_schema(
        inspections_df, "device_id", "inspected_at", "sensors", schema
    )
    messages_df = validated_df.select(
        F.expr("inspection_id AS message_id"),
        F.current_timestamp().alias("publish_time"),
        F.when(F.isnull("misfit"), encode_vector_payload("sensors", schema)).alias(
            "payload"
        ),
        F.expr("nvl(misfit, 'ok') AS status"),
    )
    return _append_messages(messages_df, folder).filter("status = 'ok'").drop("status")


def _append_messages(messages_df: DataFrame, folder: str) -> DataFrame:
    return append_new_rows(messages_df, folder, ["message_id"], partition_by=["status"])
