"""Streaming jobs that map each incoming message to one output row.

A message can be redelivered at any time, so by default every message ID stays in the state store.
If the broker limits the redelivery period, pass that limit as ``forget_after`` (for example
``"7 days"``) to keep the deduplication state bounded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gaugeflow.functions.avro import AvroSchema
from gaugeflow.learning.scoring import VectorModel, score_messages
from gaugeflow.operators.sensor_messages import WIDE_SCHEMA, clear_valid_payloads
from gaugeflow.operators.work_logs import decode_envelopes
from gaugeflow.streaming.output import OutputConfig, RunningJob


def deduplicate_messages(
    messages_df: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Deduplicate messages by ``message_id``, using ``forget_after`` as the watermark delay."""
    if forget_after is None:
        return messages_df.dropDuplicates(["message_id"])
    watermarked_df = messages_df.withWatermark("publish_time", forget_after)
    return watermarked_df.dropDuplicates(["message_id", "publish_time"])


def start_scoring(
    messages_df: DataFrame,
    models: Mapping[str, VectorModel],
    output: OutputConfig,
    schema: AvroSchema = WIDE_SCHEMA,
    forget_after: str | None = None,
) -> RunningJob:
    """Write ``message_id, id, ts`` and one score column per model to ``scores/status=ok``.

    Messages that cannot be scored are written, with their payload, to their own status partition.
    """
    scored_df = score_messages(
        deduplicate_messages(messages_df, forget_after), models, schema
    )
    job = output.append(
        clear_valid_payloads(scored_df), "scores", partition_by=["status"]
    )
    return job.read_as(
        lambda df: df.filter("status = 'ok'").select("message_id", "id", "ts", *models)
    )


def start_envelope_decoding(
    messages_df: DataFrame, output: OutputConfig, forget_after: str | None = None
) -> RunningJob:
    """Write each envelope's ID, publish time, status and decoded text."""
    return output.append(
        decode_envelopes(deduplicate_messages(messages_df, forget_after)), "texts"
    )
