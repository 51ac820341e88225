"""Queries over work-log messages and the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from gaugeflow.jobs.text import load_documents, load_values, store_documents
from gaugeflow.session import new_work_folder
from gaugeflow.sources.files import export_table, read_export, materialize_parquet
from gaugeflow.sources.tables import read_table, stream_table
from gaugeflow.streaming.messages import start_envelope_decoding
from gaugeflow.streaming.output import OutputConfig


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_messages")


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_order")


def stream_decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each incoming message envelope into its ID, publish time and text."""
    messages_df = stream_table(spark, data_dir, "work_messages").drop("attributes_json")
    return start_envelope_decoding(
        messages_df, OutputConfig(new_work_folder(spark, "envelopes"))
    ).wait()


def export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order table as CSV and JSON, then read back and union both exports."""
    orders_df = _read_orders(spark, data_dir)
    export_dir = new_work_folder(spark, "export")
    export_table(orders_df, export_dir)
    csv_df = read_export(spark, export_dir, "csv", orders_df.schema)
    return csv_df.unionByName(read_export(spark, export_dir, "json", orders_df.schema))


def load_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message's attributes as a JSON document and load its string fields."""
    work_dir = new_work_folder(spark, "documents")
    documents_df = _messages(spark, data_dir).selectExpr(
        "message_id", "attributes_json AS document"
    )
    stored_documents = store_documents(documents_df, "message_id", f"{work_dir}/stored")
    return load_documents(stored_documents, "message_id", f"{work_dir}/broken")


def load_json_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all JSON values, at any nesting depth, from event properties and message attributes."""
    work_dir = new_work_folder(spark, "documents")
    properties_df = read_table(spark, data_dir, "events").selectExpr(
        "'events' AS source_table", "event_id AS document_id", "props AS document"
    )
    attributes_df = _messages(spark, data_dir).selectExpr(
        "'work_messages'", "message_id", "attributes_json"
    )
    documents_df = properties_df.union(attributes_df.distinct()).filter(
        "document IS NOT NULL"
    )
    return load_values(
        materialize_parquet(documents_df, f"{work_dir}/stored"), f"{work_dir}/loaded"
    )
