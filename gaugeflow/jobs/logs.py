"""Batch jobs that ingest, validate and resample bus logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.frames import filter_decodable_frames, parse_frames
from gaugeflow.operators.resampling import Grid, LinkedPoints
from gaugeflow.operators.signals import (
    decode_readings,
    resample_signals,
    extract_signal_points,
)
from gaugeflow.operators.uploads import (
    validate_headers,
    count_rows,
    parse_upload_rows,
    with_body_digest,
)
from gaugeflow.sources.catalog import SignalCatalog
from gaugeflow.sources.files import (
    append_new_rows,
    read_whole_files,
    append_rejects,
    materialize_parquet,
    write_whole_files,
)

logger = logging.getLogger(__name__)


def read_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read CSV log files as uploads: ``upload_id, uploaded_at, body``.

    A file named ``<number>.csv`` uses that number as its ID. Other files use a hash of their path.
    """
    id_from_name = F.regexp_extract("file_path", r"/(-?\d+)\.csv\z", 1).try_cast(
        "bigint"
    )
    return read_whole_files(spark, pattern).select(
        F.coalesce(id_from_name, F.xxhash64("file_path")).alias("upload_id"),
        F.col("modified_at").alias("uploaded_at"),
        "body",
    )


def store_logs(uploads_df: DataFrame, folder: str) -> DataFrame:
    """Store non-null upload bodies unchanged and return all stored logs with their size and digest.

    Logs are packed into Parquet files, as one file per log would create billions of small objects.
    """
    non_null_df = uploads_df.filter("body IS NOT NULL").select(
        "upload_id", "uploaded_at", "body"
    )
    stored_df = append_new_rows(non_null_df, folder, ["upload_id"])
    return with_body_digest(
        stored_df.selectExpr("upload_id", "_metadata.file_path AS stored_path", "body")
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> int:
    """Export each archived log as an individual file at ``<verdict>/<upload_id>/<file_name>``."""
    file_path = F.concat_ws("/", "verdict", "upload_id", "file_name")
    return write_whole_files(archive_df.withColumn("file_path", file_path), folder)


def validate_logs(uploads_df: DataFrame, quarantine_folder: str) -> DataFrame:
    """Return each upload's status and row counts, and quarantine those with an invalid header."""
    validated_df = validate_headers(uploads_df)
    rejects_df = validated_df.filter("header_status <> 'ok'").selectExpr(
        "upload_id", "uploaded_at", "header_status AS reason", "body"
    )
    append_rejects(rejects_df, quarantine_folder, ["upload_id"])
    return count_rows(validated_df)


def write_log_rows(uploads_df: DataFrame, folder: str) -> DataFrame:
    """Write the numbered rows of all logs to a single new table."""
    return materialize_parquet(parse_upload_rows(validate_headers(uploads_df)), folder)


def readings_of(rows_df: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Parse and decode a batch or streaming DataFrame of log rows into signal readings."""
    return decode_readings(
        filter_decodable_frames(parse_frames(rows_df), catalog), catalog
    )


def resample_logs(
    rows_df: DataFrame, catalog: SignalCatalog, rejects_folder: str, grid: Grid = Grid()
) -> DataFrame:
    """Resample numeric signals to a regular grid, rejecting logs that exceed the maximum span."""
    points = LinkedPoints.of(extract_signal_points(readings_of(rows_df, catalog)), grid)
    append_rejects(points.overlong_logs(), rejects_folder, ["log_id"])
    logger.info(
        "logs that span over %d ms are listed in %s", grid.max_span_ms, rejects_folder
    )
    return resample_signals(points, catalog)
