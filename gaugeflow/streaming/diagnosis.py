"""Streaming jobs that diagnose and archive logs arriving as uploads or as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs.diagnosis import Diagnoser, diagnose_and_archive
from gaugeflow.operators.diagnosis import with_reply
from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources.files import materialize_parquet
from gaugeflow.sources.versions import Version, VersionedFolder
from gaugeflow.streaming.output import OutputConfig, RunningJob

_JOB_NAME = "diagnoses"
_DIAGNOSIS_SCHEMA = (
    "upload_id bigint, status string, serial bigint, fault_pct double, verdict string"
)
_SCHEMAS = {
    "results": _DIAGNOSIS_SCHEMA,
    "replies": f"{_DIAGNOSIS_SCHEMA}, reply string",
    "sources": "upload_id bigint, source_file string",
    "archive": "upload_id bigint, verdict string, file_name string, body string",
    "malformed": (
        "upload_id bigint, row_no bigint, recv_time string, can_id string, can_data string, "
        "status string"
    ),
}


def start_diagnosis(
    uploads_df: DataFrame, diagnoser: Diagnoser, output: OutputConfig
) -> RunningJob:
    """Atomically commit each micro-batch's results, replies, archived logs and malformed rows.

    The job is stateless because each upload's result depends only on its own body.
    """
    folder = output.versions(uploads_df, _JOB_NAME)

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        tables = diagnose_and_archive(
            batch_df, diagnoser, folder.root, f"/version={version.name}"
        )
        output.print_rows(
            materialize_parquet(
                with_reply(tables.results), folder.path("replies", version)
            )
        )

    query = output.each_version(uploads_df, folder, write_batch)
    return RunningJob(
        (query,), lambda: read_diagnoses(uploads_df.sparkSession, output, "replies")
    )


def start_file_diagnosis(
    files_df: DataFrame, diagnoser: Diagnoser, output: OutputConfig
) -> RunningJob:
    """Diagnose and archive a stream of whole CSV files. Results include a ``source_file`` column.

    A file's ``upload_id`` is a hash of its path. The checkpoint tracks processed files.
    """
    spark = files_df.sparkSession
    folder = output.versions(files_df, _JOB_NAME)
    escaped_name = F.expr("replace(substring_index(file_path, '/', -1), '+', '%2B')")
    uploads_df = files_df.select(
        F.xxhash64("file_path").alias("upload_id"),
        F.url_decode(escaped_name).alias("source_file"),
        F.col("modified_at").alias("uploaded_at"),
        "body",
    )

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        # Opening a small file costs more than copying it, so checkpoint to read each file once.
        checkpointed_df = checkpoint_dataframe(batch_df)
        checkpointed_df.select("upload_id", "source_file").write.parquet(
            folder.path("sources", version)
        )
        tables = diagnose_and_archive(
            checkpointed_df, diagnoser, folder.root, f"/version={version.name}"
        )
        output.print_rows(tables.results)

    def read_results() -> DataFrame:
        sources_df = read_diagnoses(spark, output, "sources")
        return sources_df.join(read_diagnoses(spark, output, "results"), "upload_id")

    return RunningJob(
        (output.each_version(uploads_df, folder, write_batch),), read_results
    )


def read_diagnoses(spark: SparkSession, output: OutputConfig, table: str) -> DataFrame:
    """Read the committed rows of an output table, such as ``results`` or ``archive``."""
    folder = VersionedFolder(spark, f"{output.folder}/{_JOB_NAME}")
    return folder.read(table, _SCHEMAS[table], folder.versions()).drop("version")
