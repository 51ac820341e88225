"""Queries over raw CSV log files uploaded for diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs.diagnosis import (
    DiagnosisTables,
    diagnose_and_archive,
    retrain_fault_model,
)
from gaugeflow.jobs.logs import store_logs, validate_logs
from gaugeflow.operators.diagnosis import summarize_charger_history
from gaugeflow.operators.uploads import explode_header_columns, with_body_digest
from gaugeflow.plans.served import load_diagnoser, load_signal_catalog
from gaugeflow.session import new_work_folder
from gaugeflow.sources.tables import read_table, stream_table
from gaugeflow.streaming.diagnosis import start_diagnosis
from gaugeflow.streaming.output import OutputConfig


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "can_uploads")


def _run_diagnosis(spark: SparkSession, data_dir: str) -> DiagnosisTables:
    diagnoser = load_diagnoser(spark, data_dir)
    output_dir = new_work_folder(spark, "diagnoses")
    return diagnose_and_archive(_read_uploads(spark, data_dir), diagnoser, output_dir)


def store_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each uploaded log unchanged and return its path, size and digest."""
    return store_logs(_read_uploads(spark, data_dir), new_work_folder(spark, "logs"))


def upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each log's column names, both raw and with spaces removed, and flag duplicates."""
    return explode_header_columns(_read_uploads(spark, data_dir))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log for the required columns and count its malformed rows."""
    return validate_logs(
        _read_uploads(spark, data_dir), new_work_folder(spark, "quarantine")
    )


def diagnose_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each uploaded log and return its serial number, fault percentage and verdict."""
    return _run_diagnosis(spark, data_dir).results


def archive_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive diagnosed logs and read back their verdict directory, file name, size and digest."""
    return with_body_digest(_run_diagnosis(spark, data_dir).archive)


def charger_fault_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each charger was diagnosed as faulty, and its latest verdict."""
    results_df = load_diagnoser(spark, data_dir).uploads(_read_uploads(spark, data_dir))
    return summarize_charger_history(_read_uploads(spark, data_dir), results_df)


def stream_diagnose_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose and archive each log as it is uploaded, and build the response for its sender."""
    uploads_df = stream_table(spark, data_dir, "can_uploads")
    output = OutputConfig(new_work_folder(spark, "diagnoses"))
    return start_diagnosis(uploads_df, load_diagnoser(spark, data_dir), output).wait()


def train_fault_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the fault model on technician-provided labels and return its fault percentages."""
    catalog = load_signal_catalog(spark, data_dir)
    model_dir = new_work_folder(spark, "fault-model")
    return retrain_fault_model(_read_uploads(spark, data_dir), catalog, model_dir)
