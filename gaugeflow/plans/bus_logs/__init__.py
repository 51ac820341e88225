"""Queries over CAN bus log rows. Each query reads the full logs, regardless of their length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.can_text import frame_number
from gaugeflow.jobs.diagnosis import ROWS_PER_DIAGNOSIS, diagnose_logs
from gaugeflow.jobs.logs import readings_of, resample_logs
from gaugeflow.learning.statistics import robust_scaler, fit_standard_scaler
from gaugeflow.operators import frames, signals
from gaugeflow.plans.served import load_diagnoser, load_signal_catalog
from gaugeflow.session import new_work_folder
from gaugeflow.sources.files import materialize_parquet
from gaugeflow.sources.tables import read_table, stream_table
from gaugeflow.streaming.output import OutputConfig
from gaugeflow.streaming.totals import start_latest_signals


def _read_can_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "can_frames")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_of(
        _read_can_frames(spark, data_dir), load_signal_catalog(spark, data_dir)
    )


def parse_can_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's ID, payload and timestamp strings into typed values with a parse status."""
    parsed_df = frames.with_payload_hex(
        frames.parse_frames(_read_can_frames(spark, data_dir))
    )
    return parsed_df.select(
        "log_id", "row_no", "status", "frame_id", "payload_hex", "ts"
    )


def first_rows_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10,000 rows of each log, the limit used when diagnosing an upload."""
    limited_df = frames.limit_rows_per_log(
        read_table(spark, data_dir, "can_frames"), ROWS_PER_DIAGNOSIS
    )
    return limited_df.select(
        "log_id", "row_no", "seq_no", "recv_time", "can_id", "can_data"
    )


def frame_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's rows by outcome: decoded, or the reason they were dropped."""
    parsed_df = frames.parse_frames(_read_can_frames(spark, data_dir))
    return frames.count_outcomes(parsed_df, load_signal_catalog(spark, data_dir))


def unknown_frame_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frame IDs sent by the fleet that are missing from the signal catalog."""
    parsed_df = frames.parse_frames(_read_can_frames(spark, data_dir))
    return frames.summarize_unknown_ids(parsed_df, load_signal_catalog(spark, data_dir))


def decode_can_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode CAN frames into named signals with physical values and labels."""
    return _load_readings(spark, data_dir).select(
        "log_id", "row_no", "signal_name", "ts", "signal_value", "choice_label"
    )


def log_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's charger serial number, taken from its first serial frame."""
    catalog = load_signal_catalog(spark, data_dir)
    frames_df = read_table(spark, data_dir, "can_frames")
    # Filter first: only the few rows with the serial frame ID need payload and timestamp parsing.
    parsed_df = frames.parse_frames(
        frames_df.filter(frame_number("can_id") == catalog.serial_frame_id)
    )
    serials_df = signals.get_first_serials(
        frames.filter_decodable_frames(parsed_df, catalog), catalog
    )
    return frames_df.select("log_id").distinct().join(serials_df, "log_id", "left")


def drop_repeated_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each log's frames by decoded values, keeping the first and counting occurrences."""
    catalog = load_signal_catalog(spark, data_dir)
    decodable_df = frames.filter_decodable_frames(
        frames.parse_frames(_read_can_frames(spark, data_dir)), catalog
    )
    signal_frames_df = signals.drop_serial_frames(decodable_df, catalog)
    return signals.deduplicate_frames(signal_frames_df, catalog).drop("word")


def merge_signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per log and millisecond, with one column per signal."""
    catalog = load_signal_catalog(spark, data_dir)
    return signals.pivot_readings(
        readings_of(_read_can_frames(spark, data_dir), catalog), catalog
    )


def one_hot_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each enumerated signal, with one 0/1 indicator per label."""
    catalog = load_signal_catalog(spark, data_dir)
    return signals.one_hot_encode(
        readings_of(_read_can_frames(spark, data_dir), catalog), catalog
    )


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each numeric signal at the timestamps of its log's other signals."""
    catalog = load_signal_catalog(spark, data_dir)
    skewed_logs = frames.find_skewed_logs(_read_can_frames(spark, data_dir))
    return signals.align_signals(
        readings_of(_read_can_frames(spark, data_dir), catalog),
        catalog,
        crowded_logs=skewed_logs,
    )


def resample_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each numeric signal to one value per second."""
    catalog = load_signal_catalog(spark, data_dir)
    return resample_logs(
        _read_can_frames(spark, data_dir),
        catalog,
        new_work_folder(spark, "overlong-logs"),
    )


def log_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fault model's scaled, aligned feature vector for each second of each log."""
    diagnoser = load_diagnoser(spark, data_dir)
    features = diagnoser.model.model_input().alias("features")
    return diagnoser.seconds(_read_can_frames(spark, data_dir)).select(
        "log_id", "ts", features
    )


def fault_probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fault probability for each second of each log."""
    diagnoser = load_diagnoser(spark, data_dir)
    probability = diagnoser.model.probability().alias("probability")
    return diagnoser.seconds(_read_can_frames(spark, data_dir)).select(
        "log_id", "ts", probability
    )


def diagnose_full_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's serial number, fault percentage and verdict, using all of its rows."""
    diagnoser = load_diagnoser(spark, data_dir)
    return diagnose_logs(
        _read_can_frames(spark, data_dir),
        diagnoser,
        new_work_folder(spark, "parsed-rows"),
    )


def fit_signal_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fleet-wide standard and min-max scaling parameters per signal and save them as Parquet."""
    return materialize_parquet(
        fit_standard_scaler(_load_readings(spark, data_dir)),
        new_work_folder(spark, "scaler"),
    )


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide approximate quartiles per signal and save them as Parquet."""
    return materialize_parquet(
        robust_scaler(_load_readings(spark, data_dir)), new_work_folder(spark, "scaler")
    )


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of each signal per log as frames arrive."""
    frames_df = stream_table(spark, data_dir, "can_frames")
    output = OutputConfig(new_work_folder(spark, "latest-signals"))
    return start_latest_signals(
        frames_df, load_signal_catalog(spark, data_dir), output
    ).wait()
