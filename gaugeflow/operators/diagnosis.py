"""Build per-second features from decodable frames and aggregate scores into a verdict per log."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.names import clean_name, clean_names, quoted
from gaugeflow.functions.times import format_utc
from gaugeflow.learning.bundle import MAX_FEATURES
from gaugeflow.operators.resampling import LinkedPoints, block_start, first_points
from gaugeflow.operators.signals import (
    decode_readings,
    decode_signals,
    deduplicate_frames,
    drop_missing_readings,
)
from gaugeflow.session import collect_bounded, create_small_dataframe
from gaugeflow.sources.catalog import Signal, SignalCatalog

# Verdicts above and at or below the threshold (also archive folder names), and the reply template.
FAULT_VERDICT = "ISO Fault"
NO_FAULT_VERDICT = "Random"
REPLY_FORMAT = "Probability of faulty ISO Board: %.2f %%"

# Negative series ids are reserved for non-feature series.
_BOUNDS_ONLY_SERIES = -1
_SERIAL_SERIES = -2

_ROUTE_SCHEMA = "signal_no int, series int, codes array<bigint>"


def list_catalog_features(catalog: SignalCatalog) -> list[str]:
    """Return feature names: one per numeric signal and one indicator per categorical choice."""
    names = []
    for signal in catalog.reading_signals.values():
        if signal.is_choice:
            names += [
                f"{signal.signal_name}_{x}"
                for x in dict.fromkeys(signal.choices.values())
            ]
        else:
            names.append(signal.signal_name)
    return clean_names(names)


def find_unlisted_indicators(frames: DataFrame, catalog: SignalCatalog) -> list[str]:
    """Return indicator names for codes that occur in the frames but have no catalog choice."""
    choice_readings = decode_readings(frames, catalog).filter(
        "choice_label IS NOT NULL"
    )
    names_df = choice_readings.select(
        F.concat_ws("_", "signal_name", "choice_label")
    ).distinct()
    observed_names = {
        clean_name(name)
        for (name,) in collect_bounded(names_df, MAX_FEATURES, "the label list")
    }
    return sorted(observed_names - set(list_catalog_features(catalog)))


def extract_feature_points(
    frames: DataFrame,
    catalog: SignalCatalog,
    features: Sequence[str],
    block_ms: int | None = None,
    skewed_log_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the data points of each feature, using its index in ``features`` as the series id.

    Frames are deduplicated first. So that they are scanned only once, two extra series carry the
    other diagnosis inputs: the timestamps of all unused signals, and the log's first serial number
    as a point with a null timestamp.

    The optional arguments go to :func:`first_points` and are for frames not yet partitioned by log.
    """
    routes = create_small_dataframe(
        frames.sparkSession,
        list(_build_signal_routes(catalog, features)),
        _ROUTE_SCHEMA,
    )
    ts_expr = F.expr(f"if(frame_id = {catalog.serial_frame_id}, NULL, ts)")
    unique_frames = deduplicate_frames(frames, catalog).withColumn("ts", ts_expr)
    if block_ms is not None and not skewed_log_ids:
        # Repartition by block before decoding, since a frame is much smaller than its readings.
        unique_frames = unique_frames.repartition(
            "log_id", F.expr(block_start("unix_millis(ts)", block_ms))
        )
    readings = (
        drop_missing_readings(decode_signals(unique_frames, catalog))
        .join(F.broadcast(routes), "signal_no")
        .selectExpr(
            "log_id",
            "ms",
            "row_no",
            "series",
            "nvl2(codes, double(array_contains(codes, choice_code)), signal_value) AS value",
        )
    )
    return first_points(readings, block_ms, skewed_log_ids)


def _build_signal_routes(
    catalog: SignalCatalog, features: Sequence[str]
) -> Iterator[tuple]:
    """Map each signal to its output series and, for indicators, the codes that set them to 1."""
    feature_indices = {feature: idx for idx, feature in enumerate(features)}
    for signal_no, signal in enumerate(catalog.signals):
        if signal.frame_id == catalog.serial_frame_id:
            codes_by_series = (
                {_SERIAL_SERIES: None}
                if signal.signal_name == catalog.serial_signal
                else {}
            )
        elif signal.is_choice:
            indicator_codes = {
                idx: _get_indicator_codes(signal, feature)
                for feature, idx in feature_indices.items()
            }
            codes_by_series = {
                idx: codes for idx, codes in indicator_codes.items() if codes
            } or {_BOUNDS_ONLY_SERIES: None}
        else:
            codes_by_series = {
                feature_indices.get(
                    clean_name(signal.signal_name), _BOUNDS_ONLY_SERIES
                ): None
            }
        for series_id, codes in codes_by_series.items():
            yield signal_no, series_id, codes


def _get_indicator_codes(signal: Signal, feature: str) -> list[int]:
    # A code with no choice is its own label, so the feature's trailing digits may also be a label.
    numeric_labels = [
        sign + digits for digits in re.findall(r"\d+$", feature) for sign in ("", "-")
    ]
    return [
        code
        for label in dict.fromkeys([*signal.choices.values(), *numeric_labels])
        if clean_name(f"{signal.signal_name}_{label}") == feature
        for code in signal.codes_of(label)
    ]


def resample_features_per_second(
    points: LinkedPoints, features: Sequence[str]
) -> DataFrame:
    """Resample and pivot linked feature points into ``log_id``, ``ts`` and a column per feature.

    The points come from :func:`extract_feature_points`. There is one row per grid point strictly
    after a log's earliest reading, up to and including its latest. Missing features are null.
    """
    series_ids = range(len(features))
    pivot_exprs = [
        f"max(value) FILTER (WHERE series = {n}) AS series{n}" for n in series_ids
    ]
    return (
        points.resample()
        .filter("NOT is_first")
        .groupBy(*points.keys, "ms")
        .agg(F.timestamp_millis("ms").alias("ts"), *map(F.expr, pivot_exprs))
        .selectExpr(
            "log_id",
            "ts",
            *[f"series{n} AS {quoted(name)}" for n, name in enumerate(features)],
        )
    )


def compute_fault_percentages(scored_seconds: DataFrame) -> DataFrame:
    """Aggregate the per-second ``probability`` into ``log_id, n_seconds, fault_pct``."""
    return scored_seconds.groupBy("log_id").agg(
        F.expr("count(*) AS n_seconds"), F.expr("100 * avg(probability) AS fault_pct")
    )


def classify_logs(
    logs: DataFrame,
    points: LinkedPoints,
    fault_percentages: DataFrame,
    threshold_pct: float,
) -> DataFrame:
    """Add ``status, serial, n_seconds, fault_pct, verdict`` to a DataFrame with one row per log."""
    log_metadata = (
        points.block_ends()
        .groupBy("log_id")
        .agg(
            F.expr(
                f"try_cast(max(if(series = {_SERIAL_SERIES}, value, NULL)) AS bigint) AS serial"
            ),
            F.expr("max(ms) - min(ms) AS span_ms"),
        )
    )
    is_faulty = F.col("fault_pct") > threshold_pct
    return (
        logs.join(log_metadata, "log_id", "left")
        .join(fault_percentages, "log_id", "left")
        .select(
            *logs.columns,
            F.expr(f"""CASE WHEN span_ms > {points.grid.max_span_ms} THEN 'too_long'
                         WHEN n_seconds IS NULL THEN 'too_short'
                         ELSE 'ok' END AS status"""),
            "serial",
            "n_seconds",
            "fault_pct",
            F.when(is_faulty, FAULT_VERDICT)
            .when(~is_faulty, NO_FAULT_VERDICT)
            .alias("verdict"),
        )
    )


def with_reply(results: DataFrame) -> DataFrame:
    """Add the ``reply`` message for the log's sender, or null if the log could not be diagnosed."""
    reply = F.when(F.isnotnull("fault_pct"), F.format_string(REPLY_FORMAT, "fault_pct"))
    return results.withColumn("reply", reply)


def build_archive_entries(uploads: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``upload_id, verdict, file_name, body`` for each diagnosed upload.

    The file name combines the charger's serial and the UTC upload minute, and may not be unique.
    ``results`` is broadcast to avoid shuffling the bodies, so the caller must limit its size.
    """
    serial = F.expr("nvl(string(serial), 'None')")
    timestamp_suffix = format_utc("uploaded_at", "_%04d_%02d_%02d_%02d_%02d.csv")
    return uploads.join(
        F.broadcast(results.filter("status = 'ok'")), "upload_id"
    ).select(
        "upload_id",
        "verdict",
        F.concat(serial, timestamp_suffix).alias("file_name"),
        "body",
    )


def summarize_charger_history(uploads: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize the diagnosed uploads per charger, including the latest verdict."""
    return (
        results.filter("status = 'ok' AND serial IS NOT NULL")
        .join(uploads, "upload_id")
        .groupBy("serial")
        .agg(
            F.count("*").alias("n_uploads"),
            F.count_if(F.col("verdict") == FAULT_VERDICT).alias("n_faults"),
            F.max("fault_pct").alias("max_fault_pct"),
            F.max(F.struct("uploaded_at", "upload_id", "fault_pct", "verdict")).alias(
                "latest"
            ),
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.upload_id AS last_upload_id",
            "latest.fault_pct AS last_fault_pct",
            "latest.verdict AS last_verdict",
        )
    )
