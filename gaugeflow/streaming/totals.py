"""Streaming jobs that maintain tables of running totals or latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeflow.jobs.logs import readings_of
from gaugeflow.operators.scores import parse_lines, aggregate_running_scores
from gaugeflow.operators.signals import get_latest_readings
from gaugeflow.operators.text import count_words_per_window
from gaugeflow.sources.catalog import SignalCatalog
from gaugeflow.streaming.output import OutputConfig, RunningJob


def start_word_counts(
    lines: DataFrame,
    output: OutputConfig,
    window_seconds: int = 10,
    max_delay: str | None = None,
) -> RunningJob:
    """Count words per tumbling window of ``event_time``.

    By default there is no watermark, so all late data is accepted and state is never evicted. A
    ``max_delay`` such as ``"1 hour"`` bounds the state and drops lines that arrive later than that.
    """
    if max_delay:
        lines = lines.withWatermark("event_time", max_delay)
    counts = count_words_per_window(lines, window_seconds)
    return output.upsert(counts, "word_counts", ["window_start", "word"])


def start_score_totals(lines: DataFrame, output: OutputConfig) -> RunningJob:
    """Sum scores per user and per team. The ``parse_errors`` row counts malformed lines."""
    totals = aggregate_running_scores(parse_lines(lines))
    return output.upsert(totals, "score_totals", ["field_name", "field_value"])


def start_latest_signals(
    log_df: DataFrame, catalog: SignalCatalog, output: OutputConfig
) -> RunningJob:
    """Decode log rows, which may arrive out of order, and upsert each signal's latest reading."""
    latest_df = get_latest_readings(readings_of(log_df, catalog))
    return output.upsert(latest_df, "latest_signals", ["log_id", "signal_name"])
