"""Per-device sliding windows over a stream of sensor messages.

See :mod:`gaugeflow.streaming.closing` for when and where windows are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from gaugeflow.functions.avro import AvroSchema
from gaugeflow.learning.scoring import VectorModel, score_messages
from gaugeflow.operators.sensor_messages import (
    SENSOR_LAYOUTS,
    WIDE_SCHEMA,
    decode_messages,
    get_common_sensors,
)
from gaugeflow.operators.windows import (
    SlidingWindows,
    joined_series,
    late_corrections,
    window_scores,
)
from gaugeflow.streaming.closing import MAX_DISORDER, WindowComputation, WindowJob
from gaugeflow.streaming.output import OutputConfig, RunningJob


def start_window_series(
    messages: DataFrame,
    output: OutputConfig,
    windows: SlidingWindows = SlidingWindows(),
    max_disorder: int = MAX_DISORDER,
    layouts: Mapping[str, AvroSchema] = SENSOR_LAYOUTS,
    emit_early: bool = False,
) -> RunningJob:
    """Write each window's series once, when the window closes, and quarantine invalid messages.

    With ``emit_early``, a window is written on its first record and again whenever records are
    added, and ``is_late`` flags the records that arrived after the window end.
    """
    computation = WindowComputation(
        "windows",
        partial(decode_messages, layouts=layouts),
        partial(
            joined_series,
            sensors=get_common_sensors(layouts),
            windows=windows,
            mark_late=emit_early,
        ),
        emit_early,
    )
    return WindowJob(messages, computation, output, windows, max_disorder).start()


def start_window_scores(
    messages: DataFrame,
    model: VectorModel,
    output: OutputConfig,
    windows: SlidingWindows = SlidingWindows(),
    max_disorder: int = MAX_DISORDER,
    schema: AvroSchema = WIDE_SCHEMA,
) -> RunningJob:
    """Score each message once, and write each window's counts and mean score when it closes."""
    computation = WindowComputation(
        "window_scores",
        partial(score_messages, models={"prediction": model}, schema=schema),
        partial(window_scores, windows=windows),
    )
    return WindowJob(messages, computation, output, windows, max_disorder).start()


def start_late_corrections(
    messages: DataFrame,
    output: OutputConfig,
    windows: SlidingWindows = SlidingWindows(),
    max_disorder: int = MAX_DISORDER,
    layouts: Mapping[str, AvroSchema] = SENSOR_LAYOUTS,
) -> RunningJob:
    """Append a correction row with the window's updated size as soon as a late record arrives."""
    computation = WindowComputation(
        "corrections",
        partial(decode_messages, layouts=layouts),
        partial(late_corrections, sensors=get_common_sensors(layouts), windows=windows),
        early=True,
        keys=("message_id", "window_start"),
    )
    return WindowJob(messages, computation, output, windows, max_disorder).start()
