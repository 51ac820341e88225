"""Decode CAN bus frames into named signals and reshape the readings.

Input frames come from :func:`gaugeflow.operators.frames.filter_decodable_frames`. Each is joined
to its layout in the catalog, and its signals are extracted from the payload word with bit shifts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.can_text import swap_bytes
from gaugeflow.functions.names import clean_names, feature_name
from gaugeflow.operators.alignment import align_series
from gaugeflow.operators.columns import evaluate_once
from gaugeflow.operators.resampling import LinkedPoints, first_points
from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources.catalog import Signal, SignalCatalog

# A log has at most one reading per signal and millisecond, which bounds the rows per time block.
BLOCK_MS = 60_000

_HAS_READING_EXPR = "signal_value IS NOT NULL OR choice_code IS NOT NULL"

# Extract a bit field by left-aligning it and shifting right, which also sign-extends signed fields.
_LEFT_ALIGNED_EXPR = "shiftleft(if(is_big, swapped, word), bits_above)"
_RAW_VALUE_EXPR = "if(is_signed, shiftright(at_top, bits_unused), shiftrightunsigned(at_top, bits_unused))"
# Spark has no reinterpret cast, so floats are rebuilt exactly from their IEEE 754 components.
# The ELSE branch handles unsigned integers that need all 64 bits.
_VALUE_EXPR = """
    CASE WHEN choices IS NOT NULL OR is_float AND exponent = 255 THEN NULL
         WHEN is_float THEN
             if(raw & 2147483648 = 0, 1D, -1D)
             * (raw & 8388607 | if(exponent = 0, 0, 8388608))
             * pow(2, greatest(exponent, 1) - 150D)
         WHEN raw >= 0 OR is_signed THEN raw * value_factor + value_offset
         ELSE (shiftrightunsigned(raw, 1) | raw & 1) * 2D * value_factor + value_offset
    END
"""
_LABEL_EXPR = "nvl(try_element_at(choices, choice_code), string(choice_code))"
# Deduplication key: the payload word, normalized in all bits that do not affect decoded values.
# These cover absent signals, signed zeros, NaN and infinity variants, and codes that share a label.
_CONTENT_KEY_EXPR = """
    aggregate(special_fields, word & plain_bits, (content, field) -> content | CASE
        WHEN word & field.selector_bits <> field.selected OR word & field.magnitude = 0 THEN 0
        WHEN word & field.exponent = field.exponent THEN field.exponent
        ELSE nvl(try_element_at(field.aliases, word & field.bits), word & field.bits)
    END)
"""


def decode_signals(frames: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Decode batch or streaming frames, including serial frames, to one row per signal present.

    A numeric signal has ``signal_value``, null if it is missing. A choice signal has
    ``choice_code`` and ``choice_label``; an unmapped code is used as its own label.
    """
    raw_signals = (
        frames.withColumn("swapped", swap_bytes("word"))
        .join(catalog.signal_table(frames.sparkSession), "frame_id")
        .filter("word & selector_bits = selected")
        .selectExpr("*", f"{_LEFT_ALIGNED_EXPR} AS at_top")
        .selectExpr("*", f"{_RAW_VALUE_EXPR} AS raw")
        .selectExpr("*", "shiftright(raw, 23) & 255 AS exponent")
    )
    decoded = evaluate_once(
        raw_signals,
        signal_value=F.expr(_VALUE_EXPR),
        choice_code=F.expr("nvl2(choices, raw, NULL)"),
    )
    return decoded.selectExpr(
        "log_id",
        "row_no",
        "frame_id",
        "signal_no",
        "signal_name",
        "ts",
        "signal_value",
        "choice_code",
        f"{_LABEL_EXPR} AS choice_label",
    )


def drop_serial_frames(frames: DataFrame, catalog: SignalCatalog) -> DataFrame:
    return frames.filter(f"frame_id <> {catalog.serial_frame_id}")


def decode_readings(frames: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Decode all frames except serial number frames."""
    return decode_signals(drop_serial_frames(frames, catalog), catalog)


def drop_missing_readings(readings: DataFrame) -> DataFrame:
    """Drop missing readings and add ``ms``, the timestamp truncated to epoch milliseconds."""
    return readings.filter(_HAS_READING_EXPR).selectExpr("*", "unix_millis(ts) AS ms")


def get_first_serials(frames: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Return ``log_id, serial, serial_row_no`` from each log's first serial frame, if any."""
    return (
        decode_signals(frames.filter(f"frame_id = {catalog.serial_frame_id}"), catalog)
        .filter(F.col("signal_name") == catalog.serial_signal)
        .groupBy("log_id")
        .agg(
            F.expr("try_cast(min_by(signal_value, row_no) AS bigint) AS serial"),
            F.expr("min(row_no) AS serial_row_no"),
        )
    )


def deduplicate_frames(
    frames: DataFrame, catalog: SignalCatalog, compare_time: bool = False
) -> DataFrame:
    """Deduplicate each log's frames by frame id and decoded values, keeping the first occurrence.

    ``n_frames`` is the number of occurrences, consecutive or not. With ``compare_time``, duplicates
    must also have the same timestamp. Payloads are not decoded, but normalized to words that are
    equal exactly when their decoded values are. That word is part of the grouping key, so a large
    log is distributed over all tasks and constant frames are pre-aggregated before the shuffle.
    """
    keys = ["log_id", "frame_id", "word", *(["frame_ts"] if compare_time else [])]
    return (
        frames.join(catalog.frame_table(frames.sparkSession), "frame_id")
        .selectExpr(
            "log_id",
            "frame_id",
            "row_no",
            "ts AS frame_ts",
            f"{_CONTENT_KEY_EXPR} AS word",
        )
        .groupBy(keys)
        .agg(
            F.expr("min(row_no) AS row_no"),
            F.expr("min_by(frame_ts, row_no) AS ts"),
            F.expr("count(*) AS n_frames"),
        )
        .select("log_id", "row_no", "frame_id", "ts", "word", "n_frames")
    )


def pivot_readings(readings: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Pivot readings to one row per log and millisecond, with one column per signal.

    Column names are sanitized. Each holds the signal's first non-null reading in that millisecond.
    """
    signals = catalog.reading_signals
    names = clean_names(
        ["log_id", "ts", *[signal.signal_name for signal in signals.values()]]
    )
    # Aggregate codes rather than labels: strings in the buffer would force a sort-based aggregation.
    agg_exprs = [
        (
            _lookup_choice_label(_first_signal_value(signal_no, "choice_code"), signal)
            if signal.is_choice
            else _first_signal_value(signal_no, "signal_value")
        )
        for signal_no, signal in signals.items()
    ]
    pivoted = (
        drop_missing_readings(readings)
        .groupBy("log_id", F.timestamp_millis("ms"))
        .agg(*agg_exprs)
    )
    return pivoted.toDF(*names)


def _first_signal_value(signal_no: int, column: str) -> Column:
    return F.expr(f"min_by({column}, row_no) FILTER (WHERE signal_no = {signal_no})")


def _lookup_choice_label(code: Column, signal: Signal) -> Column:
    choices = F.create_map(*map(F.lit, chain(*signal.choices.items()))).cast(
        "map<bigint, string>"
    )
    return F.coalesce(F.try_element_at(choices, code), code.cast("string"))


def one_hot_encode(
    readings: DataFrame, catalog: SignalCatalog, block_ms: int = BLOCK_MS
) -> DataFrame:
    """One-hot encode each choice signal's first reading per millisecond, returning one
    ``log_id, ts, feature, indicator`` row for every label the signal has in that log.
    """
    series_keys = ["log_id", "signal_no"]
    choice_signals = [
        n for n, signal in catalog.reading_signals.items() if signal.is_choice
    ]
    codes = checkpoint_dataframe(
        drop_missing_readings(readings.filter(F.col("signal_no").isin(choice_signals)))
        .groupBy(*series_keys, "ms")
        .agg(F.expr("min_by(choice_code, row_no) AS choice_code"))
        .selectExpr("*", f"ms div {block_ms} AS block")
    )
    signal_lookup = catalog.signal_table(readings.sparkSession)
    # Collect the codes for each label, and replicate the label to every time block in its log to
    # avoid skewed join keys.
    labels = (
        codes.select(*series_keys, "choice_code")
        .distinct()
        .join(signal_lookup, "signal_no")
        .groupBy(
            *series_keys,
            feature_name(F.expr(f"signal_name || '_' || {_LABEL_EXPR}")).alias(
                "feature"
            ),
        )
        .agg(F.collect_list("choice_code").alias("codes"))
        .join(codes.select(*series_keys, "block").distinct(), series_keys)
    )
    return codes.join(labels, [*series_keys, "block"]).selectExpr(
        "log_id",
        "timestamp_millis(ms) AS ts",
        "feature",
        "int(array_contains(codes, choice_code)) AS indicator",
    )


def extract_signal_points(
    readings: DataFrame,
    block_ms: int | None = None,
    crowded_logs: Sequence[int] = (),
    n_partitions: int | None = None,
) -> DataFrame:
    """Return the first reading per log, millisecond and signal, with ``signal_no`` as its series.

    Choice signals share series -1, since only their timestamps matter. See :func:`first_points`
    for the options.
    """
    series_expr = "nvl2(choice_code, -1, signal_no) AS series"
    # Keep the columns shared by a frame's readings adjacent to improve shuffle compression.
    points = drop_missing_readings(readings).selectExpr(
        "log_id", "ms", "row_no", series_expr, "signal_value AS value"
    )
    return first_points(
        points, block_ms, crowded_logs, by_time=True, n_partitions=n_partitions
    )


def align_signals(
    readings: DataFrame,
    catalog: SignalCatalog,
    block_ms: int = BLOCK_MS,
    crowded_logs: Sequence[int] = (),
) -> DataFrame:
    """Align each numeric signal to every millisecond in which its log has any reading.

    ``crowded_logs``, from :func:`gaugeflow.operators.frames.find_skewed_logs`, prevents task skew
    caused by logs with a stuck clock. It does not affect the result.
    """
    numeric_signals = [
        signal_no
        for signal_no, signal in catalog.reading_signals.items()
        if not signal.is_choice
    ]
    # Double the partitions, since each task holds its readings twice: sorted by time and by series.
    n_partitions = 2 * int(
        readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    points = extract_signal_points(readings, block_ms, crowded_logs, n_partitions)
    aligned = align_series(points, numeric_signals, block_ms)
    return aligned.select(*_build_signal_columns(catalog), "is_filled")


def resample_signals(points: LinkedPoints, catalog: SignalCatalog) -> DataFrame:
    """Resample linked :func:`extract_signal_points` to ``log_id, ts, signal_name, signal_value``."""
    return (
        points.resample().filter("series >= 0").select(_build_signal_columns(catalog))
    )


def _build_signal_columns(catalog: SignalCatalog) -> list[Column | str]:
    names = F.lit([signal.signal_name for signal in catalog.signals])
    return [
        "log_id",
        F.expr("timestamp_millis(ms) AS ts"),
        F.get(names, "series").alias("signal_name"),
        F.expr("value AS signal_value"),
    ]


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading and the reading count per log and signal (batch or streaming)."""
    # Break timestamp ties by the lowest row number.
    latest_expr = "max(struct(ts, ~row_no AS reverse_order, signal_value, choice_label)) AS latest"
    return (
        readings.filter(_HAS_READING_EXPR)
        .groupBy("log_id", "signal_name")
        .agg(F.count("*").alias("n_readings"), F.expr(latest_expr))
        .select(
            "log_id",
            "signal_name",
            "n_readings",
            "latest.ts",
            "latest.signal_value",
            "latest.choice_label",
        )
    )
