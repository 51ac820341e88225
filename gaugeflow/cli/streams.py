"""CLI commands for the streaming jobs. Rerun a job with the same ``--output`` to resume it."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.cli import options
from gaugeflow.cli.options import (
    CommandRegistry,
    Options,
    optional_option,
    required_option,
    flag_option,
)
from gaugeflow.operators.windows import SlidingWindows
from gaugeflow.sources.brokers import stream_kafka
from gaugeflow.sources.files import stream_lines, stream_whole_files
from gaugeflow.sources.tables import stream_path
from gaugeflow.streaming import diagnosis, messages, orders, totals, windows
from gaugeflow.streaming.closing import MAX_DISORDER
from gaugeflow.streaming.output import OutputConfig

commands = CommandRegistry()

STREAM_WINDOW_OPTIONS = {
    **options.WINDOW_OPTIONS,
    **optional_option(
        "--lateness",
        "seconds a window stays open after its end",
        SlidingWindows.lateness,
    ),
    **optional_option(
        "--max-disorder", "seconds to wait for messages out of order", MAX_DISORDER
    ),
}
TEXT_FILES_OPTION = flag_option(
    "--text-files", "the input is a folder or pattern of plain text files instead"
)


def _stream_options(table: str) -> Options:
    kafka_help = "; or kafka://host:port/topic" if table.endswith("_messages") else ""
    return {
        **required_option(
            "--input", f"folder where Parquet files like {table} land{kafka_help}"
        ),
        **required_option("--output", "folder for the job's tables and checkpoints"),
        **optional_option(
            "--interval",
            "such as '10 seconds'; without it, stop when the input is done",
        ),
        **optional_option(
            "--files-per-batch", "the most input files in one micro-batch", type=int
        ),
        **flag_option("--show", "also print the first rows of each micro-batch"),
    }


def _read_input_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    if args.input.startswith("kafka://"):
        return stream_kafka(spark, args.input, table)
    return stream_path(spark, args.input, table, args.files_per_batch)


def _read_line_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    if args.text_files:
        return stream_lines(spark, args.input).withColumnRenamed(
            "landed_at", "event_time"
        )
    return _read_input_stream(spark, args, table)


def _output(args: Namespace) -> OutputConfig:
    return OutputConfig(args.output, args.interval, args.show)


def _window_settings(args: Namespace) -> tuple[OutputConfig, SlidingWindows, int]:
    return (
        _output(args),
        SlidingWindows(args.size, args.period, args.lateness),
        args.max_disorder,
    )


@commands.add(
    _stream_options("sensor_messages"),
    STREAM_WINDOW_OPTIONS,
    options.LAYOUT_OPTION,
    flag_option("--early", "write a window whenever it grows, not once when it closes"),
)
def stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Group streaming sensor messages into sliding windows per device."""
    stream_df = _read_input_stream(spark, args, "sensor_messages")
    layouts = options.load_layouts(args)
    windows.start_window_series(
        stream_df, *_window_settings(args), layouts, args.early
    ).wait()


@commands.add(
    _stream_options("sensor_messages"), STREAM_WINDOW_OPTIONS, options.LAYOUT_OPTION
)
def stream_corrections(spark: SparkSession, args: Namespace) -> None:
    """Emit a correction whenever a late record arrives for a window that has ended."""
    stream_df = _read_input_stream(spark, args, "sensor_messages")
    windows.start_late_corrections(
        stream_df, *_window_settings(args), options.load_layouts(args)
    ).wait()


@commands.add(
    _stream_options("wide_messages"),
    options.VECTOR_MODEL_OPTIONS,
    optional_option(
        "--forget-after", "how long the broker may redeliver, such as '7 days'"
    ),
)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score fifty-sensor messages as they arrive."""
    stream_df = _read_input_stream(spark, args, "wide_messages")
    models = {"prediction": options.load_vector_model(spark, args)}
    messages.start_scoring(
        stream_df, models, _output(args), forget_after=args.forget_after
    ).wait()


@commands.add(
    _stream_options("wide_messages"),
    options.VECTOR_MODEL_OPTIONS,
    STREAM_WINDOW_OPTIONS,
)
def stream_window_scores(spark: SparkSession, args: Namespace) -> None:
    """Smooth streaming fault scores per device over sliding windows."""
    stream_df = _read_input_stream(spark, args, "wide_messages")
    model = options.load_vector_model(spark, args)
    windows.start_window_scores(stream_df, model, *_window_settings(args)).wait()


@commands.add(
    _stream_options("can_uploads"),
    options.DIAGNOSER_OPTIONS,
    flag_option("--csv-files", "the input is a folder or pattern of CSV logs instead"),
)
def stream_diagnoses(spark: SparkSession, args: Namespace) -> None:
    """Diagnose and archive logs as they are uploaded."""
    diagnoser = options.load_diagnoser(spark, args)
    output = _output(args)
    if args.csv_files:
        files = stream_whole_files(spark, args.input, args.files_per_batch)
        diagnosis.start_file_diagnosis(files, diagnoser, output).wait()
    else:
        diagnosis.start_diagnosis(
            _read_input_stream(spark, args, "can_uploads"), diagnoser, output
        ).wait()


@commands.add(_stream_options("can_frames"), options.CATALOG_OPTION)
def stream_signals(spark: SparkSession, args: Namespace) -> None:
    """Track the latest value of each signal per log."""
    frames = _read_input_stream(spark, args, "can_frames")
    totals.start_latest_signals(
        frames, options.catalog(spark, args), _output(args)
    ).wait()


@commands.add(_stream_options("work_messages"), options.ORDER_TABLE_OPTIONS)
def stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert streaming work logs into the order and event tables."""
    stream_df = _read_input_stream(spark, args, "work_messages")
    orders.start_order_upsert(
        stream_df, options.open_order_tables(spark, args), _output(args)
    ).wait()


@commands.add(_stream_options("work_messages"))
def stream_envelopes(spark: SparkSession, args: Namespace) -> None:
    """Decode the text of message envelopes as they arrive."""
    messages.start_envelope_decoding(
        _read_input_stream(spark, args, "work_messages"), _output(args)
    ).wait()


@commands.add(
    _stream_options("text_lines"),
    TEXT_FILES_OPTION,
    optional_option("--size", "window length in seconds", 10),
    optional_option(
        "--max-delay",
        "drop lines later than this, such as '1 hour', to bound the state",
    ),
)
def stream_word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in a text stream over tumbling windows."""
    lines = _read_line_stream(spark, args, "text_lines")
    totals.start_word_counts(lines, _output(args), args.size, args.max_delay).wait()


@commands.add(_stream_options("game_lines"), TEXT_FILES_OPTION)
def stream_score_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running score totals per user and per team."""
    totals.start_score_totals(
        _read_line_stream(spark, args, "game_lines"), _output(args)
    ).wait()
