"""CLI commands for the batch jobs."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.cli import options
from gaugeflow.cli.options import (
    OUTPUT_OPTION,
    CommandRegistry,
    optional_option,
    required_option,
    flag_option,
    table_input_option,
)
from gaugeflow.jobs import diagnosis, games, logs, sensors, text
from gaugeflow.operators.resampling import Grid
from gaugeflow.operators.windows import SlidingWindows
from gaugeflow.sources import files
from gaugeflow.sources.tables import read_path

commands = CommandRegistry()

TEXT_INPUT_OPTION = required_option("--input", "pattern of the text files to read")
UPLOAD_OPTIONS = {
    **table_input_option("can_uploads"),
    **flag_option(
        "--csv-files", "the input is a folder or pattern of CSV logs instead"
    ),
}


def _read_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv_files:
        return logs.read_log_files(spark, args.input)
    return read_path(spark, args.input, "can_uploads")


@commands.add(
    table_input_option("sensor_messages"),
    OUTPUT_OPTION,
    options.WINDOW_OPTIONS,
    options.LAYOUT_OPTION,
)
def sensor_windows(spark: SparkSession, args: Namespace) -> None:
    """Write time-ordered series per device and sliding window."""
    messages = read_path(spark, args.input, "sensor_messages")
    windows = SlidingWindows(args.size, args.period)
    layouts = options.load_layouts(args)
    series = sensors.build_windowed_series(
        messages, f"{args.output}/messages", windows, layouts
    )
    series.write.parquet(f"{args.output}/windows")


@commands.add(
    table_input_option("sensor_messages"), OUTPUT_OPTION, options.LAYOUT_OPTION
)
def ingest_messages(spark: SparkSession, args: Namespace) -> None:
    """Decode binary sensor messages into a typed table, retaining rejected records."""
    messages = read_path(spark, args.input, "sensor_messages")
    sensors.ingest(messages, args.output, options.load_layouts(args))


@commands.add(
    table_input_option("wide_messages"), options.VECTOR_MODEL_OPTIONS, OUTPUT_OPTION
)
def score_messages(spark: SparkSession, args: Namespace) -> None:
    """Score stored fifty-sensor messages with a kernel classifier."""
    messages = read_path(spark, args.input, "wide_messages")
    sensors.score(messages, options.load_vector_model(spark, args), args.output)


@commands.add(table_input_option("inspections"), OUTPUT_OPTION)
def publish_messages(spark: SparkSession, args: Namespace) -> None:
    """Publish inspections as fifty-sensor messages in <output>/status=ok."""
    sensors.publish_inspections(
        read_path(spark, args.input, "inspections"), args.output
    )


@commands.add(UPLOAD_OPTIONS, OUTPUT_OPTION)
def intake_logs(spark: SparkSession, args: Namespace) -> None:
    """Store and validate uploaded CSV logs, and write their rows to a single table."""
    uploads = _read_uploads(spark, args)
    logs.store_logs(uploads, f"{args.output}/logs")
    logs.validate_logs(uploads, f"{args.output}/quarantine").write.parquet(
        f"{args.output}/checks"
    )
    logs.write_log_rows(uploads, f"{args.output}/rows")


@commands.add(UPLOAD_OPTIONS, options.DIAGNOSER_OPTIONS, OUTPUT_OPTION)
def diagnose_uploads(spark: SparkSession, args: Namespace) -> None:
    """Diagnose uploaded CSV logs and archive them by verdict."""
    uploads = _read_uploads(spark, args)
    diagnoser = options.load_diagnoser(spark, args)
    diagnosis.diagnose_and_archive(uploads, diagnoser, args.output)


@commands.add(
    required_option("--input", "the archive folder of a diagnosis job"),
    OUTPUT_OPTION,
    optional_option(
        "--where", "SQL condition on upload_id, verdict and file_name", "true"
    ),
)
def unpack_logs(spark: SparkSession, args: Namespace) -> None:
    """Extract archived logs to individual CSV files, grouped by verdict."""
    logs.unpack_archive(spark.read.parquet(args.input).filter(args.where), args.output)


@commands.add(
    table_input_option("can_frames"), options.DIAGNOSER_OPTIONS, OUTPUT_OPTION
)
def diagnose_logs(spark: SparkSession, args: Namespace) -> None:
    """Diagnose logs of any length using all of their rows."""
    frames = read_path(spark, args.input, "can_frames")
    diagnoser = options.load_diagnoser(spark, args)
    results = diagnosis.diagnose_logs(frames, diagnoser, f"{args.output}/rows")
    results.write.parquet(f"{args.output}/results")


@commands.add(
    table_input_option("can_frames"),
    options.CATALOG_OPTION,
    OUTPUT_OPTION,
    optional_option("--step-ms", "milliseconds between grid points", Grid.step_ms),
)
def resample_logs(spark: SparkSession, args: Namespace) -> None:
    """Decode logs and resample their numeric signals to a fixed interval."""
    frames = read_path(spark, args.input, "can_frames")
    catalog = options.catalog(spark, args)
    series = logs.resample_logs(
        frames, catalog, f"{args.output}/left_out", Grid(args.step_ms)
    )
    series.write.parquet(f"{args.output}/series")


@commands.add(table_input_option("work_messages"), options.ORDER_TABLE_OPTIONS)
def merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog of work logs into the order and event tables."""
    options.open_order_tables(spark, args).merge(
        read_path(spark, args.input, "work_messages")
    )


@commands.add(required_option("--input", "Parquet table to export"), OUTPUT_OPTION)
def export_table(spark: SparkSession, args: Namespace) -> None:
    """Export a table as CSV and JSON files."""
    files.export_table(spark.read.parquet(args.input), args.output)


@commands.add(
    required_option("--input", "folder or pattern of JSON files, one document each"),
    OUTPUT_OPTION,
    flag_option("--all-values", "tabulate the values of every type and depth instead"),
)
def load_json(spark: SparkSession, args: Namespace) -> None:
    """Load the string members of JSON documents into a table, and list malformed documents."""
    documents = files.read_whole_files(spark, args.input).withColumnRenamed(
        "body", "document"
    )
    if args.all_values:
        text.load_values(documents, f"{args.output}/parsed").write.parquet(
            f"{args.output}/values"
        )
    else:
        members = text.load_documents(documents, "file_path", f"{args.output}/broken")
        members.write.parquet(f"{args.output}/members")


@commands.add(TEXT_INPUT_OPTION, OUTPUT_OPTION)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words in text files and write the counts as text files."""
    text.write_word_counts(spark, args.input, args.output)


@commands.add(TEXT_INPUT_OPTION, OUTPUT_OPTION)
def user_scores(spark: SparkSession, args: Namespace) -> None:
    """Sum scores per user from game-event files and write the totals as text files."""
    games.write_user_scores(spark, args.input, args.output)


@commands.add(
    table_input_option("game_lines"),
    OUTPUT_OPTION,
    optional_option(
        "--day", "write only this day, as yyyy-mm-dd", type=date.fromisoformat
    ),
)
def daily_scores(spark: SparkSession, args: Namespace) -> None:
    """Sum scores per user and day, reporting late events separately."""
    games.write_daily_scores(
        read_path(spark, args.input, "game_lines"), args.output, args.day
    )
