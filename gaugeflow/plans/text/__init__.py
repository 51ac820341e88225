"""Queries over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.words import UNICODE_WORD_PATTERN
from gaugeflow.jobs.text import publish_envelopes
from gaugeflow.operators import text
from gaugeflow.session import new_work_folder
from gaugeflow.sources.tables import read_table, stream_table
from gaugeflow.streaming.output import OutputConfig
from gaugeflow.streaming.totals import start_word_counts


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in any Unicode script."""
    return text.count_words(_read_text_lines(spark, data_dir), UNICODE_WORD_PATTERN)


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in stored lines per 10-second tumbling window, to backfill streaming counts."""
    return text.count_words_per_window(_read_text_lines(spark, data_dir))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the text, with exact counts."""
    return text.find_frequent_words(
        _read_text_lines(spark, data_dir)
    ).withColumnRenamed("n", "n_estimate")


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each line in the device gateway's JSON envelope and publish it."""
    output_dir = new_work_folder(spark, "envelopes")
    return publish_envelopes(
        _read_text_lines(spark, data_dir), "line_id", "line_text", output_dir
    )


def stream_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain word counts per 10-second tumbling window as lines arrive."""
    lines_df = stream_table(spark, data_dir, "text_lines")
    return start_word_counts(
        lines_df, OutputConfig(new_work_folder(spark, "word-counts"))
    ).wait()
