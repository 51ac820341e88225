"""Queries over game-event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs.games import (
    write_parse_errors,
    read_daily_scores,
    write_daily_scores,
)
from gaugeflow.operators.scores import GROUP_BY_FIELDS, parse_lines, sum_scores
from gaugeflow.session import new_work_folder
from gaugeflow.sources.tables import read_table, stream_table
from gaugeflow.streaming.output import OutputConfig
from gaugeflow.streaming.totals import start_score_totals


def _read_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_lines")


def parse_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed user, team, score and event time columns."""
    return (
        parse_lines(_read_game_lines(spark, data_dir))
        .filter("is_valid")
        .withColumn("event_seconds", F.col("event_ms") / 1000)
        .select("line_id", "user_name", "team_name", "score", "event_seconds")
    )


def game_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to a rejects directory and return their count per file."""
    return write_parse_errors(
        _read_game_lines(spark, data_dir), new_work_folder(spark, "rejects")
    )


def user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total score per user."""
    return sum_scores(parse_lines(_read_game_lines(spark, data_dir)), "user")


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total score per team."""
    return sum_scores(parse_lines(_read_game_lines(spark, data_dir)), "team")


def daily_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily score, separating out late events that missed the daily cutoff."""
    output_dir = new_work_folder(spark, "daily-scores")
    write_daily_scores(_read_game_lines(spark, data_dir), output_dir)
    return read_daily_scores(spark, output_dir)


def stream_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running score totals per user and per team as lines arrive."""
    lines_df = stream_table(spark, data_dir, "game_lines")
    totals_df = start_score_totals(
        lines_df, OutputConfig(new_work_folder(spark, "score-totals"))
    ).wait()
    return totals_df.filter(F.col("field_name").isin(*GROUP_BY_FIELDS))
