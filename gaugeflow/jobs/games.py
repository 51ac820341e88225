"""Batch jobs over game-event lines."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import exact_sum
from gaugeflow.operators.scores import aggregate_daily_scores, parse_lines
from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources import storage
from gaugeflow.sources.files import read_lines, materialize_parquet, write_lines
from gaugeflow.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

USER_LINE_FORMAT = "user: %s, total_score: %s"
_DAILY_SCHEMA = (
    "user_name string, total_score bigint, late_score bigint, event_date date"
)


def write_user_scores(
    spark: SparkSession, pattern: str, folder: str
) -> tuple[DataFrame, int]:
    """Sum the scores per user in the files matching ``pattern`` and write them as text files.

    Returns ``user_name, total_score, out_line`` and the number of lines that failed to parse.
    """
    # Group invalid lines under a null key to get an exact error count in the same pass.
    aggregated_df = checkpoint_dataframe(
        parse_lines(read_lines(spark, pattern))
        .groupBy(F.expr("if(is_valid, user_name, NULL) AS user_name"))
        .agg(
            exact_sum(F.col("score")).alias("total_score"),
            F.count("*").alias("n_lines"),
        )
    )
    totals_df = aggregated_df.filter("user_name IS NOT NULL").select(
        "user_name",
        "total_score",
        F.format_string(USER_LINE_FORMAT, "user_name", "total_score").alias("out_line"),
    )
    write_lines(totals_df, "out_line", folder)
    (n_errors,) = (
        aggregated_df.filter("user_name IS NULL")
        .selectExpr("nvl(sum(n_lines), 0)")
        .first()
    )
    _write_error_report(spark, folder, n_errors)
    return totals_df, n_errors


def write_parse_errors(lines_df: DataFrame, rejects_folder: str) -> DataFrame:
    """Write invalid lines to a new folder and return each file's counts and first invalid line."""
    rejects_df = materialize_parquet(
        parse_lines(lines_df).filter("NOT is_valid").select(lines_df.columns),
        rejects_folder,
    )
    _write_error_report(lines_df.sparkSession, rejects_folder, rejects_df.count())
    errors_df = rejects_df.groupBy("file_name").agg(
        F.count("*").alias("n_errors"),
        F.min_by("line_text", "line_id").alias("first_error_line"),
    )
    line_counts_df = lines_df.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    return line_counts_df.join(errors_df, "file_name", "left").fillna(0, ["n_errors"])


def _write_error_report(spark: SparkSession, folder: str, n_errors: int) -> None:
    logger.info("%d game-event lines failed to parse", n_errors)
    storage.write_json(spark, f"{folder}/_report.json", {"parse_errors": n_errors})


def write_daily_scores(
    lines_df: DataFrame, folder: str, day: date | None = None
) -> None:
    """Write scores partitioned by day, superseding earlier output for those days only."""
    scores_df = aggregate_daily_scores(parse_lines(lines_df))
    if day:
        scores_df = scores_df.filter(F.col("event_date") == day)
    versioned_folder = VersionedFolder(lines_df.sparkSession, folder)
    with versioned_folder.new_version(tag=day.isoformat() if day else "") as version:
        # Rebalance so small partitions get a single file and large ones are split across tasks.
        writer = scores_df.hint("rebalance", "event_date").write.partitionBy(
            "event_date"
        )
        writer.parquet(versioned_folder.path("days", version))


def read_daily_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of each daily partition."""
    versioned_folder = VersionedFolder(spark, folder)
    latest_paths: dict[str, str] = {}
    for version in versioned_folder.versions():
        # A single-day run replaces that day's partition even if it found no events.
        latest_paths.pop(f"event_date={version.tag}", None)
        path = versioned_folder.path("days", version)
        partitions = [
            name
            for name in storage.list_names(spark, path)
            if name.startswith("event_date=")
        ]
        latest_paths |= {name: f"{path}/{name}" for name in partitions}
    return (
        spark.read.schema(_DAILY_SCHEMA)
        .option("basePath", f"{folder}/days")
        .parquet(*latest_paths.values())
        .select("event_date", "user_name", "total_score", "late_score")
    )
