"""Parse raw CAN bus log rows into typed, decodable frames.

Log rows have ``log_id``, ``row_no`` (file order, unique within a log) and the three string columns
``recv_time``, ``can_id`` and ``can_data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.can_text import (
    frame_number,
    payload_digits,
    payload_word,
    swap_bytes,
)
from gaugeflow.functions.times import parse_utc
from gaugeflow.operators.columns import evaluate_once
from gaugeflow.operators.skew import MAX_HOT_KEYS, ROWS_PER_SLICE
from gaugeflow.sources.catalog import SignalCatalog
from gaugeflow.sources.files import materialize_parquet


def parse_frames(raw_df: DataFrame) -> DataFrame:
    """Add ``frame_id``, the payload's hex ``digits`` and ``ts``, each null if malformed, and
    ``status``: the first that applies of ``bad_id``, ``bad_data``, ``bad_time`` and ``ok``.
    """
    typed_df = evaluate_once(
        raw_df,
        frame_id=frame_number("can_id"),
        digits=payload_digits("can_data"),
        ts=parse_utc(F.trim("recv_time")),
    )
    return typed_df.selectExpr(
        "*",
        """CASE WHEN frame_id IS NULL THEN 'bad_id'
                WHEN digits IS NULL THEN 'bad_data'
                WHEN ts IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status""",
    )


def parse_and_store_frames(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Materialize :func:`parse_frames` as Parquet in a new directory, partitioned by status.

    Only malformed rows keep their raw strings, so the table is cheap to re-read.
    """
    raw_cols = ("recv_time", "can_id", "can_data")
    raw_if_malformed = {
        name: F.expr(f"if(status = 'ok', NULL, {name})") for name in raw_cols
    }
    return materialize_parquet(
        parse_frames(raw_df).withColumns(raw_if_malformed), output_dir, ["status"]
    )


def filter_malformed_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows with their raw columns and status."""
    return parsed_df.filter("status <> 'ok'").drop("frame_id", "digits", "ts")


def with_payload_hex(parsed_df: DataFrame) -> DataFrame:
    """Add ``payload_hex``: the payload as uppercase hex, starting at byte 0."""
    bus_order_hex = F.lpad(F.hex(swap_bytes("word")), 16, "0")
    return (
        evaluate_once(parsed_df, word=payload_word("digits"))
        .withColumn("payload_hex", F.left(bus_order_hex, F.length("digits")))
        .drop("word")
    )


def filter_decodable_frames(parsed_df: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Return ``log_id, row_no, frame_id, ts, word`` for the well-formed frames that are in the
    catalog, on its allowlist and long enough. ``word`` is the payload as a 64-bit integer.
    """
    frames = (
        parsed_df.filter("status = 'ok'")
        .join(catalog.frame_table(parsed_df.sparkSession), "frame_id")
        .filter("is_kept AND octet_length(digits) >= 2 * frame_bytes")
    )
    return evaluate_once(frames, word=payload_word("digits")).select(
        "log_id", "row_no", "frame_id", "ts", "word"
    )


def count_outcomes(parsed_df: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Count each log's rows by outcome: decoded, serial, or the reason they were dropped."""
    return (
        parsed_df.join(catalog.frame_table(parsed_df.sparkSession), "frame_id", "left")
        .groupBy("log_id", _classify_outcome(catalog).alias("outcome"))
        .agg(F.count("*").alias("n_rows"))
    )


def _classify_outcome(catalog: SignalCatalog) -> Column:
    return F.expr(f"""CASE WHEN status <> 'ok' THEN 'malformed'
                 WHEN is_kept IS NULL THEN 'unknown'
                 WHEN NOT is_kept THEN 'not_kept'
                 WHEN octet_length(digits) < 2 * frame_bytes THEN 'short'
                 WHEN frame_id = {catalog.serial_frame_id} THEN 'serial'
                 ELSE 'decoded' END""")


def summarize_unknown_ids(parsed_df: DataFrame, catalog: SignalCatalog) -> DataFrame:
    """Summarize the well-formed frames whose id is not in the catalog."""
    return (
        parsed_df.filter("status = 'ok'")
        .join(catalog.frame_table(parsed_df.sparkSession), "frame_id", "left_anti")
        .groupBy("frame_id")
        .agg(
            F.count("*").alias("n_frames"),
            F.count_distinct("log_id").alias("n_logs"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def find_skewed_logs(df: DataFrame, max_rows: int = ROWS_PER_SLICE) -> list[int]:
    """Return the ids of logs with over ``max_rows`` rows in one minute, e.g. from a stuck clock.

    Accepts raw or parsed rows and reads only two columns. Only the top ``MAX_HOT_KEYS`` minutes by
    row count are collected; any other minute holds less than ``1 / MAX_HOT_KEYS`` of all rows.
    """
    minute_expr = (
        "unix_seconds(ts) div 60" if "ts" in df.columns else "left(trim(recv_time), 16)"
    )
    hot_minutes = (
        df.selectExpr("log_id", f"{minute_expr} AS minute")
        .dropna()
        .groupBy("log_id", "minute")
        .count()
        .filter(F.col("count") > max_rows)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return sorted({row.log_id for row in hot_minutes.collect()})


def limit_rows_per_log(
    df: DataFrame, n_rows: int, block_length: int = 1 << 16
) -> DataFrame:
    """Keep the first ``n_rows`` of each log and add a contiguous, zero-based ``seq_no``.

    Row numbers are unique, so each block holds at most ``block_length`` rows. Cumulative counts
    give each block's offset within its log. Blocks that start past the limit are dropped and the
    rest are numbered independently, which avoids sorting an entire log.
    """
    blocked_df = df.selectExpr("*", f"row_no div {block_length} AS block")
    block_offsets = (
        blocked_df.groupBy("log_id", "block")
        .count()
        .selectExpr(
            "log_id",
            "block",
            "sum(count) OVER (PARTITION BY log_id ORDER BY block) - count AS rows_before",
        )
        .filter(f"rows_before < {n_rows}")
    )
    row_number_expr = "row_number() OVER (PARTITION BY log_id, block ORDER BY row_no)"
    return (
        blocked_df.join(block_offsets, ["log_id", "block"])
        .select(*df.columns, F.expr(f"rows_before + {row_number_expr} - 1 AS seq_no"))
        .filter(f"seq_no < {n_rows}")
    )
