"""Count words in ``line_text`` and extract members from JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.json_text import string_members
from gaugeflow.functions.words import ASCII_WORD_PATTERN, words
from gaugeflow.operators.columns import evaluate_once


def count_words(lines: DataFrame, pattern: str = ASCII_WORD_PATTERN) -> DataFrame:
    """Return word counts as ``word, n``. Partial aggregation prevents skew from common words."""
    tokens = lines.select(F.explode(words("line_text", pattern)).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("n"))


def count_words_per_window(lines: DataFrame, seconds: int = 10) -> DataFrame:
    """Count words per tumbling ``event_time`` window (batch or streaming), skipping null times."""
    return (
        lines.select(F.window("event_time", f"{seconds} seconds"), "line_text")
        .select("window", F.explode(words("line_text")).alias("word"))
        .groupBy("window", "word")
        .agg(F.count("*").alias("n"))
        .selectExpr("window.start AS window_start", "word", "n")
    )


def find_frequent_words(lines: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return exact counts for words that make up at least ``1 / support_denominator`` of all words.

    The total and the counts share one shuffle, so the text is read once.
    """
    counts = count_words(lines)
    return counts.filter(
        F.col("n") * support_denominator >= counts.select(F.sum("n")).scalar()
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``document`` into ``members``, which is null unless it is a single strict JSON object."""
    return evaluate_once(documents, members=string_members("document"))


def extract_string_members(parsed: DataFrame, key: str) -> DataFrame:
    """Return one row per document and member whose last occurrence has a string value."""
    return (
        parsed.select(key, F.posexplode("members").alias("place", "member"))
        .groupBy(key, F.col("member.name").alias("member_name"))
        .agg(F.max_by("member.text", "place").alias("member_value"))
        .filter("member_value IS NOT NULL")
    )
