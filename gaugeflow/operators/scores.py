"""Parse game events (``user,team,score,epoch milliseconds[,...]``) and aggregate their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.csv_lines import split_fields, unquote
from gaugeflow.functions.numbers import exact_sum, parse_integer
from gaugeflow.operators.columns import evaluate_once

GROUP_BY_FIELDS = ("user", "team")

_MS_PER_DAY = 86_400_000
_END_OF_9999_MS = 253_402_300_800_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_name, team_name, score, event_ms, is_valid`` to batch or streaming lines."""
    user, team, score, time = (unquote(F.get("fields", index)) for index in range(4))
    typed = evaluate_once(
        evaluate_once(lines, fields=split_fields(F.col("line_text"))),
        user_name=user,
        team_name=team,
        score=parse_integer(score),
        event_ms=parse_integer(time),
    )
    return typed.selectExpr(
        "* EXCEPT (fields)", "score IS NOT NULL AND event_ms IS NOT NULL AS is_valid"
    )


def sum_scores(events: DataFrame, field: str) -> DataFrame:
    """Sum the scores of valid events per ``user`` or per ``team``."""
    if field not in GROUP_BY_FIELDS:
        raise ValueError(
            f"scores are summed by one of {GROUP_BY_FIELDS}, not {field!r}"
        )
    total = exact_sum(F.col("score")).alias("total_score")
    return events.filter("is_valid").groupBy(f"{field}_name").agg(total)


def aggregate_running_scores(events: DataFrame) -> DataFrame:
    """Sum scores per user and per team, and count parse errors, in a single aggregation.

    The result has ``field_name`` (``user``, ``team`` or ``parse_errors``), ``field_value`` and
    ``total_score``.
    """
    entries = events.selectExpr("""inline(if(is_valid,
            array(struct('user', user_name, score), struct('team', team_name AS user_name, score)),
            array(struct('parse_errors', '' AS user_name, 1L AS score))
        )) AS (field_name, field_value, score)""")
    total = exact_sum(F.col("score")).alias("total_score")
    return entries.groupBy("field_name", "field_value").agg(total)


def aggregate_daily_scores(events: DataFrame) -> DataFrame:
    """Sum each user's scores per UTC day; events received after that day go to ``late_score``."""
    score = F.col("score")
    is_late = F.expr(f"unix_millis(received_at) >= (day + 1) * {_MS_PER_DAY}")
    return (
        events.filter(f"is_valid AND event_ms >= 0 AND event_ms < {_END_OF_9999_MS}")
        .selectExpr("*", f"event_ms div {_MS_PER_DAY} AS day")
        .groupBy(F.expr("date_from_unix_date(int(day)) AS event_date"), "user_name")
        .agg(
            exact_sum(F.when(is_late, 0).otherwise(score)).alias("total_score"),
            exact_sum(F.when(is_late, score).otherwise(0)).alias("late_score"),
        )
    )
