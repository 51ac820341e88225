"""Align the sparse time series of a log on a common set of timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.resampling import with_block
from gaugeflow.session import checkpoint_with_partitioning


def align_series(
    points: DataFrame, series_ids: Sequence[int], block_ms: int
) -> DataFrame:
    """Return ``log_id, series, ms, value, is_filled`` for each series at every time of its log.

    ``points`` has one ``value`` per ``log_id``, ``series`` and ``ms``. Points of a series that is
    not listed only add their times. A filled value is linear between the series' neighbouring
    points, however far apart, and flat beyond its ends.

    The output is many times the input, so it is generated after the last shuffle. A block of time,
    which has at most ``block_ms`` times, becomes one row with its sorted times and points. Each
    pair of neighbouring points then covers a slice of those times.
    """
    blocks = checkpoint_with_partitioning(_group_into_blocks(points, block_ms))
    segments = (
        blocks.join(_find_block_neighbors(blocks, series_ids), ["log_id", "block"])
        .selectExpr("log_id", "times", "points", "inline(beyond)")
        .selectExpr("*", "nvl(try_element_at(points, series), array()) AS own")
        .selectExpr("*", "explode(sequence(0, size(own))) AS n")
        .selectExpr(
            "log_id",
            "series",
            "times",
            "nvl(get(own, n - 1), before) AS a",
            "nvl(get(own, n), after) AS b",
            "nvl(get(own, n - 1).place, 1) AS from_place",
            "nvl(get(own, n).place, size(times) + 1) AS to_place",
        )
    )
    interpolation_expr = "a.value + (b.value - a.value) * ((ms - a.ms) / (b.ms - a.ms))"
    return segments.selectExpr(
        "*", "explode(slice(times, from_place, to_place - from_place)) AS ms"
    ).selectExpr(
        "log_id",
        "series",
        "ms",
        f"coalesce({interpolation_expr}, a.value, b.value) AS value",
        "NOT ms <=> a.ms AS is_filled",
    )


def _group_into_blocks(points: DataFrame, block_ms: int) -> DataFrame:
    """Aggregate each log's blocks into sorted ``times`` and per-series ``points`` with ranks."""
    return (
        with_block(points, block_ms)
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY log_id, block ORDER BY ms) AS place"
        )
        .groupBy("log_id", "block", "series")
        .agg(F.expr("sort_array(collect_list(struct(ms, value, place))) AS own"))
        .groupBy("log_id", "block")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(own.ms)))) AS times"
            ),
            F.expr("map_from_entries(collect_list(struct(series, own))) AS points"),
        )
    )


def _find_block_neighbors(blocks: DataFrame, series_ids: Sequence[int]) -> DataFrame:
    """For each block, list its log's series with their nearest points before and after it."""
    window_clause = "IGNORE NULLS OVER (PARTITION BY log_id, series ORDER BY block)"
    # Co-partition the result with the blocks so that joining them needs no shuffle.
    n_partitions = max(blocks.rdd.getNumPartitions(), 1)
    return (
        blocks.withColumn(
            "series", F.explode(F.lit(list(series_ids)).cast("array<int>"))
        )
        .selectExpr(
            "log_id",
            "block",
            "series",
            "try_element_at(try_element_at(points, series), 1) AS first",
            "try_element_at(try_element_at(points, series), -1) AS last",
        )
        .selectExpr(
            "*",
            f"lag(last) {window_clause} AS before",
            f"lead(first) {window_clause} AS after",
        )
        .filter("coalesce(before, first, after) IS NOT NULL")
        .repartition(n_partitions, "log_id", "block")
        .groupBy("log_id", "block")
        .agg(F.expr("collect_list(struct(series, before, after)) AS beyond"))
    )
