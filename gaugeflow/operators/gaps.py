"""Linear interpolation of null values in time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.names import quoted

SECONDS_PER_DAY = 86_400


def merge_first_non_null(
    df: DataFrame, key_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Merge rows by key, taking each column's first non-null value in ``order_col`` order."""
    agg_exprs = (
        f"min_by({v}, nvl2({v}, {order_col}, NULL)) AS {v}"
        for v in map(quoted, value_cols)
    )
    return df.groupBy(*key_cols).agg(*map(F.expr, agg_exprs))


def interpolate_nulls(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_cols: Sequence[str],
    block_length: int,
) -> DataFrame:
    """Return the key, time and value columns with nulls filled by linear interpolation.

    A key's leading and trailing nulls take the nearest non-null value. ``time_col`` must be an
    integer column that is unique within ``key_col``.

    To avoid processing a whole key in one task, time is split into blocks of ``block_length``,
    which bounds the rows per block. Each block gets two boundary rows with the nearest non-null
    points before and after it, at any distance, from a window over one summary row per block.
    """
    point_cols = [f"_point{n}" for n in range(len(value_cols))]
    points_df = df.selectExpr(
        key_col,
        time_col,
        f"({time_col} - pmod({time_col}, {block_length}L)) AS _block",
        "0 AS _side",
        *[
            f"nvl2({value}, struct(bigint({time_col}) AS t, double({value}) AS v), NULL) AS {point}"
            for value, point in zip(map(quoted, value_cols), point_cols)
        ],
    )
    window_clause = (
        f"IGNORE NULLS OVER (PARTITION BY {key_col}, _block ORDER BY _side, {time_col})"
    )
    neighbors_df = points_df.unionByName(
        _find_block_neighbors(points_df, key_col, point_cols), True
    ).selectExpr(
        "*",
        *[f"lag({point}) {window_clause} AS {point}_before" for point in point_cols],
        *[f"lead({point}) {window_clause} AS {point}_after" for point in point_cols],
    )
    fill_exprs = [_build_interpolation_expr(point, time_col) for point in point_cols]
    return (
        neighbors_df.filter("_side = 0")
        .selectExpr(key_col, time_col, *fill_exprs)
        .toDF(key_col, time_col, *value_cols)
    )


def _find_block_neighbors(
    points_df: DataFrame, key_col: str, point_cols: Sequence[str]
) -> DataFrame:
    block_endpoints = points_df.groupBy(key_col, "_block").agg(
        *[F.expr(f"min({point}) AS {point}_first") for point in point_cols],
        *[F.expr(f"max({point}) AS {point}_last") for point in point_cols],
    )
    window_clause = f"IGNORE NULLS OVER (PARTITION BY {key_col} ORDER BY _block)"
    lag_exprs = ", ".join(
        f"lag({point}_last) {window_clause} AS {point}" for point in point_cols
    )
    lead_exprs = ", ".join(
        f"lead({point}_first) {window_clause} AS {point}" for point in point_cols
    )
    return block_endpoints.selectExpr(
        key_col,
        "_block",
        f"array(struct(-1 AS _side, {lag_exprs}), struct(1 AS _side, {lead_exprs})) AS sides",
    ).selectExpr(key_col, "_block", "inline(sides)")


def _build_interpolation_expr(point_col: str, time_col: str) -> str:
    before = f"{point_col}_before"
    after = f"{point_col}_after"
    fraction = f"(({time_col} - {before}.t) / ({after}.t - {before}.t))"
    interpolated = f"{before}.v + ({after}.v - {before}.v) * {fraction}"
    return f"coalesce({point_col}.v, {interpolated}, {before}.v, {after}.v)"


def fill_sensor_values(records: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Merge records into one row per device and second, and interpolate missing sensor values.

    Blocks span one day, so each has at most 86,400 rows and 32-bit times give under 50,000 blocks.
    """
    per_second_df = merge_first_non_null(records, ["id", "ts"], "message_id", sensors)
    return interpolate_nulls(per_second_df, "id", "ts", sensors, SECONDS_PER_DAY)
