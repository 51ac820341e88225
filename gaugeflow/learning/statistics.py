"""Single-pass statistics computed before training: column profiles and scaler parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField

from gaugeflow.functions.names import feature_name, quoted
from gaugeflow.functions.numbers import finite_sql
from gaugeflow.operators.skew import coalesce_for_aggregation

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog buckets keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact missing and non-missing counts, approximate distinct count and,
    if numeric, approximate median. Sketches keep the shuffle size constant."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *map(F.expr, _profile_expressions(df.schema[name])),
        )
        for name in columns
    ]
    summary_df = coalesce_for_aggregation(df).agg(F.array(*profiles).alias("profiles"))
    return summary_df.select(F.inline("profiles"))


def _profile_expressions(field: StructField) -> list[str]:
    is_numeric = isinstance(field.dataType, NumericType)
    is_fractional = isinstance(field.dataType, FractionalType)
    value = finite_sql(field.name) if is_fractional else quoted(field.name)
    sketch = f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {SKETCH_BITS})"
    median = f"percentile_approx({value}, 0.5, {QUANTILE_ACCURACY})"
    return [
        f"count(*) - count({value}) AS n_missing",
        f"count({value}) AS n_present",
        f"hll_sketch_estimate({sketch}) AS n_distinct",
        f"double({median if is_numeric else 'NULL'}) AS median_estimate",
    ]


def fit_standard_scaler(readings_df: DataFrame) -> DataFrame:
    """Return the standard and min-max scaling parameters for each numeric signal."""
    return _aggregate_by_signal(
        readings_df,
        "avg(x) AS center",
        "if(min(x) = max(x), 1D, stddev_pop(x)) AS spread",
        "min(x) AS min_value",
        "max(x) AS max_value",
    )


def robust_scaler(readings_df: DataFrame) -> DataFrame:
    """Return the approximate quartiles and interquartile range of each numeric signal."""
    quartiles = (
        f"percentile_approx(x, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS q"
    )
    return _aggregate_by_signal(readings_df, quartiles).selectExpr(
        "feature",
        "n",
        "q[0] AS q25",
        "q[1] AS q50",
        "q[2] AS q75",
        "if(q[0] = q[2], 1D, q[2] - q[0]) AS spread",
    )


def _aggregate_by_signal(readings_df: DataFrame, *agg_exprs: str) -> DataFrame:
    return (
        coalesce_for_aggregation(readings_df)
        .selectExpr("signal_name AS feature", "signal_value AS x")
        .filter("x IS NOT NULL")
        .groupBy("feature")
        .agg(F.count("*").alias("n"), *map(F.expr, agg_exprs))
        .withColumn("feature", feature_name("feature"))
    )
