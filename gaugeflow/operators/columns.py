"""Add expensive columns without repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    With ``withColumn``, predicate pushdown inlines the expression into every filter on it, running
    a parser or UDF several times. A single-row generator acts as an optimization barrier.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(struct_col)))
