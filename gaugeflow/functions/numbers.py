"""Numeric helpers for missing values, strict integer parsing and overflow-safe sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.names import quoted


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(is_finite(value), value)


def finite_sql(column: str) -> str:
    """Return a SQL expression that casts the named column to double, or null if not finite."""
    cast_expr = f"try_cast({quoted(column)} AS double)"
    return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"


def is_complete_vector(vector: Column | str, size: int) -> Column:
    """Return whether an array has exactly ``size`` values, all finite. Never null."""
    # array_contains returns null when there is no match and the array contains a null.
    # Unlike forall, these functions support codegen.
    has_no_null = ~F.array_contains(vector, F.lit(math.inf).cast("float"))
    all_finite = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return F.equal_null(
        (F.array_size(vector) == size) & has_no_null & all_finite, F.lit(True)
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign and surrounding spaces; null if invalid or over 64 bits."""
    return F.when(text.rlike(r"^ *+[+-]?[0-9]++ *+\z"), text.try_cast("bigint"))


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers. Partial sums may exceed 64 bits; null if the total overflows."""
    return F.sum(value.cast("decimal(28, 0)")).try_cast("bigint")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
