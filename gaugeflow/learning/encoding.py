"""Encode a table's input columns as finite numeric features, based on their data types.

Each encoding has two stages: an intermediate value is computed or looked up per row, then
``elements`` returns a SQL expression for each output feature in terms of that value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from gaugeflow.functions.names import quoted
from gaugeflow.functions.numbers import finite_sql
from gaugeflow.learning.categories import N_FOLDS, CategoryTable
from gaugeflow.session import run_concurrently
from gaugeflow.sources import storage

# All frequent categories get fitted encodings; the top N per column are also one-hot encoded.
N_INDICATORS = 32

_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class NumberEncoding:
    """Encode a number as its scaled value, its signed logarithm and a missing-value indicator.

    The scale (``unit``) is a power of two near the standard deviation, so scaling is lossless and
    distinct values stay distinct. Missing values are imputed with the mean.
    """

    column: str
    mean: float
    unit: float

    def prepared(self) -> Column:
        return F.expr(finite_sql(self.column))

    def elements(self, x: str) -> list[str]:
        value = f"nvl({x}, {self.mean}D)"
        return [
            f"{value} / {self.unit}D",
            f"sign({value}) * log1p(abs({value}))",
            f"{x} IS NULL",
        ]


@dataclass(frozen=True)
class TimeEncoding:
    """Encode a timestamp as days from the mean, cyclical UTC time of day and a null indicator."""

    column: str
    mean_micros: int

    def prepared(self) -> Column:
        return F.expr(_epoch_micros_sql(self.column))

    def elements(self, x: str) -> list[str]:
        angle = f"2 * pi() * pmod({x}, {_MICROS_PER_DAY}) / {_MICROS_PER_DAY}"
        days = f"({x} - {self.mean_micros}L) / {_MICROS_PER_DAY}"
        return [
            f"nvl({days}, 0)",
            f"nvl(sin({angle}), 0)",
            f"nvl(cos({angle}), 0)",
            f"{x} IS NULL",
        ]


@dataclass(frozen=True)
class CategoryEncoding:
    """Encode a category as its frequency rank and target encodings from :class:`CategoryTable`.

    These are followed by one-hot indicators for the most frequent values, for rare or unseen
    values, and for null.
    """

    column: str
    column_no: int
    n_values: int
    n_targets: int

    def elements(self, x: str) -> list[str]:
        is_null = f"{quoted(self.column)} IS NULL"
        return [
            f"ln(nvl({x}.place, {self.n_values + 1}))",
            *[
                f"nvl(get(get({x}.effects, _fold), {i}), 0)"
                for i in range(self.n_targets)
            ],
            *[
                f"{x}.place <=> {i + 1}"
                for i in range(min(self.n_values, N_INDICATORS))
            ],
            f"{x} IS NULL AND NOT {is_null}",
            is_null,
        ]


Encoding = NumberEncoding | TimeEncoding | CategoryEncoding
ENCODINGS_BY_KIND = {
    "number": NumberEncoding,
    "time": TimeEncoding,
    "category": CategoryEncoding,
}


@dataclass(frozen=True)
class TableEncoder:
    """Fitted column encodings, which also handle values not seen during fitting."""

    encodings: tuple[Encoding, ...]
    categories: CategoryTable | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        kinds: Mapping[str, str] | None = None,
        deviations: Sequence[Column] = (),
        fold: Column | None = None,
    ) -> TableEncoder:
        """Fit an encoding per column, taking its kind from ``kinds`` or inferring it from its type.

        ``deviations`` and ``fold`` are passed to :meth:`CategoryTable.fit`. Only bounded summary
        statistics are collected to the driver.
        """
        by_kind = {kind: [] for kind in ENCODINGS_BY_KIND}
        for column in columns:
            by_kind[
                (kinds or {}).get(column) or _infer_encoding_kind(df.schema[column])
            ].append(column)
        fold = F.lit(0) if fold is None else fold
        continuous, (categorical, category_table) = run_concurrently(
            df.sparkSession,
            lambda: _fit_continuous_encodings(df, by_kind["number"], by_kind["time"]),
            lambda: _fit_category_encodings(df, by_kind["category"], deviations, fold),
        )
        by_column = {
            encoding.column: encoding for encoding in [*continuous, *categorical]
        }
        return cls(tuple(by_column[column] for column in columns), category_table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TableEncoder:
        specs = storage.read_json(spark, f"{path}/encodings.json")
        encodings = tuple(
            ENCODINGS_BY_KIND[spec["kind"]](**spec["settings"]) for spec in specs
        )
        sizes = [
            e.n_values * (1 + e.n_targets)
            for e in encodings
            if type(e) is CategoryEncoding
        ]
        if not sizes:
            return cls(encodings)
        return cls(
            encodings,
            CategoryTable(spark.read.parquet(f"{path}/categories"), sum(sizes)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        kind_by_type = {
            encoding_cls: kind for kind, encoding_cls in ENCODINGS_BY_KIND.items()
        }
        specs = [
            {"kind": kind_by_type[type(e)], "settings": asdict(e)}
            for e in self.encodings
        ]
        storage.write_json(spark, f"{path}/encodings.json", specs)
        if self.categories:
            self.categories.rows.write.parquet(f"{path}/categories")

    def encode_each(self, df: DataFrame, key: str) -> DataFrame:
        """Return the key, ``column_name`` and ``encoded`` for each input row and column."""
        entries = [
            F.struct(
                F.lit(encoding.column).alias("column_name"),
                _double_array(exprs).alias("encoded"),
            )
            for encoding, exprs in zip(self.encodings, self._elements())
        ]
        return self._prepare(df).select(quoted(key), F.inline(F.array(*entries)))

    def with_vector(
        self, df: DataFrame, output_col: str, fold: Column | None = None
    ) -> DataFrame:
        """Add all features as one MLlib vector. ``fold`` is null for rows not used in fitting."""
        exprs = [expr for column_exprs in self._elements() for expr in column_exprs]
        vector = array_to_vector(_double_array(exprs))
        metadata = {"ml_attr": {"num_attrs": len(exprs)}}
        input_cols = map(quoted, df.columns)
        return self._prepare(df, fold).select(
            *input_cols, vector.alias(output_col, metadata=metadata)
        )

    def _prepare(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        temp_cols = {
            "_fold": F.lit(N_FOLDS) if fold is None else F.nvl(fold, F.lit(N_FOLDS))
        }
        for i, encoding in enumerate(self.encodings):
            if isinstance(encoding, CategoryEncoding):
                df = self.categories.attach(
                    df, encoding.column_no, encoding.column, f"_x{i}"
                )
            else:
                temp_cols[f"_x{i}"] = encoding.prepared()
        return df.withColumns(temp_cols)

    def _elements(self) -> list[list[str]]:
        return [
            encoding.elements(f"_x{i}") for i, encoding in enumerate(self.encodings)
        ]


def _double_array(exprs: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({expr})' for expr in exprs)})")


def _epoch_micros_sql(column: str) -> str:
    return f"unix_micros(try_cast({quoted(column)} AS timestamp))"


def _infer_encoding_kind(column: StructField) -> str:
    if isinstance(column.dataType, NumericType):
        return "number"
    if isinstance(column.dataType, TimestampType | TimestampNTZType | DateType):
        return "time"
    if isinstance(column.dataType, StringType | BooleanType):
        return "category"
    raise ValueError(
        f"cannot encode {column.name} of type {column.dataType.simpleString()}"
    )


def _fit_continuous_encodings(
    df: DataFrame, numeric_cols: list[str], time_cols: list[str]
) -> list[Encoding]:
    exprs = [*map(finite_sql, numeric_cols), *map(_epoch_micros_sql, time_cols)]
    if not exprs:
        return []
    stats = df.selectExpr(*[f"array(avg({x}), stddev_pop({x}))" for x in exprs]).first()
    encodings: list[Encoding] = []
    for column, (mean, stddev) in zip(numeric_cols + time_cols, stats):
        mean = mean if mean is not None and math.isfinite(mean) else 0.0
        if column in time_cols:
            encodings.append(TimeEncoding(column, round(mean)))
        else:
            has_variance = stddev is not None and 0 < stddev < math.inf
            scale = 2.0 ** math.floor(math.log2(stddev)) if has_variance else 1.0
            encodings.append(NumberEncoding(column, mean, scale))
    return encodings


def _fit_category_encodings(
    df: DataFrame, columns: list[str], deviations: Sequence[Column], fold: Column
) -> tuple[list[Encoding], CategoryTable | None]:
    if not columns:
        return [], None
    category_table = CategoryTable.fit(df, columns, deviations, fold)
    counts = dict(category_table.rows.groupBy("column_no").count().collect())
    n_targets = len(deviations)
    encodings = [
        CategoryEncoding(c, i, counts.get(i, 0), n_targets)
        for i, c in enumerate(columns)
    ]
    return encodings, category_table
