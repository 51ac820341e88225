"""Frequency-rank and target encoding for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.names import quoted
from gaugeflow.operators.skew import MAX_BROADCAST_KEYS, add_running_totals, salted_join
from gaugeflow.session import checkpoint_dataframe

# Minimum number of rows for a category to get its own encoding.
MIN_CATEGORY_ROWS = 5
N_FOLDS = 5
# Smoothing: each category's effect is shrunk as if it had this many extra rows at the global mean.
_PRIOR_ROWS = 10


@dataclass(frozen=True)
class CategoryTable:
    """A lookup table of ``column_no, value, place, effects`` and its total encoding size.

    ``place`` is the value's frequency rank. ``effects[f]`` holds each target's smoothed deviation
    from its mean over the value's rows outside fold ``f``; ``effects[N_FOLDS]`` uses all folds.
    Training rows are encoded out-of-fold to prevent target leakage.
    """

    rows: DataFrame
    n_numbers: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        centered_targets: Sequence[Column],
        fold: Column,
    ) -> CategoryTable:
        """Fit encodings from mean-centred targets. With no targets, only ranks are computed."""
        string_values = F.array(
            *[F.col(quoted(column)).cast("string") for column in columns]
        )
        exploded_df = df.select(
            F.posexplode(string_values.cast("array<string>")).alias(
                "column_no", "value"
            ),
            fold.alias("fold"),
            *[target.alias(f"d{i}") for i, target in enumerate(centered_targets)],
        )

        def compute_out_of_fold_effects(held_out_fold: int) -> Column:
            fold_filter = f"FILTER (WHERE fold <> {held_out_fold})"
            effect_template = f"nvl(sum(d{{}}) {fold_filter}, 0) / (count(*) {fold_filter} + {_PRIOR_ROWS})"
            effects = [
                F.expr(effect_template.format(i)) for i in range(len(centered_targets))
            ]
            return F.array(*effects).cast("array<double>")

        effects = F.array(*map(compute_out_of_fold_effects, range(N_FOLDS + 1))).alias(
            "effects"
        )
        frequent_df = (
            exploded_df.filter("value IS NOT NULL")
            .groupBy("column_no", "value")
            .agg(F.count("*").alias("n"), effects, F.lit(1).alias("values"))
            .filter(F.col("n") >= MIN_CATEGORY_ROWS)
        )
        ranked_df = add_running_totals(
            frequent_df, ["column_no"], [F.desc("n"), "value"], ["values"]
        )
        encodings_df = checkpoint_dataframe(
            ranked_df.selectExpr(
                "column_no", "value", "values_so_far AS place", "effects"
            )
        )
        return cls(encodings_df, encodings_df.count() * (1 + len(centered_targets)))

    def attach(
        self, df: DataFrame, column_no: int, input_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` as a struct of ``place, effects``, or null for rare or unseen values."""
        lookup_df = self.rows.filter(F.col("column_no") == column_no).select(
            F.xxhash64("value").alias("_category"),
            F.struct("place", "effects").alias(output_col),
        )
        keyed_df = df.withColumn(
            "_category", F.xxhash64(F.col(quoted(input_col)).cast("string"))
        )
        if self.n_numbers <= MAX_BROADCAST_KEYS:
            return keyed_df.join(F.broadcast(lookup_df), "_category", "left").drop(
                "_category"
            )
        salt_cols_sql = ", ".join(
            quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        return salted_join(keyed_df, lookup_df, "_category", salt_cols_sql).drop(
            "_category"
        )
