"""Join and aggregation helpers that bound task size, even when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.session import checkpoint_dataframe

ROWS_PER_SLICE = 1 << 18
ROWS_PER_SALT = 10_000
# Using far more salts than shuffle partitions does not reduce skew any further.
MAX_SALTS = 100_000
# Limits the broadcast size in salted_join. Any key outside the top MAX_HOT_KEYS accounts for less
# than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000
# Limits the broadcast size in with_keys.
MAX_BROADCAST_KEYS = 200_000
MAX_SUMMARY_PARTITIONS = 10_000


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, before an aggregation with large partial results.

    Every partition sends its sketch or matrix to the same few tasks. With a million partitions,
    merging those would take longer than the scan.
    """
    return rows.coalesce(MAX_SUMMARY_PARTITIONS)


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add an inclusive running total ``<col>_so_far`` and a total ``<col>_total`` per value column.

    Both are grouped by ``keys``, which may be empty and must not be null. ``order_by`` must not
    have ties. A plain window would sort each key in a single task. Instead, the table is range
    partitioned, sorted and split into slices of bounded size. Each slice is summed independently,
    and only one row per slice and key goes through the per-key window.
    """
    # Range boundaries are sampled, so checkpoint to keep the slices stable across both reads.
    sliced = checkpoint_dataframe(
        rows.orderBy(*keys, *order_by).withColumn(
            "_slice", F.expr(f"monotonically_increasing_id() div {rows_per_slice}")
        )
    )
    slice_keys = ["_slice", *keys]

    # Without keys, the window over slice sums is a single partition with one row per slice.
    key_window = Window.partitionBy(*keys or [F.col("_slice") >= 0])
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums = sliced.groupBy(slice_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    slice_offsets = slice_sums.select(
        *slice_keys,
        *[
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in value_cols
        ],
        *[F.sum(name).over(key_window).alias(f"{name}_total") for name in value_cols],
    )

    slice_window = Window.partitionBy(slice_keys).orderBy(*order_by)
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sliced.join(slice_offsets, slice_keys).select(
        *rows.columns,
        *[
            (F.sum(name).over(slice_window) + F.zeroifnull(f"_{name}_before")).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ],
        *[f"{name}_total" for name in value_cols],
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    fact_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to a lookup table of any size that has one or a few rows per ``key``.

    Hot keys are salted by a hash of ``fact_id``, with a salt count proportional to their row count,
    and only their lookup rows are replicated. Adaptive query execution does not help here: it does
    not split a skewed join whose other side comes directly from an aggregation on the same key.
    """
    hot_keys = F.broadcast(
        facts.groupBy(key)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            F.expr(f"least(count div {rows_per_salt} + 1, {MAX_SALTS})").alias(
                "_n_salts"
            ),
        )
    )
    salted_facts = facts.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_n_salts)", f"pmod(xxhash64({fact_id}), nvl(_n_salts, 1)) AS _salt"
    )
    replicated_lookup = lookup.join(hot_keys, key, "left").select(
        *lookup.columns, F.expr("explode(sequence(0L, nvl(_n_salts, 1) - 1)) AS _salt")
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_keys(
    rows: DataFrame,
    keys: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast: int = MAX_BROADCAST_KEYS,
    how: str = "left_semi",
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on a fixed-width ``key``, choosing the strategy by key count.

    Up to ``max_broadcast`` keys are broadcast to avoid shuffling ``rows``. Above that, the hot keys
    of ``rows`` are salted by ``spread_by``. ``keys`` must not contain duplicates.
    """
    collected_keys = keys.select(key).limit(max_broadcast + 1).toArrow()
    if collected_keys.num_rows <= max_broadcast:
        joined = rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(collected_keys)), key, how
        )
    else:
        joined = salted_join(rows, keys.select(key), key, spread_by, how=how)
    return joined.select(rows.columns)


anti_join_keys = partial(with_keys, how="left_anti")
