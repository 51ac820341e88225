"""Helpers for fitting models on tables of any size: matrix aggregation and bounded sampling."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import to_list_array, matrix
from gaugeflow.operators.skew import coalesce_for_aggregation

_CELLS_PER_ROW = 32


def sum_matrices(
    df: DataFrame,
    compute_terms: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices that ``compute_terms`` yields for each partition's batches.

    Each partial sum is split into short blocks that are aggregated in a shuffle, so the driver
    collects a single matrix regardless of the number of partitions.
    """
    n_cells = math.prod(shape)
    n_blocks = -(-n_cells // _CELLS_PER_ROW)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_blocks * _CELLS_PER_ROW)
        for term in compute_terms(batches):
            total[:n_cells] += term.ravel()
        if total.any():
            cells = to_list_array(total, np.full(n_blocks, _CELLS_PER_ROW))
            yield pa.record_batch({"strip": np.arange(n_blocks), "cells": cells})

    sum_exprs = ", ".join(f"sum(cells[{i}])" for i in range(_CELLS_PER_ROW))
    blocks = (
        coalesce_for_aggregation(df)
        .mapInArrow(sum_partition, "strip bigint, cells array<double>")
        .groupBy("strip")
        .agg(F.expr(f"array({sum_exprs}) AS cells"))
        .toArrow()
    )
    total = np.zeros((n_blocks, _CELLS_PER_ROW))
    total[blocks["strip"].to_numpy()] = matrix(
        blocks["cells"].combine_chunks(), _CELLS_PER_ROW
    )
    return total.ravel()[:n_cells].reshape(shape)


def coalesce_small_partitions(df: DataFrame, target_partitions: int) -> DataFrame:
    """Coalesce small partitions, since each emits a full matrix, while keeping all cores busy."""
    return df.coalesce(
        max(target_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sampling_threshold(sample_size: int, population_size: int) -> float:
    """Return a :func:`hash_uniform` cutoff that almost surely keeps just over ``sample_size`` rows.

    Filtering on it first bounds the number of rows to sort.
    """
    return (sample_size + 6 * math.sqrt(sample_size) + 20) / max(population_size, 1)


def with_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join the 0/1 values of ``label_col`` in ``labels`` on ``doc_id``, as column ``label``.

    Null labels and ids are ignored. An id with conflicting labels gets label 0.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    return df.drop("label").join(valid_labels, "doc_id")
