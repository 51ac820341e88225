"""Scoring, persistence and distributed training for a binary RBF kernel classifier."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.skew import coalesce_for_aggregation
from gaugeflow.session import collect_bounded
from gaugeflow.sources import storage

logger = logging.getLogger(__name__)

# Cap the model size, since it is serialized to every task.
MAX_SUPPORT_VECTORS = 100_000

# Rows are scored in fixed-size, zero-padded blocks. Each block fits in the CPU cache and every row
# takes the same BLAS code path, so identical rows get bitwise-identical scores.
_BLOCK_ROWS = 192


@dataclass(frozen=True, eq=False)
class KernelModel:
    """An RBF kernel classifier. A decision value above 0 predicts the positive (faulty) class.

    The decision function is ``intercept + sum(coef * exp(-gamma * ||x - support||^2))``.
    """

    supports: np.ndarray
    coefs: np.ndarray
    gamma: float
    intercept: float

    @classmethod
    def from_table(
        cls, df: DataFrame, gamma: float = 0.02, intercept: float = 0.05
    ) -> KernelModel:
        """Load a model from ``vector_no, coef, support`` rows. Defaults match the served model."""
        rows = sorted(collect_bounded(df, MAX_SUPPORT_VECTORS, "the kernel model"))
        if not rows:
            raise ValueError("the kernel model has no support vectors")
        supports = np.array([row.support for row in rows])
        return cls(supports, np.array([row.coef for row in rows]), gamma, intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KernelModel:
        """Load a model written by :meth:`save`."""
        params = storage.read_json(spark, f"{path}/kernel_model.json")
        supports = np.array(params["supports"])
        coefs = np.array(params["coefs"])
        return cls(supports, coefs, params["gamma"], params["intercept"])

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        storage.write_json(spark, f"{path}/kernel_model.json", params)

    @property
    def n_features(self) -> int:
        return self.supports.shape[1]

    def decide(self, vectors: np.ndarray) -> np.ndarray:
        """Return the decision value for each row of a feature matrix."""
        blocks = kernel_blocks(vectors, self.supports, self.gamma)
        block_scores = [np.einsum("ij,j->i", block, self.coefs) for block in blocks]
        return np.concatenate([*block_scores, []]) + self.intercept


def kernel_blocks(
    vectors: np.ndarray, supports: np.ndarray, gamma: float
) -> Iterator[np.ndarray]:
    """Yield the RBF kernel matrix between ``vectors`` and ``supports`` in blocks of rows."""
    scaled_supports = np.ascontiguousarray(2 * gamma * supports.T)
    support_terms = gamma * np.square(supports).sum(axis=1)
    for start in range(0, len(vectors), _BLOCK_ROWS):
        rows = vectors[start : start + _BLOCK_ROWS]
        block = np.zeros((_BLOCK_ROWS, supports.shape[1]))
        block[: len(rows)] = rows
        exponents = block @ scaled_supports
        exponents -= support_terms
        exponents -= gamma * np.square(block).sum(axis=1, keepdims=True)
        yield np.exp(np.minimum(exponents, 0, out=exponents), out=exponents)[
            : len(rows)
        ]


def as_matrix(vectors: pa.Array, n_features: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix, dropping null lists."""
    return (
        vectors.drop_null()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, n_features)
    )


def fit_kernel_model(
    examples_df: DataFrame,
    n_features: int,
    n_supports: int = 256,
    reg_params: Sequence[float] = (0.1, 0.01, 1.0, 10.0),
    refit_on_all: bool = False,
) -> KernelModel:
    """Fit a model on rows of ``key``, a complete ``vector``, a 0/1 ``label`` and ``is_validation``.

    An exact kernel machine needs all pairs of rows, so this uses the Nystrom approximation
    (Williams and Seeger, 2001) with a least-squares loss. A fixed number of training rows serve as
    support vectors, and every training row contributes to the normal equations for their
    coefficients. The equations are aggregated in one pass, and their size is independent of the
    row count. The same aggregates over the validation rows select the regularization strength;
    with ``refit_on_all``, those rows are then included in the final fit.
    """
    examples_df = coalesce_for_aggregation(examples_df)
    support_sample = (
        examples_df.filter(F.lit(refit_on_all) | ~F.col("is_validation"))
        .orderBy(F.xxhash64("key"))
        .select("vector")
        .limit(n_supports)
        .toArrow()
    )
    if not support_sample.num_rows:
        logger.warning("there are no training rows; the kernel model always answers 0")
        return KernelModel(np.zeros((1, n_features)), np.zeros(1), 1.0, 0.0)
    supports = as_matrix(support_sample["vector"].combine_chunks(), n_features)
    gamma = _estimate_gamma(supports)
    train_gram, validation_gram = _compute_gram_matrices(examples_df, supports, gamma)

    reg_matrix = np.pad(
        np.vstack(list(kernel_blocks(supports, supports, gamma))), (0, 1)
    )

    def solve(gram: np.ndarray, reg_param: float) -> np.ndarray:
        return np.linalg.lstsq(gram[:-1, :-1] + reg_param * reg_matrix, gram[:-1, -1])[
            0
        ]

    def validation_error(reg_param: float) -> float:
        residual_coefs = np.append(solve(train_gram, reg_param), -1)
        return residual_coefs @ validation_gram @ residual_coefs

    best_reg_param = min(reg_params, key=validation_error)
    solution = solve(
        train_gram + validation_gram if refit_on_all else train_gram, best_reg_param
    )
    return KernelModel(supports, solution[:-1], gamma, float(solution[-1]))


def _estimate_gamma(supports: np.ndarray) -> float:
    """Return 1 / median squared distance from the median point, which is robust to outliers."""
    median_sq_dist = np.median(
        np.square(supports - np.median(supports, axis=0)).sum(axis=1)
    )
    return float(1 / median_sq_dist) if median_sq_dist > 0 else 1.0


def _compute_gram_matrices(
    examples_df: DataFrame, supports: np.ndarray, gamma: float
) -> np.ndarray:
    """Return the Gram matrices ``A'A`` for the training and validation sets.

    Each row of ``A`` holds an example's kernel values, an intercept term and its label as -1 or 1.
    """
    size = len(supports) + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((2, size, size))
        for batch in batches:
            vectors = as_matrix(batch["vector"], supports.shape[1])
            kernel_matrix = np.vstack(list(kernel_blocks(vectors, supports, gamma)))
            signed_labels = 2.0 * batch["label"].to_numpy() - 1
            design = np.column_stack(
                [kernel_matrix, np.ones(len(batch)), signed_labels]
            )
            is_validation = batch["is_validation"].to_numpy(zero_copy_only=False)
            for split_index, rows in enumerate(
                [design[~is_validation], design[is_validation]]
            ):
                grams[split_index] += rows.T @ rows
        partial_rows = pa.array(list(grams.reshape(-1, size)))
        yield pa.record_batch({"line_no": np.arange(2 * size), "line": partial_rows})

    gram_rows = (
        examples_df.select("vector", "label", "is_validation")
        .mapInArrow(sum_partition, "line_no bigint, line array<double>")
        .groupBy("line_no")
        .agg(Summarizer.sum(array_to_vector("line")))
        .collect()
    )
    return np.array([row.toArray() for _, row in sorted(gram_rows)]).reshape(
        2, size, size
    )
