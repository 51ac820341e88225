"""Calibrated quality classifier: ridge regression on random Fourier features of text statistics.

The features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training only needs
fixed-size aggregates, computed over all labeled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import matrix
from gaugeflow.llm.fitting import coalesce_small_partitions, sum_matrices
from gaugeflow.llm.statistics import RATIO_FIELDS, statistics_to_vector
from gaugeflow.session import checkpoint_dataframe

# Clip z-scores to this bound so that outliers score like the nearest training examples.
_MAX_DEVIATIONS = 6.0
_CALIBRATION_STEPS = 1000
_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose dot products approximate a Gaussian kernel."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def of(self, vectors: pa.Array) -> np.ndarray:
        """Transform each vector into a row of cosine and sine features."""
        z_scores = (matrix(vectors, len(self.center)) - self.center) / self.spread
        phases = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge regression weights and an isotonic calibration curve from scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return P(label = 1) for a :func:`text_statistics` column, or 0 for text with no words."""

        def predict_proba(vectors: pa.Array) -> pa.Array:
            raw_scores = self.features.of(vectors) @ self.weights
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        score = F.arrow_udf(predict_proba, "double")(_build_feature_vector(statistics))
        return F.when(statistics["n_words"] > 0, score).otherwise(0.0)


def fit_quality_classifier(
    examples: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 5.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on all ``statistics, label`` rows, where label 1 is good and 0 is bad.

    ``bandwidth`` is the kernel width in standard deviations. Calibration uses leave-one-out scores,
    so no holdout set is needed. Rows are not deduplicated, and tied scores map to the same
    probability. If the examples contain only one class, every text with words gets that label as
    its score; with no examples, the score is 0.5. Other columns are ignored.
    """
    examples = checkpoint_dataframe(
        examples.select(
            _build_feature_vector(F.col("statistics")).alias("vector"),
            F.expr("double(label)"),
        )
    )
    examples = coalesce_small_partitions(examples, examples.count() // _ROWS_PER_TASK)
    frequencies = np.random.default_rng(seed).normal(
        size=(len(RATIO_FIELDS), n_frequencies)
    )
    feature_map = FourierFeatures(
        *_compute_center_and_scale(examples), frequencies / bandwidth
    )
    n_features = 2 * n_frequencies

    def compute_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            features = feature_map.of(batch["vector"])
            yield features.T @ np.column_stack([features, batch["label"].to_numpy()])

    sums = sum_matrices(
        examples, compute_normal_equations, (n_features, n_features + 1)
    )
    inverse = np.linalg.inv(sums[:, :n_features] + ridge * np.eye(n_features))
    weights = inverse @ sums[:, n_features]

    @F.arrow_udf("double")
    def leave_one_out_score(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map.of(vectors)
        leverage = ((features @ inverse) * features).sum(1)
        scores = (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(scores.clip(0, 1))

    calibration_bins = (
        examples.select(leave_one_out_score("vector", "label").alias("score"), "label")
        .groupBy(
            (F.round(F.col("score") * _CALIBRATION_STEPS) / _CALIBRATION_STEPS).alias(
                "step"
            )
        )
        .agg(F.avg("label"), F.count("*"))
        .collect()
    )
    scores, positive_rates, counts = np.array(
        sorted(calibration_bins) or [(0.5, 0.5, 1)]
    ).T
    return QualityClassifier(
        feature_map, weights, scores, isotonic_regression(positive_rates, counts)
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``values`` with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        total, length = value * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            prev_total, prev_weight, prev_length = pools.pop()
            total, weight, length = (
                total + prev_total,
                weight + prev_weight,
                length + prev_length,
            )
        pools.append((total, weight, length))
    return np.concatenate(
        [np.full(length, total / weight) for total, weight, length in pools]
    )


def _build_feature_vector(statistics: Column) -> Column:
    """Square-root the ratios to reduce skew: they are near zero in prose and large in junk text."""
    return F.transform(statistics_to_vector(statistics, RATIO_FIELDS), F.sqrt)


def _compute_center_and_scale(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    center = np.zeros(len(RATIO_FIELDS))
    scale = np.ones(len(RATIO_FIELDS))
    by_feature = examples.select(F.posexplode("vector")).groupBy("pos")
    for i, mean, stddev in by_feature.agg(F.avg("col"), F.stddev_pop("col")).collect():
        center[i], scale[i] = mean, max(stddev, 0.01)
    return center, scale
