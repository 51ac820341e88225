"""Quality filtering: hard limits, then an isolation forest (Liu et al., 2008) on text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import matrix
from gaugeflow.llm.fitting import hash_uniform, sampling_threshold, with_labels
from gaugeflow.llm.statistics import statistics_to_vector, text_statistics
from gaugeflow.session import checkpoint_dataframe

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Document length is excluded: long documents are outliers, but not low quality.
RULE_STATISTICS = (
    "mean_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "punctuation_share",
    "top_mark_share",
    "odd_word_share",
    "capitals_word_share",
    "top_word_share",
    "stutter_share",
    "repeat_word_share",
    "word_variety",
)
_SCORE_STEPS = 1000
# Minimum feature scale, so a near-constant feature cannot flag one stray symbol as an anomaly.
_MIN_UNIT = 0.01
# Batch size for traversing all trees at once; larger batches would not fit in the CPU cache.
_ROWS_PER_TRAVERSAL = 32


@dataclass(frozen=True)
class IsolationForest:
    """Full binary trees, one per array row, where node ``i`` has children ``2i`` and ``2i + 1``.

    Features are scaled by ``unit``. ``low`` and ``high`` define the bounding box of each node's
    samples. The split feature is chosen with probability proportional to its range in that box, so
    wider features are split more often (Guha et al., 2016).
    """

    unit: np.ndarray
    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    n_splits: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, rows: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree by randomly splitting a subsample of ``rows`` to isolate its samples."""
        rng = np.random.default_rng(seed)
        rows = rows if len(rows) else np.zeros((1, rows.shape[1]))
        scale = np.maximum(rows.std(0), _MIN_UNIT)
        sample_size = min(rows_per_tree, len(rows))
        n_leaves = 1 << math.ceil(math.log2(max(sample_size, 2)))
        shape = (n_trees, 2 * n_leaves)
        low, high = np.zeros((2, *shape, len(scale)), np.float32)
        # Unsplit nodes route all rows left, to padding nodes that add nothing to the path length.
        feature = np.zeros(shape, np.int64)
        cut = np.full(shape, np.inf)
        n_splits = np.zeros(shape)
        for tree in range(n_trees):
            stack = [
                (1, rows[rng.choice(len(rows), sample_size, replace=False)] / scale)
            ]
            while stack:
                node, node_rows = stack.pop()
                idx, ranges = (tree, node), np.ptp(node_rows, 0)
                low[idx], high[idx] = node_rows.min(0), node_rows.max(0)
                if node >= n_leaves or not ranges.any():
                    n_splits[idx] = _average_path_length(len(node_rows))
                    continue
                feature[idx], n_splits[idx] = (
                    rng.choice(len(ranges), p=ranges / ranges.sum()),
                    1,
                )
                values = node_rows[:, feature[idx]]
                cut[idx] = rng.uniform(
                    values.min(), np.nextafter(values.max(), -np.inf)
                )
                is_right = values > cut[idx]
                stack += [
                    (2 * node, node_rows[~is_right]),
                    (2 * node + 1, node_rows[is_right]),
                ]
        return cls(
            scale,
            low,
            high,
            feature,
            cut,
            n_splits,
            _average_path_length(max(sample_size, 2)),
        )

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 for average paths, higher for shorter ones."""
        scaled = (rows / self.unit).astype(np.float32)
        batches = np.array_split(scaled, 1 + len(rows) // _ROWS_PER_TRAVERSAL)
        return 2 ** (
            -np.concatenate([*map(self._path_lengths, batches)]) / self.usual_length
        )

    def _path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's mean path length across all trees.

        A row outside a node's bounding box would have expanded it, and a split in the added region
        would have isolated the row at that node. The rest of the path is therefore weighted by the
        probability that the split misses that region. Without this correction, an extreme outlier
        would score like the outermost training sample.
        """
        n_trees, n_nodes, n_features = self.low.shape
        low = self.low.reshape(-1, n_features)
        high = self.high.reshape(-1, n_features)
        points = np.repeat(rows, n_trees, 0)
        ones = np.ones(n_features, np.float32)
        point_offsets = n_features * np.arange(len(points))
        tree_offsets = np.tile(n_nodes * np.arange(n_trees), len(rows))
        node, path_length, survival_prob = 1, 0.0, 1.0
        for _ in range(n_nodes.bit_length() - 1):
            idx = tree_offsets + node
            path_length += survival_prob * self.n_splits.take(idx)
            lows, highs = low.take(idx, 0), high.take(idx, 0)
            box_size = (highs - lows) @ ones
            expanded_size = (
                np.maximum(highs, points, highs) - np.minimum(lows, points, lows)
            ) @ ones
            survival_prob *= box_size / np.maximum(
                expanded_size, np.finfo(np.float32).tiny
            )
            node = 2 * node + (
                points.take(point_offsets + self.feature.take(idx)) > self.cut.take(idx)
            )
        return path_length.reshape(-1, n_trees).mean(1)


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the maximum anomaly score allowed for a document."""

    forest: IsolationForest
    max_anomaly: float

    def keeps(self, statistics: Column) -> Column:
        """Return whether :func:`text_statistics` pass the hard limits and the anomaly threshold."""

        # Taking the whole struct lets this UDF run in the Python worker that computed the
        # statistics, avoiding a second worker.
        def evaluate_rules(stats_batch: pa.Array) -> pa.Array:
            stats_pdf = pa.Table.from_struct_array(stats_batch).to_pandas()
            scores = self.forest.anomaly(stats_pdf[list(RULE_STATISTICS)].to_numpy())
            return pa.array(self.accepts(stats_pdf, scores))

        return F.arrow_udf(evaluate_rules, "boolean")(statistics)

    def accepts(
        self, statistics: Column | pd.DataFrame, score: Column | np.ndarray
    ) -> Column | pd.Series:
        """Apply the same checks as :meth:`keeps` using a precomputed :func:`anomaly` score."""
        return ~violates_hard_limits(statistics) & (score <= self.max_anomaly)


def violates_hard_limits(statistics: Column | pd.DataFrame) -> Column | pd.Series:
    """Return whether a text is too short (including null or empty) or too repetitive."""
    n_words = statistics["n_words"]
    n_repeated = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def anomaly(forest: IsolationForest, statistics: Column) -> Column:
    """Compute the forest's anomaly score for a :func:`text_statistics` column."""

    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(matrix(vectors, len(RULE_STATISTICS))))

    return F.arrow_udf(score_batch, "double")(
        statistics_to_vector(statistics, RULE_STATISTICS)
    )


def fit_quality_rules(
    examples: DataFrame, n_trees: int = 200, rows_per_tree: int = 256, seed: int = 0
) -> QualityRules:
    """Fit the rules on ``doc_id, statistics, label`` rows, where label 1 is good and 0 is bad.

    The forest is trained on a hash-based sample of at most ``n_trees * rows_per_tree`` positive
    examples. Negatives are excluded because common junk would otherwise look like inliers. The
    threshold is then calibrated to minimize misclassifications over all rows within the hard
    limits. With fewer than two positive examples, the forest rejects nothing.
    """
    statistics = F.col("statistics")
    examples = checkpoint_dataframe(examples.where(~violates_hard_limits(statistics)))
    positives = examples.where("label = 1")
    max_samples = n_trees * rows_per_tree
    sample = (
        positives.select(
            hash_uniform("doc_id", statistics),
            statistics_to_vector(statistics, RULE_STATISTICS),
        )
        .toDF("lot", "vector")
        .where(F.col("lot") < sampling_threshold(max_samples, positives.count()))
        .distinct()
        .orderBy("lot")
        .limit(max_samples)
        .toArrow()
    )
    rows = matrix(sample["vector"].combine_chunks(), len(RULE_STATISTICS))
    forest = IsolationForest.grow(rows, n_trees, rows_per_tree, seed)
    return QualityRules(
        forest, _find_best_threshold(forest, examples) if len(rows) > 1 else 1.0
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Fit the rules on the labeled ``doc_id, text`` rows and return all documents that pass.

    All columns are preserved, and duplicate rows are kept or dropped together. Null and empty texts
    are dropped. Only statistics are shuffled: recomputing them is cheaper than shuffling the text.
    """
    stats_df = documents.select("doc_id", text_statistics("text").alias("statistics"))
    rules = fit_quality_rules(with_labels(stats_df, labels, label_col))
    return documents.where(rules.keeps(text_statistics("text")))


def _find_best_threshold(forest: IsolationForest, examples: DataFrame) -> float:
    score_bin = F.ceil(anomaly(forest, F.col("statistics")) * _SCORE_STEPS).alias(
        "step"
    )
    counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for label, bin_idx, n in (
        examples.select("label", score_bin).groupBy("label", "step").count().collect()
    ):
        counts[int(label), bin_idx] = n
    false_positives, true_positives = counts.cumsum(1)
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    # Scores saturate far from the training data, so the midpoint of a gap in feature space scores
    # above the midpoint of the tied thresholds.
    return float(best_bins[3 * len(best_bins) // 4] / _SCORE_STEPS)


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1, 0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows
