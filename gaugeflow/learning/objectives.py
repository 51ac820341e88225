"""Binary classification metrics over a ``score`` and a 0/1 ``label``, overall or per group."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.skew import coalesce_for_aggregation, add_running_totals

OBJECTIVES = (
    "log_loss",
    "roc_area",
    "pr_area",
    "precision_at_recall",
    "recall_at_precision",
)
PROBABILITY_FLOOR = 1e-15

# Mann-Whitney form: for each negative, count the positives that score higher, with ties as half.
_ROC_AUC_SQL = (
    "try_divide(sum(negatives * (positives_so_far - positives / 2)),"
    " double(sum(positives)) * sum(negatives))"
)


@dataclass(frozen=True)
class Objective:
    """The metric a model search optimises. ``at`` is the minimum recall for
    ``precision_at_recall``, or the minimum precision for ``recall_at_precision``."""

    name: str
    at: float = 0.5

    def cost(self, value: float | None) -> float:
        """Convert a metric value to a cost, where lower is better."""
        if value is None:
            return math.inf
        return value if self.name in ("log_loss", "rmse") else -value


def log_loss_sql(probability: str) -> str:
    """Return SQL for a row's log loss, given the predicted ``probability`` of its true class."""
    return f"-ln(greatest({probability}, {PROBABILITY_FLOOR}D))"


def _cumulative_class_counts(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-score and cumulative class counts (highest first) without a global window."""
    counts_df = scored_df.groupBy(*group_cols, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    return add_running_totals(
        counts_df, group_cols, [F.desc("score")], ["positives", "negatives"]
    ).selectExpr(
        "*",
        "positives_so_far / (positives_so_far + negatives_so_far) AS precision_rate",
        "try_divide(positives_so_far, positives_total) AS recall_rate",
    )


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Return the ROC and precision-recall curves, with each distinct score as a threshold."""
    return _cumulative_class_counts(scored_df, []).selectExpr(
        "score AS threshold",
        "positives_so_far AS true_pos",
        "negatives_so_far AS false_pos",
        "precision_rate",
        "recall_rate",
        "try_divide(negatives_so_far, negatives_total) AS false_pos_rate",
    )


def binary_objectives(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    min_recall: float = 0.5,
    min_precision: float = 0.5,
) -> DataFrame:
    """Return the row count ``n`` and the five :data:`OBJECTIVES`, given class 1 probabilities.

    The metrics are null for groups that do not contain both classes.
    """
    loss_sql = (
        f"positives * {log_loss_sql('score')} + negatives * {log_loss_sql('1 - score')}"
    )
    metrics = {
        "log_loss": f"sum({loss_sql}) / sum(positives + negatives)",
        "roc_area": _ROC_AUC_SQL,
        "pr_area": "sum(precision_rate * positives) / sum(positives)",
        "precision_at_recall": f"max(if(recall_rate >= {min_recall}D, precision_rate, 0))",
        "recall_at_precision": f"max(if(precision_rate >= {min_precision}D, recall_rate, 0))",
    }
    has_both_classes = "sum(positives) > 0 AND sum(negatives) > 0"
    return (
        _cumulative_class_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("nvl(sum(positives + negatives), 0) AS n"),
            *[
                F.expr(f"if({has_both_classes}, {sql}, NULL) AS {name}")
                for name, sql in metrics.items()
            ],
        )
    )


def evaluate_decision_scores(scored_df: DataFrame, n_quantiles: int = 500) -> DataFrame:
    """Return the exact confusion matrix and approximate ROC AUC; a score above 0 predicts class 1.

    Runs in a single pass without a sort. Each class's score distribution is approximated by evenly
    spaced quantiles, which keeps the AUC within ``1.4 / n_quantiles`` of the exact value.
    """
    percentages = ", ".join(str((i + 0.5) / n_quantiles) for i in range(n_quantiles))
    quantiles_sql = f"percentile_approx(score, array({percentages}), {5 * n_quantiles})"
    concordance_sql = "aggregate(faulty, 0D, (n, f) -> aggregate(sound, n, (m, s) -> m + sign(f - s)))"
    return (
        coalesce_for_aggregation(scored_df)
        .selectExpr(
            "count_if(label = 1 AND score > 0) AS true_pos",
            "count_if(label = 0 AND score > 0) AS false_pos",
            "count_if(label = 0 AND score <= 0) AS true_neg",
            "count_if(label = 1 AND score <= 0) AS false_neg",
            f"{quantiles_sql} FILTER (WHERE label = 1) AS faulty",
            f"{quantiles_sql} FILTER (WHERE label = 0) AS sound",
        )
        .selectExpr(
            "* EXCEPT (faulty, sound)",
            f"(1 + {concordance_sql} / {n_quantiles**2}) / 2 AS roc_area",
        )
    )
