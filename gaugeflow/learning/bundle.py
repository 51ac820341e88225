"""A scaler, a logistic classifier and their feature lists, saved and applied as one bundle."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.names import quoted
from gaugeflow.functions.numbers import finite_sql, sigmoid
from gaugeflow.session import collect_bounded
from gaugeflow.sources import storage

logger = logging.getLogger(__name__)

MAX_FEATURES = 10_000
BUNDLE_COMPONENTS = ("scaler_features", "scaler", "model_features", "model")


@dataclass(frozen=True)
class ScalingParams:
    """Parameters for ``(x - center) / spread``, where a missing ``x`` is imputed with ``fill``."""

    center: float
    spread: float
    fill: float = 0.0


@dataclass(frozen=True)
class ModelBundle:
    """A feature scaler and the coefficients of a logistic regression model.

    The keys of ``scaler`` and ``weights`` are the two ordered feature lists. Features are resolved
    by column name. A model feature missing from the scaler is set to 0, even if it has a value.
    """

    scaler: dict[str, ScalingParams]
    weights: dict[str, float]
    intercept: float

    @classmethod
    def from_table(cls, model_df: DataFrame, intercept: float = -1.0) -> ModelBundle:
        """Load a table with one row per feature. ``intercept`` defaults to the served model's."""
        rows = collect_bounded(model_df, MAX_FEATURES, "the fault model")
        rows.sort(key=lambda row: row.feature_no)
        scaler = {
            row.feature: ScalingParams(row.center, row.spread)
            for row in rows
            if row.in_scaler
        }
        return cls(
            scaler, {row.feature: row.weight for row in rows if row.in_model}, intercept
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelBundle:
        """Load a bundle written by :meth:`save`."""
        missing = [
            name
            for name in BUNDLE_COMPONENTS
            if not storage.exists(spark, f"{folder}/{name}.json")
        ]
        if missing:
            raise FileNotFoundError(
                f"the bundle at {folder} lacks: {', '.join(missing)}"
            )
        scaler_features, scaler, model_features, model = (
            storage.read_json(spark, f"{folder}/{name}.json")
            for name in BUNDLE_COMPONENTS
        )
        return cls(
            dict(
                zip(
                    scaler_features,
                    [ScalingParams(**entry) for entry in scaler],
                    strict=True,
                )
            ),
            dict(zip(model_features, model["weights"], strict=True)),
            model["intercept"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the four bundle components as JSON files to a new folder."""
        components = (
            list(self.scaler),
            [asdict(params) for params in self.scaler.values()],
            list(self.weights),
            {"weights": list(self.weights.values()), "intercept": self.intercept},
        )
        for name, component in zip(BUNDLE_COMPONENTS, components):
            storage.write_json(spark, f"{folder}/{name}.json", component)

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        return [feature for feature in self.weights if feature in self.scaler]

    def model_input(self) -> Column:
        """Return the scaled features as an array in the model's feature order."""
        return scaled_vector(self.scaler, self.weights)

    def probability(self) -> Column:
        """Return the probability of class 1."""
        terms = [
            f"{w}D * {_scaled_feature_sql(self.scaler, name)}"
            for name, w in self.weights.items()
        ]
        return sigmoid(F.expr(" + ".join([f"{self.intercept}D", *terms])))

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", self.probability())


def scaled_vector(scaler: dict[str, ScalingParams], features: Iterable[str]) -> Column:
    """Return the scaled features as an array, using 0 for any that are not in the scaler."""
    elements = ", ".join(_scaled_feature_sql(scaler, feature) for feature in features)
    return F.expr(f"array({elements})").cast("array<double>")


def _scaled_feature_sql(scaler: dict[str, ScalingParams], feature: str) -> str:
    if feature not in scaler:
        return "0D"
    params = scaler[feature]
    imputed_sql = f"nvl({finite_sql(feature)}, {params.fill}D)"
    return f"(({imputed_sql} - {params.center}D) / {params.spread}D)"


@dataclass(frozen=True)
class LogisticFit:
    """Result of :func:`fit_bundle`. If either class is missing, the bundle predicts a constant."""

    bundle: ModelBundle
    has_both_classes: bool
    converged: bool


def fit_bundle(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    fill: float | None = None,
    penalty: float = 0.0005,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> LogisticFit:
    """Standardise ``features`` and fit a logistic regression model to the 0/1 ``label_col``.

    The fit minimises the mean log loss plus ``penalty`` times the sum of the squared weights (L2).
    Missing values are imputed with ``fill``, or with the feature's mean by default.
    """
    examples_df = df.select(
        *map(quoted, features), F.col(quoted(label_col)).alias("_label")
    )
    n_rows, n_positive, *feature_stats = examples_df.selectExpr(
        "count(*)",
        "count_if(_label = 1)",
        *[_feature_stats_sql(feature, fill) for feature in features],
    ).first()
    scaler = {
        feature: _scaling_from_stats(*stats, fill)
        for feature, stats in zip(features, feature_stats)
    }
    log_odds = math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5))
    bundle = ModelBundle(scaler, dict.fromkeys(features, 0.0), log_odds)
    if not 0 < n_positive < n_rows:
        logger.warning(
            "nothing was fitted: %s lacks a class in the %d rows", label_col, n_rows
        )
        return LogisticFit(bundle, has_both_classes=False, converged=False)

    model = LogisticRegression(
        labelCol="_label",
        regParam=2 * penalty,
        standardization=False,
        maxIter=max_iterations,
        tol=tolerance,
    ).fit(
        examples_df.select(
            "_label", array_to_vector(bundle.model_input()).alias("features")
        )
    )
    n_iterations = model.summary.totalIterations
    converged = n_iterations < max_iterations
    logger.log(
        logging.INFO if converged else logging.WARNING,
        "the fit for %s %s after %d iterations",
        label_col,
        "converged" if converged else "did not converge",
        n_iterations,
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticFit(
        replace(bundle, weights=weights, intercept=model.intercept), True, converged
    )


def _feature_stats_sql(feature: str, fill: float | None) -> str:
    x = finite_sql(feature) if fill is None else f"nvl({finite_sql(feature)}, {fill}D)"
    return f"array(avg({x}), stddev_pop({x}), nvl(min({x}), 0), nvl(max({x}), 0))"


def _scaling_from_stats(
    mean: float, stddev: float, min_value: float, max_value: float, fill: float | None
) -> ScalingParams:
    if min_value == max_value:
        # The mean may have rounding error, but a constant feature must scale to exactly 0.
        center, spread = min_value, 1.0
    elif math.isfinite(mean) and 0 < stddev < math.inf:
        center, spread = mean, stddev
    else:
        # Squaring these values overflows or underflows a double, so use max-abs scaling.
        center, spread = 0.0, max(-min_value, max_value)
    return ScalingParams(center, spread, center if fill is None else fill)
