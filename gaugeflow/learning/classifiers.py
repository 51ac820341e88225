"""The classifier interface for diagnosis jobs, and a wrapper pairing a saved scaler with any model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.learning.bundle import MAX_FEATURES, ScalingParams, scaled_vector
from gaugeflow.learning.scoring import PredictFn, UserModel, user_model_score
from gaugeflow.session import collect_bounded
from gaugeflow.sources import storage

# Name of the file in a model folder that holds the ordered feature list.
FEATURE_LIST_FILE = "model_features.json"


class Classifier(Protocol):
    """A model that adds the ``probability`` of class 1 to a DataFrame with the ``inputs`` columns."""

    @property
    def inputs(self) -> list[str]: ...

    def with_probability(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class ScaledClassifier:
    """A classifier that scales its features before scoring.

    A feature missing from the scaler is passed to the model as 0, even if it has a value.
    """

    scaler: dict[str, ScalingParams]
    features: Sequence[str]
    model: UserModel | PipelineModel

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        scaler_folder: str,
        model_folder: str,
        load_fn: Callable[[str], PredictFn] | None = None,
    ) -> ScaledClassifier:
        """Load a scaler table, a model and the model's :data:`FEATURE_LIST_FILE`.

        ``load_fn`` takes the URI of ``model_folder`` and returns a function that maps a feature
        matrix to probabilities. It is called lazily on executors, once they have rows to score. If
        omitted, the folder must hold an MLlib pipeline that maps ``features`` to ``probability``.
        """
        features = storage.read_json(spark, f"{model_folder}/{FEATURE_LIST_FILE}")
        model_uri = storage.get_full_uri(spark, model_folder)
        model = (
            UserModel(model_uri, load_fn)
            if load_fn
            else PipelineModel.load(model_folder)
        )
        return cls(load_scaler(spark, scaler_folder), features, model)

    @property
    def inputs(self) -> list[str]:
        return [feature for feature in self.features if feature in self.scaler]

    def with_probability(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumn(
            "features", scaled_vector(self.scaler, self.features)
        )
        if isinstance(self.model, UserModel):
            loader_args = self.model.location, self.model.load
            probability = user_model_score("features", len(self.features), *loader_args)
        else:
            features_df = features_df.withColumn(
                "features", array_to_vector("features")
            )
            features_df = self.model.transform(features_df)
            probability = vector_to_array("probability")[1]
        return features_df.select(*df.columns, probability.alias("probability"))


def load_scaler(spark: SparkSession, folder: str) -> dict[str, ScalingParams]:
    """Load a scaler table of ``feature, center, spread``. Robust scalers use ``q50`` as the centre."""
    scaler_df = spark.read.parquet(folder)
    center_col = "center" if "center" in scaler_df.columns else "q50"
    rows = collect_bounded(
        scaler_df.select("feature", center_col, "spread"), MAX_FEATURES, "the scaler"
    )
    return {feature: ScalingParams(center, spread) for feature, center, spread in rows}
