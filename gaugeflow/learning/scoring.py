"""Score feature vectors and binary messages with any model that returns one value per row."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Iterator, Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.avro import AvroSchema
from gaugeflow.functions.numbers import is_complete_vector
from gaugeflow.learning.kernel import KernelModel, as_matrix
from gaugeflow.operators.columns import evaluate_once
from gaugeflow.operators.sensor_messages import WIDE_SCHEMA, decode_matrix

PredictFn = Callable[[np.ndarray], np.ndarray]


class VectorModel(Protocol):
    """A model that maps a feature matrix to one score per row."""

    def decide(self, vectors: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class UserModel:
    """A user-supplied model. Each task calls ``load(location)`` lazily, on first use."""

    location: str
    load: Callable[[str], PredictFn]

    @cached_property
    def decide(self) -> PredictFn:
        return self.load(self.location)


def user_model_score(
    vector_col: str,
    n_features: int,
    model_path: str,
    loader: Callable[[str], PredictFn],
) -> Column:
    """Score an array column with the model returned by ``loader(model_path)``.

    The loader runs on the executors, once per task and only if the task has a row to score.
    Arrays with the wrong length or missing values yield null and are never passed to the model.
    """
    return _score_vectors(vector_col, n_features, partial(loader, model_path))


def kernel_decision(vector_col: str, model: KernelModel) -> Column:
    """Return a kernel model's decision value for an array column, or null for incomplete arrays."""
    return _score_vectors(vector_col, model.n_features, lambda: model.decide)


def _score_vectors(
    vector_col: str, n_features: int, get_model: Callable[[], PredictFn]
) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = None
        for vectors in batches:
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
            predictions = []
            if valid_mask.any():
                predict = get_model() if predict is None else predict
                predictions = predict(as_matrix(vectors, n_features))
            yield _scatter_predictions(predictions, valid_mask)

    return score(F.when(is_complete_vector(vector_col, n_features), F.col(vector_col)))


def with_decision(df: DataFrame, decision: Column) -> DataFrame:
    """Add ``decision`` and ``predicted``, which is 1 if the decision value is above 0."""
    return evaluate_once(df, decision=decision).selectExpr(
        "*", "int(decision > 0) AS predicted"
    )


def score_messages(
    messages: DataFrame,
    models: Mapping[str, VectorModel],
    schema: AvroSchema = WIDE_SCHEMA,
) -> DataFrame:
    """Add ``status``, ``id``, ``ts`` and one score column per model to batch or streaming messages.

    The status is ``ok``, ``invalid`` (the payload does not match the schema) or ``incomplete`` (a
    sensor value is missing). Decoding and scoring share one Arrow UDF, so vectors stay in NumPy.
    """

    @F.arrow_udf(
        "id int, ts int, is_complete boolean, "
        + ", ".join(f"{n} double" for n in models)
    )
    def decode_and_score(payloads: pa.Array) -> pa.Array:
        records, matrix = decode_matrix(payloads, schema)
        valid_mask = np.isfinite(matrix).all(axis=1)
        vectors = matrix[valid_mask]
        predictions = [
            model.decide(vectors) if len(vectors) else [] for model in models.values()
        ]
        scores = [_scatter_predictions(values, valid_mask) for values in predictions]
        return pa.StructArray.from_arrays(
            [records.field("id"), records.field("ts"), pa.array(valid_mask), *scores],
            ["id", "ts", "is_complete", *models],
            mask=records.is_null(),
        )

    return evaluate_once(messages, scored=decode_and_score("payload")).selectExpr(
        *messages.columns,
        "if(scored IS NULL, 'invalid', if(scored.is_complete, 'ok', 'incomplete')) AS status",
        *[f"scored.{name}" for name in ("id", "ts", *models)],
    )


def _scatter_predictions(predictions: ArrayLike, valid_mask: np.ndarray) -> pa.Array:
    values = np.zeros(len(valid_mask))
    values[valid_mask] = np.reshape(predictions, valid_mask.sum())
    return pa.array(values, mask=~valid_mask)
