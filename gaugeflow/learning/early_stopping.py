"""Iterative training of a binary classifier with early stopping on the validation loss."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression

from gaugeflow.learning.objectives import Objective
from gaugeflow.learning.tabular import ML_COLUMNS, TabularModel, TrainingSet

# Clip probabilities away from 0 and 1 so that the IRLS working response stays bounded.
_MIN_WEIGHT = 1e-4


@dataclass(frozen=True)
class TrainingStep:
    """One point on the learning curve. A loss is None if its split is empty."""

    model: TabularModel
    train_loss: float | None
    validation_loss: float | None

    @property
    def cost(self) -> float:
        return math.inf if self.validation_loss is None else self.validation_loss


def train_stepwise(
    training_set: TrainingSet,
    max_steps: int = 30,
    patience: int = 3,
    min_delta: float = 0.001,
    reg_param: float = 0.01,
) -> list[TrainingStep]:
    """Train with early stopping and return the learning curve, starting at the constant baseline.

    Training stops after ``max_steps``, or once ``patience`` consecutive steps fail to improve the
    best validation loss by ``min_delta``. MLlib cannot pause a logistic regression fit, so each
    step is one Newton (IRLS) iteration, solved as weighted least squares in one distributed pass.
    """

    def evaluate_step(model: TabularModel) -> TrainingStep:
        losses = training_set.evaluate(
            model, Objective("log_loss"), ("train", "validation")
        )
        return TrainingStep(model, *losses)

    history = [evaluate_step(training_set.baseline)]
    stalled_steps = 0
    while len(history) <= max_steps and stalled_steps < patience:
        step = history[-1]
        if training_set.is_learnable:
            step = evaluate_step(_newton_step(training_set, step.model, reg_param))
        improvement = min(previous.cost for previous in history) - step.cost
        stalled_steps = 0 if improvement >= min_delta else stalled_steps + 1
        history.append(step)
    return history


def _newton_step(
    training_set: TrainingSet, model: TabularModel, reg_param: float
) -> TabularModel:
    weighted_df = (
        model.predict_encoded(training_set.examples.filter("split = 'train'"))
        .selectExpr(
            "*",
            f"least(greatest(prediction[1], {_MIN_WEIGHT}), {1 - _MIN_WEIGHT}) AS p",
        )
        .selectExpr("*", "p * (1 - p) AS _weight")
        .selectExpr(
            "_features", "_weight", "ln(p / (1 - p)) + (_label - p) / _weight AS _label"
        )
    )
    solver = LinearRegression(**ML_COLUMNS, weightCol="_weight", regParam=reg_param)
    return training_set.model(solver.fit(weighted_df))
