"""Jobs that train, evaluate and save models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import is_complete_vector
from gaugeflow.learning.early_stopping import train_stepwise
from gaugeflow.learning.kernel import KernelModel, fit_kernel_model
from gaugeflow.learning.objectives import Objective
from gaugeflow.learning.scoring import kernel_decision, with_decision
from gaugeflow.learning.search import SearchBudget, SearchResult, search
from gaugeflow.learning.splits import Fractions, assign_split
from gaugeflow.learning.tabular import NothingLearned, Problem, TrainingSet
from gaugeflow.operators.sensor_messages import WIDE_SCHEMA, get_sensor_names
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe
from gaugeflow.sources import storage

logger = logging.getLogger(__name__)

N_SENSORS = len(get_sensor_names(WIDE_SCHEMA))


def train_tabular(
    df: DataFrame,
    problem: Problem,
    models_folder: str,
    display_name: str,
    objective: Objective | None = None,
    budget: SearchBudget = SearchBudget(),
) -> SearchResult:
    """Search for the best model and save it as ``display_name`` with encodings, labels and report.

    Raises :class:`NothingLearned` if no model can be fitted to the data within the budget.
    Any existing model with that name is then left in place.
    """
    problem = problem.with_labels_of(df)
    return train_prepared(
        TrainingSet.prepare(df, problem), models_folder, display_name, objective, budget
    )


def train_prepared(
    training_set: TrainingSet,
    models_folder: str,
    display_name: str,
    objective: Objective | None = None,
    budget: SearchBudget = SearchBudget(),
) -> SearchResult:
    """Same as :func:`train_tabular`, but takes an already encoded training set."""
    result = search(training_set, objective, budget)
    if result.best is None:
        reason = (
            "the budget ended first"
            if training_set.is_learnable
            else "the target does not vary"
        )
        raise NothingLearned(f"no model was fitted for {display_name!r}: {reason}")
    spark = training_set.examples.sparkSession
    result.best.model.save(spark, models_folder, display_name, result.report())
    return result


def train_until_stalled(
    df: DataFrame,
    problem: Problem,
    models_folder: str,
    display_name: str,
    max_steps: int = 30,
) -> DataFrame:
    """Train a binary classifier with early stopping, save its best step and return the loss curve."""
    spark = df.sparkSession
    history = train_stepwise(TrainingSet.prepare(df, problem), max_steps)
    best_step = min(history, key=lambda step: step.cost)
    report = {
        "n_steps": len(history) - 1,
        "validation_value": best_step.validation_loss,
    }
    if best_step.model.fitted is None:
        logger.error(
            "no step improved on a constant, so nothing is saved as %r", display_name
        )
    else:
        best_step.model.save(spark, models_folder, display_name, report)
    return create_small_dataframe(
        spark,
        [
            (i, step.train_loss, step.validation_loss, step is best_step)
            for i, step in enumerate(history)
        ],
        "round_no int, train_loss double, validation_loss double, is_best boolean",
    )


def build_sensor_examples(inspections_df: DataFrame) -> DataFrame:
    """Return ``key, vector, label`` for inspections with a complete sensor vector and a 0/1 label."""
    has_all_sensors = is_complete_vector("sensors", N_SENSORS)
    valid_df = inspections_df.filter(F.expr("faulty IN (0, 1)") & has_all_sensors)
    return valid_df.selectExpr(
        "inspection_id AS key", "sensors AS vector", "faulty AS label"
    )


def train_kernel(
    examples_df: DataFrame, folder: str, fractions: Fractions = Fractions()
) -> DataFrame:
    """Fit a kernel model on the training split of :func:`build_sensor_examples` and save it.

    Returns ``key, split, label, decision, predicted``. The accuracy per split is logged and saved
    alongside the model.
    """
    spark = examples_df.sparkSession
    examples_df = examples_df.withColumn("split", assign_split("key", fractions))
    is_validation = F.col("split") == "validation"
    train_val_df = examples_df.filter("split <> 'test'").withColumn(
        "is_validation", is_validation
    )
    model = fit_kernel_model(train_val_df, N_SENSORS)
    model.save(spark, folder)

    predictions_df = with_decision(examples_df, kernel_decision("vector", model))
    predictions_df = checkpoint_dataframe(
        predictions_df.select("key", "split", "label", "decision", "predicted")
    )
    accuracy_by_split = dict(
        predictions_df.groupBy("split")
        .agg(F.expr("avg(int(predicted = label))"))
        .collect()
    )
    logger.info("accuracy of the kernel model: %s", accuracy_by_split)
    storage.write_json(spark, f"{folder}/accuracy.json", accuracy_by_split)
    return predictions_df


def train_kernel_for_serving(examples_df: DataFrame, folder: str) -> KernelModel:
    """Tune a kernel model on a holdout set, refit it on all examples and save it.

    ``examples_df`` is the output of :func:`build_sensor_examples`.
    """
    is_validation = assign_split("key", Fractions(0.8, 0.2, 0.0)) != "train"
    examples_df = examples_df.withColumn("is_validation", is_validation)
    model = fit_kernel_model(examples_df, N_SENSORS, refit_on_all=True)
    model.save(examples_df.sparkSession, folder)
    return model
