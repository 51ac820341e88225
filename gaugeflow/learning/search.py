"""Search over model families and hyperparameters within a compute budget."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.learning.candidates import Candidate, generate_candidates
from gaugeflow.learning.objectives import OBJECTIVES, Objective, binary_objectives
from gaugeflow.learning.tabular import (
    TASK_OBJECTIVES,
    TabularModel,
    TrainingSet,
    to_binary_scores,
)
from gaugeflow.session import create_small_dataframe

logger = logging.getLogger(__name__)

# Number of candidates fitted concurrently.
TRIALS_PER_BATCH = 3


@dataclass(frozen=True)
class SearchBudget:
    """The compute budget for a search. One node is ``cores_per_node`` cluster cores.

    With ``stop_early``, the search also stops once the last ``patience`` trials all fail to improve
    on the previous best by ``min_gain``. For regression, ``min_gain`` is relative to that best.
    """

    node_hours: float = 8.0
    cores_per_node: int = 8
    stop_early: bool = True
    patience: int = 8
    min_gain: float = 0.001

    def nodes(self, spark: SparkSession) -> float:
        return spark.sparkContext.defaultParallelism / self.cores_per_node

    def is_plateau(self, costs: Sequence[float], is_relative: bool = False) -> bool:
        if not self.stop_early or len(costs) <= self.patience:
            return False
        previous_best = min(costs[: -self.patience])
        gain = previous_best - min(costs[-self.patience :])
        return not (
            gain > 0 and gain >= self.min_gain * (previous_best if is_relative else 1)
        )


# For routine retraining, where marginal gains do not justify a long search.
FAST_STOP_BUDGET = SearchBudget(patience=2, min_gain=0.005)


@dataclass(frozen=True)
class Trial:
    """A fitted candidate with its validation and test metrics."""

    candidate: Candidate
    model: TabularModel
    validation_value: float | None
    test_value: float | None


@dataclass(frozen=True)
class SearchResult:
    """The outcome of a model search.

    ``stop_reason`` is ``budget``, ``plateau`` or ``nothing_to_learn``. ``best`` is None if no trial
    completed.
    """

    objective: Objective
    trials: list[Trial]
    best: Trial | None
    stop_reason: str
    node_hours: float

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial. The test metric is reported only for the best trial."""
        rows = [
            (
                trial_no,
                trial.candidate.family,
                trial.candidate.settings_text,
                trial.validation_value,
            )
            + (trial.test_value if trial is self.best else None, trial is self.best)
            + (self.stop_reason,)
            for trial_no, trial in enumerate(self.trials, start=1)
        ]
        schema = (
            "trial_no int, family string, settings string, validation_value double, "
            "test_value double, is_best boolean, stop_reason string"
        )
        return create_small_dataframe(spark, rows, schema)

    def report(self) -> dict:
        """Summarise the search for logging and for the saved model's metadata."""
        return {
            "objective": self.objective.name,
            "candidate": self.best and self.best.candidate.name,
            "validation_value": self.best and self.best.validation_value,
            "test_value": self.best and self.best.test_value,
            "n_trials": len(self.trials),
            "stop_reason": self.stop_reason,
            "node_hours": self.node_hours,
        }


def search(
    training_set: TrainingSet,
    objective: Objective | None = None,
    budget: SearchBudget = SearchBudget(),
    candidates: Iterator[Candidate] | None = None,
) -> SearchResult:
    """Fit successive candidates on the training split and select the best on the validation split.

    Test metrics are reported but never used for selection. Fits that exceed the budget are
    cancelled. ``candidates`` overrides the default generator and must also be infinite.
    """
    task = training_set.baseline.task
    objective = objective or Objective(TASK_OBJECTIVES[task][0])
    if objective.name not in TASK_OBJECTIVES[task]:
        raise ValueError(
            f"a {task} task is optimised for one of {TASK_OBJECTIVES[task]}"
        )
    trials: list[Trial] = []

    def trial_cost(trial: Trial) -> float:
        return objective.cost(trial.validation_value)

    def get_best_candidate() -> Candidate | None:
        return min(trials, key=trial_cost).candidate if trials else None

    candidates = candidates or generate_candidates(task, get_best_candidate)
    n_nodes = budget.nodes(training_set.examples.sparkSession)
    start_time = time.monotonic()
    deadline = start_time + 3600 * budget.node_hours / n_nodes
    stop_reason = None if training_set.is_learnable else "nothing_to_learn"
    while not stop_reason:
        batch = [next(candidates) for _ in range(TRIALS_PER_BATCH)]
        trials += _run_wave(training_set, objective, batch, deadline)
        if time.monotonic() >= deadline:
            stop_reason = "budget"
        elif budget.is_plateau(
            list(map(trial_cost, trials)), is_relative=task == "regression"
        ):
            stop_reason = "plateau"

    node_hours = n_nodes * (time.monotonic() - start_time) / 3600
    best_trial = min(trials, key=trial_cost, default=None)
    result = SearchResult(objective, trials, best_trial, stop_reason, node_hours)
    logger.info("model search finished: %s", result.report())
    return result


def _run_wave(
    training_set: TrainingSet,
    objective: Objective,
    candidates: Sequence[Candidate],
    deadline: float,
) -> list[Trial]:
    """Fit and evaluate candidates concurrently; return the trials that finish by the deadline."""
    spark = training_set.examples.sparkSession
    job_tag = f"model-search-{uuid.uuid4().hex}"

    def run_trial(candidate: Candidate) -> Trial:
        spark.sparkContext.addJobTag(job_tag)
        df = training_set.examples.selectExpr(
            "*", "split = 'validation' AS _is_validation"
        )
        uses_early_stopping = candidate.family == "boosting"
        df = df.filter("split <> 'test'" if uses_early_stopping else "split = 'train'")
        model = training_set.model(candidate.estimator_for(training_set).fit(df))
        return Trial(candidate, model, *training_set.evaluate(model, objective))

    if time.monotonic() >= deadline:
        return []
    with ThreadPoolExecutor(len(candidates)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), c)
            for c in candidates
        ]
        completed, pending = wait(futures, timeout=deadline - time.monotonic())
        while pending:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=0.05).not_done
    return [future.result() for future in futures if future in completed]


def compare_on_objectives(
    training_set: TrainingSet, models: Mapping[str, TabularModel]
) -> DataFrame:
    """Evaluate binary classifiers on all five objectives and flag the best model for each."""
    holdout_df = training_set.examples.filter("split <> 'train'")
    scored_dfs = [
        to_binary_scores(model.predict_encoded(holdout_df)).withColumn(
            "candidate", F.lit(name)
        )
        for name, model in models.items()
    ]
    metrics_df = (
        binary_objectives(
            reduce(DataFrame.unionByName, scored_dfs), ["candidate", "split"]
        )
        .unpivot(["candidate", "split"], list(OBJECTIVES), "objective", "value")
        .groupBy("objective", "candidate")
        .agg(
            F.expr(
                "max(value) FILTER (WHERE split = 'validation') AS validation_value"
            ),
            F.expr("max(value) FILTER (WHERE split = 'test') AS test_value"),
        )
    )
    cost_sql = "if(objective = 'log_loss', validation_value, -validation_value)"
    rank_sql = f"row_number() OVER (PARTITION BY objective ORDER BY {cost_sql} NULLS LAST, candidate)"
    return metrics_df.selectExpr("*", f"{rank_sql} = 1 AS is_chosen")
