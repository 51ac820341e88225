"""Model families and candidate generation for hyperparameter search."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, count

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from gaugeflow.learning.forest import ForestEstimator
from gaugeflow.learning.tabular import CLASSIFIER_COLUMNS, ML_COLUMNS, TrainingSet

# Linear models stop when the training loss converges; boosting stops early on validation loss.
_MODEL_FAMILIES = {
    "linear": (LogisticRegression, LinearRegression, {"maxIter": 100, "tol": 1e-4}),
    "forest": (
        RandomForestClassifier,
        RandomForestRegressor,
        {"seed": 1, "minInstancesPerNode": 5, "featureSubsetStrategy": "onethird"},
    ),
    "boosting": (
        GBTClassifier,
        GBTRegressor,
        {
            "seed": 1,
            "minInstancesPerNode": 20,
            "validationIndicatorCol": "_is_validation",
        },
    ),
}
# The (min, max) search range of each hyperparameter. Values are sampled on a log scale.
_PARAM_RANGES = {
    "linear": {"regParam": (1e-5, 1.0), "elasticNetParam": (0.01, 1.0)},
    "forest": {
        "numTrees": (10, 300),
        "maxDepth": (3, 16),
        "subsamplingRate": (0.3, 1.0),
    },
    "boosting": {"maxIter": (10, 300), "maxDepth": (2, 8), "stepSize": (0.02, 0.5)},
}
_MUTATION_SCALE = 0.5
# MLlib trains a forest within seconds as long as rows * trees * depth is within this limit.
_SMALL_FOREST_LIMIT = 5_000_000


@dataclass(frozen=True)
class Candidate:
    """A model family (``linear``, ``forest`` or ``boosting``) with its MLlib hyperparameters."""

    family: str
    settings: dict

    @property
    def settings_text(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.settings.items())

    @property
    def name(self) -> str:
        return f"{self.family}({self.settings_text})"

    def estimator(self, task: str) -> Estimator:
        classifier_cls, regressor_cls, fixed_params = _MODEL_FAMILIES[self.family]
        estimator = regressor_cls() if task == "regression" else classifier_cls()
        for name, value in {
            **ML_COLUMNS,
            **CLASSIFIER_COLUMNS,
            **fixed_params,
            **self.settings,
        }.items():
            if name in self.settings or estimator.hasParam(name):
                estimator.set(estimator.getParam(name), value)
        return estimator

    def estimator_for(self, training_set: TrainingSet) -> Estimator | ForestEstimator:
        """Like :meth:`estimator`, but large forests use an equivalent :class:`ForestEstimator`."""
        estimator = self.estimator(training_set.baseline.task)
        if (
            self.family != "forest"
            or not self.settings.keys() <= _PARAM_RANGES["forest"].keys()
        ):
            return estimator
        forest = ForestEstimator(
            n_classes=len(training_set.baseline.classes),
            n_trees=estimator.getNumTrees(),
            max_depth=estimator.getMaxDepth(),
            draws_per_row=estimator.getSubsamplingRate(),
            min_leaf_rows=estimator.getMinInstancesPerNode(),
            seed=estimator.getSeed(),
        )
        is_small = (
            training_set.n_train * forest.n_trees * forest.max_depth
            <= _SMALL_FOREST_LIMIT
        )
        return estimator if is_small else forest


# The first candidates a search tries, in order of increasing training cost.
INITIAL_CANDIDATES = (
    Candidate("linear", {"regParam": 0.001}),
    Candidate("linear", {"regParam": 0.03}),
    Candidate("forest", {"numTrees": 16, "maxDepth": 6}),
    Candidate("linear", {"regParam": 0.003, "elasticNetParam": 1.0}),
    Candidate("forest", {"numTrees": 30, "maxDepth": 8}),
    Candidate("boosting", {"maxIter": 20, "maxDepth": 3, "stepSize": 0.3}),
)


def generate_candidates(
    task: str, leader: Callable[[], Candidate | None], seed: int = 0
) -> Iterator[Candidate]:
    """Yield the initial candidates, followed by an infinite sequence of unique mutations.

    Mutations alternate between the current best candidate, returned by ``leader``, and a random
    initial candidate. A mutation that becomes the best is mutated in turn, so models keep growing
    only while the score improves.
    """
    rng = random.Random(seed)
    initial_candidates = [
        c for c in INITIAL_CANDIDATES if (c.family, task) != ("boosting", "multiclass")
    ]
    parents = (
        (leader() if i % 2 == 0 else None) or rng.choice(initial_candidates)
        for i in count()
    )
    seen_names = set()
    for candidate in chain(
        initial_candidates, (_mutate_candidate(parent, rng) for parent in parents)
    ):
        if candidate.name not in seen_names:
            seen_names.add(candidate.name)
            yield candidate


def _mutate_candidate(parent: Candidate, rng: random.Random) -> Candidate:
    settings = {}
    for name, (low, high) in _PARAM_RANGES[parent.family].items():
        base_value = parent.settings.get(name) or low * (high / low) ** rng.random()
        value = min(
            max(base_value * math.exp(rng.gauss(0, _MUTATION_SCALE)), low), high
        )
        settings[name] = round(value) if isinstance(low, int) else float(f"{value:.6g}")
    return Candidate(parent.family, settings)
