"""Problem specifications, encoded training sets and fitted models for tabular learning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Model, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.names import clean_name, quoted
from gaugeflow.functions.numbers import finite_sql, sigmoid
from gaugeflow.learning.categories import N_FOLDS
from gaugeflow.learning.encoding import ENCODINGS_BY_KIND, TableEncoder
from gaugeflow.learning.forest import Forest
from gaugeflow.learning.objectives import (
    OBJECTIVES,
    Objective,
    binary_objectives,
    log_loss_sql,
)
from gaugeflow.learning.splits import Fractions, assign_labelled_split
from gaugeflow.operators.columns import evaluate_once
from gaugeflow.session import checkpoint_dataframe, collect_bounded
from gaugeflow.sources import storage
from gaugeflow.sources.versions import VersionedFolder

# Supported objectives for each task. The first one is the default.
TASK_OBJECTIVES = {
    "binary": OBJECTIVES,
    "multiclass": ("log_loss",),
    "regression": ("rmse",),
}
MAX_CLASSES = 1000

# Prefix MLlib's columns to avoid name collisions with the dataset's columns.
ML_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
}
CLASSIFIER_COLUMNS = {
    "rawPredictionCol": "_margins",
    "probabilityCol": "_probabilities",
}

_ERROR_METRIC_SQL = {
    "rmse": "sqrt(avg(pow(prediction - _label, 2)))",
    "log_loss": f"avg({log_loss_sql('prediction[int(_label)]')})",
}


class NothingLearned(RuntimeError):
    """Training produced no model. Any model previously saved under the name remains current."""


@dataclass(frozen=True)
class Problem:
    """A supervised problem: predict ``target`` from ``inputs``, splitting rows by ``key``.

    A binary target is either 0/1 or one of the two ``labels``, the second being the positive class.
    ``kinds`` overrides an input's inferred kind with ``number``, ``time`` or ``category``.
    """

    key: str
    target: str
    inputs: Sequence[str]
    task: str = "binary"
    fractions: Fractions = Fractions()
    labels: Sequence[str] | None = None
    kinds: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.task not in TASK_OBJECTIVES:
            raise ValueError(
                f"the task must be one of {list(TASK_OBJECTIVES)}, not {self.task!r}"
            )
        if self.target in self.inputs:
            raise ValueError(f"the target {self.target} is among the inputs")
        if set(self.kinds) - set(self.inputs) or set(self.kinds.values()) - set(
            ENCODINGS_BY_KIND
        ):
            raise ValueError(
                f"kinds must map inputs to one of {list(ENCODINGS_BY_KIND)}"
            )

    def with_labels_of(self, df: DataFrame) -> Problem:
        """Infer the ``labels`` of a binary string target from ``df``, in alphabetical order."""
        if (
            self.task != "binary"
            or self.labels
            or dict(df.dtypes)[self.target] != "string"
        ):
            return self
        target = F.col(quoted(self.target))
        label_rows = df.filter(target.isNotNull()).select(target).distinct().take(3)
        if len(label_rows) != 2:
            raise NothingLearned(f"{self.target} does not have exactly two labels")
        return replace(self, labels=sorted(label for (label,) in label_rows))

    def target_value(self) -> Column:
        """Return the target column, with binary string labels encoded as 0 and 1."""
        target = F.col(quoted(self.target))
        if self.task == "binary" and self.labels:
            return F.array_position(F.lit(list(self.labels)), target.cast("string")) - 1
        return target

    def split(self) -> Column:
        """Return each row's split, or ``unlabelled`` if its target is invalid for the task."""
        is_labelled = {
            "binary": self.target_value().try_cast("double").isin(0, 1),
            "multiclass": self.target_value().isNotNull(),
            "regression": F.expr(finite_sql(self.target)).isNotNull(),
        }[self.task]
        return assign_labelled_split(self.key, is_labelled, self.fractions)


@dataclass(frozen=True)
class TabularModel:
    """A feature encoder and a fitted model. Predicts ``constant`` if there is no fitted model."""

    task: str
    encoder: TableEncoder
    classes: list[str]
    constant: list[float]
    fitted: Model | Forest | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: a number for regression, or an array of class probabilities."""
        predictions_df = self.predict_encoded(self.encoder.with_vector(df, "_features"))
        return predictions_df.drop("_features")

    def predicted_class(self) -> Column:
        """Return the most probable label in ``prediction``, breaking ties by class order."""
        position = F.array_position("prediction", F.array_max("prediction"))
        return F.element_at(F.lit(self.classes), position.cast("int"))

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but for rows that already have a ``_features`` column."""
        if self.fitted is None:
            output = F.lit(self.constant).cast("array<double>")
            prediction = output[0] if self.task == "regression" else output
            return encoded_df.withColumn("prediction", prediction)
        input_cols = [
            quoted(name) for name in encoded_df.columns if name != "prediction"
        ]
        if isinstance(self.fitted, Forest):
            output = self.fitted.answer("_features")
            prediction = output[0] if self.task == "regression" else output
            return evaluate_once(encoded_df.select(input_cols), prediction=prediction)
        if self.task == "regression":
            prediction = F.col("_prediction")
        elif self.fitted.hasParam("probabilityCol"):
            prediction = vector_to_array("_probabilities")
        else:
            # A regressor used for binary classification predicts log odds.
            log_odds = F.col("_prediction")
            prediction = F.array(sigmoid(-log_odds), sigmoid(log_odds))
        scored_df = self.fitted.transform(encoded_df.select(input_cols))
        return evaluate_once(scored_df, prediction=prediction).select(
            *input_cols, "prediction"
        )

    def save(
        self, spark: SparkSession, models_folder: str, display_name: str, report: dict
    ) -> None:
        """Save the model and its training report as a new version of ``display_name``."""
        folder = VersionedFolder(spark, f"{models_folder}/{clean_name(display_name)}")
        with folder.new_version() as version:
            path = folder.path("model", version)
            self.encoder.save(spark, path)
            if isinstance(self.fitted, Forest):
                self.fitted.save(spark, f"{path}/fitted")
            elif self.fitted is not None:
                self.fitted.save(f"{path}/fitted")
            metadata = {
                "display_name": display_name,
                "task": self.task,
                "classes": self.classes,
                "constant": self.constant,
                "family": self.fitted and type(self.fitted).__name__,
                "report": report,
            }
            storage.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, models_folder: str, display_name: str
    ) -> TabularModel:
        """Load the latest model version saved under ``display_name``."""
        folder = VersionedFolder(spark, f"{models_folder}/{clean_name(display_name)}")
        path = folder.path("model", folder.latest())
        metadata = storage.read_json(spark, f"{path}/model.json")
        fitted = None
        if metadata["family"] == Forest.__name__:
            fitted = Forest.load(spark, f"{path}/fitted")
        elif family := metadata["family"]:
            module = classification if hasattr(classification, family) else regression
            fitted = getattr(module, family).load(f"{path}/fitted")
        encoder = TableEncoder.load(spark, path)
        return cls(
            metadata["task"], encoder, metadata["classes"], metadata["constant"], fitted
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, encoded once and checkpointed as ``split, _label, _features``.

    ``baseline`` always predicts the training mean or the class priors. Both the baseline and the
    encoder are fitted on the training split only.
    """

    examples: DataFrame
    baseline: TabularModel
    n_train: int

    @classmethod
    def prepare(cls, df: DataFrame, problem: Problem) -> TrainingSet:
        labelled_df = df.select(
            *map(quoted, problem.inputs),
            problem.target_value().alias("_target"),
            F.pmod(F.hash(quoted(problem.key)), F.lit(N_FOLDS)).alias("_own_fold"),
            problem.split().alias("_split"),
        ).filter("_split <> 'unlabelled'")
        classes, constant, n_train = _describe_target(labelled_df, problem.task)
        if problem.task == "multiclass":
            class_names = F.lit(classes).cast("array<string>")
            label = F.array_position(class_names, F.expr("string(_target)")) - 1.0
            residuals = [
                (label == i).cast("double") - prior for i, prior in enumerate(constant)
            ]
        else:
            label, classes = F.expr("double(_target)"), list(problem.labels or classes)
            residuals = [label - constant[-1]]
        train_df = labelled_df.filter("_split = 'train'")
        fold = F.col("_own_fold")
        encoder = TableEncoder.fit(
            train_df, problem.inputs, problem.kinds, residuals, fold
        )
        fold = F.when(F.col("_split") == "train", fold)
        # Declare the class count so MLlib includes classes absent from the training split.
        metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
            if classes
            else {}
        )
        encoded_df = encoder.with_vector(labelled_df, "_features", fold).select(
            F.expr("_split AS split"),
            label.alias("_label", metadata=metadata),
            "_features",
        )
        baseline = TabularModel(problem.task, encoder, classes, constant)
        return cls(checkpoint_dataframe(encoded_df), baseline, n_train)

    @property
    def is_learnable(self) -> bool:
        """Whether any model could outperform the baseline."""
        has_one_class = (
            self.baseline.task != "regression" and 1 in self.baseline.constant
        )
        return self.n_train > 1 and not has_one_class

    def model(self, fitted: Model | Forest) -> TabularModel:
        return replace(self.baseline, fitted=fitted)

    def evaluate(
        self,
        model: TabularModel,
        objective: Objective,
        splits: Sequence[str] = ("validation", "test"),
    ) -> list[float | None]:
        """Return the objective value for each of ``splits``, or None where it is undefined."""
        predictions_df = model.predict_encoded(
            self.examples.filter(F.col("split").isin(*splits))
        )
        if objective.name in _ERROR_METRIC_SQL:
            metric_df = predictions_df.groupBy("split").agg(
                F.expr(_ERROR_METRIC_SQL[objective.name])
            )
        else:
            objectives_df = binary_objectives(
                to_binary_scores(predictions_df), ["split"], objective.at, objective.at
            )
            metric_df = objectives_df.select("split", objective.name)
        metric_by_split = dict(metric_df.collect())
        return [metric_by_split.get(split) for split in splits]


def to_binary_scores(predictions_df: DataFrame) -> DataFrame:
    """Project a binary model's predictions to ``split, label, score``."""
    return predictions_df.selectExpr(
        "split", "_label AS label", "prediction[1] AS score"
    )


def _describe_target(
    labelled_df: DataFrame, task: str
) -> tuple[list[str], list[float], int]:
    """Return the classes, the best constant prediction and the training row count."""
    if task == "regression":
        train_df = labelled_df.filter("_split = 'train'")
        mean, n_train = train_df.selectExpr(
            "nvl(avg(double(_target)), 0)", "count(*)"
        ).first()
        return [], [mean], n_train
    label_sql = (
        "string(int(double(_target)))" if task == "binary" else "string(_target)"
    )
    counts_df = labelled_df.groupBy(F.expr(label_sql)).agg(
        F.expr("count_if(_split = 'train')")
    )
    counts = dict(collect_bounded(counts_df, MAX_CLASSES, "the list of classes"))
    classes = ["0", "1"] if task == "binary" else sorted(counts)
    n_train = sum(counts.values())
    priors = [
        counts.get(label, 0) / n_train if n_train else 1 / len(classes)
        for label in classes
    ]
    return classes, priors, n_train
