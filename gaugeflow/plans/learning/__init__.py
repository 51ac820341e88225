"""Queries that prepare, train and evaluate models on the inspections table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import is_finite
from gaugeflow.jobs import training
from gaugeflow.learning import objectives
from gaugeflow.learning.bundle import ModelBundle, fit_bundle
from gaugeflow.learning.encoding import TableEncoder
from gaugeflow.learning.kernel import KernelModel
from gaugeflow.learning.scoring import kernel_decision
from gaugeflow.learning.search import FAST_STOP_BUDGET, compare_on_objectives, search
from gaugeflow.learning.splits import assign_split
from gaugeflow.learning.statistics import profile_columns
from gaugeflow.learning.tabular import Problem, TabularModel, TrainingSet
from gaugeflow.plans.served import load_kernel_model
from gaugeflow.session import create_small_dataframe, new_work_folder
from gaugeflow.sources import datasets
from gaugeflow.sources.tables import read_table, stream_table
from gaugeflow.streaming.messages import start_scoring
from gaugeflow.streaming.output import OutputConfig

MEASUREMENT_COLUMNS = ("ambient_c", "humidity_pct", "service_hours", "plug_cycles")
FEATURE_COLUMNS = (
    "inspected_at",
    "site_kind",
    "firmware",
    "is_outdoor",
    *MEASUREMENT_COLUMNS,
)

FAULT_PROBLEM = Problem("inspection_id", "faulty", FEATURE_COLUMNS, "binary")
FAULT_KIND_PROBLEM = Problem(
    "inspection_id", "fault_kind", FEATURE_COLUMNS, "multiclass"
)
SERVICE_LIFE_PROBLEM = Problem(
    "inspection_id", "life_days", FEATURE_COLUMNS, "regression"
)


def _read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspections")


def _load_sensor_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.build_sensor_examples(_read_inspections(spark, data_dir))


def _load_self_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_inspections(spark, data_dir)
        .filter("faulty IN (0, 1) AND self_test_risk BETWEEN 0 AND 1")
        .selectExpr("self_test_risk AS score", "faulty AS label")
    )


def _train_and_predict(
    rows: DataFrame, problem: Problem
) -> tuple[TabularModel, DataFrame]:
    """Return the best model for a problem, and ``rows`` with split and prediction columns.

    If the target is constant, the baseline model predicts that value and no model is saved.
    """
    training_set = TrainingSet.prepare(rows, problem)
    model_dir = new_work_folder(rows.sparkSession, "models")
    model = training_set.baseline
    model_name = f"{problem.target} model"
    if training_set.is_learnable:
        model = training.train_prepared(
            training_set, model_dir, model_name, budget=FAST_STOP_BUDGET
        ).best.model
    return model, model.predict(rows).withColumn("split", problem.split())


def register_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inspections as CSV, register them as a dataset and load it back by name."""
    inspections_df = _read_inspections(spark, data_dir).select(
        "inspection_id", *FEATURE_COLUMNS, "remark", "faulty", "fault_kind", "life_days"
    )
    dataset_dir = new_work_folder(spark, "dataset")
    registry_dir = new_work_folder(spark, "registry")
    datasets.write_dataset_files(inspections_df, dataset_dir)
    datasets.register_dataset(
        spark, "Service visits", dataset_dir, inspections_df.schema, registry_dir
    )
    return datasets.load_dataset(spark, "Service visits", registry_dir)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature columns: missing values, distinct counts and medians."""
    return profile_columns(_read_inspections(spark, data_dir), FEATURE_COLUMNS)


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each inspection to the training, validation or test split."""
    split = assign_split("inspection_id").alias("split")
    return _read_inspections(spark, data_dir).select("inspection_id", split)


def encode_tabular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerically encode each feature column by type and save the encoder for use on new rows."""
    inspections_df = _read_inspections(spark, data_dir)
    encoder = TableEncoder.fit(inspections_df, FEATURE_COLUMNS)
    encoder.save(spark, new_work_folder(spark, "encoder"))
    return encoder.encode_each(inspections_df, "inspection_id")


def classifier_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the devices' self-test fault probabilities on the five training objectives."""
    return objectives.binary_objectives(_load_self_test_scores(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for the self-test fault probabilities."""
    return objectives.threshold_curve(_load_self_test_scores(spark, data_dir))


def kernel_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and ROC AUC of the deployed kernel classifier."""
    score = kernel_decision("vector", load_kernel_model(spark, data_dir)).alias("score")
    return objectives.evaluate_decision_scores(
        _load_sensor_examples(spark, data_dir).select(score, "label")
    )


def fit_log_loss_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear fault classifier on the standardized measurements and return its weights."""
    all_finite = reduce(and_, [is_finite(F.col(name)) for name in MEASUREMENT_COLUMNS])
    training_df = (
        _read_inspections(spark, data_dir).filter("faulty IN (0, 1)").filter(all_finite)
    )
    fit_result = fit_bundle(training_df, MEASUREMENT_COLUMNS, "faulty", tolerance=1e-9)
    terms = [
        ("intercept", fit_result.bundle.intercept),
        *fit_result.bundle.weights.items(),
    ]
    return create_small_dataframe(
        spark,
        terms if fit_result.has_both_classes else [],
        "term string, weight double",
    )


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a model bundle's fault probabilities before and after a save/load round trip."""
    inspections_df = _read_inspections(spark, data_dir)
    bundle_dir = new_work_folder(spark, "bundle")
    bundle = fit_bundle(
        inspections_df.filter("faulty IN (0, 1)"), MEASUREMENT_COLUMNS, "faulty"
    ).bundle
    bundle.save(spark, bundle_dir)
    scored_df = inspections_df.withColumn("fitted_probability", bundle.probability())
    loaded_probability = (
        ModelBundle.load(spark, bundle_dir).probability().alias("loaded_probability")
    )
    return scored_df.select(scored_df.columns[::-1]).select(
        "inspection_id", "fitted_probability", loaded_probability
    )


def train_tabular_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inspection's fault probability with the lowest-validation-loss classifier."""
    _, predictions_df = _train_and_predict(
        _read_inspections(spark, data_dir), FAULT_PROBLEM
    )
    return predictions_df.selectExpr(
        "inspection_id", "split", "faulty", "prediction[1] AS probability"
    )


def train_tabular_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inspection's remaining service life with the lowest-validation-error model."""
    _, predictions_df = _train_and_predict(
        _read_inspections(spark, data_dir), SERVICE_LIFE_PROBLEM
    )
    return predictions_df.select("inspection_id", "split", "life_days", "prediction")


def train_multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each fault class for each inspection."""
    model, predictions_df = _train_and_predict(
        _read_inspections(spark, data_dir), FAULT_KIND_PROBLEM
    )
    class_name = F.get(F.lit(model.classes).cast("array<string>"), "class_no").alias(
        "class_name"
    )
    per_class_df = predictions_df.selectExpr(
        "*", "posexplode(prediction) AS (class_no, probability)"
    )
    return per_class_df.select("inspection_id", class_name, "split", "probability")


def select_model_by_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate fault classifiers on all five objectives and identify the best for each."""
    training_set = TrainingSet.prepare(
        _read_inspections(spark, data_dir), FAULT_PROBLEM
    )
    models = {
        trial.candidate.name: trial.model
        for trial in search(training_set, budget=FAST_STOP_BUDGET).trials
    }
    return compare_on_objectives(
        training_set, models or {"constant": training_set.baseline}
    )


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault classifier with early stopping on validation loss; return its learning curve."""
    inspections_df = _read_inspections(spark, data_dir)
    model_dir = new_work_folder(spark, "models")
    return training.train_until_stalled(
        inspections_df, FAULT_PROBLEM, model_dir, "fault model"
    )


def budgeted_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model search over linear, forest and boosted fault classifiers and return the trials.

    The search stops after eight node-hours, or after eight consecutive trials without improvement.
    """
    training_set = TrainingSet.prepare(
        _read_inspections(spark, data_dir), FAULT_PROBLEM
    )
    result = search(training_set)
    if result.best:
        result.best.model.save(
            spark, new_work_folder(spark, "models"), "fault model", result.report()
        )
    column_renames = {"validation_value": "validation_loss", "test_value": "test_loss"}
    return result.table(spark).withColumnsRenamed(column_renames)


def train_kernel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an RBF kernel classifier on the 50 sensor features and return its predictions."""
    predictions_df = training.train_kernel(
        _load_sensor_examples(spark, data_dir), new_work_folder(spark, "kernel")
    )
    return predictions_df.withColumnsRenamed(
        {"key": "inspection_id", "label": "faulty"}
    )


def stream_score_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with both a newly trained kernel classifier and the deployed one."""
    model_dir = new_work_folder(spark, "kernel")
    training.train_kernel_for_serving(_load_sensor_examples(spark, data_dir), model_dir)
    models = {
        "prediction": KernelModel.load(spark, model_dir),
        "present_prediction": load_kernel_model(spark, data_dir),
    }
    messages_df = stream_table(spark, data_dir, "wide_messages")
    return start_scoring(
        messages_df, models, OutputConfig(new_work_folder(spark, "scores"))
    ).wait()
