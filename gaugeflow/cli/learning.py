"""CLI commands for dataset registration, model training and prediction."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow.cli import options
from gaugeflow.cli.options import (
    OUTPUT_OPTION,
    CommandRegistry,
    optional_option,
    required_option,
    flag_option,
    table_input_option,
)
from gaugeflow.jobs import diagnosis, training
from gaugeflow.learning.objectives import OBJECTIVES, Objective
from gaugeflow.learning.search import SearchBudget
from gaugeflow.learning.splits import Fractions
from gaugeflow.learning.tabular import (
    TASK_OBJECTIVES,
    NothingLearned,
    Problem,
    TabularModel,
)
from gaugeflow.sources import datasets
from gaugeflow.sources.tables import read_path

commands = CommandRegistry()

REGISTRY_OPTION = optional_option(
    "--registry", "shared folder of dataset names, instead of one in the warehouse"
)
DATASET_OPTIONS = {
    **required_option(
        "--dataset", "display name of a registered dataset, or a .parquet table"
    ),
    **REGISTRY_OPTION,
}
NAMED_MODEL_OPTIONS = {
    **required_option("--models", "folder that holds the saved models"),
    **required_option("--name", "display name of the model"),
}
FRACTIONS_OPTION = optional_option(
    "--fractions",
    "shares of the three splits",
    (Fractions.train, Fractions.validation, Fractions.test),
    type=float,
    nargs=3,
    metavar=("TRAIN", "VALIDATION", "TEST"),
)


def _load_dataset(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.dataset.endswith(".parquet"):
        return spark.read.parquet(args.dataset)
    return datasets.load_dataset(spark, args.dataset, args.registry)


@commands.add(
    required_option("--name", "display name of the dataset"),
    required_option("--location", "folder of headed CSV files"),
    optional_option(
        "--schema", "column types, such as 'id bigint, x double'; inferred if absent"
    ),
    REGISTRY_OPTION,
)
def register_dataset(spark: SparkSession, args: Namespace) -> None:
    """Register CSV files as a named dataset that later jobs can read."""
    schema = StructType.fromDDL(args.schema) if args.schema else None
    datasets.register_dataset(spark, args.name, args.location, schema, args.registry)


@commands.add(
    DATASET_OPTIONS,
    required_option("--key", "column that identifies a row and decides its split"),
    required_option("--target", "column to learn"),
    required_option("--inputs", "columns to learn from", nargs="+"),
    required_option("--task", "kind of target", choices=list(TASK_OBJECTIVES)),
    NAMED_MODEL_OPTIONS,
    FRACTIONS_OPTION,
    optional_option(
        "--objective", "how to choose among binary classifiers", choices=OBJECTIVES
    ),
    optional_option(
        "--at",
        "the recall or precision that the last two objectives require",
        Objective.at,
    ),
    optional_option(
        "--labels", "a binary target's texts, if not in alphabetical order", nargs=2
    ),
    optional_option(
        "--kinds", "number, time or category", nargs="+", metavar="COLUMN=KIND"
    ),
    optional_option("--node-hours", "compute budget", SearchBudget.node_hours),
    optional_option(
        "--patience",
        "trials without gain after which the search stops",
        SearchBudget.patience,
    ),
    flag_option("--no-early-stop", "go on until the budget is spent"),
)
def train_tabular(spark: SparkSession, args: Namespace) -> None:
    """Train, select and save a classifier or regressor for a dataset's target column."""
    column_kinds = dict(entry.rsplit("=", 1) for entry in args.kinds or [])
    fractions = Fractions(*args.fractions)
    problem = Problem(
        args.key,
        args.target,
        args.inputs,
        args.task,
        fractions,
        args.labels,
        column_kinds,
    )
    objective = Objective(args.objective, args.at) if args.objective else None
    budget = SearchBudget(
        args.node_hours, stop_early=not args.no_early_stop, patience=args.patience
    )
    df = _load_dataset(spark, args)
    try:
        training.train_tabular(df, problem, args.models, args.name, objective, budget)
    except NothingLearned as error:
        raise SystemExit(str(error)) from error


@commands.add(DATASET_OPTIONS, NAMED_MODEL_OPTIONS, OUTPUT_OPTION)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Write a dataset with the predictions of a saved tabular model."""
    model = TabularModel.load(spark, args.models, args.name)
    model.predict(_load_dataset(spark, args)).write.parquet(args.output)


@commands.add(table_input_option("inspections"), OUTPUT_OPTION, FRACTIONS_OPTION)
def train_kernel(spark: SparkSession, args: Namespace) -> None:
    """Train and save the kernel classifier used by the scoring jobs."""
    examples = training.build_sensor_examples(
        read_path(spark, args.input, "inspections")
    )
    training.train_kernel(examples, args.output, Fractions(*args.fractions))


@commands.add(
    table_input_option("can_uploads"),
    options.CATALOG_OPTION,
    OUTPUT_OPTION,
    FRACTIONS_OPTION,
)
def train_fault_model(spark: SparkSession, args: Namespace) -> None:
    """Retrain and save the model bundle used by the diagnosis jobs."""
    uploads = read_path(spark, args.input, "can_uploads")
    catalog = options.catalog(spark, args)
    diagnosis.retrain_fault_model(
        uploads, catalog, args.output, Fractions(*args.fractions)
    )
