"""Shared CLI options, and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from gaugeflow.functions.avro import AvroSchema
from gaugeflow.jobs.diagnosis import Diagnoser
from gaugeflow.jobs.orders import OrderDatabase, OrderStore
from gaugeflow.learning.bundle import ModelBundle
from gaugeflow.learning.classifiers import ScaledClassifier
from gaugeflow.learning.kernel import KernelModel
from gaugeflow.learning.scoring import UserModel, VectorModel
from gaugeflow.operators.sensor_messages import SENSOR_LAYOUTS
from gaugeflow.operators.windows import SlidingWindows
from gaugeflow.sources.catalog import SignalCatalog
from gaugeflow.sources.database import Database
from gaugeflow.sources.storage import get_full_uri
from gaugeflow.sources.tables import read_path

Options = dict[str, dict]
CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: its name, argparse options keyed by flag, and handler function."""

    name: str
    options: Options
    run: CommandHandler


class CommandRegistry(list[Command]):
    def add(
        self, *option_groups: Options
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a subcommand named after it."""

        def register(handler: CommandHandler) -> CommandHandler:
            merged_options = {
                flag: kwargs
                for group in option_groups
                for flag, kwargs in group.items()
            }
            self.append(
                Command(handler.__name__.replace("_", "-"), merged_options, handler)
            )
            return handler

        return register


def required_option(flag: str, help_text: str, **kwargs) -> Options:
    return {flag: {"required": True, "help": help_text, **kwargs}}


def optional_option(flag: str, help_text: str, default=None, **kwargs) -> Options:
    if default is not None:
        help_text = f"{help_text} (default: {default})"
        kwargs = {"type": type(default), **kwargs}
    return {flag: {"default": default, "help": help_text, **kwargs}}


def flag_option(flag: str, help_text: str) -> Options:
    return {flag: {"action": "store_true", "help": help_text}}


def table_input_option(table: str) -> Options:
    return required_option("--input", f"Parquet files with the columns of {table}")


OUTPUT_OPTION = required_option("--output", "folder to write to")
WINDOW_OPTIONS = {
    **optional_option("--size", "window length in seconds", SlidingWindows.size),
    **optional_option(
        "--period", "seconds between window starts", SlidingWindows.period
    ),
}
LAYOUT_OPTION = optional_option(
    "--layout",
    "a layout's name and Avro schema file, instead of the two-sensor layouts; repeatable",
    action="append",
    metavar="NAME=FILE",
)
LOADER_OPTION = optional_option(
    "--loader",
    "your own function that turns the model's URI into a function from a matrix to a number per "
    "row; the executors must be able to import it",
    type=resolve_name,
    metavar="MODULE:FUNCTION",
)
VECTOR_MODEL_OPTIONS = {
    **required_option(
        "--model", "a .parquet table of support vectors, or a saved model's folder"
    ),
    **LOADER_OPTION,
}
CATALOG_OPTION = required_option("--catalog", "Parquet table of the signal catalog")
DIAGNOSER_OPTIONS = {
    **CATALOG_OPTION,
    **required_option(
        "--model", "a .parquet fault model table, or a saved bundle's folder"
    ),
    **optional_option(
        "--scaler",
        "a saved scaler; --model is then an MLlib pipeline or one of your own",
    ),
    **LOADER_OPTION,
    **optional_option(
        "--threshold", "percentage above which a log is faulty", Diagnoser.threshold_pct
    ),
}
ORDER_TABLE_OPTIONS = {
    **required_option(
        "--tables",
        "where the order and event tables are: a folder, or a jdbc: URL whose login is taken "
        "from GAUGEFLOW_DB_USER and GAUGEFLOW_DB_PASSWORD",
    ),
    **optional_option(
        "--first-orders", "Parquet table of orders with which to create the tables"
    ),
}


def load_layouts(args: Namespace) -> dict[str, AvroSchema]:
    name_path_pairs = (entry.split("=", 1) for entry in args.layout or [])
    custom_layouts = {
        name: AvroSchema.from_json(Path(path).read_text())
        for name, path in name_path_pairs
    }
    return custom_layouts or SENSOR_LAYOUTS


def load_vector_model(spark: SparkSession, args: Namespace) -> VectorModel:
    if args.loader:
        return UserModel(get_full_uri(spark, args.model), args.loader)
    if _is_parquet_path(args.model):
        return KernelModel.from_table(read_path(spark, args.model, "kernel_model"))
    return KernelModel.load(spark, args.model)


def catalog(spark: SparkSession, args: Namespace) -> SignalCatalog:
    return SignalCatalog.from_table(read_path(spark, args.catalog, "can_signals"))


def load_diagnoser(spark: SparkSession, args: Namespace) -> Diagnoser:
    if args.scaler:
        model = ScaledClassifier.load(spark, args.scaler, args.model, args.loader)
    elif args.loader:
        raise SystemExit("--loader needs a --scaler")
    elif _is_parquet_path(args.model):
        model = ModelBundle.from_table(read_path(spark, args.model, "fault_model"))
    else:
        model = ModelBundle.load(spark, args.model)
    return Diagnoser(catalog(spark, args), model, threshold_pct=args.threshold)


def open_order_tables(
    spark: SparkSession, args: Namespace
) -> OrderStore | OrderDatabase:
    """Open the order and event tables, initializing them if ``--first-orders`` is set."""
    if args.tables.startswith("jdbc:"):
        credentials = {
            key: os.environ.get(f"GAUGEFLOW_DB_{key.upper()}")
            for key in ("user", "password")
        }
        jdbc_properties = {key: value for key, value in credentials.items() if value}
        tables = OrderDatabase(Database(spark, args.tables, jdbc_properties))
    else:
        tables = OrderStore(spark, args.tables)
    if args.first_orders:
        tables.initialise(read_path(spark, args.first_orders, "app_order"))
    return tables


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
