"""Load the signal catalog and deployed models from the input data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gaugeflow.jobs.diagnosis import Diagnoser
from gaugeflow.learning.bundle import ModelBundle
from gaugeflow.learning.kernel import KernelModel
from gaugeflow.sources.catalog import SignalCatalog
from gaugeflow.sources.tables import read_table


def load_signal_catalog(spark: SparkSession, data_dir: str) -> SignalCatalog:
    return SignalCatalog.from_table(read_table(spark, data_dir, "can_signals"))


def load_diagnoser(spark: SparkSession, data_dir: str) -> Diagnoser:
    model = ModelBundle.from_table(read_table(spark, data_dir, "fault_model"))
    return Diagnoser(load_signal_catalog(spark, data_dir), model)


def load_kernel_model(spark: SparkSession, data_dir: str) -> KernelModel:
    return KernelModel.from_table(read_table(spark, data_dir, "kernel_model"))
