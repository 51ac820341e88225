"""CLI command for running a query by name."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from gaugeflow.cli.options import CommandRegistry, optional_option, required_option
from gaugeflow.plans import bus_logs, games, learning, orders, sensors, text, uploads

commands = CommandRegistry()

QUERIES = {
    name: function
    for module in (sensors, bus_logs, uploads, orders, games, text, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@commands.add(
    {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    },
    required_option("--tables", "folder that holds the input tables"),
    optional_option(
        "--output",
        "folder for the result as Parquet; without it, the first rows are shown",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of input tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
