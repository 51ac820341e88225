"""Named CSV datasets that training jobs look up in a shared file-based registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow.functions.names import clean_name
from gaugeflow.sources import storage
from gaugeflow.sources.files import READ_OPTIONS, WRITE_OPTIONS
from gaugeflow.sources.versions import VersionedFolder


def write_dataset_files(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as CSV with headers. Empty strings are read back as null."""
    df.write.save(folder, "csv", **WRITE_OPTIONS["csv"])


def register_dataset(
    spark: SparkSession,
    display_name: str,
    location: str,
    schema: StructType | None = None,
    registry: str | None = None,
) -> None:
    """Register the name, location and schema of a CSV dataset without modifying its files.

    If ``schema`` is omitted, it is inferred once, at registration. Re-registering a name points it
    at the new location. The entry is a file in ``registry`` (by default under the Spark warehouse
    directory), so it persists across processes without a metastore.
    """
    if schema is None:
        schema = spark.read.load(
            location, "csv", inferSchema=True, **READ_OPTIONS["csv"]
        ).schema
    folder = _get_registry_folder(spark, display_name, registry)
    if (
        folder.versions()
        and (existing_name := _read_latest_entry(folder)["display_name"])
        != display_name
    ):
        raise ValueError(
            f"the name {display_name!r} is taken by the similar {existing_name!r}"
        )
    entry = {
        "display_name": display_name,
        "location": storage.qualify_path(spark, location),
        "schema": schema.jsonValue(),
    }
    with folder.new_version() as version:
        storage.write_json(spark, folder.path("entry", version), entry)


def load_dataset(
    spark: SparkSession, display_name: str, registry: str | None = None
) -> DataFrame:
    """Load a registered dataset by name."""
    folder = _get_registry_folder(spark, display_name, registry)
    if not folder.versions():
        raise LookupError(
            f"no dataset named {display_name!r} is registered at {folder.root}"
        )
    entry = _read_latest_entry(folder)
    schema = StructType.fromJson(entry["schema"])
    return spark.read.load(entry["location"], "csv", schema, **READ_OPTIONS["csv"])


def _get_registry_folder(
    spark: SparkSession, display_name: str, registry: str | None
) -> VersionedFolder:
    registry = (
        registry or f"{spark.conf.get('spark.sql.warehouse.dir')}/gaugeflow_datasets"
    )
    return VersionedFolder(spark, f"{registry}/{clean_name(display_name)}")


def _read_latest_entry(folder: VersionedFolder) -> dict:
    return storage.read_json(folder.spark, folder.path("entry", folder.latest()))
