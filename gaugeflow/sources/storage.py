"""Lightweight metadata operations on any Spark-supported file system. None of them delete data."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_full_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of a path, including its scheme, for executor code with no default FS."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path that Spark resolves identically in any process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def set_increasing_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times so that a file stream reads ``paths`` in order."""
    start_seconds = int(time.time()) - len(paths)
    for mtime_seconds, path in enumerate(paths, start=start_seconds):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.setTimes(hadoop_path, 1000 * mtime_seconds, -1)
        if (
            file_system.getFileStatus(hadoop_path).getModificationTime()
            != 1000 * mtime_seconds
        ):
            raise OSError(f"the store of {path} does not let files be dated")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    if not entries:
        return []
    # Fetch all paths as one "{a,b}" string, since a Py4J call per entry is slow for large listings.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or below ``path`` and their total size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file. Fails if the file exists."""
    content = json.dumps(value, indent=1).encode()
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
