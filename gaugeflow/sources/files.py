"""Readers and writers for text, CSV, JSON and Parquet files on any Spark-supported file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugeflow.session import run_concurrently
from gaugeflow.sources import storage
from gaugeflow.sources.versions import VersionedFolder

_UTC_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Use RFC 4180 quoting and disable trimming so that every non-empty string round-trips unchanged.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    # Multiline CSV files are not splittable (one task reads each file), so keep them small.
    "csv": {**_CSV_DIALECT, **_UTC_TIMESTAMP_OPTIONS, "maxRecordsPerFile": "500000"},
    "json": _UTC_TIMESTAMP_OPTIONS,
}
READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "multiLine": "true", "timeZone": "UTC", "mode": "FAILFAST"},
    "json": {"timeZone": "UTC", "mode": "FAILFAST"},
}
# Target input size per task.
BYTES_PER_TASK = 128 << 20
# Per-file overhead added to each file's size, which limits the number of files per task.
_OPEN_COST_BYTES = 4 << 10
_WHOLE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, allowing for a few tasks per core."""
    return 4 * BYTES_PER_TASK * spark.sparkContext.defaultParallelism


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader rate-limited by ``files_per_batch`` or :func:`get_max_batch_bytes`."""
    # By default, a stream silently skips new files dated over a week before the latest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_name, line_text`` for every line of the UTF-8 files matching ``pattern``."""
    return _select_line_columns(spark.read.text(pattern, lineSep="\n")).drop(
        "landed_at"
    )


def stream_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream lines from incoming text files; ``landed_at`` is the file's modification time."""
    return _select_line_columns(
        create_file_stream_reader(spark).text(pattern, lineSep="\n")
    )


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    # Lines end in LF or CRLF. Spark's default line separator would also split on a bare CR.
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS landed_at",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def write_lines(df: DataFrame, column: str, folder: str) -> None:
    """Write one string column to a new folder of text files. Line order is not guaranteed."""
    df.select(column).write.text(folder)


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_path, modified_at, body`` for each non-empty file matching ``pattern``.

    Files are bin-packed into partitions by size, without a shuffle. Each partition holds about one
    core's share of the input, capped at ``spark.sql.files.maxPartitionBytes`` or one larger file.
    """
    return _rebind_whole_file_scan(
        spark, _create_small_file_session(spark).read.format("binaryFile").load(pattern)
    )


def stream_whole_files(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream fully written files, with the schema and partitioning of :func:`read_whole_files`."""
    reader = create_file_stream_reader(
        _create_small_file_session(spark), files_per_batch
    ).format("binaryFile")
    return _rebind_whole_file_scan(
        spark, reader.schema(_WHOLE_FILE_SCHEMA).load(pattern)
    )


def _create_small_file_session(spark: SparkSession) -> SparkSession:
    """Return a copy of ``spark`` configured to pack many small files into each scan partition.

    By default a partition holds only a few dozen files, however small. Coalescing afterwards would
    cause skew: a scan sorts files by size, so the largest would end up in the same partition.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static Spark configs cannot be set at runtime. Non-Spark keys may be file system options.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    return session


def _rebind_whole_file_scan(spark: SparkSession, files_df: DataFrame) -> DataFrame:
    """Rebind a scan to ``spark``, preserving the file partitioning of its original session."""
    view_name = f"whole_files_{uuid.uuid4().hex}"
    files_df.selectExpr(
        "_metadata.file_path AS file_path",
        "modificationTime AS modified_at",
        "string(content) AS body",
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_whole_files(files_df: DataFrame, folder: str) -> int:
    """Write each ``body`` unchanged to its ``file_path`` in a new folder; return the file count.

    Spark's writers cannot set file names, so tasks write through PyArrow's file systems. Task
    retries are idempotent because they rewrite the same bytes.
    """
    if storage.exists(files_df.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    folder_uri = storage.get_full_uri(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        ensure_dir = cache(file_system.create_dir)
        for batch in batches:
            for file_path, body in zip(batch["file_path"], batch["body"]):
                path = f"{root}/{file_path}"
                ensure_dir(path.rpartition("/")[0])
                with file_system.open_output_stream(path, compression=None) as file:
                    file.write(body.as_buffer())
            yield batch.select(["file_path"])

    n_files = (
        files_df.select("file_path", "body")
        .mapInArrow(write_batches, "file_path string")
        .count()
    )
    storage.write_json(
        files_df.sparkSession, f"{folder}/_report.json", {"files": n_files}
    )
    return n_files


def materialize_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    df.write.partitionBy(*partition_by).parquet(folder)
    return read_parquet_like(df, folder)


def read_parquet_like(template_df: DataFrame, folder: str) -> DataFrame:
    """Read a possibly empty Parquet folder using the schema and column order of ``template_df``."""
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(folder)
        .select(template_df.columns)
    )


def append_new_rows(
    df: DataFrame, folder: str, keys: list[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose ``keys`` are not yet in the Parquet folder, and return the full table.

    Idempotent: a rerun adds nothing, and a retry after a failure adds only the missing rows.
    """
    new_df = df
    if storage.exists(df.sparkSession, folder):
        new_df = df.join(read_parquet_like(df, folder).select(keys), keys, "left_anti")
    new_df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return read_parquet_like(df, folder)


def append_rejects(rejects_df: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Append rejects with :func:`append_new_rows`, rebalancing to avoid a small file per task."""
    return append_new_rows(rejects_df.hint("rebalance", *keys), folder, keys)


def export_table(
    df: DataFrame, folder: str, formats: Sequence[str] = ("csv", "json")
) -> None:
    """Export a table losslessly. The new export supersedes any previous one once it commits."""
    exports = VersionedFolder(df.sparkSession, folder)

    with exports.new_version() as version:

        def make_writer(file_format: str):
            path = exports.path(file_format, version)
            return lambda: df.write.save(
                path, file_format, **WRITE_OPTIONS[file_format]
            )

        run_concurrently(df.sparkSession, *map(make_writer, formats))


def read_export(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the latest export in the given format, prepending a ``file_format`` column."""
    exports = VersionedFolder(spark, folder)
    path = exports.path(file_format, exports.latest())
    df = spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])
    return df.select(F.lit(file_format).alias("file_format"), "*")
