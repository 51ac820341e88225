"""Output configuration for streaming jobs and a handle for managing a running job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow.session import default_settings, is_local
from gaugeflow.sources.files import read_parquet_like
from gaugeflow.sources.versions import KeyedTable, Version, VersionedFolder

# Use RocksDB so that state that grows with the data is stored on disk, not on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningJob:
    """Handle to a job's streaming queries. ``result()`` reads the output committed so far."""

    queries: tuple[StreamingQuery, ...]
    result: Callable[[], DataFrame]
    while_waiting: Callable[[], None] | None = None

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, stop the rest."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
                if self.while_waiting:
                    self.while_waiting()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def alongside(self, other: RunningJob) -> RunningJob:
        """Return a copy of this job that also includes the queries of ``other``."""
        return replace(self, queries=self.queries + other.queries)

    def read_as(self, transform: Callable[[DataFrame], DataFrame]) -> RunningJob:
        """Return a copy of this job with ``transform`` applied to its result."""
        return replace(self, result=lambda: transform(self.result()))


@dataclass(frozen=True)
class OutputConfig:
    """Sink and trigger settings for a streaming job.

    Tables and checkpoints are stored under ``folder``; reusing the folder resumes the job. With a
    trigger ``interval`` such as ``"10 seconds"``, the job runs until it is stopped. Without one, it
    processes the available input and terminates. With ``show``, each table's new rows are also
    read back from the sink and printed for inspection.
    """

    folder: str
    interval: str | None = None
    show: bool = False
    snapshot_every: int = KeyedTable.snapshot_every

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> RunningJob:
        """Append each row exactly once to the Parquet table ``name``."""
        path = f"{self.folder}/{name}"
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        printed_files: set[str] = set()

        def print_new_files() -> None:
            reader = df.sparkSession.read.schema(df.schema).option("basePath", path)
            if new_files := set(reader.parquet(path).inputFiles()) - printed_files:
                self.print_rows(reader.parquet(*map(unquote, new_files)))
                printed_files.update(new_files)

        query = self._start(df, writer, name)
        return RunningJob(
            (query,),
            lambda: read_parquet_like(df, path),
            print_new_files if self.show else None,
        )

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str]) -> RunningJob:
        """Upsert a streaming aggregation into the table ``name``, writing only changed rows."""
        folder = self.versions(df, name)
        table = KeyedTable(folder, "rows", df.schema, keys, self.snapshot_every)

        def write_batch(batch_df: DataFrame, version: Version) -> None:
            self.print_rows(table.write_changes(batch_df, version))

        return RunningJob((self.each_version(df, folder, write_batch),), table.read)

    def versions(self, df: DataFrame, name: str) -> VersionedFolder:
        return VersionedFolder(df.sparkSession, f"{self.folder}/{name}")

    def each_version(
        self,
        df: DataFrame,
        folder: VersionedFolder,
        write_fn: Callable[[DataFrame, Version], None],
    ) -> StreamingQuery:
        """Commit each micro-batch to a folder from :meth:`versions`, skipping replayed batches."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            next_batch_id = folder.next_number()
            if batch_id < next_batch_id - 1:
                raise RuntimeError(
                    f"{folder.root} is ahead of the checkpoint that belongs to it"
                )
            if batch_id < next_batch_id:
                # Already committed, but Spark still has to compute the batch to rebuild its state.
                batch_df.write.format("noop").mode("append").save()
                return
            with folder.new_version(batch_id) as version:
                write_fn(batch_df, version)

        return self.each_batch(
            df, folder.root.removeprefix(f"{self.folder}/"), commit_batch
        )

    def each_batch(
        self, df: DataFrame, name: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass the new or updated rows of each micro-batch to ``batch_fn``, at least once."""
        return self._start(
            df, df.writeStream.outputMode("update").foreachBatch(batch_fn), name
        )

    def print_rows(self, written_df: DataFrame) -> None:
        """Print the first rows written by a micro-batch, if ``show`` is set."""
        if self.show:
            written_df.show()

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{name}"
        )
        spark = df.sparkSession
        defaults = dict(STATE_STORE_DEFAULTS)
        if is_local(spark):
            # State partitions are never coalesced, and the default 200 is excessive in local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        # A query copies the session config at startup, so the config can be restored afterwards.
        with default_settings(spark, defaults):
            return writer.trigger(**trigger).start()
