"""Per-device sliding-window computations over a stream, without dropping out-of-order records.

Windows are assigned by the device's event time ``ts``, but stream time advances with the broker's
``publish_time``. With a watermark on ``ts``, one device whose clock is a year ahead would mark the
whole fleet's data as late, and any watermark silently drops out-of-order records from a backlog.
Each micro-batch is therefore processed with batch operators, together with the records buffered
for windows that are still open.

A record belongs to a window if it was published before the window end plus the allowed lateness,
which depends only on the record itself. If it arrives after the window was emitted, the window is
recomputed. The result is thus independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.sensor_messages import clear_valid_payloads
from gaugeflow.operators.windows import SlidingWindows, assign_windows
from gaugeflow.session import (
    checkpoint_dataframe,
    run_concurrently,
    create_small_dataframe,
)
from gaugeflow.sources import storage
from gaugeflow.sources.files import materialize_parquet
from gaugeflow.sources.versions import Version, get_latest_rows
from gaugeflow.streaming.output import OutputConfig, RunningJob

logger = logging.getLogger(__name__)

# Expected maximum out-of-order delay in seconds. Windows stay open this much longer.
MAX_DISORDER = 1


@dataclass(frozen=True)
class WindowComputation:
    """``decode`` adds ``status, id, ts`` and the value columns to messages. ``summarise`` aggregates
    valid messages, including redeliveries, into rows with ``id, window_start``, unique by ``keys``.

    A row is emitted once when its window closes or, if ``early`` is set, on every insert or update.
    """

    name: str
    decode: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    early: bool = False
    keys: Sequence[str] = ("id", "window_start")


@dataclass(frozen=True)
class _WatermarkState:
    """Stream time (max publish time in epoch seconds) and whether any closed window was revised."""

    clock: int = -(2**40)
    has_revisions: bool = False


class WindowJob:
    """A windowed streaming job that commits three tables per micro-batch under ``<output>/<name>``.

    ``messages`` stores each delivery, decoded once and partitioned by status; rejects keep their
    payload. ``held`` buffers the records of open windows and is the job's only state. ``rows``
    stores the output; for duplicate keys, the highest version takes precedence.
    """

    def __init__(
        self,
        messages: DataFrame,
        computation: WindowComputation,
        output: OutputConfig,
        windows: SlidingWindows = SlidingWindows(),
        max_disorder: int = MAX_DISORDER,
    ):
        self._messages = messages
        self._computation = computation
        self._output = output
        self._windows = windows
        self._open_for = windows.size + windows.lateness + max_disorder
        self._spark = messages.sparkSession
        self._folder = output.versions(messages, computation.name)
        decoded_df = computation.decode(
            create_small_dataframe(self._spark, [], messages.schema.toDDL())
        )
        self._schemas = {
            "messages": decoded_df.schema,
            "held": self._records(decoded_df).schema,
            "rows": computation.summarise(self._records(decoded_df)).schema,
        }

    def start(self) -> RunningJob:
        """Start or resume the job."""
        query = self._output.each_version(self._messages, self._folder, self._advance)
        return RunningJob((query,), self.result)

    def result(self) -> DataFrame:
        """Return the results for all windows, including partial results for open windows."""
        versions = self._folder.versions()
        state = self._progress(versions)
        output_df = self._read("rows", versions)
        if self._computation.early or state.has_revisions:
            output_df = get_latest_rows(output_df, self._computation.keys)
        if self._computation.early:
            return output_df.drop("version")
        pending_df = self._computation.summarise(self._held(versions))
        return output_df.drop("version").unionByName(
            pending_df.filter(self._is_open(state.clock))
        )

    def _advance(self, batch_df: DataFrame, version: Version) -> None:
        prev_versions = self._folder.versions()
        computation = self._computation
        prev_state = self._progress(prev_versions)
        buffered_df = self._held(prev_versions)
        decoded_df = clear_valid_payloads(computation.decode(batch_df))
        decoded_df = materialize_parquet(
            decoded_df, self._folder.path("messages", version), ["status"]
        )
        publish_seconds = F.unix_seconds("publish_time")
        min_publish_time, stream_time = decoded_df.agg(
            F.min(publish_seconds),
            F.greatest(F.max(publish_seconds), F.lit(prev_state.clock)),
        ).first()

        records_df = self._records(decoded_df)
        combined_df = records_df.unionByName(buffered_df)
        output_df = computation.summarise(combined_df).filter(
            self._is_open(prev_state.clock)
        )
        if computation.early:
            emitted_df = computation.summarise(buffered_df).select(
                F.struct("*").alias("written")
            )
            output_df = output_df.join(
                emitted_df,
                F.struct(*output_df.columns) == F.col("written"),
                "left_anti",
            )
        else:
            output_df = output_df.filter(~self._is_open(stream_time))
        revised_df = None
        max_publish_delay = self._windows.size + self._windows.lateness
        if (
            min_publish_time is not None
            and min_publish_time - max_publish_delay < prev_state.clock - self._open_for
        ):
            revised_df = self._revised(records_df, prev_versions, prev_state.clock)
        if revised_df is not None:
            output_df = output_df.unionByName(revised_df)

        retained_df = combined_df.filter(F.col("ts") > stream_time - self._open_for)
        output_df, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize_parquet(output_df, self._folder.path("rows", version)),
            lambda: retained_df.hint("rebalance", "message_id").write.parquet(
                self._folder.path("held", version)
            ),
        )
        state = _WatermarkState(
            stream_time, prev_state.has_revisions or revised_df is not None
        )
        storage.write_json(
            self._spark, self._folder.path("progress", version), asdict(state)
        )
        self._output.print_rows(output_df)

    def _revised(
        self, records_df: DataFrame, prev_versions: list[Version], stream_time: int
    ) -> DataFrame | None:
        """Recompute closed windows with new late records; return None if none or all duplicates."""
        late_df = assign_windows(records_df, self._windows).filter(
            ~self._is_open(stream_time)
        )
        min_ts, max_ts = late_df.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return None
        # Filter by time range so the scan can skip most history using Parquet footer statistics.
        in_range = F.col("ts").between(
            min_ts - self._windows.size, max_ts + self._windows.size
        )
        history_df = self._records(
            self._read("messages", prev_versions).drop("version")
        ).filter(in_range)
        new_late_df = late_df.join(history_df, "message_id", "left_anti")
        affected_df = checkpoint_dataframe(
            new_late_df.select("id", "window_start").distinct()
        )
        if affected_df.isEmpty():
            return None
        logger.warning("messages came out of order; closed windows are written again")
        recomputed_df = self._computation.summarise(
            records_df.filter(in_range).unionByName(history_df)
        )
        return recomputed_df.join(affected_df, ["id", "window_start"], "left_semi")

    def _is_open(self, stream_time: int) -> Column:
        return F.unix_seconds("window_start") > stream_time - self._open_for

    def _progress(self, versions: list[Version]) -> _WatermarkState:
        if not versions:
            return _WatermarkState()
        path = self._folder.path("progress", versions[-1])
        return _WatermarkState(**storage.read_json(self._spark, path))

    def _held(self, versions: list[Version]) -> DataFrame:
        return self._read("held", versions[-1:]).drop("version")

    def _read(self, table: str, versions: list[Version]) -> DataFrame:
        return self._folder.read(table, self._schemas[table], versions)

    @staticmethod
    def _records(decoded_df: DataFrame) -> DataFrame:
        return decoded_df.filter("status = 'ok'").drop("status", "payload", "layout")
