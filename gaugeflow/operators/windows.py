"""Sliding windows and time-ordered series over decoded sensor records.

Records have ``message_id``, ``id`` (the device), ``ts`` (epoch seconds) and a column per sensor.
They may include redeliveries, so the aggregations here deduplicate by ``message_id``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of ``size`` seconds that start at every multiple of ``period`` seconds.

    ``lateness`` is the allowed lateness for streaming: a window accepts records published less
    than that many seconds after its end.
    """

    size: int = 10
    period: int = 1
    lateness: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.period <= self.size or self.lateness < 0:
            raise ValueError(
                "windows need 0 < period <= size and a lateness of at least 0"
            )


def collect_in_time_order(*fields: str) -> Column:
    """Collect a group's records into an array of structs, ordered by ``ts``, then message id.

    ``collect_set`` deduplicates without an extra shuffle, and the structs preserve null values.
    """
    return F.sort_array(F.collect_set(F.struct("ts", "message_id", *fields)))


@dataclass(frozen=True)
class WindowBuckets:
    """Sliding windows grouped by start time into buckets of ``seconds`` seconds.

    Grouping by window would shuffle a record once per window, ten times by default. With buckets as
    long as a window, it is shuffled at most twice. A bucket's windows are then extracted from a
    single sorted array, which spans less than two window lengths.
    """

    windows: SlidingWindows
    seconds: int

    @property
    def length(self) -> int:
        """``seconds`` rounded up to whole periods."""
        return (
            max(1, math.ceil(self.seconds / self.windows.period)) * self.windows.period
        )

    @property
    def reach(self) -> int:
        """Seconds from the start of a bucket's first window to the end of its last."""
        return self.length - self.windows.period + self.windows.size

    def assign(self, records: DataFrame) -> DataFrame:
        """Explode each record to one row per bucket that covers it, identified by ``run_end``."""
        latest_end = f"bigint(ts) - pmod(ts, {self.length}) + {self.reach}"
        bucket_ends = (
            f"explode(sequence({latest_end}, ts + 1L, -{self.length})) AS run_end"
        )
        return records.selectExpr("*", bucket_ends)

    def starts(self) -> str:
        """Return a SQL expression for the window starts in the bucket ending at ``run_end``."""
        size = self.windows.size
        period = self.windows.period
        return f"sequence(run_end - {self.reach}, run_end - {size}, {period})"

    def covers(self, record_alias: str) -> str:
        """Return a SQL predicate for whether a record's ``ts`` is in the window at ``start``."""
        return f"{record_alias}.ts >= start AND {record_alias}.ts < start + {self.windows.size}"

    def cut(self, buckets: DataFrame, condition: str = "true") -> DataFrame:
        """Explode ``id, run_end, records`` into ``id, window_start, window_end, members``.

        A window's members are the records ``r`` in its time range that satisfy the SQL predicate
        ``condition``. Empty windows are dropped.
        """
        members = f"filter(records, r -> {self.covers('r')} AND {condition}) AS members"
        windows = (
            f"transform({self.starts()}, start -> struct(start AS start, {members}))"
        )
        return (
            buckets.selectExpr("id", f"inline({windows})")
            .filter("size(members) > 0")
            .selectExpr(
                "id",
                "timestamp_seconds(start) AS window_start",
                f"timestamp_seconds(start + {self.windows.size}) AS window_end",
                "members",
            )
        )


def members_to_series(windows: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Replace the ``members`` of each window with one aligned array per sensor."""
    return windows.select("*", *[f"members.{sensor}" for sensor in sensors]).drop(
        "members"
    )


def aggregate_window_series(
    records: DataFrame,
    sensors: Sequence[str],
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Return one time-ordered array per sensor for each device and non-empty window."""
    buckets = WindowBuckets(windows, seconds=windows.size)
    grouped = buckets.assign(records).groupBy("id", "run_end")
    return members_to_series(
        buckets.cut(grouped.agg(collect_in_time_order(*sensors).alias("records"))),
        sensors,
    )


def joined_series(
    records: DataFrame,
    sensors: Sequence[str],
    windows: SlidingWindows,
    mark_late: bool = False,
) -> DataFrame:
    """Aggregate like :func:`aggregate_window_series`, but enforce each window's allowed lateness.

    With ``mark_late``, the ``is_late`` array flags records published at or after the window's end.
    """
    buckets = WindowBuckets(windows, seconds=windows.size)
    sorted_records = collect_in_time_order("publish_time", *sensors).alias("records")
    within_lateness = (
        f"unix_seconds(r.publish_time) < start + {windows.size + windows.lateness}"
    )
    windowed = buckets.cut(
        buckets.assign(records).groupBy("id", "run_end").agg(sorted_records),
        within_lateness,
    )
    return windowed.selectExpr(
        "* EXCEPT (members)",
        *[f"members.{sensor}" for sensor in sensors],
        *["transform(members, r -> r.publish_time >= window_end) AS is_late"]
        * mark_late,
    )


def assign_windows(records: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each record to one row per window within allowed lateness, adding ``window_start``."""
    single_window_buckets = WindowBuckets(windows, seconds=windows.period)
    return (
        single_window_buckets.assign(records)
        .filter(f"unix_seconds(publish_time) < run_end + {windows.lateness}")
        .withColumn(
            "window_start", F.timestamp_seconds(F.col("run_end") - windows.size)
        )
        .drop("run_end")
    )


def window_scores(records: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Return each window's record count, faulty count (``prediction > 0``) and mean prediction.

    Per-window state is only two counts and a sum, even if a stuck clock puts many records in it.
    """
    by_message = records.groupBy("message_id", "publish_time", "id", "ts")
    return (
        assign_windows(by_message.agg(F.min("prediction").alias("prediction")), windows)
        .groupBy("id", "window_start")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("prediction") > 0).alias("n_faulty"),
            F.avg("prediction").alias("mean_prediction"),
        )
    )


def late_corrections(
    records: DataFrame, sensors: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Return one row per accepted late record and window, with the window's updated record count.

    A window's on-time records are collapsed to a count before the running count over late records.
    """
    is_late = F.expr(
        f"unix_seconds(publish_time) >= unix_seconds(window_start) + {windows.size}"
    )
    late_keys = [
        F.when(is_late, F.col(name)).alias(name)
        for name in ("publish_time", "message_id")
    ]
    running_count = (
        "sum(n) OVER (PARTITION BY id, window_start ORDER BY publish_time, message_id)"
    )
    return (
        assign_windows(records.dropDuplicates(["message_id"]), windows)
        .groupBy("id", "window_start", *late_keys)
        .agg(
            F.count("*").alias("n"),
            *[F.first(sensor).alias(sensor) for sensor in sensors],
        )
        .selectExpr(
            "message_id",
            "window_start",
            "id",
            *sensors,
            f"{running_count} AS n_records",
        )
        .filter("message_id IS NOT NULL")
    )


def aggregate_hourly_series(records: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return the timestamps and sensor values per device and UTC hour as aligned arrays."""
    hour_start = F.expr("timestamp_seconds(bigint(ts) - pmod(ts, 3600)) AS hour_start")
    return (
        records.groupBy("id", hour_start)
        .agg(collect_in_time_order(*sensors).alias("records"))
        .select("id", "hour_start", *[f"records.{field}" for field in ("ts", *sensors)])
    )


def build_lateness_report(
    records: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Count each device's records that are on time, late but accepted, or dropped from some or all
    of their windows, along with the total number of missed windows."""
    size, period = windows.size, windows.period

    def count_ended_windows(time_expr: str) -> str:
        return f"greatest(0, least(n_windows, floor(({time_expr} - first_end) / {period}) + 1))"

    return (
        records.selectExpr(
            "message_id", "id", "ts", "unix_seconds(publish_time) AS arrival"
        )
        .distinct()
        .selectExpr(
            "*", f"bigint(ts) + {period} - pmod(ts - {size}L, {period}) AS first_end"
        )
        .selectExpr("*", f"(ts + {size}L - first_end) div {period} + 1 AS n_windows")
        .selectExpr(
            "id",
            "n_windows",
            "arrival < first_end AS is_on_time",
            f"{count_ended_windows(f'arrival - {windows.lateness}')} AS n_missed",
        )
        .groupBy("id")
        .agg(
            F.expr("count_if(is_on_time) AS n_on_time"),
            F.expr("count_if(NOT is_on_time AND n_missed = 0) AS n_late_kept"),
            F.expr("count_if(n_missed > 0 AND n_missed < n_windows) AS n_partly_lost"),
            F.expr("count_if(n_missed = n_windows) AS n_lost"),
            F.expr("sum(n_missed) AS windows_missed"),
        )
    )
