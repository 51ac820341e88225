"""Test batch windowing and gap filling against brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from gaugeflow.operators.gaps import fill_sensor_values
from gaugeflow.operators.windows import (
    SlidingWindows,
    aggregate_hourly_series,
    build_lateness_report,
    aggregate_window_series,
)
from gaugeflow.session import create_small_dataframe
from tests.building import at, collect_sorted

SCHEMA = "message_id bigint, publish_time timestamp, id int, ts int, x float"
WINDOW_SPECS = [SlidingWindows(), SlidingWindows(7, 3, 4), SlidingWindows(5, 5, 0)]


def make_records():
    rng = random.Random(3)
    times = [*(rng.randint(-40, 40) for _ in range(150)), -(2**31), 2**31 - 1]
    return [
        (
            n,
            at(ts + rng.uniform(-3, 35)),
            rng.choice([-1, 7]),
            ts,
            rng.choice([None, float(n)]),
        )
        for n, ts in enumerate(times)
    ]


RECORDS = make_records()


@pytest.fixture
def redelivered(spark):
    return create_small_dataframe(spark, RECORDS + RECORDS[::3], SCHEMA)


def reference_window_starts(ts, windows):
    return [s for s in range(ts - windows.size + 1, ts + 1) if s % windows.period == 0]


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_window_series(redelivered, windows):
    values_by_window = defaultdict(list)
    for _, _, device_id, ts, x in sorted(
        RECORDS, key=lambda record: (record[3], record[0])
    ):
        for start in reference_window_starts(ts, windows):
            values_by_window[device_id, at(start), at(start + windows.size)].append(x)
    expected = [(*key, values_by_window[key]) for key in sorted(values_by_window)]
    assert (
        collect_sorted(aggregate_window_series(redelivered, ["x"], windows)) == expected
    )


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_lateness_report(redelivered, windows):
    counts = defaultdict(lambda: [0] * 5)
    for _, publish_time, device_id, ts, _ in RECORDS:
        ends = [start + windows.size for start in reference_window_starts(ts, windows)]
        n_missed = sum(publish_time >= at(end + windows.lateness) for end in ends)
        category = (
            0
            if publish_time < at(ends[0])
            else 1 if not n_missed else 2 if n_missed < len(ends) else 3
        )
        counts[device_id][category] += 1
        counts[device_id][4] += n_missed
    assert collect_sorted(build_lateness_report(redelivered, windows)) == [
        (d, *counts[d]) for d in sorted(counts)
    ]


def test_pre_epoch_timestamps_are_floored_to_the_hour(spark):
    rows = [(2, at(0), 1, -1, None), (1, at(0), 1, -1, 5.0), (3, at(0), 1, 0, 6.0)]
    assert collect_sorted(
        aggregate_hourly_series(create_small_dataframe(spark, rows, SCHEMA), ["x"])
    ) == [
        (1, at(-3600), [-1, -1], [5.0, None]),
        (1, at(0), [0], [6.0]),
    ]


def test_interpolates_gaps_spanning_multiple_days(spark):
    rng = random.Random(4)
    times = [
        *(rng.randint(-9, 9) * 40_000 + rng.randint(0, 3) for _ in range(120)),
        -(2**31),
        2**31 - 1,
    ]
    rows = [
        (n, at(0), 1, ts, float(n) if rng.random() < 0.1 else None)
        for n, ts in enumerate(times)
    ]
    samples = dict(
        sorted({ts: x for _, _, _, ts, x in reversed(rows) if x is not None}.items())
    )
    null_only_device_row = (999, at(0), 2, 5, None)

    *filled_rows, last_row = collect_sorted(
        fill_sensor_values(
            create_small_dataframe(spark, [*rows, null_only_device_row], SCHEMA), ["x"]
        )
    )
    distinct_times = sorted(set(times))
    assert [ts for _, ts, _ in filled_rows] == distinct_times
    assert [x for _, _, x in filled_rows] == pytest.approx(
        np.interp(distinct_times, list(samples), list(samples.values()))
    )
    assert last_row == (2, 5, None)


def test_rejects_period_longer_than_window_size():
    with pytest.raises(ValueError):
        SlidingWindows(size=1, period=2)
