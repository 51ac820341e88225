"""Test resampling and alignment against ``numpy.interp``, with gaps spanning many time blocks."""

import random

import numpy as np
import pytest

from gaugeflow.operators.alignment import align_series
from gaugeflow.operators.diagnosis import resample_features_per_second
from gaugeflow.session import create_small_dataframe
from tests.building import at, collect_sorted

MAX_SPAN_MS = 30_000


def make_logs():
    rng = random.Random(7)

    def make_series(n_points):
        times = {
            rng.choice([1, 500, 1000]) * rng.randint(-9, 9) + rng.choice([0, 0, 37])
            for _ in range(n_points)
        }
        return {ms: rng.uniform(-5, 5) for ms in sorted(times)}

    logs = {
        log_id: {n: make_series(rng.choice([1, 2, 40])) for n in range(3)}
        for log_id in range(12)
    }
    logs[20] = {0: {1000: 1.0}}
    logs[21] = {0: {0: 1.0}, 1: {MAX_SPAN_MS: 2.0}}
    logs[22] = {0: dict.fromkeys(range(0, 3000, 100), 1.0), 1: {MAX_SPAN_MS + 1: 2.0}}
    return logs


LOGS = make_logs()


@pytest.fixture
def points(spark):
    rows = [
        (log_id, series_id, ms, value)
        for log_id, series_by_id in LOGS.items()
        for series_id, samples in series_by_id.items()
        for ms, value in samples.items()
    ]
    return create_small_dataframe(
        spark, rows, "log_id bigint, series int, ms bigint, value double"
    )


def approx_interpolated_value(samples, ms):
    return pytest.approx(
        np.interp(ms, list(samples), list(samples.values())), abs=1e-12
    )


@pytest.mark.parametrize("block_ms", [700, 10**9])
def test_alignment_matches_numpy_interp(points, block_ms):
    expected = [
        (
            log_id,
            series_id,
            ms,
            approx_interpolated_value(samples, ms),
            ms not in samples,
        )
        for log_id, series_by_id in LOGS.items()
        for series_id, samples in series_by_id.items()
        for ms in sorted(set().union(*series_by_id.values()))
    ]
    assert collect_sorted(align_series(points, range(3), block_ms)) == expected
