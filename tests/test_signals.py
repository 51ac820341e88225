"""Test CAN frame processing against a bit-by-bit reference decoder."""

import math
import random
import struct
from collections import defaultdict

import pytest

from gaugeflow.jobs.logs import readings_of
from gaugeflow.operators import frames, signals
from gaugeflow.session import default_settings
from gaugeflow.sources.catalog import Signal, SignalCatalog
from gaugeflow.sources.tables import read_table
from tests.building import CLUSTER_LIKE_CONFIG, at, collect_sorted, table

SPARE_CHOICES = {-2: "Spare", 0: "Spare", 1: "On", 2: "3"}
CATALOG = SignalCatalog(
    (
        Signal("Low", 1, 0, 3, 4, is_signed=True, value_factor=0.5, value_offset=1.0),
        Signal("Across Bytes", 1, 9, 10, 4, byte_order="big", is_signed=True),
        Signal("Constant", 1, 24, 8, 4, value_factor=0.0),
        Signal("Float", 2, 0, 32, is_float=True, value_factor=9.0),
        Signal("Big Float", 2, 39, 32, byte_order="big", is_float=True, is_signed=True),
        Signal("Page", 3, 0, 2, 5, is_signed=True),
        Signal("On Page 0", 3, 8, 1, 5, selector_name="Page", selector_code=0),
        Signal(
            "Paged Float",
            3,
            8,
            32,
            5,
            is_float=True,
            selector_name="Page",
            selector_code=-1,
        ),
        Signal("On No Page", 3, 8, 8, 5, selector_name="Page", selector_code=4),
        Signal("Mode", 4, 0, 3, 1, is_signed=True, choices=SPARE_CHOICES),
        Signal("Whole Word", 5, 0, 64),
        Signal("Ignored", 6, 0, 8, is_kept=False),
        Signal("OverallChargerSerial", 807, 0, 32, 4),
    )
)
TIME = "1970-01-01 00:00:01"


def reference_raw_value(signal, payload):
    if signal.is_big:
        positions = [((signal.start_bit ^ 7) + k) ^ 7 for k in range(signal.bit_length)]
    else:
        positions = reversed(
            range(signal.start_bit, signal.start_bit + signal.bit_length)
        )
    bits = "".join(str(payload[pos // 8] >> pos % 8 & 1) for pos in positions)
    return int(bits, 2) - (signal.is_signed and bits[0] == "1") * 2**signal.bit_length


def reference_decode(frame_id, payload):
    frame_signals = [
        signal
        for signal in CATALOG.reading_signals.values()
        if signal.frame_id == frame_id
    ]
    if not frame_signals or len(payload) < frame_signals[0].frame_bytes:
        return
    raw_values = {
        signal.signal_name: reference_raw_value(signal, payload)
        for signal in frame_signals
    }
    for signal in frame_signals:
        raw = raw_values[signal.signal_name]
        if (
            signal.selector_name
            and raw_values[signal.selector_name] != signal.selector_code
        ):
            continue
        if signal.is_choice:
            yield signal.signal_name, None, signal.choices.get(raw, str(raw))
        elif signal.is_float:
            (value,) = struct.unpack("<f", struct.pack("<I", raw % 2**32))
            yield signal.signal_name, value if math.isfinite(value) else None, None
        else:
            yield signal.signal_name, raw * signal.value_factor + signal.value_offset, None


def make_random_frames(frame_ids, n_frames=3000):
    """Yield random frames with payloads built from a small pool of 4-byte chunks.

    The small pool makes duplicates, signed zeros and NaNs common.
    """
    rng = random.Random(5)
    floats = [0.0, -0.0, math.nan, math.inf, -math.inf, 1e-45, -3.4e38, 1.5]
    chunks = [struct.pack("<f", x) for x in floats] + [
        rng.randbytes(4) for _ in range(12)
    ]
    for row_no in range(n_frames):
        prefix = rng.choice([b"", rng.randbytes(1)])
        payload = (prefix + rng.choice(chunks) + rng.choice(chunks))[
            : rng.choice([8, 8, 8, 3, 0])
        ]
        yield row_no, rng.choice(frame_ids), payload


def make_can_frames_df(spark, raw_frames):
    rows = [
        (1, n, TIME, str(frame_id), "0x" + data[::-1].hex())
        for n, frame_id, data in raw_frames
    ]
    return table(spark, "can_frames", rows)


def parse_decodable_frames(df):
    return frames.filter_decodable_frames(frames.parse_frames(df), CATALOG)


def collect_signal_values(readings_df):
    return collect_sorted(
        readings_df.select("row_no", "signal_name", "signal_value", "choice_label")
    )


def test_decoding_matches_reference_decoder(spark):
    raw_frames = list(make_random_frames([1, 2, 3, 4, 5, 6, 7, 807]))
    expected = sorted(
        (n, *reading)
        for n, *frame in raw_frames
        for reading in reference_decode(*frame)
    )
    assert (
        collect_signal_values(
            readings_of(make_can_frames_df(spark, raw_frames), CATALOG)
        )
        == expected
    )


def test_deduplicates_frames_by_decoded_values(spark):
    raw_frames = list(make_random_frames([1, 2, 3, 4]))
    groups = defaultdict(list)
    for row_no, frame_id, payload in raw_frames:
        if values := tuple(reference_decode(frame_id, payload)):
            groups[values].append(row_no)

    decodable_df = parse_decodable_frames(make_can_frames_df(spark, raw_frames))
    deduped_df = signals.deduplicate_frames(decodable_df, CATALOG)
    assert collect_sorted(deduped_df.select("row_no", "n_frames")) == [
        (g[0], len(g)) for g in groups.values()
    ]
    assert collect_signal_values(signals.decode_signals(deduped_df, CATALOG)) == sorted(
        (group[0], *reading) for values, group in groups.items() for reading in values
    )


def test_deduplication_keeps_recurring_value_only_with_compare_time(spark):
    rows = [
        (1, n, f"1970-01-01 00:00:0{n}", "4", data)
        for n, data in enumerate(["0x01", "0x00", "0x01"])
    ]
    decodable_df = parse_decodable_frames(table(spark, "can_frames", rows))
    assert signals.deduplicate_frames(decodable_df, CATALOG).count() == 2
    assert (
        signals.deduplicate_frames(decodable_df, CATALOG, compare_time=True).count()
        == 3
    )


def test_serial_comes_from_first_valid_frame_in_file_order(spark):
    rows = [
        (1, 0, TIME, "807", "0x01"),
        (1, 1, "never", "807", "0x00000002"),
        (1, 5, "1970-01-01 00:00:09", "0x327", "0x00000003"),
        (1, 6, TIME, "807", "0x00000004"),
    ]
    decodable_df = parse_decodable_frames(table(spark, "can_frames", rows))
    assert collect_sorted(signals.get_first_serials(decodable_df, CATALOG)) == [
        (1, 3, 5)
    ]


def test_row_limit_applies_across_blocks_and_row_number_gaps(spark):
    row_numbers_by_log = {
        1: sorted(random.Random(6).sample(range(-50, 400), 90)),
        2: [2**62],
        3: list(range(30)),
    }
    rows = [
        (log_id, n, None, None, None)
        for log_id, row_numbers in row_numbers_by_log.items()
        for n in row_numbers
    ]
    limited_df = frames.limit_rows_per_log(
        table(spark, "can_frames", rows), n_rows=25, block_length=8
    )
    assert collect_sorted(limited_df.select("log_id", "seq_no", "row_no")) == [
        (log_id, *entry)
        for log_id, row_numbers in row_numbers_by_log.items()
        for entry in enumerate(row_numbers[:25])
    ]


def test_one_hot_encoding_covers_all_labels_in_log(spark):
    rows = [
        (1, 0, "1970-01-01 00:00:01.0002", "4", "0x01"),
        (1, 1, "1970-01-01 00:00:01.0001", "4", "0x00"),
        (1, 2, "1970-01-01 01:00:00", "4", "0x07"),
    ]
    readings_df = readings_of(table(spark, "can_frames", rows), CATALOG)
    assert collect_sorted(signals.one_hot_encode(readings_df, CATALOG)) == [
        (1, at(1), "mode__1", 0),
        (1, at(1), "mode_on", 1),
        (1, at(3600), "mode__1", 1),
        (1, at(3600), "mode_on", 0),
    ]


def test_detects_and_aligns_log_skewed_by_stuck_clock(spark):
    skewed_rows = [(1, n, TIME, "5", f"0x{9 - n:016x}") for n in range(5)]
    normal_rows = [
        (2, n, f"1970-01-01 00:0{n}:00", "5", f"0x{n:016x}") for n in range(5)
    ]
    null_time_rows = [(3, n, None, "5", None) for n in range(5)]
    null_log_rows = [(None, *row[1:]) for row in skewed_rows]
    choice_row = (1, 5, "1970-01-01 00:02:00", "4", "0x01")
    df = table(
        spark,
        "can_frames",
        [
            *skewed_rows,
            *normal_rows,
            *normal_rows,
            *null_time_rows,
            *null_log_rows,
            choice_row,
        ],
    )
    assert frames.find_skewed_logs(df, max_rows=4) == [1]
    assert frames.find_skewed_logs(frames.parse_frames(df), max_rows=4) == [1]
    assert (
        collect_sorted(
            signals.align_signals(readings_of(df.limit(0), CATALOG), CATALOG)
        )
        == []
    )
    for skewed_log_ids in ([], [1]):
        aligned_df = signals.align_signals(
            readings_of(df, CATALOG), CATALOG, crowded_logs=skewed_log_ids
        )
        assert collect_sorted(aligned_df.drop("signal_name")) == [
            (1, at(1), 9.0, False),
            (1, at(120), 9.0, True),
            *[(2, at(60 * n), n, False) for n in range(5)],
        ]


def test_alignment_uses_twice_the_shuffle_partitions(spark):
    readings_df = readings_of(
        make_can_frames_df(spark, make_random_frames([1, 2], 20)), CATALOG
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with default_settings(spark, CLUSTER_LIKE_CONFIG):
        assert (
            signals.align_signals(readings_df, CATALOG).rdd.getNumPartitions()
            == 2 * shuffle_partitions
        )


def test_catalog_is_independent_of_row_order(spark, data_dir):
    catalog_df = read_table(spark, data_dir, "can_signals")
    reordered_df = catalog_df.orderBy("signal_name")
    assert SignalCatalog.from_table(reordered_df) == SignalCatalog.from_table(
        catalog_df
    )


def test_rejects_invalid_catalogs(spark):
    colliding_catalog = SignalCatalog((Signal("A-B", 1, 0, 8), Signal("a b", 1, 8, 8)))
    with pytest.raises(ValueError, match="both become"):
        signals.pivot_readings(
            readings_of(make_can_frames_df(spark, []), colliding_catalog),
            colliding_catalog,
        )
    with pytest.raises(ValueError, match="does not fit"):
        Signal("Overhang", 1, 60, 8)
